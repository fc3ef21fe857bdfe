"""Cogroup, row replication and tree aggregation helpers that bound the work per task."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

TREE_WIDTH = 128


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by the same keys, even if they share lineage."""
    # Re-alias the right side, or Spark treats the shared columns as an ambiguous self-join.
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))


def replicate_rows(
    df: DataFrame, index_col: str, copies_expr: str, most: int, width: int = TREE_WIDTH
) -> DataFrame:
    """Repeat each row ``copies_expr`` times (a SQL expression), numbered from 0 in ``index_col``.

    ``most`` is the maximum number of copies. If it exceeds ``width``, replication fans out over
    multiple stages so that a heavily replicated row does not skew a single task.
    """
    strides = [1]
    while strides[0] * width < most:
        strides.insert(0, strides[0] * width)
    n_tasks = df.sparkSession.sparkContext.defaultParallelism

    first_level = F.expr(
        f"explode(sequence(0L, greatest({copies_expr} - 1, 0), {strides[0]}L))"
    )
    df = df.where(f"{copies_expr} > 0").withColumn(index_col, first_level)
    for stride in strides[1:]:
        last_index = f"least({index_col} + {stride * width}, {copies_expr}) - 1"
        df = df.repartition(n_tasks, index_col).withColumn(
            index_col,
            F.expr(f"explode(sequence({index_col}, {last_index}, {stride}L))"),
        )
    return df


def tree_sum_vectors(
    df: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    n_lanes: int,
    width: int = TREE_WIDTH,
) -> DataFrame:
    """Sum vectors of doubles using tree aggregation, returning one row per key.

    Each key must have at most one row per ``lane`` (an index below ``n_lanes``) and identical
    values in its other columns. Vectors are summed in ``lane`` order, at most ``width`` per task.
    """

    def sum_group(group: pa.Table) -> pa.Table:
        vectors = group[vector_col]
        order = np.argsort(group["lane"].to_numpy())
        total = sum(np.frombuffer(vectors[i].as_buffer()) for i in order)
        return group[:1].set_column(
            group.column_names.index(vector_col), vector_col, [[total.tobytes()]]
        )

    while n_lanes > width:
        bucketed = df.withColumn("lane", F.expr(f"lane DIV {width}"))
        df = bucketed.groupBy(*keys, "lane").applyInArrow(
            sum_group, bucketed.schema.toNullable()
        )
        n_lanes = math.ceil(n_lanes / width)
    return (
        df.groupBy(*keys).applyInArrow(sum_group, df.schema.toNullable()).drop("lane")
    )
