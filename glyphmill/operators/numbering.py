"""Distributed computation of consecutive row numbers and running totals.

A window partitioned by group sends the whole group to one task. These operators range-partition
the rows instead, which splits groups of any size, and apply the group-wide window to only one
subtotal per partition.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.sources.scratch import materialize

# Block size for counting gaps in record numbers.
RECORD_NUMBERS_PER_BLOCK = 4096


class NumberedRows(NamedTuple):
    """Numbered ``rows`` and their group ``sizes``, which need no extra scan of the rows."""

    rows: DataFrame
    sizes: DataFrame


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> NumberedRows:
    """Add a 0-based ``record_no`` within each group, and the group size ``n_records``.

    The ``keys`` columns must not be null, and ``order_by`` must be unique within a group. An
    existing ``record_no`` may be used in ``order_by`` and is replaced.
    """
    partitioned = materialize(
        _range_partition_and_sort(rows, [*keys, *order_by]).withColumn(
            "_seat", F.monotonically_increasing_id()
        )
    )
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        F.expr("count(*) AS _subtotal"), F.expr("min(_seat) AS _first_seat")
    )
    offsets = _compute_partition_offsets(subtotals, keys)
    numbered = partitioned.join(offsets, [*keys, "_range"]).selectExpr(
        *rows.drop("record_no", "n_records").columns,
        "_before + _seat - _first_seat AS record_no",
        "_total AS n_records",
    )
    return NumberedRows(
        numbered, offsets.filter("_before = 0").selectExpr(*keys, "_total AS n_records")
    )


def renumber_records(
    rows: DataFrame, keys: Sequence[str], block: int = RECORD_NUMBERS_PER_BLOCK
) -> DataFrame:
    """Renumber a file's filtered records like :func:`number_rows`, but without sorting them.

    The input ``record_no`` is the row's position in its file, which is below 2**32. Rows are
    materialized without repartitioning; only each block's row count and list of missing positions
    are shuffled to a single task per file.
    """
    materialized = materialize(rows).withColumn(
        "_block", F.expr(f"record_no DIV {block}")
    )
    positions = F.sequence(F.col("_block") * block, F.max("record_no"))
    block_stats = materialized.groupBy(*keys, "_block").agg(
        F.count("*").alias("_subtotal"),
        F.array_except(positions, F.collect_list("record_no")).alias("_gaps"),
    )
    index_in_block = (
        f"record_no % {block} - size(filter(_gaps, gap -> gap < record_no))"
    )
    return materialized.join(
        _compute_partition_offsets(block_stats, keys, "_block"), [*keys, "_block"]
    ).selectExpr(
        *rows.drop("record_no", "n_records").columns,
        f"_before + {index_in_block} AS record_no",
        "_total AS n_records",
    )


def add_exclusive_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows in each group."""
    partitioned = materialize(_range_partition_and_sort(rows, [*keys, *order_by]))
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        F.sum(value_col).alias("_subtotal")
    )
    running_sum = F.sum(value_col).over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return partitioned.join(
        _compute_partition_offsets(subtotals, keys), [*keys, "_range"]
    ).select(
        *rows.columns,
        (F.col("_before") + running_sum - F.col(value_col)).alias(output_col),
    )


def _range_partition_and_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys``, adding the partition ID as ``_range``.

    Range boundaries are sampled, so callers must materialize the result before reading it twice.
    """
    partitioned = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return partitioned.withColumn("_range", F.spark_partition_id())


def _compute_partition_offsets(
    subtotals: DataFrame, keys: Sequence[str], partition_col: str = "_range"
) -> DataFrame:
    """Add each partition's starting offset (``_before``) and its group total (``_total``).

    The result is materialized so that the planner knows it is small and avoids shuffling the
    large side of the join.
    """
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_subtotal").over(group_window.orderBy(partition_col)) - F.col(
        "_subtotal"
    )
    return materialize(
        subtotals.withColumns(
            {"_before": offset, "_total": F.sum("_subtotal").over(group_window)}
        )
    )
