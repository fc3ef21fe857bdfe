"""Exact-size stratified sampling, uniform within groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.operators.sharding import require_count
from glyphmill.sources.scratch import materialize


def sample_per_group(
    samples: DataFrame, group_col: str, size: int, seed: int = 0, margin: float = 2.0
) -> DataFrame:
    """Sample ``size`` rows per group (all rows if fewer) and add the original ``group_size``.

    Each ``sample_id`` is hashed deterministically, and the rows with the lowest hashes are selected.
    Only about ``margin * size`` candidates per group are ranked, so a large group is never sent
    to one task in full. If there are too few candidates, sampling is retried with a larger margin,
    which does not affect the final selection.
    """
    require_count("size", size, 1)
    hash_sql = (
        f"shiftrightunsigned(xxhash64(sample_id, {seed}), 11) / power(2, 53) AS lot"
    )
    hashed = materialize(samples.selectExpr("*", hash_sql))
    counts = materialize(
        hashed.groupBy(group_col).agg(F.expr("count(*) AS group_size"))
    )
    (n_expected,) = counts.selectExpr(f"nvl(sum(least(group_size, {size})), 0)").first()

    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy("lot", "sample_id")
    )
    while True:
        candidates = hashed.join(counts, group_col).filter(
            f"lot * group_size < {margin * size}"
        )
        sampled = materialize(
            candidates.withColumn("rank", rank).filter(f"rank <= {size}")
        )
        if sampled.count() == n_expected:
            return sampled.drop("lot", "rank")
        margin *= 4
