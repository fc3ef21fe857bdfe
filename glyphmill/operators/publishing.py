"""Publish the latest averaged model for each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators.shard_results import (
    ROUND_KEY,
    average_results,
    check_results,
    filter_complete_rounds,
    get_attempt_rows,
)
from glyphmill.sources.scratch import materialize
from glyphmill.sources.versioned import DerivedTable


class PublishedModels(DerivedTable):
    """A table of the averaged model from each run's latest complete round.

    A retry can change or invalidate a round that is already published, so the manifest stores
    both the round number and a hash of the attempts used for each model.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            key="run_id bigint",
            source="round_no int, attempts bigint",
            rows="layer int, i int, j int, round_no int, weight double",
        )

    def update(self, reports: DataFrame, runs: DataFrame) -> None:
        """Publish models from ``reports``, recomputing only runs whose latest model has changed."""
        complete_rounds = materialize(
            filter_complete_rounds(check_results(reports, runs))
        )
        latest_rounds = (
            complete_rounds.groupBy(ROUND_KEY)
            .agg(F.expr("bit_xor(xxhash64(shard_no, attempt)) AS attempts"))
            .groupBy("run_id")
            .agg(
                F.expr("max(round_no) AS round_no"),
                F.expr("max_by(attempts, round_no)"),
            )
            .toDF("run_id", "round_no", "attempts")
        )

        def average_rounds(changed_rounds: DataFrame) -> DataFrame:
            attempts = complete_rounds.join(changed_rounds, ROUND_KEY, "left_semi")
            return average_results(get_attempt_rows(reports, attempts))

        self.follow(latest_rounds, average_rounds)
