"""A training job on IDX files that checkpoints every round so that later launches can resume it.

Its output folder has these tables:

- ``rounds``: one version per round, with the averaged model and its test metrics.
- ``launches``: the final status of each launch, and ``pair_sources``: which pairs were cache hits.
- ``refused_pairs`` and ``refused_records``: inputs rejected by validation.
- ``model_weights.parquet``, ``history`` and ``summary``, once the last round is done.
- ``shard_weights.parquet`` and ``train_runs.parquet`` if shard models are kept. They use the
  schemas of the input tables with the same names, so the shard reports can read the folder.
"""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators.digit_files import DigitFiles
from glyphmill.operators.fitting import FitResult, ModelSpec, Splits, open_trainer
from glyphmill.operators.models import network_from_row, to_weights_table
from glyphmill.operators.pair_table import PAIR_KEY_SCHEMA, PairTable
from glyphmill.operators.scoring import evaluate_network
from glyphmill.operators.sharding import require_count
from glyphmill.operators.training import MODEL_SCHEMA, ShardTrainer, TrainingOptions
from glyphmill.session import side_steps
from glyphmill.sources.fingerprints import fingerprint
from glyphmill.sources.tables import SCHEMAS, local_table, table_path, write_once
from glyphmill.sources.versioned import VersionedTable

DEFAULT_TIME_LIMIT = 15 * 60.0

# Id of the only run in a job's own ``train_runs`` and ``shard_weights`` tables.
RUN_ID = 1

_METRICS = ["n_test", "loss", "accuracy"]


def stored_rounds(spark: SparkSession, output: str) -> VersionedTable:
    """Return the ``rounds`` checkpoint table in a job's output folder."""
    extra_fields = (
        "n_test bigint, loss double, accuracy double, launch_no int, job_key string"
    )
    return VersionedTable(spark, f"{output}/rounds", f"{MODEL_SCHEMA}, {extra_fields}")


@dataclass(frozen=True)
class JobAttempt:
    """One attempt to finish a job, resuming from checkpoints in the qualified path ``output``."""

    spark: SparkSession
    output: str
    files: DigitFiles
    recipe: ModelSpec
    options: TrainingOptions
    rounds: int
    cache: PairTable | None = None
    keep_shards: bool = False

    def run(
        self, time_limit: float | None = None, stop_after: int | None = None
    ) -> str:
        """Train the remaining rounds and return 'finished', 'stopped' or 'too_few'.

        The launch stops after round ``stop_after``, or after the first round to end once
        ``time_limit`` seconds have elapsed. Raises ``ValueError`` if the output folder belongs to
        a job with different inputs or settings.
        """
        require_count("rounds", self.rounds, 1)
        deadline = math.inf if time_limit is None else time.monotonic() + time_limit
        rounds_table = stored_rounds(self.spark, self.output)
        job_key = self._job_key()
        checkpoint = (
            rounds_table.latest().first().asDict() if rounds_table.versions() else {}
        )
        if checkpoint and checkpoint["job_key"] != job_key:
            raise ValueError(
                f"{self.output} belongs to a job with other inputs or settings,"
                " such as another number of tasks"
            )

        metadata = {"launch_no": checkpoint.get("launch_no", 0) + 1, "job_key": job_key}
        rejected = {
            "pairs": self.files.refused_pairs(),
            "records": self.files.refused_records(),
        }
        with side_steps(self.spark) as run_in_background:
            run_in_background(self._report_refusals, rejected)
            self._report_inputs(metadata["launch_no"])
            round_no = self._train(
                checkpoint,
                metadata,
                lambda last_round: last_round == stop_after
                or time.monotonic() >= deadline,
            )

        status = {0: "too_few", self.rounds: "finished"}.get(round_no, "stopped")
        if status == "finished":
            final_model = rounds_table.latest().drop(*_METRICS, *metadata)
            FitResult(final_model, self.history().drop("launch_no")).save(
                self.output, write_once
            )
        launch_row = metadata | {"status": status, "last_round": round_no}
        self._table(
            "launches", "launch_no int, status string, last_round int"
        ).write_row(launch_row)
        return status

    def history(self) -> DataFrame:
        """Return the metrics of every checkpointed round, with the launch that trained it."""
        rounds = stored_rounds(self.spark, self.output).read().filter("n_test > 0")
        return rounds.select(
            "model_name", "round_no", "launch_no", "n_train", *_METRICS
        )

    @cached_property
    def splits(self) -> Splits:
        """The train and test splits. With a cache, :meth:`run` must populate it before any read."""
        return self.files.splits(self.cache)

    @cached_property
    def pair_sources(self) -> VersionedTable:
        """The cache hit or miss of each pair, for every launch that used a cache."""
        return self._table(
            "pair_sources", f"launch_no int, {PAIR_KEY_SCHEMA}, from_cache boolean"
        )

    @cached_property
    def shard_weights(self) -> VersionedTable:
        """The per-shard model weights, one version per round."""
        path = table_path(self.output, "shard_weights")
        return VersionedTable(self.spark, path, SCHEMAS["shard_weights"])

    def _table(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/{name}", schema)

    def _job_key(self) -> str:
        sources = self.files.pairs.filter("status = 'ok'").select("images", "labels")
        spec = self.recipe
        shuffle_settings = (self.options.shuffle, self.options.seed)
        settings = (
            self.files.scale,
            spec.n_shards,
            self.rounds,
            self.keep_shards,
            shuffle_settings,
        )
        return fingerprint(sources, *settings, spec.start.weights.tobytes())

    def _report_refusals(self, rejected: dict[str, DataFrame]) -> None:
        for kind, df in rejected.items():
            write_once(df, f"{self.output}/refused_{kind}")

    def _report_inputs(self, launch_no: int) -> None:
        if self.cache is not None:
            sources = self.files.fill(self.cache)
            self.pair_sources.write(sources.withColumn("launch_no", F.lit(launch_no)))
        if self.keep_shards:
            run_row = {
                "run_id": RUN_ID,
                "folder": "",
                "scale_factor": self.files.scale,
                "caching": int(self.cache is not None),
                "nr_tasks": self.recipe.n_shards,
                "n_inputs": self.recipe.start.n_inputs,
                "n_hidden": self.recipe.start.n_hidden,
            }
            run = local_table(self.spark, [run_row], SCHEMAS["train_runs"])
            timestamped_run = run.withColumn("submitted_at", F.now())
            write_once(timestamped_run, table_path(self.output, "train_runs"))

    def _train(
        self, checkpoint: dict, metadata: dict, should_stop: Callable[[int], bool]
    ) -> int:
        """Resume training from ``checkpoint`` and return the latest checkpointed round number.

        Training uses one core per shard, so idle cores evaluate a round while the next one trains.
        """
        if checkpoint.get("round_no") == self.rounds or not self.recipe.count_records(
            self.splits
        ):
            return checkpoint.get("round_no", 0)
        model = checkpoint or self.recipe.model_row(
            self.splits, first_shard=0, round_no=0
        )
        rounds_table = stored_rounds(self.spark, self.output)
        test = self.splits.test.select("inputs", "label").persist()

        def evaluate_and_checkpoint(model: dict) -> None:
            metrics = evaluate_network(test, network_from_row(model))
            rounds_table.write_row(model | metrics | metadata, model["round_no"])

        try:
            with side_steps(self.spark) as run_in_background:
                run_in_background(test.count)
                with open_trainer(self.splits, [self.recipe], self.options) as trainer:
                    while True:
                        model = self._train_round(trainer, model)
                        run_in_background(evaluate_and_checkpoint, model)
                        if model["round_no"] == self.rounds or should_stop(
                            model["round_no"]
                        ):
                            return model["round_no"]
        finally:
            test.unpersist()

    def _train_round(self, trainer: ShardTrainer, model: dict) -> dict:
        if not self.keep_shards:
            return trainer.next_round(model)
        shard_models = trainer.train_shards(
            local_table(self.spark, [model], MODEL_SCHEMA)
        )
        weights = to_weights_table(shard_models, ["round_no", "shard_no"]).withColumns(
            {
                "run_id": F.lit(RUN_ID).cast("bigint"),
                "attempt": F.lit(0),
                "weight": F.expr("float(weight)"),
                "finished_at": F.now(),
            }
        )
        self.shard_weights.write(weights, model["round_no"] + 1)
        return trainer.average(shard_models).collect()[0].asDict()
