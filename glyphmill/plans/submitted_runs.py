"""Job that processes ``train_runs``, the queue of submitted training runs."""

import math
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.labels import is_valid_label
from glyphmill.functions.network import DEFAULT_LEARNING_RATE, Network
from glyphmill.operators.fitting import HISTORY_SCHEMA, FitResult
from glyphmill.operators.fleet import (
    RESULT_SCHEMA,
    SMALL_MODEL_BYTES,
    SMALL_MODEL_WORK,
    Materializer,
    fit_fleet,
    fits_one_task,
    work_per_round,
)
from glyphmill.operators.models import to_weights_table
from glyphmill.operators.numbering import renumber_records
from glyphmill.operators.pair_table import PairTable, feature_cache, read_cached_splits
from glyphmill.operators.shard_results import with_defaults
from glyphmill.operators.sharding import require_count
from glyphmill.operators.training import DEFAULT_ROUNDS, shuffled
from glyphmill.sources.file_store import FileStore, open_store
from glyphmill.sources.idx_catalog import PAIR_KEY, describe_pairs
from glyphmill.sources.idx_reader import (
    read_labels,
    read_pairs,
    split_members,
    materialize_without_images,
)
from glyphmill.sources.scratch import materialize, output_folder
from glyphmill.sources.tables import read_table
from glyphmill.sources.versioned import VersionedTable

# An interruption loses at most one batch: this many runs, or about a minute of work per core.
RUNS_PER_BATCH = 50_000
BATCH_WORK_PER_CORE = 60 * SMALL_MODEL_WORK

SUMMARY_SCHEMA = "run_id bigint, model_name string, n_train bigint, n_test bigint, loss double, accuracy double"

# Single-column key for a file pair. It is unique because neither split nor suffix contains a slash.
_PAIR_NAME = "concat(folder, '/', split, suffix)"


class RunResults:
    """The ``models``, ``history`` and ``summary`` tables for trained runs.

    Runs with the same training configuration share a model row and history, which the summary
    references. A batch has the same version in all three tables; its summary is written last and
    marks its runs as finished.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._models = VersionedTable(spark, f"{output}/models", RESULT_SCHEMA)
        self._history = VersionedTable(spark, f"{output}/history", HISTORY_SCHEMA)
        self._summary = VersionedTable(spark, f"{output}/summary", SUMMARY_SCHEMA)

    def add(self, runs: DataFrame, train: Callable[[Materializer], FitResult]) -> None:
        """Call ``train`` for one batch of runs and write the results as a new version.

        ``runs`` must have ``run_id`` and ``model_name`` columns. The training tasks write their
        weights directly to the ``models`` table.
        """
        version = self._models.next_version()

        def materialize_models(models: DataFrame) -> DataFrame:
            self._models.write(models, version)
            return self._models.read([version]).drop("version")

        fit_result = train(materialize_models)
        self._history.write(fit_result.history, version)
        summary = runs.select("run_id", "model_name").join(
            fit_result.summary(), "model_name"
        )
        self._summary.write(summary, version)

    def summary(self) -> DataFrame:
        """Return the final-round metrics of every finished run."""
        return self._summary.read().selectExpr(
            "run_id", "'trained' AS status", "n_train", "n_test", "loss", "accuracy"
        )

    def history(self) -> DataFrame:
        """Return the per-round metrics of every finished run."""
        return self._per_run(self._history).select(
            "run_id", "round_no", "loss", "accuracy"
        )

    def weights(self) -> DataFrame:
        """Return the final weights of every finished run, one row per parameter."""
        return to_weights_table(self._per_run(self._models), ["run_id"])

    def _per_run(self, table: VersionedTable) -> DataFrame:
        run_to_model = self._summary.read().select("run_id", "model_name", "version")
        return table.read().join(run_to_model, ["model_name", "version"])


def train_submitted_runs(
    spark: SparkSession,
    data_dir: str,
    rounds: int = DEFAULT_ROUNDS,
    runs_per_wave: int = RUNS_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Train every submitted run with its own folder and options, or report why it was rejected.

    Runs are trained in parallel and saved in batches, fastest first; a restart skips saved runs
    and revalidates rejected ones. Runs with the same configuration are trained only once, since
    weight initialization and shuffling use the same seeds.
    """
    require_count("runs_per_wave", runs_per_wave, 1)
    store = open_store(spark, data_dir)
    output = output_folder(spark, output, "submitted-runs")
    results = RunResults(spark, output)
    submitted = with_defaults(read_table(spark, data_dir, "train_runs"))
    pending = submitted.join(results.summary(), "run_id", "left_anti")
    pair_files = split_members(store, scales=None)
    pairs = materialize(_usable_pairs(store, materialize_without_images(pair_files)))
    runs = materialize(_check_runs(pending, pairs))
    accepted = runs.filter("status IS NULL")

    batches = list(_batch_runs(accepted, rounds, runs_per_wave))
    if batches:
        cache = feature_cache(spark, f"{output}/cache")
        records = _load_records(
            store, pair_files, _required_pairs(pairs, accepted), cache
        )
        for batch in batches:
            results.add(batch, partial(_train, batch, records, rounds))

    rejected = runs.filter("status IS NOT NULL").select("run_id", "status")
    return results.summary().unionByName(rejected, allowMissingColumns=True)


def _usable_pairs(store: FileStore, pair_files: DataFrame) -> DataFrame:
    """Return the valid file pairs, with ``n_usable`` counting records that have a valid label."""
    valid_label_counts = (
        read_labels(store, pair_files.filter("NOT holds_images"))
        .filter(is_valid_label())
        .groupBy("file_path")
        .agg(F.expr("count(*) AS n_usable"))
    )
    return (
        describe_pairs(pair_files)
        .filter("status = 'ok'")
        .join(valid_label_counts, F.expr("labels.file_path = file_path"), "left")
        .withColumn("pair", F.expr(_PAIR_NAME))
        .fillna({"n_usable": 0})
    )


def _check_runs(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Validate runs and build ``fit_fleet`` plans; ``status`` is the rejection reason, or null."""
    suffix = "IF(scale_factor > 1, concat('-', scale_factor), '')"
    runs = runs.selectExpr(
        "*",
        f"concat(folder, '/train', {suffix}) AS train_set",
        "concat(folder, '/test') AS test_set",
    )
    for split in "train", "test":
        sizes = pairs.selectExpr(
            f"pair AS {split}_set", f"struct(record_bytes, n_usable) AS {split}"
        )
        runs = runs.join(sizes, f"{split}_set", "left")
    return runs.selectExpr(
        "run_id",
        """CASE WHEN folder IS NULL OR nr_tasks < 1 OR n_hidden < 1 THEN 'bad_arguments'
                WHEN (train.record_bytes = n_inputs AND test.record_bytes = n_inputs) IS NOT TRUE
                     THEN 'bad_input'
                WHEN train.n_usable < nr_tasks OR test.n_usable = 0 THEN 'too_few' END AS status""",
        "caching = 1 AS is_cached",
        "concat_ws(' ', train_set, nr_tasks, n_hidden) AS model_name",
        "train_set",
        "test_set",
        "nr_tasks AS n_shards",
        "train.n_usable - try_mod(train.n_usable, nr_tasks) AS n_train",
        "test.n_usable AS n_test",
        f"{DEFAULT_LEARNING_RATE}D AS learning_rate",
        "n_inputs",
        "n_hidden",
    )


def _batch_runs(
    runs: DataFrame, rounds: int, runs_per_wave: int
) -> Iterator[DataFrame]:
    """Batch runs by estimated duration, so short runs are saved without waiting for long ones."""
    shard_work = work_per_round() / F.col("n_shards") / SMALL_MODEL_WORK
    magnitude = F.greatest(F.ceil(F.log(8.0, shard_work)), F.lit(1))
    duration_bucket = F.when(fits_one_task(), 0).otherwise(magnitude)
    work_per_batch = (
        BATCH_WORK_PER_CORE * runs.sparkSession.sparkContext.defaultParallelism / rounds
    )
    runs = runs.withColumn("length", duration_bucket)
    model_workloads = runs.groupBy("length", "model_name").agg(
        F.count("*").alias("n_runs"), F.max(work_per_round()).alias("work")
    )
    bucket_totals = model_workloads.groupBy("length").agg(
        F.count("*"), F.sum("n_runs"), F.sum("work")
    )
    for duration_bucket, n_models, n_runs, work in sorted(bucket_totals.collect()):
        n_batches = min(
            n_models, math.ceil(max(n_runs / runs_per_wave, work / work_per_batch))
        )
        for batch_no in range(n_batches):
            batch_filter = f"length = {duration_bucket} AND pmod(xxhash64(model_name), {n_batches}) = {batch_no}"
            yield runs.filter(batch_filter).drop("length")


def _required_pairs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pairs the runs read, with ``is_cached`` set if any run asks to cache the pair."""
    pair_references = runs.selectExpr(
        "explode(array(train_set, test_set)) AS pair", "is_cached"
    )
    required = pair_references.groupBy("pair").agg(
        F.expr("any(is_cached) AS is_cached")
    )
    return materialize(pairs.join(required, "pair"))


def _load_records(
    store: FileStore, pair_files: DataFrame, pairs: DataFrame, cache: PairTable
) -> DataFrame:
    """Load each pair's valid records once for all runs, and number them consecutively."""
    cache.refresh(store, pairs.filter("is_cached"), keep_others=True)
    cached_records = read_cached_splits(cache, pairs.filter("is_cached"))
    uncached_files = pair_files.join(
        pairs.filter("NOT is_cached").select(PAIR_KEY), PAIR_KEY, "left_semi"
    )
    decoded_records = (
        read_pairs(store, uncached_files)
        .filter(is_valid_label())
        .select(cached_records.columns)
    )
    records = decoded_records.union(cached_records).selectExpr(
        "split", f"{_PAIR_NAME} AS pair", "record_no", "pixels AS inputs", "label"
    )
    return renumber_records(records, ["split", "pair"])


def _train(
    runs: DataFrame, records: DataFrame, rounds: int, store: Materializer
) -> FitResult:
    return fit_fleet(
        runs.drop("run_id", "status", "is_cached").distinct(),
        records.filter("split = 'train'").withColumnRenamed("pair", "train_set"),
        records.filter("split = 'test'").withColumnRenamed("pair", "test_set"),
        Network.random,
        rounds,
        shuffled(),
        SMALL_MODEL_BYTES,
        store,
    )
