"""Jobs that train the digit classifier directly from IDX files.

The valid 28x28 file pairs from all folders form one dataset, ordered by folder and then by record.
"""

import hashlib
import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.network import Network
from glyphmill.operators.digit_files import DigitFiles
from glyphmill.operators.fitting import ModelSpec, Splits, fit
from glyphmill.operators.launches import DEFAULT_TIME_LIMIT, JobAttempt, stored_rounds
from glyphmill.operators.models import (
    INITIAL_MODEL,
    TRAINED_MODEL,
    load_stored_network,
    to_model_rows,
    to_stored_weights,
)
from glyphmill.operators.pair_table import PairTable, feature_cache
from glyphmill.operators.scoring import evaluate_model_rows
from glyphmill.operators.sharding import DEFAULT_SHARDS, require_count
from glyphmill.operators.training import DEFAULT_ROUNDS, NO_SHUFFLE, shuffled
from glyphmill.plans.enlargement import (
    DEFAULT_COPIES,
    enlarge_dataset,
    open_output_store,
)
from glyphmill.sources.file_store import open_store
from glyphmill.sources.filesystem import qualify
from glyphmill.sources.scratch import persistent_folder, materialize, output_folder
from glyphmill.sources.tables import local_table, read_table, write_once


def train_digit_classifier(
    spark: SparkSession,
    data_dir: str,
    scale: int = 1,
    caching: bool = False,
    tasks: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    seed: int = 0,
    time_limit: float | None = None,
    keep_shards: bool = False,
    cache_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a new classifier on ``tasks`` shards and return the test metrics for each round.

    A ``scale`` above 1 selects the training files enlarged by that factor. Each round is
    checkpointed, so rerunning with the same ``output`` resumes a job that was killed or reached
    its ``time_limit`` (in seconds). With ``caching``, preprocessed records are cached for later
    attempts, by default next to the output folder. A completed job writes the final weights, the
    history, a last-round summary, the rejected inputs and, with ``keep_shards``, per-shard models.
    """
    cache = _open_shared_cache(spark, data_dir, output, cache_dir) if caching else None
    output = output_folder(spark, output, "train")
    attempt = _build_launch_from_scratch(
        spark, data_dir, output, scale, tasks, rounds, seed, cache, keep_shards
    )
    attempt.run(time_limit)
    return attempt.history().drop("model_name", "launch_no").orderBy("round_no")


def train_resumably(
    spark: SparkSession,
    data_dir: str,
    scale: int = 1,
    caching: bool = False,
    tasks: int = DEFAULT_SHARDS,
    time_limit: float = DEFAULT_TIME_LIMIT,
    first_time_limit: float = 0.0,
    rounds: int = DEFAULT_ROUNDS,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Run the ``train_digit_classifier`` job in time-limited attempts until it completes.

    The first attempt uses ``first_time_limit``, which by default allows one round as a smoke test.
    Returns every round with its attempt number. ``launches`` records the outcome of each attempt.
    """
    cache = _open_shared_cache(spark, data_dir, output) if caching else None
    output = output_folder(spark, output, "train-resumable")
    attempt_time_limit = first_time_limit
    while True:
        attempt = _build_launch_from_scratch(
            spark, data_dir, output, scale, tasks, rounds, seed, cache
        )
        if attempt.run(attempt_time_limit) != "stopped":
            return attempt.history().drop("model_name").orderBy("round_no")
        attempt_time_limit = time_limit


def train_on_enlarged_dataset(
    spark: SparkSession,
    data_dir: str,
    scale: int = DEFAULT_COPIES,
    tasks: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Write enlarged training files, train on them and evaluate on the original test files."""
    require_count("scale", scale, 2)
    model_spec = ModelSpec(TRAINED_MODEL, Network.random(seed=seed), tasks)
    output = output_folder(spark, output, "train-enlarged")
    enlarged_store = open_output_store(
        enlarge_dataset(spark, data_dir, scale, output), output
    )
    train = DigitFiles(enlarged_store, scale, ["train"]).splits()
    test = DigitFiles(open_store(spark, data_dir), splits=["test"]).splits()
    splits = Splits(train.train, test.test, train.n_train, test.n_test)
    fit_result = fit(splits, [model_spec], rounds, shuffled(seed))
    return fit_result.save(output).history.drop("model_name")


def train_with_feature_cache(
    spark: SparkSession,
    data_dir: str,
    runs: int = 2,
    tasks: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    models_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train repeatedly from the stored initial model with feature caching enabled.

    The first run populates the cache. Later runs produce the same metrics without decoding records.
    """
    require_count("runs", runs, 1)
    initial_network = load_stored_network(spark, models_dir or data_dir, INITIAL_MODEL)
    model_spec = ModelSpec(TRAINED_MODEL, initial_network, tasks)
    cache = feature_cache(
        spark, f"{output_folder(spark, output, 'train-cached')}/cache"
    )
    files = DigitFiles(open_store(spark, data_dir))
    histories = []
    for run_no in range(1, runs + 1):
        from_cache = files.fill(cache).filter("NOT from_cache").isEmpty()
        history = fit(files.splits(cache), [model_spec], rounds).history
        histories.append(
            history.selectExpr(
                f"{run_no} AS run_no",
                "round_no",
                f"{from_cache} AS from_cache",
                "loss",
                "accuracy",
            )
        )
    return reduce(DataFrame.union, histories)


def reuse_cache_across_launches(
    spark: SparkSession,
    data_dir: str,
    scales: Sequence[int] = (1, 2, 1),
    rounds: int = DEFAULT_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Train from the stored initial model at each of ``scales``, using a shared feature cache.

    Each attempt has its own output folder next to the cache, so no file pair is preprocessed twice.
    Returns each attempt's counts of reused and preprocessed pairs, and its final metrics.
    """
    output = output_folder(spark, output, "launches")
    reports = []
    model_spec = ModelSpec(
        TRAINED_MODEL, load_stored_network(spark, data_dir, INITIAL_MODEL)
    )
    for attempt_no, scale in enumerate(scales, 1):
        attempt_dir = f"{output}/launch-{attempt_no}"
        files = DigitFiles(open_store(spark, data_dir), scale)
        cache = _open_shared_cache(spark, data_dir, attempt_dir)
        attempt = JobAttempt(
            spark, attempt_dir, files, model_spec, NO_SHUFFLE, rounds, cache
        )
        attempt.run()
        (cache_stats,) = (
            attempt.pair_sources.latest()
            .selectExpr(
                "count_if(from_cache) AS n_reused",
                "count_if(NOT from_cache) AS n_prepared",
            )
            .collect()
        )
        final_metrics = (
            stored_rounds(spark, attempt_dir)
            .latest()
            .select("n_train", "loss", "accuracy")
            .first()
        )
        base_report = {"launch_no": attempt_no, "scale_factor": scale, "n_train": 0}
        reports.append(
            base_report
            | cache_stats.asDict()
            | (final_metrics.asDict() if final_metrics else {})
        )
    schema = (
        "launch_no int, scale_factor int, n_reused bigint, n_prepared bigint, n_train bigint,"
        " loss double, accuracy double"
    )
    return local_table(spark, reports, schema)


def validate_shards_each_round(
    spark: SparkSession,
    data_dir: str,
    tasks: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Train from the stored initial model, saving and evaluating each round's per-shard models.

    The models are reloaded from ``shard_weights.parquet`` for evaluation. The ``shard_metrics``
    table compares each one with its round's averaged model to show the gain from model averaging.
    """
    output = output_folder(spark, output, "validate-shards")
    attempt = _build_launch_from_initial_model(
        spark, data_dir, output, tasks, rounds, keep_shards=True
    )
    attempt.run()

    key_cols = ["round_no", "shard_no"]
    layer_sizes = read_table(spark, output, "train_runs").select(
        "run_id", "n_inputs", "n_hidden"
    )
    models = to_model_rows(
        attempt.shard_weights.read().join(layer_sizes, "run_id"), key_cols
    )
    models = materialize(models.withColumn("split", F.lit("test")))
    test = attempt.splits.test
    round_metrics = attempt.history().selectExpr(
        "round_no",
        f"n_train DIV {tasks} AS n_samples",
        "loss AS round_loss",
        "accuracy AS round_accuracy",
    )
    shard_metrics = (
        evaluate_model_rows(models, test, key_cols, ["split"])
        .join(round_metrics, "round_no")
        .select(
            *key_cols,
            "n_samples",
            "n_test",
            "loss",
            "accuracy",
            "round_loss",
            "round_accuracy",
        )
    )
    return write_once(shard_metrics, f"{output}/shard_metrics")


def train_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_after: int = 4, output: str | None = None
) -> DataFrame:
    """Stop a training job after ``stop_after`` rounds, then resume it and run it to completion.

    The second attempt relies only on the state persisted by the first.
    """
    output = output_folder(spark, output, "train-resumable")
    _build_launch_from_initial_model(spark, data_dir, output).run(stop_after=stop_after)
    return train_from_initial_model(spark, data_dir, output)


def train_from_initial_model(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tasks: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    time_limit: float | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Train reproducibly, without shuffling, or resume from the latest checkpoint in ``output``.

    No new round starts after ``time_limit`` seconds. Resuming with different files or settings is
    rejected. Returns all checkpointed rounds, with the attempt that trained each one.
    """
    attempt = _build_launch_from_initial_model(
        spark, data_dir, qualify(spark, output), tasks, rounds, models_dir
    )
    attempt.run(time_limit)
    return attempt.history().select("round_no", "launch_no", "loss", "accuracy")


def newest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest weights from a resumable job's output folder in ``model_weights`` format."""
    return to_stored_weights(stored_rounds(spark, data_dir).latest())


def _build_launch_from_scratch(
    spark: SparkSession,
    data_dir: str,
    output: str,
    scale: int,
    tasks: int,
    rounds: int,
    seed: int,
    cache: PairTable | None,
    keep_shards: bool = False,
) -> JobAttempt:
    model_spec = ModelSpec(TRAINED_MODEL, Network.random(seed=seed), tasks)
    files = DigitFiles(open_store(spark, data_dir), scale)
    return JobAttempt(
        spark, output, files, model_spec, shuffled(seed), rounds, cache, keep_shards
    )


def _build_launch_from_initial_model(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tasks: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    models_dir: str | None = None,
    keep_shards: bool = False,
) -> JobAttempt:
    initial_network = load_stored_network(spark, models_dir or data_dir, INITIAL_MODEL)
    model_spec = ModelSpec(TRAINED_MODEL, initial_network, tasks)
    files = DigitFiles(open_store(spark, data_dir))
    return JobAttempt(
        spark, output, files, model_spec, NO_SHUFFLE, rounds, keep_shards=keep_shards
    )


def _open_shared_cache(
    spark: SparkSession, data_dir: str, output: str | None, cache_dir: str | None = None
) -> PairTable:
    """Open the feature cache for ``data_dir`` at a stable path so later attempts can reuse it."""
    parent_dir = (
        persistent_folder(spark)
        if output is None
        else posixpath.dirname(qualify(spark, output))
    )
    path_hash = hashlib.sha256(qualify(spark, data_dir).encode()).hexdigest()[:16]
    return feature_cache(spark, cache_dir or f"{parent_dir}/feature-cache-{path_hash}")
