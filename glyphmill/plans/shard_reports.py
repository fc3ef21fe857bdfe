"""Jobs on ``shard_weights``, the table of model weights reported by training tasks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphmill.functions.labels import is_valid_label
from glyphmill.operators.models import to_model_rows
from glyphmill.operators.publishing import PublishedModels
from glyphmill.operators.scoring import evaluate_model_rows
from glyphmill.operators.shard_results import (
    PARAMETER_KEY,
    ROUND_KEY,
    SHARD_KEY,
    audit_rounds,
    average_results,
    check_results,
    filter_complete_rounds,
    get_latest_attempts,
    get_attempt_rows,
)
from glyphmill.plans.replay import DEFAULT_CUTOFF
from glyphmill.sources.file_store import open_store
from glyphmill.sources.idx_reader import read_pairs, split_members
from glyphmill.sources.scratch import materialize, output_folder
from glyphmill.sources.tables import read_table

# Sentinel shard number that identifies a round's averaged model.
_AVERAGE_SHARD_NO = -1

_LAYER_SIZE_COLUMNS = ["n_inputs", "n_hidden"]


def average_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted element-wise mean of the shard models in each round."""
    shard_weights = read_table(spark, data_dir, "shard_weights")
    return average_results(
        get_attempt_rows(shard_weights, get_latest_attempts(shard_weights))
    )


def audit_training_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rounds have a valid model from every shard, and how many shards need a rerun."""
    shard_weights = read_table(spark, data_dir, "shard_weights")
    return audit_rounds(
        check_results(shard_weights, read_table(spark, data_dir, "train_runs"))
    )


def evaluate_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each valid shard model, before averaging, on the test split of its run's folder."""
    shard_weights = read_table(spark, data_dir, "shard_weights")
    valid_attempts = check_results(
        shard_weights, read_table(spark, data_dir, "train_runs")
    ).filter("is_whole")
    return _evaluate_on_run_folder(
        spark,
        data_dir,
        get_attempt_rows(shard_weights, valid_attempts, *_LAYER_SIZE_COLUMNS),
    )


def evaluate_round_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each run's learning curve, comparing averaged-model loss with mean shard loss.

    ``is_summary`` marks a run's last complete round, which is not necessarily its best.
    """
    results = _read_complete_results(spark, data_dir, *_LAYER_SIZE_COLUMNS)
    averages = average_results(results, *_LAYER_SIZE_COLUMNS).withColumn(
        "shard_no", F.lit(_AVERAGE_SHARD_NO)
    )
    metrics = _evaluate_on_run_folder(
        spark, data_dir, results.union(averages.select(results.columns))
    )
    learning_curves = materialize(
        metrics.groupBy(ROUND_KEY).agg(
            F.expr("max(n_test) AS n_test"),
            F.expr(f"max(loss) FILTER (WHERE shard_no = {_AVERAGE_SHARD_NO}) AS loss"),
            F.expr(
                f"max(accuracy) FILTER (WHERE shard_no = {_AVERAGE_SHARD_NO}) AS accuracy"
            ),
            F.expr(
                f"avg(loss) FILTER (WHERE shard_no != {_AVERAGE_SHARD_NO}) AS mean_shard_loss"
            ),
        )
    )
    last_rounds = learning_curves.groupBy("run_id").agg(
        F.expr("max(round_no) AS last_round")
    )
    return learning_curves.join(last_rounds, "run_id").selectExpr(
        *learning_curves.columns, "round_no = last_round AS is_summary"
    )


def shard_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-layer distance between each shard model and its round's average."""
    mean_weight = F.avg("weight").over(Window.partitionBy(*ROUND_KEY, *PARAMETER_KEY))
    return (
        _read_complete_results(spark, data_dir)
        .withColumn("difference", F.col("weight") - mean_weight)
        .groupBy(*SHARD_KEY, "layer")
        .agg(
            F.expr("sqrt(sum(difference * difference)) AS distance"),
            F.expr("max(abs(difference)) AS max_difference"),
        )
    )


def round_weight_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's convergence by the L2 norm of its weight change between complete rounds."""
    # Every complete round has every parameter, so the window can be partitioned by parameter.
    parameter_window = Window.partitionBy("run_id", *PARAMETER_KEY).orderBy("round_no")
    weight_changes = average_results(
        _read_complete_results(spark, data_dir)
    ).withColumns(
        {
            "previous_round": F.lag("round_no").over(parameter_window),
            "change": F.col("weight") - F.lag("weight").over(parameter_window),
        }
    )
    return weight_changes.groupBy(ROUND_KEY).agg(
        F.expr("sqrt(sum(weight * weight)) AS weight_norm"),
        F.expr("max(previous_round) AS previous_round"),
        F.expr("sqrt(sum(change * change)) AS change_norm"),
    )


def publish_latest_models(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime | None = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Update the ``models`` table with each run's latest averaged model, and return the table.

    If the table is new and ``cutoff`` is given, it is first populated as of ``cutoff``.
    ``earlier_round`` is the round that was published for the run before the update.
    """
    shard_weights = read_table(spark, data_dir, "shard_weights")
    runs = read_table(spark, data_dir, "train_runs")
    table = PublishedModels(spark, f"{output_folder(spark, output, 'publish')}/models")
    if cutoff is not None and table.is_new():
        table.update(shard_weights.filter(F.col("finished_at") < cutoff), runs)
    previous_rounds = table.manifest().selectExpr("run_id", "round_no AS earlier_round")
    table.update(shard_weights, runs)
    return table.read().join(previous_rounds, "run_id", "left")


def _read_complete_results(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    shard_weights = read_table(spark, data_dir, "shard_weights")
    checked_attempts = check_results(
        shard_weights, read_table(spark, data_dir, "train_runs")
    )
    return get_attempt_rows(
        shard_weights, filter_complete_rounds(checked_attempts), *columns
    )


def _evaluate_on_run_folder(
    spark: SparkSession, data_dir: str, results: DataFrame
) -> DataFrame:
    run_folders = read_table(spark, data_dir, "train_runs").select("run_id", "folder")
    models = materialize(to_model_rows(results, SHARD_KEY).join(run_folders, "run_id"))
    store = open_store(spark, data_dir)
    required_folders = models.select("folder").distinct()
    records = read_pairs(
        store,
        split_members(store, scales=[]).join(required_folders, "folder", "left_semi"),
    )
    test_records = records.filter(is_valid_label()).selectExpr(
        "folder",
        "n_rows * n_cols AS n_inputs",
        "record_no",
        "pixels AS inputs",
        "label",
    )
    return evaluate_model_rows(
        models, materialize(test_records), SHARD_KEY, ["folder", "n_inputs"]
    )
