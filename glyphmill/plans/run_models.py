"""Jobs that score images with each run's own model, for any layer sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators.models import NETWORK_SCHEMA, is_valid_model, to_model_rows
from glyphmill.operators.scoring import classify_with_model_rows
from glyphmill.operators.shard_results import (
    ROUND_KEY,
    average_results,
    check_results,
    filter_complete_rounds,
    get_attempt_rows,
)
from glyphmill.sources.file_store import open_store
from glyphmill.sources.idx_catalog import describe_files
from glyphmill.sources.idx_reader import read_images
from glyphmill.sources.scratch import materialize, output_folder
from glyphmill.sources.tables import read_table, write_table

RUN_MODEL_SCHEMA = f"run_id bigint, round_no int, {NETWORK_SCHEMA}, folder string"

_LAYER_SIZE_COLUMNS = ["n_inputs", "n_hidden"]


def score_with_run_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each run's latest model with its layer sizes, and classify the images in its folder.

    The model is the average of the shard models in the run's latest complete round. It is written
    to the ``run_models`` table in double precision and read back for scoring.
    """
    output = output_folder(spark, output, "run-models")
    shard_weights = read_table(spark, data_dir, "shard_weights")
    runs = read_table(spark, data_dir, "train_runs").filter("folder IS NOT NULL")
    complete_rounds = materialize(
        filter_complete_rounds(check_results(shard_weights, runs))
    )
    latest_rounds = complete_rounds.groupBy("run_id").agg(
        F.expr("max(round_no) AS round_no")
    )
    results = get_attempt_rows(
        shard_weights,
        complete_rounds.join(latest_rounds, ROUND_KEY, "left_semi"),
        *_LAYER_SIZE_COLUMNS,
    )
    models = to_model_rows(average_results(results, *_LAYER_SIZE_COLUMNS), ROUND_KEY)
    write_table(
        models.join(runs.select("run_id", "folder"), "run_id"), f"{output}/run_models"
    )
    return score_with_stored_run_models(spark, data_dir, output, output)


def score_with_stored_run_models(
    spark: SparkSession, data_dir: str, models_dir: str, output: str | None = None
) -> DataFrame:
    """Classify images with every model in ``<models_dir>/run_models`` and write ``predictions``.

    Each model scores the valid image files directly in its folder whose pixel count matches its
    input size. Models whose weights do not match their stored layer sizes are skipped and listed
    in ``refused_models``.
    """
    output = output_folder(spark, output, "run-predictions")
    stored_models = spark.read.schema(RUN_MODEL_SCHEMA).parquet(
        f"{models_dir}/run_models"
    )
    rejected_keys = stored_models.filter(~is_valid_model()).select(ROUND_KEY)
    models = stored_models.join(
        write_table(rejected_keys, f"{output}/refused_models"), ROUND_KEY, "left_anti"
    )

    store = open_store(spark, data_dir)
    join_keys = ["folder", "n_inputs"]
    folder = F.regexp_replace("file_path", r"/[^/]*\z", "").alias("folder")
    files = describe_files(store.files).select(
        "*", folder, F.col("record_bytes").alias("n_inputs")
    )
    required_files = files.join(
        materialize(models.select(join_keys).distinct()), join_keys, "left_semi"
    )
    images = read_images(store, required_files).select(
        folder,
        F.expr("n_rows * n_cols AS n_inputs"),
        "file_path",
        "record_no",
        F.col("pixels").alias("inputs"),
    )
    scored = classify_with_model_rows(
        models, materialize(images), [*ROUND_KEY, *_LAYER_SIZE_COLUMNS], join_keys
    )
    columns = [
        "run_id",
        "file_path",
        "record_no",
        "round_no",
        *_LAYER_SIZE_COLUMNS,
        "prediction",
        "confidence",
    ]
    return write_table(scored.select(columns), f"{output}/predictions")
