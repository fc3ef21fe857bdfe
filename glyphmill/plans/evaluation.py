"""Batch inference and evaluation jobs for the models in ``model_weights``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from glyphmill.functions.labels import cross_entropy
from glyphmill.functions.pixels import DIGIT_COLS, DIGIT_ROWS
from glyphmill.operators import metrics
from glyphmill.operators.models import (
    SERVING_MODEL,
    load_all_models,
    load_stored_network,
)
from glyphmill.operators.samples import (
    SPLITS,
    deduplicate_samples,
    build_packed_samples,
    select_sample_keys,
)
from glyphmill.operators.sampling import sample_per_group
from glyphmill.operators.scoring import (
    classify,
    classify_or_reject,
    score_images,
    score_records,
)
from glyphmill.sources.file_store import open_store
from glyphmill.sources.idx_catalog import IMAGE_KIND, IMAGE_MAGIC, describe_files
from glyphmill.sources.idx_reader import read_images
from glyphmill.sources.scratch import output_folder
from glyphmill.sources.tables import read_images_and_labels, read_table, write_table


def predict(
    spark: SparkSession,
    data_dir: str,
    model: str = SERVING_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Return the class probabilities and predicted digit for each image. Labels are not required.

    Images that cannot be scored go to the quarantine partition of the ``predictions`` table.
    """
    images = read_table(spark, data_dir, "images").select("sample_id", "pixels")
    classified = deduplicate_samples(
        classify_or_reject(images, load_stored_network(spark, data_dir, model))
    )
    output = output_folder(spark, output, "predict")
    predictions = write_table(classified, f"{output}/predictions", "outcome")
    return predictions.filter("outcome = 'scored'").select(
        "sample_id", "probability", "prediction"
    )


def score_idx_files(
    spark: SparkSession,
    data_dir: str,
    model: str = SERVING_MODEL,
    models_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Classify every 28x28 image in the file store and write the ``predictions`` table.

    The model is loaded from ``models_dir``, which defaults to ``data_dir``. Image files that are
    corrupt or have a different shape are listed in the ``refused_files`` table.
    """
    network = load_stored_network(spark, models_dir or data_dir, model)
    store = open_store(spark, data_dir)
    output = output_folder(spark, output, "score-files")
    files = describe_files(store.files).selectExpr(
        "*",
        f"""CASE WHEN status != 'ok' THEN status
                 WHEN magic != {IMAGE_MAGIC} THEN 'wrong_kind'
                 WHEN n_rows != {DIGIT_ROWS} OR n_cols != {DIGIT_COLS} THEN 'wrong_shape'
            END AS reason""",
    )
    candidate_files = files.filter(
        f"magic = {IMAGE_MAGIC} OR contains(file_path, '{IMAGE_KIND}')"
    )
    rejected_files = candidate_files.filter("reason IS NOT NULL").select(
        "file_path", "reason"
    )
    write_table(rejected_files, f"{output}/refused_files")

    images = read_images(
        store, files.filter(f"n_rows = {DIGIT_ROWS} AND n_cols = {DIGIT_COLS}")
    )
    predictions = classify(images.select("file_path", "record_no", "pixels"), network)
    return write_table(predictions.drop("probability"), f"{output}/predictions")


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss and accuracy of every stored model on the full test split."""
    model_metrics = metrics.loss_and_accuracy(
        _score_all_models_on_test(spark, data_dir), ["model_name"]
    )
    all_model_metrics = _read_model_names(spark, data_dir).join(
        model_metrics, "model_name", "left"
    )
    return all_model_metrics.fillna({"n_samples": 0})


def evaluate_by_dataset(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Compute a model's loss and accuracy per dataset and split to show where it underperforms."""
    scores = _score_stored_model(spark, data_dir, model, SPLITS, "dataset_id", "split")
    dataset_names = read_table(spark, data_dir, "datasets").select(
        "dataset_id", "dataset_name"
    )
    return (
        metrics.loss_and_accuracy(scores, ["dataset_id", "split"])
        .join(dataset_names, "dataset_id", "left")
        .select("dataset_id", "split", "dataset_name", "n_samples", "loss", "accuracy")
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Compute a model's confusion matrix on the test split."""
    return metrics.count_confusions(
        _score_stored_model(spark, data_dir, model, ["test"])
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and loss for every stored model on the test split."""
    scores = _score_all_models_on_test(spark, data_dir)
    return metrics.precision_and_recall(scores, _read_model_names(spark, data_dir))


def worst_predictions(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL, per_digit: int = 20
) -> DataFrame:
    """Return the highest-loss test misclassifications per digit, which are often label errors."""
    top_errors = metrics.top_misclassifications(
        _score_stored_model(spark, data_dir, model, ["test"]), per_digit
    )
    return top_errors.select("label", "rank_no", "sample_id", "prediction", "loss")


def loss_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate test loss percentiles for each stored model, since the mean hides the tail."""
    return metrics.loss_percentiles(
        _score_all_models_on_test(spark, data_dir), ["model_name"], percents
    )


def evaluate_sampled(
    spark: SparkSession,
    data_dir: str,
    model: str = SERVING_MODEL,
    sample_size: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate a model's metrics on each split from a uniform sample of ``sample_size`` images.

    Sampling uses only the IDs, and inference runs only on the sampled images.
    """
    images, labels = read_images_and_labels(spark, data_dir, SPLITS)
    sampled_keys = sample_per_group(
        select_sample_keys(images, labels, "split"), "split", sample_size, seed
    )
    sampled_images = images.select("sample_id", "pixels").join(
        sampled_keys, "sample_id"
    )
    scores = deduplicate_samples(
        classify(sampled_images, load_stored_network(spark, data_dir, model))
    )
    split_metrics = metrics.loss_and_accuracy(
        scores.withColumn("loss", cross_entropy()), ["split", "group_size"]
    )
    return split_metrics.toDF("split", "n_samples", "n_scored", "loss", "accuracy")


def _score_stored_model(
    spark: SparkSession, data_dir: str, model: str, splits: Sequence[str], *columns: str
) -> DataFrame:
    images, labels = read_images_and_labels(spark, data_dir, splits)
    return score_images(
        images, labels, load_stored_network(spark, data_dir, model), *columns
    )


def _score_all_models_on_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with every stored model.

    Shuffles the packed pixels, which are smaller than the scores when there are many models.
    """
    samples = build_packed_samples(*read_images_and_labels(spark, data_dir, ["test"]))
    models = load_all_models(read_table(spark, data_dir, "model_weights"))
    return score_records(samples.withColumnRenamed("pixels", "inputs"), models)


def _read_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_weights").select("model_name").distinct()
