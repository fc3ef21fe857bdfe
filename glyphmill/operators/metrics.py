"""Evaluation metrics for scored samples with ``label``, ``prediction`` and ``loss`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.functions.labels import N_CLASSES

EXPLODE_CLASSES_SQL = f"explode(sequence(0, {N_CLASSES - 1}))"

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def loss_and_accuracy(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_samples``, mean ``loss`` and ``accuracy`` per key."""
    return scores.groupBy(*keys).agg(
        F.expr("count(*) AS n_samples"),
        F.expr("avg(loss) AS loss"),
        F.expr("avg(double(prediction = label)) AS accuracy"),
    )


def count_confusions(scores: DataFrame) -> DataFrame:
    """Compute the confusion matrix (``n_samples``, ``share_of_label``), including empty cells."""
    zero_counts = scores.sparkSession.range(N_CLASSES, numPartitions=1).selectExpr(
        "int(id) AS label", f"{EXPLODE_CLASSES_SQL} AS prediction", "0 AS n"
    )
    counts = (
        scores.selectExpr("label", "prediction", "1 AS n")
        .union(zero_counts)
        .groupBy("label", "prediction")
        .agg(F.expr("sum(n) AS n_samples"))
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_samples, sum(n_samples) OVER (PARTITION BY label)) AS share_of_label",
    )


def precision_and_recall(scores: DataFrame, model_names: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and loss per model and class, including empty classes."""
    confusion_matrix = scores.groupBy("model_name", "label", "prediction").agg(
        F.expr("count(*) AS n"), F.expr("sum(loss) AS loss")
    )
    # Each cell of the confusion matrix counts once for its label and once for its prediction.
    class_counts = confusion_matrix.selectExpr(
        "model_name",
        """stack(2, label, n, 0L, IF(label = prediction, n, 0L), loss, prediction, 0L, n, 0L, 0D)
           AS (digit, labelled, predicted, correct, loss)""",
    )
    zeros = model_names.selectExpr(
        "model_name", EXPLODE_CLASSES_SQL, "0L", "0L", "0L", "0D"
    )
    return (
        class_counts.union(zeros)
        .groupBy("model_name", "digit")
        .agg(
            F.expr("sum(labelled) AS n_labelled"),
            F.expr("sum(predicted) AS n_predicted"),
            F.expr("sum(correct) AS n_correct"),
            F.expr("try_divide(sum(correct), sum(predicted)) AS class_precision"),
            F.expr("try_divide(sum(correct), sum(labelled)) AS class_recall"),
            F.expr("try_divide(sum(loss), sum(labelled)) AS loss"),
        )
    )


def top_misclassifications(scores: DataFrame, per_label: int) -> DataFrame:
    """Return the highest-loss misclassifications per label, with a 1-based ``rank_no``.

    Losses are compared to six decimals so that floating-point noise cannot break ties. Spark
    applies the limit within each task first, so few rows per label reach the window.
    """
    loss_window = Window.partitionBy("label").orderBy(
        F.round("loss", 6).desc(), "sample_id"
    )
    return (
        scores.filter("prediction != label")
        .withColumn("rank_no", F.row_number().over(loss_window))
        .filter(F.col("rank_no") <= per_label)
    )


def loss_percentiles(
    scores: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Approximate loss percentiles with a mergeable sketch; return one row per key and ``pct``."""
    fractions = [percent / 100 for percent in percents]
    percentiles = scores.groupBy(*keys).agg(
        F.expr("count(*) AS n_samples"),
        F.percentile_approx("loss", fractions, PERCENTILE_ACCURACY).alias("losses"),
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percents)), "losses"))
    return percentiles.select(*keys, "n_samples", exploded.alias("pct", "loss")).select(
        *keys, "pct", "n_samples", "loss"
    )
