"""Deduplicate, join and validate incoming images and labels to produce one row per sample."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.labels import is_valid_label
from glyphmill.functions.pixels import is_digit_image, pixel_validation_error
from glyphmill.operators.packing import pack_pixels
from glyphmill.session import limit_arrow_batch_size

SPLITS = ("train", "test")


def deduplicate_samples(rows: DataFrame) -> DataFrame:
    """Keep one row per ``sample_id``, deduplicating within each task before the shuffle."""
    if rows.isStreaming:
        rows = deduplicate_within_batches(rows)
    return rows.dropDuplicates(["sample_id"])


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate by ``sample_id`` within each Arrow batch.

    Spark performs map-side deduplication only for batch queries. Without it, a stream would
    shuffle every duplicate of a frequently redelivered sample to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["sample_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return limit_arrow_batch_size(rows).mapInArrow(
        deduplicate, rows.schema.toNullable()
    )


def join_labels(images: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join images to their ``label``, deduplicating both sides to keep the join one-to-one.

    Deduplication and the join both partition by ``sample_id``, so they share one shuffle.
    """
    return deduplicate_samples(images).join(
        deduplicate_samples(labels.select("sample_id", "label")), "sample_id", how
    )


def join_valid_labels(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Like :func:`join_labels`, but keep only images with a valid class label."""
    return join_labels(images, labels.filter(is_valid_label()))


def build_packed_samples(
    images: DataFrame, labels: DataFrame, *columns: str
) -> DataFrame:
    """Return valid, labelled digit images with packed pixels and any additional ``columns``."""
    valid_images = images.filter(is_digit_image()).select(
        "sample_id", *columns, "pixels"
    )
    return join_valid_labels(pack_pixels(valid_images), labels)


def select_sample_keys(
    images: DataFrame, labels: DataFrame, *columns: str
) -> DataFrame:
    """Return the rows of :func:`build_packed_samples`, dropping the pixels before the shuffle."""
    return join_valid_labels(
        images.filter(is_digit_image()).select("sample_id", *columns), labels
    )


def check_images(images: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add the dataset's image dimensions and a ``reason`` for images that fail validation."""
    joined = images.join(
        datasets.select("dataset_id", "n_rows", "n_cols"), "dataset_id", "left"
    )
    pixel_error = pixel_validation_error(F.expr("bigint(n_rows) * n_cols"))
    return joined.withColumn(
        "reason", F.when(F.isnull("n_rows"), "unknown_dataset").otherwise(pixel_error)
    )


def check_samples(checked_images: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per ID in either input; ``reason`` is its first validation error, or null."""
    images = deduplicate_samples(checked_images).selectExpr("*", "true AS has_image")
    labels = deduplicate_samples(labels).selectExpr(
        "sample_id", "label", "true AS has_label"
    )
    reason = F.coalesce(
        F.when(F.isnull("has_image"), "no_image"),
        "reason",
        F.when(F.isnull("has_label"), "no_label")
        .when(~is_valid_label(), "bad_label")
        .when(F.isnull("split") | ~F.col("split").isin(*SPLITS), "bad_split"),
    )
    return (
        images.join(labels, "sample_id", "full")
        .withColumn("reason", reason)
        .drop("has_image", "has_label")
    )
