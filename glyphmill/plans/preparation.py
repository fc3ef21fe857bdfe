"""Jobs that prepare the ``images`` and ``image_labels`` tables for training."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.labels import N_CLASSES, is_valid_label, to_one_hot
from glyphmill.functions.pixels import (
    DIGIT_PIXELS,
    MAX_PIXEL_VALUE,
    has_valid_pixels,
    normalize,
    to_matrix,
)
from glyphmill.operators.metrics import EXPLODE_CLASSES_SQL
from glyphmill.operators.numbering import number_rows
from glyphmill.operators.packing import to_feature_lists, unpack_pixels
from glyphmill.operators.sample_table import SampleTable
from glyphmill.operators.samples import (
    check_images,
    check_samples,
    deduplicate_samples,
    build_packed_samples,
    select_sample_keys,
    join_labels,
)
from glyphmill.operators.sharding import (
    DEFAULT_SHARDS,
    cut_into_shards,
    repeat_records,
    require_count,
)
from glyphmill.plans.replay import DEFAULT_CUTOFF
from glyphmill.sources.fingerprints import list_table_files, fingerprint
from glyphmill.sources.scratch import output_folder
from glyphmill.sources.tables import (
    read_images_and_labels,
    read_table,
    table_path,
    write_table,
)
from glyphmill.sources.versioned import VersionedTable

FEATURE_SCHEMA = "sample_id bigint, split string, features array<double>, label int, target array<double>"


def normalize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the pixels of every valid image, of any size, to features between 0 and 1."""
    images = read_table(spark, data_dir, "images").select("sample_id", "pixels")
    return deduplicate_samples(images.filter(has_valid_pixels())).select(
        "sample_id", normalize().alias("features")
    )


def reshape_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape flat pixel arrays into matrices using their dataset's image dimensions."""
    images_with_shape = (
        read_table(spark, data_dir, "images")
        .join(read_table(spark, data_dir, "datasets"), "dataset_id")
        .filter("size(pixels) = bigint(n_rows) * n_cols")
        .select("sample_id", "pixels", "n_rows", "n_cols")
    )
    return deduplicate_samples(images_with_shape).select(
        "sample_id", to_matrix().alias("image")
    )


def one_hot(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One-hot encode valid labels and write invalid ones to the ``quarantine`` table."""
    labels = (
        read_table(spark, data_dir, "image_labels")
        .select("sample_id", "label")
        .distinct()
    )
    write_table(
        labels.filter(~is_valid_label()),
        f"{output_folder(spark, output, 'one-hot')}/quarantine",
    )
    return labels.filter(is_valid_label()).withColumn("target", to_one_hot())


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join images to their labels one-to-one, without validating either side."""
    return join_labels(*read_images_and_labels(spark, data_dir)).drop("scanned_at")


def validate_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ID and rejection reason of every image or label that is invalid for training.

    The 'accepted' and 'quarantined' partitions of the ``samples`` table are written in a single
    pass, so each ID is in exactly one of them.
    """
    images, labels = read_images_and_labels(spark, data_dir)
    datasets = read_table(spark, data_dir, "datasets")
    checked_samples = check_samples(check_images(images, datasets), labels).selectExpr(
        "*", "IF(reason IS NULL, 'accepted', 'quarantined') AS outcome"
    )
    stored_samples = write_table(
        checked_samples,
        f"{output_folder(spark, output, 'validate')}/samples",
        "outcome",
    )
    return stored_samples.filter("outcome = 'quarantined'").select(
        "sample_id", "dataset_id", "reason"
    )


def upsert_late_labels(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Upsert into the sample table in two loads: the rows before ``cutoff``, then the rest.

    ``change`` shows whether the second load inserted each sample, updated it or left it unchanged.
    """
    images, labels = read_images_and_labels(spark, data_dir)
    table = SampleTable(spark, f"{output_folder(spark, output, 'upsert')}/samples")
    is_early_image = F.col("scanned_at") < cutoff
    is_early_label = F.col("labelled_at") < cutoff
    table.merge(images.filter(is_early_image), labels.filter(is_early_label))
    second_load_no = table.merge(
        images.filter(~is_early_image), labels.filter(~is_early_label)
    )
    return table.read().selectExpr(
        "sample_id",
        "dataset_id",
        "label",
        f"""CASE {second_load_no} WHEN image_load THEN 'inserted' WHEN label_load THEN 'updated'
                               ELSE 'unchanged' END AS change""",
    )


def materialize_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the labelled images as a table of features and targets, then read it back."""
    store = output_folder(spark, output, "features")
    stored_features(spark, data_dir, store)
    return stored_features(spark, data_dir, store)


def stored_features(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Return features and targets, computing them only if ``store`` has no committed table of them.

    Tables are keyed by a fingerprint of the input files and the settings.
    """
    input_paths = [table_path(data_dir, name) for name in ("images", "image_labels")]
    settings = FEATURE_SCHEMA, DIGIT_PIXELS, MAX_PIXEL_VALUE, N_CLASSES
    cache_key = fingerprint(list_table_files(spark, input_paths), *settings)
    table = VersionedTable(spark, f"{store}/{cache_key}", FEATURE_SCHEMA)
    if not table.versions():
        samples = build_packed_samples(
            *read_images_and_labels(spark, data_dir), "split"
        )
        table.write(to_feature_lists(samples).withColumn("target", to_one_hot()))
    return table.latest()


def assign_shards(
    spark: SparkSession, data_dir: str, n_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Assign the training samples, ordered by ID, to contiguous shards of equal size."""
    require_count("n_shards", n_shards, 1)
    shards = cut_into_shards(
        _numbered_training_keys(spark, data_dir, "split"), n_shards
    )
    return shards.select("sample_id", "record_no", "shard_no")


def assign_shards_keep_remainder(
    spark: SparkSession, data_dir: str, n_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Shard each dataset independently, assigning the remainder to its last shard."""
    require_count("n_shards", n_shards, 1)
    records = _numbered_training_keys(spark, data_dir, "dataset_id")
    shards = cut_into_shards(records, n_shards, remainder="last")
    return shards.select("sample_id", "dataset_id", "record_no", "shard_no")


def shard_class_counts(
    spark: SparkSession, data_dir: str, shard_counts: Sequence[int] = (4, 16, 64)
) -> DataFrame:
    """Compute each shard's class distribution, since class imbalance degrades model averaging."""
    for n_shards in shard_counts:
        require_count("a shard count", n_shards, 1)
    keys_by_shard_count = _numbered_training_keys(spark, data_dir, "split").withColumn(
        "n_shards", F.explode(F.lit(sorted(set(shard_counts))))
    )
    class_counts = F.array(
        *(F.expr(f"count_if(label = {label})") for label in range(N_CLASSES))
    )
    return (
        cut_into_shards(keys_by_shard_count, "n_shards")
        .groupBy("n_shards", "shard_no", "shard_size")
        .agg(class_counts.alias("counts"))
        .selectExpr(
            "n_shards",
            "shard_no",
            "shard_size",
            "counts",
            f"{EXPLODE_CLASSES_SQL} AS label",
        )
        .selectExpr(
            "n_shards",
            "shard_no",
            "label",
            "counts[label] AS n_samples",
            "counts[label] / shard_size AS share",
        )
    )


def replicate(spark: SparkSession, data_dir: str, copies: int = 3) -> DataFrame:
    """Replicate the full training set with consecutive record numbers, without writing files."""
    require_count("copies", copies, 0)
    samples = build_packed_samples(
        *read_images_and_labels(spark, data_dir, ["train"]), "split"
    )
    numbered_samples = unpack_pixels(
        number_rows(samples, ["split"], ["sample_id"]).rows
    )
    return repeat_records(numbered_samples, copies).select(
        "record_no", "copy_no", "sample_id", "pixels", "label"
    )


def _numbered_training_keys(
    spark: SparkSession, data_dir: str, group: str
) -> DataFrame:
    keys = select_sample_keys(
        *read_images_and_labels(spark, data_dir, ["train"]), group
    )
    return number_rows(keys, [group], ["sample_id"]).rows
