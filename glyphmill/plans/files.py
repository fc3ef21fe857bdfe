"""Jobs that inspect and read the IDX file store.

``data_dir`` is a folder tree of IDX files, or a folder that holds them as the ``idx_files`` table.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.labels import is_valid_label
from glyphmill.operators.packing import sum_feature_vectors, sum_pixels, unpack_pixels
from glyphmill.operators.pair_table import (
    SAMPLE_ROW_SCHEMA,
    PairTable,
    feature_cache,
    rejected_pairs_table,
    to_sample_rows,
)
from glyphmill.operators.sharding import DEFAULT_SHARDS, require_count
from glyphmill.plans.replay import DEFAULT_CUTOFF
from glyphmill.sources.file_store import FileStore, open_store
from glyphmill.sources.idx_catalog import (
    IMAGE_HEADER_BYTES,
    LABEL_HEADER_BYTES,
    PAIR_KEY,
    describe_files,
    describe_pairs,
    pair_members,
    find_invalid_files,
    find_invalid_pairs,
)
from glyphmill.sources.idx_reader import (
    read_images,
    read_labels,
    read_pairs,
    split_members,
)
from glyphmill.sources.scratch import materialize, output_folder
from glyphmill.sources.tables import write_table


def idx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's IDX header metadata and validation ``status``."""
    return describe_files(open_store(spark, data_dir).files).select(
        "file_path", "n_bytes", "magic", "n_records", "n_rows", "n_cols", "status"
    )


def idx_validate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before training that image and label files match and that the labels are valid."""
    store = open_store(spark, data_dir)
    pair_files = pair_members(store.files)
    invalid_counts = (
        read_labels(store, pair_files.filter("NOT holds_images"))
        .filter(~is_valid_label())
        .groupBy("file_path")
        .agg(F.expr("count(*) AS n_invalid"))
    )
    pairs = describe_pairs(pair_files).join(
        invalid_counts, F.expr("labels.file_path = file_path"), "left"
    )
    return pairs.selectExpr(
        *PAIR_KEY,
        "status",
        "IF(status = 'ok', n_records, NULL) AS n_records",
        "IF(status = 'ok', nvl(n_invalid, 0), NULL) AS n_invalid_labels",
    )


def idx_scan_images(
    spark: SparkSession,
    data_dir: str,
    start: int = 0,
    end: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read records ``[start, end)`` of every valid image file, one row per image.

    Unreadable files are listed in the ``refused_files`` table.
    """
    store = open_store(spark, data_dir)
    files = _files_to_scan(
        store, start, end, output_folder(spark, output, "scan-images")
    )
    return unpack_pixels(read_images(store, files))


def idx_scan_labels(
    spark: SparkSession,
    data_dir: str,
    start: int = 0,
    end: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read records ``[start, end)`` of every valid label file, one row per label.

    Unreadable files are listed in the ``refused_files`` table.
    """
    store = open_store(spark, data_dir)
    files = _files_to_scan(
        store, start, end, output_folder(spark, output, "scan-labels")
    )
    return read_labels(store, files)


def idx_read_shard_ranges(
    spark: SparkSession, data_dir: str, n_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Split each training pair into per-shard record ranges and sum pixels and labels per range.

    Ranges are computed from the header's record count, and each is read independently by offset.
    """
    require_count("n_shards", n_shards, 1)
    store = open_store(spark, data_dir)
    shard_size_sql = f"(n_records DIV {n_shards})"
    ranges = (
        pair_members(store.files)
        .filter("split = 'train' AND suffix = ''")
        .selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS shard_no")
        .selectExpr("*", f"shard_no * {shard_size_sql} AS start_record")
        .selectExpr("*", f"start_record + {shard_size_sql} AS end_record")
    )
    range_key = ["shard_no", "start_record", "end_record"]
    records = read_pairs(store, ranges, carry=range_key).selectExpr(
        "folder",
        *range_key,
        f"{IMAGE_HEADER_BYTES} + start_record * n_rows * n_cols AS image_offset",
        f"{LABEL_HEADER_BYTES} + start_record AS label_offset",
        "pixels",
        "label",
    )
    return (
        sum_pixels(records)
        .groupBy("folder", *range_key, "image_offset", "label_offset")
        .agg(F.expr("sum(ink) AS pixel_sum"), F.expr("sum(label) AS label_sum"))
    )


def load_split(
    spark: SparkSession,
    data_dir: str,
    scales: Sequence[int] = (1, 2),
    output: str | None = None,
) -> DataFrame:
    """Load every folder's training and test splits, identified by file name, at each scale factor.

    A factor above 1 selects the stored enlarged training pair. The test split is the same at every
    factor and is read once. Unreadable pairs are listed in the ``refused_pairs`` table.
    """
    for scale in scales:
        require_count("scale", scale, 1)
    store = open_store(spark, data_dir)
    pair_files = split_members(store, scales)
    output = output_folder(spark, output, "load-split")
    write_table(
        find_invalid_pairs(describe_pairs(pair_files)), f"{output}/refused_pairs"
    )

    scale_factors = F.when(
        F.col("split") == "test", F.lit(sorted(set(scales)))
    ).otherwise(F.expr("array(nvl(try_cast(substring(suffix, 2) AS int), 1))"))
    records = read_pairs(store, pair_files).select(
        F.explode(scale_factors).alias("scale_factor"),
        "folder",
        "split",
        "record_no",
        "pixels",
        "label",
    )
    return unpack_pixels(records)


def ingest_idx_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all training and test pairs into the ``samples`` table and return a load report.

    Pixels are stored packed, one byte each. Records with invalid labels go to the quarantine
    partition, and unreadable pairs are listed in ``refused_pairs``. Loads are incremental: a rerun
    processes only new or changed pairs.
    """
    store = open_store(spark, data_dir)
    output = output_folder(spark, output, "ingest")
    pairs = materialize(_original_pairs(store))
    samples_table = PairTable(
        spark,
        f"{output}/samples",
        SAMPLE_ROW_SCHEMA,
        to_sample_rows,
        partition_by="outcome",
    )
    samples_table.refresh(store, pairs)
    rejected_pairs_table(spark, output).add_missing(find_invalid_pairs(pairs))

    pixel_sums = sum_pixels(
        samples_table.read().select("folder", "split", "outcome", "pixels", "label")
    )
    totals = pixel_sums.groupBy("folder", "split").agg(
        F.expr("count_if(outcome = 'loaded') AS n_loaded"),
        F.expr("count_if(outcome = 'quarantined') AS n_quarantined"),
        F.expr("sum(ink) FILTER (WHERE outcome = 'loaded') AS pixel_sum"),
        F.expr("sum(ink * label) FILTER (WHERE outcome = 'loaded') AS pairing_sum"),
    )
    pair_statuses = pairs.selectExpr("folder", "split", "status = 'ok' AS accepted")
    return pair_statuses.join(totals, ["folder", "split"], "left").fillna(0)


def refresh_feature_cache(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime | None = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Refresh the feature cache and report whether each file pair needed preprocessing.

    If ``cutoff`` is set, a new cache is first populated from the files modified before it.
    """
    store = open_store(spark, data_dir)
    cache = feature_cache(spark, output_folder(spark, output, "feature-cache"))
    if cutoff is not None and cache.is_new():
        pre_cutoff_store = replace(
            store, files=store.files.filter(F.col("modified_at") < cutoff)
        )
        cache.refresh(pre_cutoff_store, _original_pairs(pre_cutoff_store))
    actions = cache.refresh(store, _original_pairs(store))

    feature_sums = sum_feature_vectors(cache.read().select(*PAIR_KEY, "features"))
    totals = feature_sums.groupBy(PAIR_KEY).agg(
        F.expr("count(*) AS n_records"), F.expr("sum(feature_sum) AS feature_sum")
    )
    return actions.join(totals, PAIR_KEY, "left").drop("suffix").fillna(0)


def _original_pairs(store: FileStore) -> DataFrame:
    return describe_pairs(pair_members(store.files).filter("suffix = ''"))


def _files_to_scan(
    store: FileStore, start: int, end: int | None, output: str
) -> DataFrame:
    require_count("start", start, 0)
    files = describe_files(store.files)
    write_table(find_invalid_files(files), f"{output}/refused_files")
    return files.withColumns({"start_record": F.lit(start), "end_record": F.lit(end)})
