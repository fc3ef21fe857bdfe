"""Jobs that enlarge IDX training sets by replication, and verify the enlarged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators.pair_table import rejected_pairs_table
from glyphmill.operators.sharding import require_count
from glyphmill.sources.file_store import FileStore, FolderStore, open_files, open_store
from glyphmill.sources.idx_catalog import (
    IMAGE_KIND,
    IMAGE_MAGIC,
    LABEL_KIND,
    LABEL_MAGIC,
    MAX_RECORDS,
    STEMS,
    describe_files,
    describe_pairs,
    pair_members,
    find_invalid_pairs,
)
from glyphmill.sources.idx_reader import read_pairs
from glyphmill.sources.idx_writer import enlarge_files
from glyphmill.sources.scratch import materialize, output_folder
from glyphmill.sources.tables import read_table

DEFAULT_COPIES = 3

_RESULT_COLUMNS = ["n_records", "images_sha256", "labels_sha256"]


def enlarge_dataset(
    spark: SparkSession,
    data_dir: str,
    copies: int = DEFAULT_COPIES,
    output: str | None = None,
    files_root: str | None = None,
) -> DataFrame:
    """Replicate each valid training pair ``copies`` times into files with the suffix ``-<copies>``.

    Files are written under ``files_root``, which defaults to ``<output>/files``; pass the input
    root to write them next to their sources. Returns each file's record count, size and SHA-256.
    Pairs that cannot be enlarged are recorded in the ``refused_pairs`` table, as are those whose
    output path already holds an outdated file, which is never overwritten.
    """
    require_count("copies", copies, 0)
    store = open_store(spark, data_dir)
    output = output_folder(spark, output, "enlarge")
    members = pair_members(store.files).filter("split = 'train' AND suffix = ''")
    is_too_large = f"status = 'ok' AND double(n_records) * {copies} > {MAX_RECORDS}"
    status = F.expr(f"IF({is_too_large}, 'too_large', status)")
    pairs = materialize(describe_pairs(members).withColumn("status", status))

    sources = pairs.filter("status = 'ok'").selectExpr("inline(array(images, labels))")
    requested_files = sources.withColumn("copies", F.lit(copies))
    written_files = enlarge_files(
        store, requested_files, files_root or f"{output}/files"
    )

    join_condition = F.expr(f"concat(images.file_path, '-{copies}') = file_path")
    final_status = F.expr(
        "IF(status = 'ok' AND file_path IS NULL, 'outdated_output', status)"
    )
    pair_outputs = pairs.join(written_files.select("file_path"), join_condition, "left")
    rejected_pairs = find_invalid_pairs(pair_outputs.withColumn("status", final_status))
    rejected_pairs_table(spark, output).add_missing(rejected_pairs)
    return written_files.withColumnRenamed("file_path", "output_path")


def open_output_store(result: DataFrame, output: str) -> FileStore:
    """Open a store over the files in the ``result`` of :func:`enlarge_dataset`.

    ``output`` is the fully qualified path of that job's output folder.
    """
    listing = result.selectExpr(
        "output_path AS file_path", "n_bytes", "now() AS modified_at"
    )
    return FolderStore.from_listing(f"{output}/files", listing)


def enlarge_requested_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process each row of ``enlarge_requests`` and return its result or rejection reason.

    Files are written under ``<output>/files``. A file requested several times is written once,
    and files completed by an earlier run are not rewritten.
    """
    requests = read_table(spark, data_dir, "enlarge_requests")
    output = output_folder(spark, output, "enlarge")
    results = _process_requests(open_store(spark, data_dir), requests, output)
    return results.select("request_id", "status", *_RESULT_COLUMNS)


def enlarge_pair(
    spark: SparkSession, data_dir: str, copies: int = 2, output: str | None = None
) -> DataFrame:
    """Enlarge every pair in the store, of any split and suffix, as ``enlarge_named_files`` does.

    A corrupt or incomplete pair gets the status 'bad_input' and produces no output files.
    """
    require_count("copies", copies, 0)
    store = open_store(spark, data_dir)
    stem = f"concat(folder, '/', IF(split = 'train', '{STEMS['train']}', '{STEMS['test']}'))"
    requests = pair_members(store.files).selectExpr(
        f"concat({stem}, '-{IMAGE_KIND}', suffix) AS images_path",
        f"concat({stem}, '-{LABEL_KIND}', suffix) AS labels_path",
        f"{copies} AS nr_copies",
    )
    results = _process_requests(
        store, requests.distinct(), output_folder(spark, output, "enlarge")
    )
    return results.select(
        "images_path", "labels_path", "status", "n_source", *_RESULT_COLUMNS
    )


def enlarge_named_files(
    spark: SparkSession,
    data_dir: str,
    images: str,
    labels: str,
    copies: int,
    output: str | None = None,
) -> DataFrame:
    """Enlarge one image file and its label file, given as paths relative to ``data_dir``.

    The files can have any name, and no other file is read. Raises ``ValueError`` if the files are
    corrupt or do not match.
    """
    require_count("copies", copies, 0)
    paths = ["/" + path.lstrip("/") for path in (images, labels)]
    request = spark.createDataFrame(
        [(copies, *paths)], "nr_copies int, images_path string, labels_path string"
    )
    output = output_folder(spark, output, "enlarge")
    result = _process_requests(open_files(spark, data_dir, paths), request, output)
    status = result.first().status
    if status != "done":
        raise ValueError(f"cannot enlarge {images} and {labels}: {status}")
    return result.select(_RESULT_COLUMNS)


def verify_enlarged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each stored enlarged training pair still consists of exact copies of its source.

    Records are joined by position, so comparing a large pair is spread across many tasks. Images
    are hashed before the shuffle, and identical copies are pre-aggregated into a count.
    """
    store = open_store(spark, data_dir)
    members = pair_members(store.files).filter("split = 'train'")
    pairs = describe_pairs(members)
    sources = pairs.filter("suffix = '' AND status = 'ok'").selectExpr(
        "folder", "struct(n_records, n_rows, n_cols) AS source"
    )
    # The suffix may overflow an integer, in which case it can only match an empty source.
    n_expected = (
        "IF(source.n_records = 0, 0D, double(substring(suffix, 2)) * source.n_records)"
    )
    enlarged = materialize(
        pairs.filter("suffix != ''")
        .join(sources, "folder", "left")
        .selectExpr(
            "folder",
            "suffix",
            "source.n_records AS n_source",
            f"""CASE WHEN status != 'ok' THEN 'unsound'
                     WHEN source IS NULL THEN 'no_source'
                     WHEN n_rows != source.n_rows OR n_cols != source.n_cols
                          OR n_records != {n_expected} THEN 'wrong_header' END AS fault""",
        )
    )

    valid_pairs = enlarged.filter("fault IS NULL").drop("fault")
    fingerprint = "struct(unhex(sha2(pixels, 256)) AS digest, label)"
    enlarged_members = members.join(valid_pairs, ["folder", "suffix"])
    copies = read_pairs(store, enlarged_members, carry=["n_source"]).selectExpr(
        "folder",
        "suffix",
        "try_mod(record_no, n_source) AS record_no",
        f"{fingerprint} AS copied",
    )
    source_members = members.filter("suffix = ''").join(
        valid_pairs, "folder", "left_semi"
    )
    originals = read_pairs(store, source_members).selectExpr(
        "folder", "record_no", f"{fingerprint} AS original"
    )
    mismatch_counts = (
        copies.groupBy(copies.columns)
        .count()
        .join(originals.hint("merge"), ["folder", "record_no"])
        .groupBy("folder", "suffix")
        .agg(F.expr("sum(IF(copied != original, count, 0)) AS n_different"))
    )
    return enlarged.join(mismatch_counts, ["folder", "suffix"], "left").selectExpr(
        "folder",
        "suffix",
        "coalesce(fault, IF(n_different > 0, 'different', 'ok')) AS status",
        "IF(fault IS NULL, nvl(n_different, 0), NULL) AS n_different",
    )


def _process_requests(store: FileStore, requests: DataFrame, output: str) -> DataFrame:
    valid_files = describe_files(store.files).filter("status = 'ok'")
    file_metadata = materialize(
        valid_files.select("file_path", "magic", "n_records", "n_bytes")
    )
    for kind, magic in ("images", IMAGE_MAGIC), ("labels", LABEL_MAGIC):
        counts = file_metadata.filter(F.col("magic") == magic).selectExpr(
            f"file_path AS {kind}_path",
            f"n_records AS n_{kind}",
            f"n_bytes AS {kind}_bytes",
        )
        requests = requests.join(counts, f"{kind}_path", "left")
    checked_requests = requests.selectExpr(
        "*",
        f"""CASE WHEN nr_copies IS NULL OR images_path IS NULL OR labels_path IS NULL
                      THEN 'missing_argument'
                 WHEN nr_copies < 0 THEN 'negative_copies'
                 WHEN (n_images = n_labels) IS NOT TRUE THEN 'bad_input'
                 WHEN n_images * nr_copies > {MAX_RECORDS} THEN 'too_large'
                 ELSE 'done' END AS status""",
    )
    checked_requests = materialize(checked_requests)

    requested_files = checked_requests.filter("status = 'done'").selectExpr(
        "stack(2, images_path, images_bytes, labels_path, labels_bytes) AS (file_path, n_bytes)",
        "nr_copies AS copies",
    )
    written_files = enlarge_files(store, requested_files, f"{output}/files")
    for kind in "images", "labels":
        files = written_files.select(F.struct("*").alias(kind))
        join_condition = f"status = 'done' AND concat({kind}_path, '-', nr_copies) = {kind}.file_path"
        checked_requests = checked_requests.join(files, F.expr(join_condition), "left")
    is_written = F.expr("images IS NOT NULL AND labels IS NOT NULL")
    column_mapping = {
        "n_source": "n_images",
        "n_records": "images.n_records",
        "images_sha256": "images.sha256",
        "labels_sha256": "labels.sha256",
    }
    has_outdated_output = (F.col("status") == "done") & ~is_written
    return checked_requests.withColumns(
        {
            name: F.when(is_written, F.col(source))
            for name, source in column_mapping.items()
        }
        | {
            "status": F.when(has_outdated_output, "outdated_output").otherwise(
                F.col("status")
            )
        }
    )
