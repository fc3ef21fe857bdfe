"""Tests for reading IDX files from both folder-backed and table-backed stores."""

import struct

import pytest
from pyspark.sql import functions as F

from glyphmill.plans import files, files_sql
from glyphmill.sources.file_store import FolderStore, TableStore, list_tree, open_store
from glyphmill.sources.filesystem import qualify, read_chunks
from glyphmill.sources.idx_catalog import pair_members
from glyphmill.sources.idx_reader import read_pairs
from tests import builders
from tests.builders import TINY_IMAGE_FILE, TINY_LABELS, TINY_LABEL_FILE, TINY_PIXELS
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=[FolderStore, TableStore])
def store_files(request, spark, tmp_path):
    """Return a function that writes files to a data directory as a file tree or a table."""

    def write_files(contents: dict[str, bytes]) -> str:
        data_dir = tmp_path / "data"
        if request.param is FolderStore:
            builders.write_tree(data_dir, contents)
        else:
            builders.write_tables(data_dir, {"idx_files": builders.file_rows(contents)})
        return str(data_dir)

    return write_files


def test_scan_clamps_range_to_record_count_and_reports_corrupt_files(
    spark, store_files, tmp_path
):
    data_dir = store_files(
        {"/x": TINY_IMAGE_FILE, "/y": TINY_LABEL_FILE, "/cut": TINY_IMAGE_FILE[:-1]}
    )

    images_df = files.idx_scan_images(
        spark, data_dir, start=1, end=99, output=str(tmp_path / "out")
    )
    assert sorted(images_df.collect()) == [
        ("/x", k, 2, 3, TINY_PIXELS[k]) for k in (1, 2)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "refused_files"))
    assert rejected_df.collect() == [("/cut", "short_payload")]

    labels_df = files.idx_scan_labels(spark, data_dir, end=2)
    assert sorted(labels_df.collect()) == [("/y", k, TINY_LABELS[k]) for k in (0, 1)]
    assert files.idx_scan_labels(spark, data_dir, start=2, end=2).isEmpty()


@pytest.mark.parametrize("block_records", [1, 8])
def test_records_are_independent_of_block_size(
    spark, store_files, like_a_cluster, block_records
):
    labels = [7 * k % 256 for k in range(37)]
    pixels = [[k, 255 - k] for k in range(37)]
    contents = builders.make_raw_pair(
        "/train",
        builders.make_image_file(pixels, (1, 2)),
        builders.make_label_file(labels),
    )
    store = open_store(spark, store_files(contents))
    members_df = pair_members(store.files).selectExpr(
        "*", "3 AS start_record", "35 AS end_record"
    )
    records_df = read_pairs(store, members_df, block_records).select(
        "record_no", "pixels", "label"
    )
    assert sorted(records_df.collect()) == [
        (k, bytes(pixels[k]), labels[k]) for k in range(3, 35)
    ]


def test_oversized_images_stay_aligned_with_labels(spark, store_files):
    image_size = 1500 * 2000
    image_file = struct.pack(">4I", 2051, 5, 1500, 2000) + b"".join(
        bytes([k]) * image_size for k in range(5)
    )
    contents = builders.make_raw_pair(
        "/train", image_file, builders.make_label_file([5, 6, 7, 8, 9])
    )
    store = open_store(spark, store_files(contents))
    records_df = read_pairs(store, pair_members(store.files)).selectExpr(
        "record_no", "length(pixels)", "substring(pixels, -1)", "label"
    )
    assert sorted(records_df.collect()) == [
        (k, image_size, bytes([k]), k + 5) for k in range(5)
    ]


def test_large_file_is_decoded_across_multiple_partitions(
    spark, store_files, like_a_cluster
):
    store = open_store(
        spark,
        store_files(builders.make_pair("/train", builders.cycle_labels(64), (1, 1))),
    )
    partition_counts_df = (
        read_pairs(store, pair_members(store.files), 2)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 32


def test_range_beyond_4_gb_is_read_by_offset(spark, tmp_path):
    n_records = 6_000_000
    last_image = builders.make_digit_pixels(3, 0)
    with open(tmp_path / "sparse", "wb") as file:
        file.write(struct.pack(">4I", 2051, n_records, 28, 28))
        file.seek(16 + 784 * (n_records - 1))
        file.write(bytes(last_image))
    images_df = files.idx_scan_images(spark, str(tmp_path), start=n_records - 2).select(
        "record_no", "pixels"
    )
    assert sorted(images_df.collect()) == [
        (n_records - 2, [0] * 784),
        (n_records - 1, last_image),
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (files.idx_describe, files_sql.FILE_CATALOGUE),
        (files.idx_read_shard_ranges, files_sql.SHARD_RANGES),
        (files.ingest_idx_to_table, files_sql.LOAD_REPORT),
    ],
    ids=["describe", "ranges", "ingest"],
)
def test_folder_input_gives_same_results_as_table_input(
    spark, handmade, tmp_path, job, sql
):
    contents = {
        path: content for path, _, content in builders.handmade_tables()["idx_files"]
    }
    data_dir = builders.write_tree(tmp_path, contents)
    assert_same_rows(job(spark, data_dir).toArrow(), run_sql(sql, handmade))


def test_distributed_listing_returns_all_files(spark, tmp_path):
    contents = {f"/d{a}/d{b}/.file": bytes(a + b) for a in range(4) for b in range(3)}
    root = qualify(spark, builders.write_tree(tmp_path, contents))
    files_df = list_tree(spark, root, folders_per_task=2).select("file_path", "n_bytes")
    assert sorted(files_df.collect()) == [
        (path, len(content)) for path, content in contents.items()
    ]


def test_open_store_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_store(spark, str(tmp_path / "nowhere"))


def test_read_chunks_raises_on_truncated_file(tmp_path):
    (tmp_path / "file").write_bytes(b"abc")
    with pytest.raises(OSError, match="shrunk"):
        list(read_chunks(f"file:{tmp_path}/file", 1, 3))
