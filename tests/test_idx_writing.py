"""Byte-level tests for exporting and enlarging IDX files."""

import hashlib
import random
import struct

import pytest
from pyspark.errors import PythonException

from glyphmill.plans import enlargement, export, export_sql
from glyphmill.sources.filesystem import publish_file
from glyphmill.sources.idx_writer import export_pairs, export_pieces
from tests import builders
from tests.builders import (
    TINY_IMAGE_FILE,
    TINY_LABELS,
    TINY_LABEL_FILE,
    TINY_PIXELS,
    read_tree,
)
from tests.comparing import assert_same_rows, run_sql

TINY_FILE_PAIR = builders.make_raw_pair("/set/train", TINY_IMAGE_FILE, TINY_LABEL_FILE)


def make_tiny_samples_df(spark, pixels=TINY_PIXELS):
    rows = [
        ("/set", "train", sample_id, 2, 3, bytes(image), label)
        for sample_id, image, label in zip([-5, 8, 30], pixels, TINY_LABELS)
    ]
    schema = (
        "folder string, split string, sample_id bigint, n_rows int, n_cols int, pixels binary,"
        " label int"
    )
    return spark.createDataFrame(rows[::-1], schema)


def make_enlarged_file_pair(copies):
    image_file = builders.make_image_file(TINY_PIXELS * copies, (2, 3))
    label_file = builders.make_label_file(TINY_LABELS * copies)
    return builders.make_raw_pair("/set/train", image_file, label_file, f"-{copies}")


@pytest.mark.parametrize("piece_bytes", [1, 1000])
def test_export_writes_standard_idx_layout(spark, tmp_path, piece_bytes):
    manifest_df = export_pairs(
        make_tiny_samples_df(spark), str(tmp_path / "out"), piece_bytes
    )
    assert read_tree(tmp_path) == {
        f"/out{path}": content for path, content in TINY_FILE_PAIR.items()
    }
    assert sorted(manifest_df.collect()) == [
        (path, 3, len(content), hashlib.sha256(content).hexdigest())
        for path, content in TINY_FILE_PAIR.items()
    ]


@pytest.mark.parametrize("write", [export_pairs, export_pieces])
def test_failed_export_leaves_no_partial_output(spark, tmp_path, write):
    with pytest.raises(PythonException):
        write(
            make_tiny_samples_df(spark, [*TINY_PIXELS[:2], [1]]),
            str(tmp_path / "out"),
            1,
        )
    assert not list(tmp_path.iterdir())


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        export_pieces(make_tiny_samples_df(spark), str(tmp_path))


def test_small_part_files_round_trip_as_one_dataset(spark, handmade, tmp_path):
    records_df = export.idx_write_pieces_round_trip(
        spark, handmade, 784 * 7, str(tmp_path)
    )
    assert len(list(tmp_path.glob("files/train/part-*"))) > 20
    assert_same_rows(
        records_df.toArrow(), run_sql(export_sql.RECORDS_ACROSS_PARTS, handmade)
    )


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_enlarge_repeats_full_payload_and_drops_trailing_bytes(spark, tmp_path, copies):
    source_files = {
        path: content + b"surplus" for path, content in TINY_FILE_PAIR.items()
    }
    data_dir = builders.write_tree(tmp_path, source_files)
    manifest_df = enlargement.enlarge_dataset(
        spark, data_dir, copies, files_root=data_dir
    )
    assert read_tree(tmp_path) == source_files | make_enlarged_file_pair(copies)
    assert [row.n_records for row in manifest_df.collect()] == [3 * copies] * 2


@pytest.mark.parametrize("n_images, copies", [(11_000, 2), (3, 7_001)])
def test_enlarge_preserves_payload_across_chunk_boundaries(
    spark, tmp_path, n_images, copies
):
    payload = random.Random(0).randbytes(784 * n_images)
    image_file = struct.pack(">4I", 2051, n_images, 28, 28) + payload
    data_dir = builders.write_tree(
        tmp_path,
        builders.make_raw_pair(
            "/train", image_file, builders.make_label_file([1] * n_images)
        ),
    )
    enlargement.enlarge_dataset(spark, data_dir, copies, files_root=data_dir)
    expected = struct.pack(">4I", 2051, n_images * copies, 28, 28) + payload * copies
    assert (tmp_path / f"train-images-idx3-ubyte-{copies}").read_bytes() == expected


@pytest.mark.parametrize("copies", [-1, 1.5, "2", True])
def test_enlarge_rejects_invalid_copy_counts(spark, handmade, copies):
    with pytest.raises(ValueError, match="copies"):
        enlargement.enlarge_dataset(spark, handmade, copies)


def test_restart_writes_only_missing_files(spark, tmp_path):
    data_dir = builders.write_tree(tmp_path / "data", TINY_FILE_PAIR)
    (path, content), _ = make_enlarged_file_pair(2).items()
    builders.write_tree(tmp_path / "out" / "files", {path: content})
    existing_file = tmp_path / "out" / "files" / path.lstrip("/")
    stat_before = existing_file.stat()

    enlargement.enlarge_named_files(
        spark, data_dir, *TINY_FILE_PAIR, 2, output=str(tmp_path / "out")
    )
    assert read_tree(tmp_path / "out" / "files") == make_enlarged_file_pair(2)
    stat_after = existing_file.stat()
    assert (stat_after.st_ino, stat_after.st_mtime_ns) == (
        stat_before.st_ino,
        stat_before.st_mtime_ns,
    )


def test_stale_output_is_reported_once_and_does_not_block_other_pairs(spark, tmp_path):
    initial_files = (
        TINY_FILE_PAIR
        | builders.make_pair("/old/train", [1])
        | {"/old/train-labels-idx1-ubyte-2": b"x"}
    )
    data_dir = builders.write_tree(tmp_path / "data", initial_files)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        manifest_df = enlargement.enlarge_dataset(
            spark, data_dir, 2, output_dir, files_root=data_dir
        )
        assert {
            row.output_path for row in manifest_df.collect()
        } == make_enlarged_file_pair(2).keys()
    assert read_tree(tmp_path / "data") == initial_files | make_enlarged_file_pair(2)
    rejected_df = spark.read.parquet(f"{output_dir}/refused_pairs").select(
        "folder", "reason"
    )
    assert rejected_df.collect() == [("/old", "outdated_output")]


def test_mismatched_input_files_raise_and_write_no_output(spark, tmp_path):
    data_dir = builders.write_tree(tmp_path / "data", TINY_FILE_PAIR)
    with pytest.raises(ValueError, match="bad_input"):
        enlargement.enlarge_named_files(
            spark, data_dir, *reversed(TINY_FILE_PAIR), 3, str(tmp_path / "out")
        )
    assert not read_tree(tmp_path / "out")


def test_publish_file_is_atomic(tmp_path):
    def yield_chunk_then_fail():
        yield b"first half"
        assert not (tmp_path / "file").exists()
        raise OSError("storage went away")

    with pytest.raises(OSError, match="went away"):
        publish_file(f"file:{tmp_path}/file", yield_chunk_then_fail())
    assert not read_tree(tmp_path)


def test_publish_file_does_not_overwrite_different_content(tmp_path):
    (tmp_path / "file").write_bytes(b"old")
    with pytest.raises(FileExistsError):
        publish_file(f"file:{tmp_path}/file", [b"new"])
    assert read_tree(tmp_path) == {"/file": b"old"}
