"""Tests for tables persisted between runs: idempotency, crash recovery and updates."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from glyphmill.operators.pair_table import PairTable
from glyphmill.operators.sample_table import SampleTable
from glyphmill.plans import files, preparation, shard_reports
from glyphmill.sources.file_store import open_store
from glyphmill.sources.idx_catalog import describe_pairs, pair_members
from glyphmill.sources.tables import read_table
from glyphmill.sources.versioned import KeyedTable, VersionedTable
from tests import builders, serial
from tests.builders import read_tree
from tests.comparing import assert_same_rows


def test_versioned_table_ignores_uncommitted_versions_and_skips_duplicate_writes(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty() and table.latest().isEmpty()
    assert table.write(spark.range(1)) == 1
    with pytest.raises(SparkRuntimeException):
        table.write(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert table.versions() == [1]

    assert table.write(spark.range(5, 6)) == 2
    table.write(spark.range(99), version=2)
    assert sorted(table.read().collect()) == [(0, 1), (5, 2)]
    assert table.latest().collect() == [(5,)]


def test_keyed_table_upserts_or_deletes_all_rows_per_key(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    initial_rows = [("kept", 1), ("removed", 1), ("replaced", 1), ("replaced", 2)]
    table.replace(spark.createDataFrame(initial_rows, schema))
    snapshot_df = table.read()
    table.replace(
        spark.createDataFrame([("replaced", 3), ("new", 3)], schema),
        keys=spark.createDataFrame([("removed",), ("replaced",)], "key string"),
    )
    assert sorted(table.read().collect()) == [("kept", 1), ("new", 3), ("replaced", 3)]
    assert sorted(snapshot_df.collect()) == initial_rows


def test_pair_table_refresh_syncs_with_source_files(spark, tmp_path, monkeypatch):
    def open_table(settings=""):
        return PairTable(
            spark, str(tmp_path / "table"), "label int", lambda df: df, settings
        )

    def refresh(table, store):
        actions_df = table.refresh(store, describe_pairs(pair_members(store.files)))
        return dict(actions_df.select("folder", "action").collect())

    def read_labels(table):
        return sorted(table.read().select("folder", "label").collect())

    data_dir, table = tmp_path / "data", open_table()
    for label, folder in enumerate(["changed", "gone", "same"]):
        builders.write_tree(data_dir, builders.make_pair(f"/{folder}/train", [label]))
    refresh(table, open_store(spark, str(data_dir)))

    builders.write_tree(
        data_dir,
        builders.make_pair("/changed/train", [7])
        | builders.make_pair("/new/train", [8]),
    )
    store = open_store(spark, str(data_dir))
    store = replace(store, files=store.files.filter("file_path NOT LIKE '/gone/%'"))

    original_write = VersionedTable.write

    def write_then_interrupt(*args):
        original_write(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "write", write_then_interrupt)
        refresh(table, store)
    assert read_labels(open_table()) == [("/changed", 0), ("/gone", 1), ("/same", 2)]

    assert refresh(table, store) == {
        "/changed": "prepared",
        "/new": "prepared",
        "/same": "kept",
    }
    assert read_labels(table) == [("/changed", 7), ("/new", 8), ("/same", 2)]

    files_before = read_tree(tmp_path / "table")
    assert set(refresh(table, store).values()) == {"kept"}
    assert read_tree(tmp_path / "table") == files_before
    assert set(refresh(open_table("other settings"), store).values()) == {"prepared"}


def test_ingestion_is_idempotent(spark, handmade, tmp_path):
    first_report = files.ingest_idx_to_table(spark, handmade, str(tmp_path)).toArrow()
    files_before = read_tree(tmp_path)
    assert_same_rows(
        files.ingest_idx_to_table(spark, handmade, str(tmp_path)).toArrow(),
        first_report,
    )
    assert read_tree(tmp_path) == files_before

    quarantine_df = spark.read.parquet(str(tmp_path / "samples" / "rows")).filter(
        "outcome != 'loaded'"
    )
    rejected_df = quarantine_df.filter("folder = '/a'").select(
        "split", "record_no", "label", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        ("test", 25, 12, "bad_label"),
        ("train", 141, 10, "bad_label"),
        ("train", 142, 255, "bad_label"),
    ]


def test_features_are_recomputed_only_when_inputs_change(spark, tmp_path):
    def append_sample(sample_id):
        image = (
            sample_id,
            1,
            None,
            builders.make_digit_pixels(1, 1),
            builders.march_timestamp(1),
        )
        tables = {
            "images": [image],
            "image_labels": [(sample_id, 1, builders.march_timestamp(1))],
        }
        return builders.write_tables(tmp_path / "data", tables)

    data_dir = append_sample(1)
    store_dir = tmp_path / "store"
    assert preparation.stored_features(spark, data_dir, str(store_dir)).count() == 1
    files_before = read_tree(store_dir)
    assert preparation.stored_features(spark, data_dir, str(store_dir)).count() == 1
    assert read_tree(store_dir) == files_before
    assert (
        preparation.stored_features(spark, append_sample(2), str(store_dir)).count()
        == 2
    )


def test_merge_retains_labels_until_images_arrive_and_is_idempotent(
    spark, handmade, tmp_path
):
    images_df, labels_df = (
        read_table(spark, handmade, name) for name in ("images", "image_labels")
    )
    table = SampleTable(spark, str(tmp_path))
    table.merge(images_df.limit(0), labels_df)
    assert table.read().isEmpty()

    table.merge(images_df, labels_df.limit(0))
    expected_df = preparation.attach_labels(spark, handmade)
    labelled_df = (
        table.read().filter("labelled_at IS NOT NULL").select(expected_df.columns)
    )
    assert_same_rows(labelled_df.toArrow(), expected_df.toArrow())

    rows_before = table.read().toArrow()
    table.merge(images_df, labels_df)
    assert_same_rows(table.read().toArrow(), rows_before)


def test_model_publishing_is_idempotent(spark, handmade, tmp_path):
    def publish():
        models_df = shard_reports.publish_latest_models(
            spark, handmade, output=str(tmp_path)
        )
        return sorted(
            models_df.select("run_id", "round_no", "earlier_round").distinct().collect()
        )

    assert publish() == [(1, 12, 2), (3, 1, 1), (4, 1, None), (6, 1, 1)]
    files_before = read_tree(tmp_path)
    assert publish() == [(1, 12, 12), (3, 1, 1), (4, 1, 1), (6, 1, 1)]
    assert read_tree(tmp_path) == files_before


def test_every_sample_is_either_accepted_or_quarantined(spark, handmade, tmp_path):
    preparation.validate_samples(spark, handmade, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "samples"))
    source_rows = serial.read_rows(handmade, "images") + serial.read_rows(
        handmade, "image_labels"
    )
    assert sorted(row.sample_id for row in stored_df.collect()) == sorted(
        {r["sample_id"] for r in source_rows}
    )
    assert stored_df.filter(
        (F.col("outcome") == "accepted") != F.isnull("reason")
    ).isEmpty()


def test_invalid_labels_are_quarantined(spark, handmade, tmp_path):
    preparation.one_hot(spark, handmade, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert [row.label for row in sorted(quarantine_df.collect())] == [None, -1, 10, 255]
