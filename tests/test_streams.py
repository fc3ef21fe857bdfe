"""Tests that streams match batch results across micro-batches, out-of-order data and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from queue import SimpleQueue

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from glyphmill.operators.fitting import fetch_models
from glyphmill.operators.training import MODEL_SCHEMA
from glyphmill.sources.filesystem import list_folder
from glyphmill.sources.scratch import shared_folder
from glyphmill.sources.versioned import VersionedTable
from glyphmill.streaming import file_feed, image_feed, streams_sql, weight_feed
from glyphmill.streaming.feeds import Feed
from tests import builders, serial
from tests.builders import (
    make_digit_pixels,
    march_timestamp,
    make_shard_report,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def data(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after its first table write, before the batch commits."""
    original_write = VersionedTable.write

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("the machine went away")

    def run_with_failure(job, *args, **kwargs):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="went away"):
                job(*args, **kwargs)

    return run_with_failure


def get_handmade_rows(*table_names):
    return {name: builders.handmade_tables()[name] for name in table_names}


@pytest.mark.parametrize(
    "job, sql, streamed, static, crashes",
    [
        (
            file_feed.stream_idx_ingest,
            streams_sql.INGESTED_RECORDS,
            ["idx_files"],
            [],
            True,
        ),
        (
            image_feed.stream_attach_labels,
            streams_sql.PAIRS_WITHIN_A_WEEK,
            ["images", "image_labels"],
            [],
            False,
        ),
        (
            image_feed.stream_predict,
            streams_sql.ARRIVAL_PREDICTIONS,
            ["images"],
            ["model_weights"],
            False,
        ),
        (
            image_feed.stream_daily_metrics,
            streams_sql.DAILY_METRICS,
            ["images"],
            ["image_labels", "model_weights"],
            True,
        ),
        (
            weight_feed.stream_average_weights,
            streams_sql.COMPLETE_ROUND_AVERAGES,
            ["shard_weights"],
            ["train_runs"],
            True,
        ),
    ],
    ids=["files", "labels", "predictions", "daily metrics", "weights"],
)
def test_stream_matches_batch_results_with_out_of_order_data_and_restarts(
    spark, data, output, crash, job, sql, streamed, static, crashes
):
    def append_chunk(chunk_index):
        for name, rows in get_handmade_rows(*streamed).items():
            write_tables(
                data, {name: random.Random(0).sample(rows, len(rows))[chunk_index::3]}
            )

    write_tables(data, get_handmade_rows(*static))
    append_chunk(0)
    assert_same_rows(job(spark, str(data), output=output).toArrow(), run_sql(sql, data))

    append_chunk(1)
    append_chunk(2)
    if crashes:
        crash(job, spark, str(data), files_per_batch=1, output=output)
    result_df = job(spark, str(data), files_per_batch=1, output=output)
    assert_same_rows(result_df.toArrow(), run_sql(sql, data))


def test_average_is_retracted_during_retry_and_recomputed_on_completion(
    spark, data, output
):
    def append_and_get_averages(rows):
        write_tables(data, {"shard_weights": rows})
        averages_df = weight_feed.stream_average_weights(
            spark, str(data), output=output
        )
        return [row.weight for row in sorted(averages_df.collect())]

    def average_weights(*reports):
        return np.mean([[row[7] for row in rows] for rows in reports], axis=0).tolist()

    write_tables(data, get_handmade_rows("train_runs"))
    shard_0 = make_shard_report(1, 1, 0)
    shard_1 = make_shard_report(1, 1, 1)
    shard_1_retry = make_shard_report(1, 1, 1, attempt=1)
    assert append_and_get_averages(shard_0 + shard_1) == average_weights(
        shard_0, shard_1
    )
    assert append_and_get_averages(shard_1_retry[:10]) == []
    assert append_and_get_averages(shard_1_retry[10:] + shard_1) == average_weights(
        shard_0, shard_1_retry
    )


def test_folder_stream_defers_ingestion_until_file_pair_is_complete(
    spark, data, output
):
    def ingest(files, day):
        builders.write_tree(data, files)
        for path in files:
            os.utime(f"{data}{path}", (0, march_timestamp(day).timestamp()))
        ingested_df = file_feed.stream_idx_ingest(spark, str(data), output=output)
        return sorted(
            ingested_df.select("folder", "record_no", "pixels", "label").collect()
        )

    folder = "/mail room/100% süd"
    files = builders.make_raw_pair(
        f"{folder}/train",
        builders.TINY_IMAGE_FILE,
        builders.make_label_file([7, 10, 9]),
    )
    image_entry, label_entry = files.items()
    assert (
        ingest(
            dict([label_entry]) | builders.make_raw_pair("/cut/t10k", b"x", b"y"),
            day=30,
        )
        == []
    )
    assert ingest(dict([image_entry]), day=1) == [
        (folder, 0, builders.TINY_PIXELS[0], 7),
        (folder, 2, builders.TINY_PIXELS[2], 9),
    ]
    rejected_df = spark.read.parquet(f"{output}/refused_pairs").select(
        "folder", "reason"
    )
    assert rejected_df.collect() == [("/cut", "bad_images")]


def test_folder_stream_discovers_hidden_folders_and_empty_files(
    spark, data, output, monkeypatch
):
    for label, folder in enumerate(["/.old", "/_inbox", "/a"]):
        builders.write_tree(data, builders.make_pair(f"{folder}/train", [label]))
    builders.write_tree(
        data, builders.make_raw_pair("/blank/train", builders.TINY_IMAGE_FILE, b"")
    )
    expected_failure = pytest.raises(
        StreamingQueryException, match="NameError: name 'to_sample_rows'"
    )
    with monkeypatch.context() as patch, expected_failure:
        patch.delattr(file_feed, "to_sample_rows")
        file_feed.stream_idx_ingest(spark, str(data), files_per_batch=4, output=output)

    ingested_df = file_feed.stream_idx_ingest(spark, str(data), output=output).select(
        "folder", "label"
    )
    assert sorted(ingested_df.collect()) == [("/.old", 0), ("/_inbox", 1), ("/a", 2)]
    rejected_df = spark.read.parquet(f"{output}/refused_pairs").select(
        "folder", "reason"
    )
    assert rejected_df.collect() == [("/blank", "bad_labels")]


def test_folder_stream_resumes_from_checkpoint(spark, data, output):
    root = f"file:{builders.write_tree(data, {'/.a': b'', '/_b': b''})}"
    batches = []

    def process_batch(files_df, batch_id):
        batches.append((batch_id, *(row.file_path for row in files_df.collect())))
        if len(batches) == 2:
            raise OSError("the machine went away")

    feed = Feed(spark, output, files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="went away"):
        feed.process_new_files(root, process_batch)
    feed.process_new_files(root, process_batch)
    assert [batch_id for batch_id, _ in batches] == [0, 1, 1] and batches[1] == batches[
        2
    ]
    assert {path for _, path in batches} == {"/.a", "/_b"}
    assert os.path.exists(f"{output}/progress/commits/1")


def test_folder_stream_with_trigger_interval_polls_until_stopped(spark, data, output):
    batches = SimpleQueue()
    root = f"file:{builders.write_tree(data, {'/first': b''})}"
    with ThreadPoolExecutor() as pool:
        pool.submit(
            Feed(spark, output, interval="1 second").process_new_files,
            root,
            lambda files_df, _: batches.put(
                [row.file_path for row in files_df.collect()]
            ),
        )
        try:
            assert batches.get(timeout=120) == ["/first"]
            builders.write_tree(data, {"/_later/second": b""})
            assert batches.get(timeout=120) == ["/_later/second"]
        finally:
            for query in spark.streams.active:
                query.stop()


def test_unscorable_images_are_quarantined(spark, handmade, output):
    scored_df = image_feed.stream_predict(spark, handmade, output=output)
    scored_ids = {row.sample_id for row in scored_df.collect()}
    quarantine_df = spark.read.parquet(f"{output}/predictions").filter(
        "outcome = 'quarantined'"
    )
    assert dict(quarantine_df.select("sample_id", "rejected_pixels").collect()) == {
        image["sample_id"]: image["pixels"]
        for image in serial.read_rows(handmade, "images")
        if image["sample_id"] not in scored_ids
    }


def test_watermark_bounds_state_without_dropping_pairs(spark, handmade):
    pairs_df = image_feed.stream_attach_labels(spark, handmade, max_delay="5 days")
    assert_same_rows(
        pairs_df.toArrow(), run_sql(streams_sql.PAIRS_WITHIN_A_WEEK, handmade)
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, data, output):
    write_tables(data, get_handmade_rows("model_weights") | {"images": []})
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            image_feed.stream_predict,
            spark,
            str(data),
            interval="1 second",
            output=output,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(
                data,
                {"images": [(7, 1, None, make_digit_pixels(1, 1), march_timestamp(1))]},
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert [row.sample_id for row in future.result().collect()] == [7]


def test_micro_batches_clean_up_scratch_tables(spark, handmade, output):
    def list_scratch_entries():
        return {entry.base_name for entry in list_folder(shared_folder(spark))}

    entries_before = list_scratch_entries()
    weight_feed.stream_average_weights(spark, handmade, output=output)
    assert list_scratch_entries() == entries_before


def test_streaming_training_uses_each_sample_exactly_once(spark, data, output, crash):
    labels = builders.cycle_labels(50)
    pixels = [make_digit_pixels(label, k) for k, label in enumerate(labels)]
    images = [
        (k, 1, "train" if k < 40 else "test", pixels[k], march_timestamp(1))
        for k in range(50)
    ]
    write_tables(data, get_handmade_rows("model_weights"))
    write_tables(
        data,
        {
            "image_labels": [
                (k, label, march_timestamp(1)) for k, label in enumerate(labels)
            ]
        },
    )

    write_tables(data, {"images": images[:3] * 2})
    crash(image_feed.stream_train_rounds, spark, str(data), output=output)
    write_tables(data, {"images": images[:2]})
    train_only_result = image_feed.stream_train_rounds(
        spark, str(data), output=output
    ).first()
    assert train_only_result == (3, 0, None, None)
    write_tables(data, {"images": images})
    result = image_feed.stream_train_rounds(spark, str(data), output=output).first()

    # Each shard fits in one mini-batch, so shuffling within a shard does not affect the result.
    records = serial.Records(np.array(pixels) / 255, np.array(labels))
    model = serial.load_parameters(data, "initial")
    for shard_bounds in [0, 1, 2, 3], [3, 12, 21, 30, 40]:
        (model,) = serial.train(
            model,
            [records.cut(*span) for span in zip(shard_bounds, shard_bounds[1:])],
            1,
        )
    assert result == pytest.approx(
        (40, 10, *serial.metrics(model, records.cut(40, 50)))
    )
    models_df = VersionedTable(spark, f"{output}/models", MODEL_SCHEMA).read()
    assert sorted(model.round_no for model in fetch_models(models_df)) == [1, 2]
