"""Check that Python tasks process records in bounded memory without changing the results."""

import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from glyphmill.functions.network import Network
from glyphmill.operators import packing, scoring, training
from glyphmill.operators.digit_files import DigitFiles
from glyphmill.operators.fitting import (
    ModelSpec,
    Splits,
    fit,
    open_trainer,
    build_initial_models,
)
from glyphmill.operators.fleet import fit_fleet
from glyphmill.operators.pair_table import feature_cache
from glyphmill.operators.sample_table import SampleTable
from glyphmill.operators.training import TrainingOptions
from glyphmill.plans.submitted_runs import train_submitted_runs
from glyphmill.sources.file_store import FolderStore, open_store
from glyphmill.sources.scratch import shared_folder
from glyphmill.sources.tables import read_images_and_labels
from tests import builders, serial

MB = 1 << 20
N_INPUTS, N_TRAIN = 20, 403
LABELS = np.array(builders.cycle_labels(N_TRAIN))
PIXELS = np.array(
    [
        builders.make_digit_pixels(label, seed, N_INPUTS)
        for seed, label in enumerate(LABELS)
    ]
)
TRAIN = serial.Records(PIXELS / 255, LABELS)
INITIAL_NETWORK = Network.random(N_INPUTS, 4)


@pytest.fixture(scope="module")
def splits(spark):
    columns = {
        "record_no": range(N_TRAIN),
        "n_records": [N_TRAIN] * N_TRAIN,
        "inputs": [bytes(pixels) for pixels in PIXELS.tolist()],
        "label": LABELS.astype(np.int32),
    }
    records = spark.createDataFrame(pa.table(columns)[::-1])
    return Splits(records, records.limit(0), N_TRAIN, 0)


@pytest.fixture
def limit_bytes(monkeypatch):
    """Patch an executor-side function to fail if any array argument exceeds a size limit."""

    def apply(module, name, max_bytes):
        original = getattr(module, name)

        def call_with_size_check(*args):
            largest_bytes = max(getattr(arg, "nbytes", 0) for arg in args)
            if largest_bytes > max_bytes:
                raise MemoryError(f"{name} got {largest_bytes} bytes")
            return original(*args)

        monkeypatch.setattr(module, name, call_with_size_check)

    return apply


@pytest.fixture
def stream_lanes(monkeypatch, limit_bytes):
    """Force lanes to disk, read seven records at a time, and cap arrays at a window plus a read."""

    def apply(n_inputs=N_INPUTS):
        monkeypatch.setitem(vars(training), "CACHED_LANE_BYTES", 0)
        monkeypatch.setitem(vars(training), "READ_BYTES", 7 * n_inputs)
        limit_bytes(training, "as_matrix", (32 + 7) * (n_inputs + 5))

    return apply


@pytest.fixture
def plain_session(spark):
    """Return the session after clearing any Arrow batch byte limit set by an earlier job."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    return spark


def collect_final_weights(fit_result):
    return {row.model_name: row.weights for row in fit_result.models.collect()}


def assert_matches_serial_training(weights, shards, rounds=1, start=INITIAL_NETWORK):
    expected = serial.flatten(serial.train(serial.unflatten(start), shards, rounds)[-1])
    np.testing.assert_allclose(np.frombuffer(weights), expected, atol=1e-10)


def test_large_shard_is_trained_in_batches(spark, limit_bytes):
    limit_bytes(training, "as_matrix", 2 * MB)
    records = spark.range(12_000).selectExpr(
        "id AS record_no",
        "12000L AS n_records",
        "binary(repeat('a', 784)) AS inputs",
        "1 AS label",
    )
    network = Network.random(n_hidden=2)
    result = fit(
        Splits(records, records.limit(0), 12_000, 0),
        [ModelSpec("model", network, 1)],
        1,
    )
    shard = serial.Records(np.full((12_000, 784), ord("a") / 255), np.ones(12_000, int))
    assert_matches_serial_training(
        collect_final_weights(result)["model"], [shard], start=network
    )


def test_features_are_computed_in_batches(plain_session, limit_bytes):
    limit_bytes(packing, "as_binary", 12 * MB)
    images = plain_session.range(0, 6000, 1, 1).selectExpr(
        "binary(repeat('3', 784)) AS pixels"
    )
    sums = packing.sum_feature_vectors(
        packing.add_feature_vectors(images).drop("pixels")
    )
    assert [row.feature_sum for row in sums.collect()] == pytest.approx(
        [784 / 5] * 6000
    )


@pytest.mark.parametrize("leg_bytes", [MB, 64 * N_INPUTS], ids=["one leg", "two legs"])
def test_replicated_records_are_streamed(splits, stream_lanes, leg_bytes):
    stream_lanes()
    specs = [
        ModelSpec(str(copies), INITIAL_NETWORK, 16, copies=copies) for copies in (1, 3)
    ]
    weights = collect_final_weights(
        fit(splits, specs, 1, TrainingOptions(leg_bytes=leg_bytes))
    )
    for copies in 1, 3:
        assert_matches_serial_training(
            weights[str(copies)], serial.split_into_shards(TRAIN.repeated(copies), 16)
        )


def test_streamed_training_resumes_with_new_trainer(splits, stream_lanes):
    stream_lanes()
    spec = ModelSpec("model", INITIAL_NETWORK)
    model = spec.model_row(splits, first_shard=0, round_no=0)
    for _ in range(2):
        with open_trainer(splits, [spec]) as trainer:
            model = trainer.next_round(model)
    assert_matches_serial_training(
        model["weights"], serial.split_into_shards(TRAIN, 4), rounds=2
    )


def test_average_of_streamed_shard_models_matches_serial_training(splits, stream_lanes):
    stream_lanes()
    specs = [ModelSpec("model", INITIAL_NETWORK)]
    with open_trainer(splits, specs) as trainer:
        (model,) = trainer.average(
            trainer.train_shards(build_initial_models(splits, specs))
        ).collect()
    assert_matches_serial_training(model.weights, serial.split_into_shards(TRAIN, 4))


def test_multi_shard_lanes_are_streamed_across_files(splits, stream_lanes, configure):
    stream_lanes()
    configure("spark.sql.files.maxRecordsPerFile", 45)
    weights = collect_final_weights(
        fit(splits, [ModelSpec(str(n), INITIAL_NETWORK, n) for n in (4, 64)], 1)
    )
    for n_shards in 4, 64:
        assert_matches_serial_training(
            weights[str(n_shards)], serial.split_into_shards(TRAIN, n_shards)
        )


def test_pixel_arrays_are_classified_in_batches(plain_session, limit_bytes):
    limit_bytes(scoring, "as_matrix", 12 * MB)
    images = plain_session.range(0, 6000, 1, 1).selectExpr(
        "array_repeat(9, 784) AS pixels"
    )
    network = Network.random(n_hidden=2)
    expected = network.probabilities(np.full((1, 784), 9)).max()
    confidences = [
        row.confidence for row in scoring.classify(images, network).collect()
    ]
    assert confidences == pytest.approx([expected] * 6000)


def test_byte_ranges_are_fetched_in_batches(spark, tmp_path, monkeypatch):
    content = np.random.default_rng(0).bytes(8 * MB)
    readers = []
    (tmp_path / "file").write_bytes(content)
    monkeypatch.setattr(
        "pyspark.sql.functions.arrow_udf",
        lambda read, _: lambda column: readers.append(read),
    )
    FolderStore(spark.range(0), 1).fetch_together("piece")
    chunks = [
        {"uri": f"file:{tmp_path}/file", "offset": k * MB, "length": MB}
        for k in range(8)
    ]
    batches = list(readers[0](iter([pa.array([{"piece": chunk} for chunk in chunks])])))
    assert [len(batch) for batch in batches] == [2] * 4
    assert b"".join(pa.concat_arrays(batches).field("piece").to_pylist()) == content


def test_resumed_streamed_training_matches_cached_with_shuffle(splits, stream_lanes):
    spec = ModelSpec("model", INITIAL_NETWORK)
    options = TrainingOptions(batch_size=4, shuffle=True, window_batches=7)
    expected = collect_final_weights(fit(splits, [spec], 2, options))["model"]
    stream_lanes()
    model = spec.model_row(splits, first_shard=0, round_no=0)
    for _ in range(2):
        with open_trainer(splits, [spec], options) as trainer:
            model = trainer.next_round(model)
    np.testing.assert_allclose(
        np.frombuffer(model["weights"]), np.frombuffer(expected), atol=1e-12
    )


def test_feature_cache_records_are_streamed(spark, tmp_path, stream_lanes):
    stream_lanes(784)
    rows = builders.file_rows(builders.make_pair("/a/train", builders.cycle_labels(90)))
    data = builders.write_tables(tmp_path / "data", {"idx_files": rows})
    files = DigitFiles(open_store(spark, data))
    cache = feature_cache(spark, f"{tmp_path}/cache")
    files.fill(cache)
    network = Network.random(n_hidden=2)
    weights = collect_final_weights(
        fit(files.splits(cache), [ModelSpec("model", network, 1)], 1)
    )
    shard = serial.file_records(data, "/a/train-images-idx3-ubyte")
    assert_matches_serial_training(weights["model"], [shard], start=network)


def test_fit_fleet_streams_records_for_large_models(spark, splits, stream_lanes):
    stream_lanes()
    plans = spark.sql(
        "SELECT 'model' AS model_name, 1 AS train_set, 1 AS test_set, 4 AS n_shards, 0L AS n_test,"
        f" 400L AS n_train, 0.001D AS learning_rate, {N_INPUTS} AS n_inputs, 4 AS n_hidden"
    )
    train = splits.train.selectExpr("*", "1 AS train_set")
    test = splits.test.selectExpr("*", "1 AS test_set")
    result = fit_fleet(plans, train, test, Network.random, rounds=1, small_bytes=0)
    assert_matches_serial_training(
        collect_final_weights(result)["model"], serial.split_into_shards(TRAIN, 4)
    )


def test_uneven_shards_are_streamed(splits, stream_lanes):
    stream_lanes()
    weights = collect_final_weights(
        fit(splits, [ModelSpec("model", INITIAL_NETWORK, 2, "spread")], 1)
    )
    assert_matches_serial_training(
        weights["model"], [TRAIN.cut(0, 201), TRAIN.cut(201, N_TRAIN)]
    )


def test_segmented_streamed_training_matches_cached_with_shuffle(splits, stream_lanes):
    specs = [ModelSpec("model", INITIAL_NETWORK, remainder="last")]
    options = TrainingOptions(batch_size=4, shuffle=True, window_batches=7)
    expected = collect_final_weights(fit(splits, specs, 1, options))["model"]
    stream_lanes()
    actual = collect_final_weights(
        fit(splits, specs, 1, replace(options, leg_bytes=56 * N_INPUTS))
    )
    np.testing.assert_allclose(
        np.frombuffer(actual["model"]), np.frombuffer(expected), atol=1e-12
    )


def test_streamed_training_returns_one_model_per_shard(splits, stream_lanes):
    stream_lanes()
    specs = [ModelSpec("model", INITIAL_NETWORK)]
    with open_trainer(splits, specs) as trainer:
        models = sorted(
            trainer.train_shards(build_initial_models(splits, specs)).collect()
        )
    for model, shard in zip(models, serial.split_into_shards(TRAIN, 4), strict=True):
        assert_matches_serial_training(model.weights, [shard])


def test_stored_lanes_are_reread_every_round(splits, stream_lanes):
    stream_lanes()
    weights = collect_final_weights(
        fit(splits, [ModelSpec("model", INITIAL_NETWORK)], 3)
    )
    assert_matches_serial_training(
        weights["model"], serial.split_into_shards(TRAIN, 4), rounds=3
    )


@pytest.mark.parametrize("leg_bytes", [MB, 84 * N_INPUTS], ids=["one leg", "two legs"])
def test_models_with_same_sharding_share_stored_records(
    spark, splits, stream_lanes, leg_bytes
):
    specs = [
        ModelSpec("small", INITIAL_NETWORK, 3),
        ModelSpec("other shards", INITIAL_NETWORK, 3, "last"),
        ModelSpec("quick", INITIAL_NETWORK, 3, learning_rate=0.01),
        ModelSpec("large", Network.random(N_INPUTS, 6), 3),
    ]
    options = TrainingOptions(batch_size=4, shuffle=True, window_batches=7)
    expected = collect_final_weights(fit(splits, specs, 1, options))
    stream_lanes()
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    with open_trainer(splits, specs, replace(options, leg_bytes=leg_bytes)) as trainer:
        files = scratch_dir.glob("*/legs_to_go=*/lane=*/part-*")
        assert sum(pq.read_metadata(file).num_rows for file in files) == 402 + 403
        models = trainer.train_rounds(build_initial_models(splits, specs)).collect()
    assert sorted(model.model_name for model in models) == sorted(expected)
    for model in models:
        weights = np.frombuffer(expected[model.model_name])
        np.testing.assert_allclose(np.frombuffer(model.weights), weights, atol=1e-12)


def test_shards_are_assigned_to_largest_network_first(splits):
    specs = [ModelSpec(str(size), Network.random(N_INPUTS, size)) for size in (2, 8, 4)]
    shard_offsets = (
        build_initial_models(splits, specs).select("n_hidden", "first_shard").collect()
    )
    assert dict(shard_offsets) == {8: 0, 4: 4, 2: 8}


def test_submitted_run_writes_weights_once(spark, tmp_path):
    files = builders.make_pair(
        "/a/train", builders.cycle_labels(8)
    ) | builders.make_pair("/a/t10k", [1])
    runs = [(1, "/a", None, None, None, None, 5, builders.march_timestamp(1))]
    tables = {"idx_files": builders.file_rows(files), "train_runs": runs}
    data = builders.write_tables(tmp_path, tables)
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing = set(scratch_dir.rglob("part-*.parquet"))
    assert train_submitted_runs(spark, data, rounds=1).first().status == "trained"
    footers = [
        pq.read_metadata(file)
        for file in set(scratch_dir.rglob("part-*.parquet")) - existing
    ]
    assert (
        sum(footer.num_rows for footer in footers if "weights" in footer.schema.names)
        == 1
    )


def test_merge_sorts_packed_pixels_and_stores_them_unchanged(
    spark, tmp_path, monkeypatch, capsys
):
    arrays = [[0, 255], [], None, [None, 1], [-1], [256]]
    rows = [
        (k, 1, "train", pixels, builders.march_timestamp(1))
        for k, pixels in enumerate(arrays)
    ]
    data = builders.write_tables(
        tmp_path / "data", {"images": rows * 2, "image_labels": []}
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        assert not options.get(
            "partitionBy"
        ), "a partitioned write sorts the pixel lists"
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    table = SampleTable(spark, f"{tmp_path}/samples")
    table.merge(*read_images_and_labels(spark, data))
    sort_inputs = re.findall(
        r"\) Sort\nInput \[\d+\]: (.*pixels.*)", capsys.readouterr().out
    )
    assert sort_inputs and all("damaged_pixels" in columns for columns in sort_inputs)
    assert sorted(table.read().select("sample_id", "pixels").collect()) == list(
        enumerate(arrays)
    )
