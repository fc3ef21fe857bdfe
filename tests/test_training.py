"""Test that the training operators match serial training under every execution strategy."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphmill.functions.network import Network
from glyphmill.operators.fitting import (
    ModelSpec,
    Splits,
    fetch_models,
    fit,
    open_trainer,
    build_initial_models,
)
from glyphmill.operators.fleet import fit_fleet
from glyphmill.operators.models import NETWORK_SCHEMA, Model, network_to_row
from glyphmill.operators.numbering import number_rows
from glyphmill.operators.scoring import evaluate_model_rows, score_records
from glyphmill.operators.training import ShardTrainer, TrainingOptions, shuffled
from glyphmill.sources.tables import local_table
from tests import builders, serial

N_INPUTS, N_TRAIN, N_TEST = 20, 203, 31
LABELS = np.array(builders.cycle_labels(N_TRAIN + N_TEST))
PIXELS = np.array(
    [
        builders.make_digit_pixels(label, seed, N_INPUTS)
        for seed, label in enumerate(LABELS)
    ]
)
RECORDS = serial.Records(PIXELS / 255, LABELS)
TRAIN = RECORDS.cut(0, N_TRAIN)
TEST = RECORDS.cut(N_TRAIN, N_TRAIN + N_TEST)
INITIAL_NETWORK = Network.random(N_INPUTS, 4)


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (k, "train" if k < N_TRAIN else "test", bytes(pixels), label)
        for k, (pixels, label) in enumerate(zip(PIXELS.tolist(), LABELS.tolist()))
    ]
    return spark.createDataFrame(
        rows[::-1], "id bigint, split string, pixels binary, label int"
    )


@pytest.fixture(scope="module")
def splits(samples):
    return Splits.of(samples, ["id"])


def collect_final_weights(fit_result):
    return {
        model.name: model.network.weights for model in fetch_models(fit_result.models)
    }


@pytest.mark.parametrize(
    "options",
    [
        TrainingOptions(),
        TrainingOptions(broadcast_bytes=0),
        TrainingOptions(leg_bytes=1),
    ],
    ids=["broadcast", "shuffled", "in legs"],
)
def test_multi_model_fit_matches_serial_training(splits, like_a_cluster, options):
    wide_network = Network.random(N_INPUTS, 9)
    specs = [
        ModelSpec("plain", INITIAL_NETWORK),
        ModelSpec("remainder", INITIAL_NETWORK, n_shards=35, remainder="last"),
        ModelSpec("copies", wide_network, n_shards=5, copies=2, learning_rate=0.01),
        ModelSpec("too many shards", INITIAL_NETWORK, n_shards=N_TRAIN + 1),
    ]
    initial_params = serial.unflatten(INITIAL_NETWORK)
    expected = {
        "plain": serial.train(initial_params, serial.split_into_shards(TRAIN, 4), 2),
        "remainder": serial.train(
            initial_params, serial.split_into_shards(TRAIN, 35, keep_remainder=True), 2
        ),
        "copies": serial.train(
            serial.unflatten(wide_network),
            serial.split_into_shards(TRAIN.repeated(2), 5),
            2,
            rate=0.01,
        ),
    }

    fit_result = fit(splits, specs, rounds=2, options=options)
    weights = collect_final_weights(fit_result)
    history = fit_result.history.collect()
    assert weights.keys() == expected.keys()
    for name, models in expected.items():
        np.testing.assert_allclose(
            weights[name], serial.flatten(models[-1]), atol=1e-10
        )
        serial.assert_history(
            [row for row in history if row.model_name == name], models, TEST
        )
    assert {(row.model_name, row.n_train, row.n_test) for row in history} == {
        ("plain", 200, N_TEST),
        ("remainder", 203, N_TEST),
        ("copies", 405, N_TEST),
    }


def test_shuffling_is_deterministic_and_depends_on_seed(splits):
    def train(**overrides):
        fit_result = fit(
            splits,
            [ModelSpec("model", INITIAL_NETWORK)],
            2,
            replace(shuffled(), **overrides),
        )
        return collect_final_weights(fit_result)["model"]

    weights = train()
    np.testing.assert_allclose(train(broadcast_bytes=0), weights, atol=1e-12)
    assert not np.allclose(train(seed=1), weights)


def test_shuffled_training_on_sorted_classes_is_independent_of_chunking(samples):
    sorted_splits = Splits.of(
        samples.withColumn("digit", F.col("label")), ["digit", "id"]
    )
    options = TrainingOptions(batch_size=4, shuffle=True, window_batches=7)

    def train(chunk_bytes, *extra_specs):
        specs = [
            *extra_specs,
            ModelSpec("model", INITIAL_NETWORK, n_shards=2, remainder="last"),
        ]
        return collect_final_weights(
            fit(sorted_splits, specs, 2, replace(options, leg_bytes=chunk_bytes))
        )

    single_chunk_weights = train(1 << 20)["model"]
    np.testing.assert_allclose(train(1)["model"], single_chunk_weights, atol=1e-10)
    multi_model_weights = train(
        3 * 28 * N_INPUTS, ModelSpec("longer", INITIAL_NETWORK, n_shards=1)
    )
    np.testing.assert_allclose(
        multi_model_weights["model"], single_chunk_weights, atol=1e-10
    )


def test_shuffle_windows_are_batch_aligned_and_sample_shard_evenly(spark):
    shard_df = spark.range(10_007).selectExpr(
        "0 AS shard_no", "id AS position", "10007 AS shard_size"
    )
    windowed_df = TrainingOptions(shuffle=True, window_batches=32).deal_into_windows(
        shard_df
    )
    windows = (
        windowed_df.groupBy("windows_to_go").agg(F.collect_list("position")).collect()
    )
    assert [len(positions) % 32 for _, positions in sorted(windows)] == [
        10_007 % 32
    ] + [0] * 9
    for _, positions in windows:
        assert min(np.bincount(np.array(positions) // 1001)) > 90
        assert min(np.bincount(np.array(positions) % 10)) > 60


def test_setup_job_and_cache_counts_are_independent_of_chunk_count(spark, splits):
    sc = spark.sparkContext

    def count_setup_jobs_and_caches(chunk_records):
        options = TrainingOptions(batch_size=1, leg_bytes=chunk_records * N_INPUTS)
        sc.setJobGroup(f"legs of {chunk_records}", "setting up")
        with open_trainer(splits, [ModelSpec("model", INITIAL_NETWORK)], options):
            job_ids = sc.statusTracker().getJobIdsForGroup(f"legs of {chunk_records}")
            return len(job_ids), sc._jsc.getPersistentRDDs().size()

    assert count_setup_jobs_and_caches(chunk_records=25) == count_setup_jobs_and_caches(
        chunk_records=2
    )


def test_retained_rounds_count_toward_broadcast_limit(splits, monkeypatch):
    monkeypatch.delattr(ShardTrainer, "_round_by_broadcast")
    options = TrainingOptions(broadcast_bytes=INITIAL_NETWORK.weights.nbytes)
    assert (
        fit(
            splits, [ModelSpec("model", INITIAL_NETWORK, n_shards=1)], 2, options
        ).history.count()
        == 2
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_training_recovers_from_cache_eviction(spark, splits, broadcast_bytes):
    specs = [ModelSpec("model", INITIAL_NETWORK)]
    with open_trainer(
        splits, specs, TrainingOptions(broadcast_bytes=broadcast_bytes)
    ) as trainer:
        first_round_models = trainer.train_rounds(build_initial_models(splits, specs))
        spark.catalog.clearCache()
        (final_model,) = fetch_models(trainer.train_rounds(first_round_models))
    expected = serial.train(
        serial.unflatten(INITIAL_NETWORK), serial.split_into_shards(TRAIN, 4), 2
    )
    np.testing.assert_allclose(
        final_model.network.weights, serial.flatten(expected[-1]), atol=1e-10
    )


def test_fit_rejects_duplicate_model_names(splits):
    with pytest.raises(ValueError, match="name"):
        fit(
            splits,
            [ModelSpec("twin", INITIAL_NETWORK), ModelSpec("twin", INITIAL_NETWORK, 8)],
        )


@pytest.mark.parametrize("small_bytes", [0, 60 * N_INPUTS], ids=["all large", "mixed"])
def test_fit_fleet_matches_serial_for_small_and_large_models(
    spark, samples, like_a_cluster, small_bytes
):
    group_expr = "IF(id < 150 OR id > 210, 'big', IF(id < 170, 'untested', 'little'))"
    grouped_df = samples.selectExpr(
        "id", "split", "pixels AS inputs", "label", f"{group_expr} AS team"
    )
    records_df = number_rows(grouped_df, ["split", "team"], ["id"]).rows
    datasets = {
        "big": (
            serial.split_into_shards(RECORDS.cut(0, 150), 4),
            RECORDS.cut(211, 234),
        ),
        "untested": (
            serial.split_into_shards(RECORDS.cut(150, 170), 3),
            RECORDS.cut(0, 0),
        ),
        "little": (
            serial.split_into_shards(RECORDS.cut(170, 203), 1),
            RECORDS.cut(203, 211),
        ),
    }
    plans_df = spark.createDataFrame(
        [
            (
                name,
                name,
                name,
                len(shards),
                sum(map(len, shards)),
                len(test),
                0.001,
                N_INPUTS,
                4,
            )
            for name, (shards, test) in datasets.items()
        ],
        "model_name string, train_set string, test_set string, n_shards int, n_train bigint,"
        " n_test bigint, learning_rate double, n_inputs int, n_hidden int",
    )

    fit_result = fit_fleet(
        plans_df,
        records_df.filter("split = 'train'").withColumnRenamed("team", "train_set"),
        records_df.filter("split = 'test'").withColumnRenamed("team", "test_set"),
        Network.random,
        rounds=2,
        small_bytes=small_bytes,
    )
    weights = collect_final_weights(fit_result)
    history = fit_result.history.collect()
    for name, (shards, test) in datasets.items():
        models = serial.train(serial.unflatten(INITIAL_NETWORK), shards, 2)
        np.testing.assert_allclose(
            weights[name], serial.flatten(models[-1]), atol=1e-10
        )
        rows = [row for row in history if row.model_name == name]
        if len(test):
            serial.assert_history(rows, models, test)
        else:
            assert [(row.n_test, row.loss, row.accuracy) for row in rows] == [
                (0, None, None)
            ] * 2


def test_tiled_evaluation_scores_each_model_record_pair_once(spark, splits):
    networks = [Network.random(N_INPUTS, 2 + seed, seed) for seed in range(7)]
    rows = [
        network_to_row(network) | {"id": k, "split": "test"}
        for k, network in enumerate(networks)
    ]
    rows.append(
        network_to_row(INITIAL_NETWORK) | {"id": -1, "split": "without records"}
    )
    models_df = local_table(spark, rows, f"id int, split string, {NETWORK_SCHEMA}")

    metrics_df = evaluate_model_rows(
        models_df, splits.test, ["id"], ["split"], tile_models=2, tile_records=3
    )
    expected = [
        (k, N_TEST, *serial.metrics(serial.unflatten(network), TEST))
        for k, network in enumerate(networks)
    ]
    np.testing.assert_allclose(sorted(metrics_df.collect()), expected)


def test_models_exceeding_broadcast_limit_are_scored_in_batches(splits):
    models = [Model(str(seed), Network.random(N_INPUTS, 4, seed)) for seed in range(5)]
    unbatched_scores = score_records(splits.test, models).collect()
    batched_scores = score_records(
        splits.test, models, max_bytes=2 * INITIAL_NETWORK.weights.nbytes
    ).collect()
    assert len(unbatched_scores) == 5 * N_TEST
    assert sorted(batched_scores) == sorted(unbatched_scores)
