"""Test jobs that train from the sample tables against serial training or held-out accuracy."""

import numpy as np
import pytest

from glyphmill.plans import table_training
from tests import builders, serial


@pytest.fixture(scope="module")
def train(handmade):
    return serial.table_samples(handmade, "train")


@pytest.fixture(scope="module")
def held_out(handmade):
    return serial.table_samples(handmade, "test")


@pytest.fixture(scope="module")
def initial(handmade):
    return serial.load_parameters(handmade, "initial")


def assert_stored_model_matches(output, model_name, expected):
    stored = serial.load_parameters(output, model_name)
    np.testing.assert_allclose(
        serial.flatten(stored), serial.flatten(expected), atol=1e-7
    )


def test_train_shards(spark, handmade, train, initial):
    rows = table_training.train_shards(spark, handmade).toArrow().to_pylist()
    assert len(rows) == 4 * 39_760
    assert {row["n_samples"] for row in rows} == {len(train) // 4}
    for shard_no, shard in enumerate(serial.split_into_shards(train, 4)):
        model = serial.parameters_from_rows(
            [row for row in rows if row["shard_no"] == shard_no]
        )
        expected = serial.train_epoch(initial, shard)
        np.testing.assert_allclose(
            serial.flatten(model), serial.flatten(expected), atol=1e-10
        )


def test_validate_trained_shards(spark, handmade, train, held_out, initial):
    expected = []
    for shard_no, shard in enumerate(serial.split_into_shards(train, 4)):
        model = serial.train_epoch(initial, shard)
        train_metrics = serial.metrics(model, shard)
        test_metrics = serial.metrics(model, held_out)
        expected.append(
            (shard_no, len(shard), *train_metrics, len(held_out), *test_metrics)
        )
    rows = table_training.validate_trained_shards(spark, handmade).collect()
    np.testing.assert_allclose(sorted(rows), expected)


def test_fit_averaged_over_ten_rounds(spark, data_dir, tmp_path):
    train, held_out = (
        serial.table_samples(data_dir, split) for split in ("train", "test")
    )
    models = serial.train(
        serial.load_parameters(data_dir, "initial"),
        serial.split_into_shards(train, 4),
        10,
    )

    rows = table_training.fit_averaged(spark, data_dir, output=str(tmp_path)).collect()
    serial.assert_history(rows, models, held_out)
    assert {(row.n_train, row.n_test) for row in rows} == {
        (len(train) // 4 * 4, len(held_out))
    }
    assert_stored_model_matches(tmp_path, "trained", models[-1])


def test_fit_full_batch(
    spark, handmade, like_a_cluster, train, held_out, initial, tmp_path
):
    models = serial.train(
        initial, serial.split_into_shards(train, 4), 3, batch_size=None
    )
    rows = table_training.fit_full_batch(
        spark, handmade, rounds=3, output=str(tmp_path)
    ).collect()
    serial.assert_history(rows, models, held_out)
    assert_stored_model_matches(tmp_path, "trained", models[-1])


def test_fit_warm_start(spark, handmade, train, held_out, tmp_path):
    current = serial.load_parameters(handmade, "current")
    models = serial.train(
        current, serial.split_into_shards(train, 64, keep_remainder=True), 2
    )
    rows = table_training.fit_warm_start(
        spark, handmade, rounds=2, output=str(tmp_path)
    ).collect()
    serial.assert_history(rows, [current, *models], held_out)
    assert sorted((row.round_no, row.n_train) for row in rows) == [
        (k, len(train)) for k in range(3)
    ]
    assert_stored_model_matches(tmp_path, "current_continued", models[-1])


def test_fit_per_dataset(spark, handmade, initial, tmp_path):
    rows = table_training.fit_per_dataset(
        spark, handmade, rounds=2, output=str(tmp_path)
    ).collect()
    assert sorted(row.dataset_id for row in rows) == [-4, 1, 2]
    for dataset_id, n_train, n_test, *metrics in rows:
        train = serial.table_samples(handmade, "train", dataset_id)
        held_out = serial.table_samples(handmade, "test", dataset_id)
        model = serial.train(initial, serial.split_into_shards(train, 4), 2)[-1]
        assert (n_train, n_test) == (len(train) // 4 * 4, len(held_out))
        assert metrics == (
            pytest.approx(serial.metrics(model, held_out)) if n_test else [None, None]
        )
        assert_stored_model_matches(tmp_path, str(dataset_id), model)


def test_sweep_shard_counts_skips_counts_exceeding_sample_count(
    spark, handmade, train, held_out, initial
):
    rows = table_training.sweep_shard_counts(spark, handmade, rounds=2).collect()
    shard_counts = 4, 16, 64
    assert {(row.n_shards, row.n_train) for row in rows} == {
        (n, len(train) // n * n) for n in shard_counts
    }
    for n_shards in shard_counts:
        models = serial.train(initial, serial.split_into_shards(train, n_shards), 2)
        serial.assert_history(
            [row for row in rows if row.n_shards == n_shards], models, held_out
        )


def test_sweep_scale_factors(spark, handmade, train, held_out, initial):
    rows = table_training.sweep_scale_factors(spark, handmade, rounds=2).collect()
    for scale in 1, 2, 3:
        scale_rows = [row for row in rows if row.scale_factor == scale]
        models = serial.train(
            initial, serial.split_into_shards(train.repeated(scale), 16), 2
        )
        serial.assert_history(scale_rows, models, held_out)
        assert {row.n_train for row in scale_rows} == {scale * len(train) // 16 * 16}


def test_sweep_training_options_learns_with_every_combination(
    spark, data_dir, tmp_path
):
    rows = table_training.sweep_training_options(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    held_out = serial.table_samples(data_dir, "test")
    assert sorted(row[:4] for row in rows) == [
        (n_hidden, learning_rate, 795 * n_hidden + 10, len(held_out))
        for n_hidden in (25, 50, 100)
        for learning_rate in (0.001, 0.01)
    ]
    for row in rows:
        stored = serial.load_parameters(
            tmp_path, f"hidden_{row.n_hidden}_rate_{row.learning_rate}"
        )
        assert (row.loss, row.accuracy) == pytest.approx(
            serial.metrics(stored, held_out)
        )
        assert row.accuracy > 0.7


def test_fit_and_predict_classifies_all_unseen_images_with_stored_model(
    spark, data_dir, tmp_path
):
    rows = table_training.fit_and_predict(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    labels = {
        row["sample_id"]: row["label"]
        for row in serial.read_rows(data_dir, "image_labels")
    }
    unseen_images = {
        image["sample_id"]: image["pixels"]
        for image in serial.usable_images(data_dir)
        if image["split"] != "train" or labels.get(image["sample_id"]) not in range(10)
    }
    assert sorted(row.sample_id for row in rows) == sorted(unseen_images)

    features = np.array([unseen_images[row.sample_id] for row in rows]) / 255
    _, probabilities = serial.forward(
        serial.load_parameters(tmp_path, "trained"), features
    )
    assert [row.prediction for row in rows] == probabilities.argmax(axis=1).tolist()
    np.testing.assert_allclose(
        [row.confidence for row in rows], probabilities.max(axis=1)
    )
    labelled_rows = [row for row in rows if labels.get(row.sample_id) in range(10)]
    assert (
        np.mean([row.prediction == labels[row.sample_id] for row in labelled_rows])
        > 0.8
    )


def test_fit_vector_classifier(spark, handmade):
    valid_rows = builders.handmade_tables()["embeddings"][:200]
    ids, vectors, labels = (np.array(column) for column in zip(*valid_rows))
    vectors = vectors.astype(np.float32).astype(np.float64)
    is_test = ids % 5 == 4

    def init_kernel(layer, shape):
        return np.fromfunction(
            lambda i, j: ((31 * i + 17 * j + 7 * layer) % 101 - 50) / 500, shape
        )

    initial_params = [
        init_kernel(1, (64, 50)),
        np.zeros(50),
        init_kernel(2, (50, 10)),
        np.zeros(10),
    ]
    shards = serial.split_into_shards(
        serial.Records(vectors[~is_test], labels[~is_test]), 4
    )
    rows = table_training.fit_vector_classifier(spark, handmade).collect()
    held_out = serial.Records(vectors[is_test], labels[is_test])
    serial.assert_history(rows, serial.train(initial_params, shards, 10), held_out)
