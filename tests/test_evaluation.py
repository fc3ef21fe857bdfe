"""Tests for approximate metrics, model validation and quarantine tables in the evaluation jobs."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphmill.operators.models import load_all_models, load_network
from glyphmill.plans import evaluation
from glyphmill.sources.tables import read_table
from tests import builders, serial


def test_loss_quantiles_are_within_rank_error(spark, data_dir):
    held_out = serial.table_samples(data_dir, "test")
    rows = evaluation.loss_quantiles(spark, data_dir).collect()
    n = len(held_out)
    names = sorted(
        {row["model_name"] for row in serial.read_rows(data_dir, "model_weights")}
    )
    assert sorted(row[:2] for row in rows) == list(product(names, [50, 90, 99]))
    for name in names:
        losses = np.sort(
            serial.losses(serial.load_parameters(data_dir, name), held_out)
        )
        for _, pct, n_samples, loss in (row for row in rows if row.model_name == name):
            low = math.floor((pct / 100 - 0.002) * n)
            high = math.ceil((pct / 100 + 0.002) * n)
            assert n_samples == n
            assert losses[low - 1] - 1e-6 <= loss <= losses[min(high, n) - 1] + 1e-6


def test_sampled_metrics_are_exact_when_sample_covers_split(spark, handmade):
    model = serial.load_parameters(handmade, "current")
    rows = sorted(evaluation.evaluate_sampled(spark, handmade).collect())
    assert [row.split for row in rows] == ["test", "train"]
    for split, *metrics in rows:
        samples = serial.table_samples(handmade, split)
        assert metrics == pytest.approx(
            [len(samples), len(samples), *serial.metrics(model, samples)]
        )


def test_sampled_loss_is_reproducible_and_within_sampling_error(spark, delivered):
    def estimate(seed):
        rows = evaluation.evaluate_sampled(spark, delivered, sample_size=200, seed=seed)
        return rows.filter("split = 'train'").first()

    samples = serial.table_samples(delivered, "train")
    losses = serial.losses(serial.load_parameters(delivered, "current"), samples)
    row = estimate(seed=0)
    assert (row.n_samples, row.n_scored) == (len(samples), 200)
    assert row.loss == pytest.approx(
        losses.mean(), abs=4 * losses.std() / math.sqrt(200)
    )
    assert estimate(seed=0).loss == pytest.approx(row.loss) != estimate(seed=1).loss


@pytest.mark.parametrize(
    "damage",
    [
        lambda weights: weights.filter("i != 3 OR j != 3"),
        lambda weights: weights.union(weights),
        lambda weights: weights.withColumn("i", F.col("i") + 1),
        lambda weights: weights.withColumn(
            "weight", F.expr("IF(i = 3, float('nan'), weight)")
        ),
        lambda weights: weights.filter("model_name != 'current'"),
    ],
    ids=["gap", "doubled", "shifted", "not finite", "absent"],
)
def test_rejects_corrupt_model(spark, handmade, damage):
    with pytest.raises(ValueError, match="784-50-10"):
        load_network(damage(read_table(spark, handmade, "model_weights")), "current")


def test_models_load_in_batches(spark, handmade):
    models = list(
        load_all_models(read_table(spark, handmade, "model_weights"), max_bytes=1 << 20)
    )
    assert [model.name for model in models] == [
        "blank",
        "current",
        "initial",
        "overdriven",
    ]
    for name, network, _ in models:
        expected = serial.flatten(serial.load_parameters(handmade, name))
        assert np.array_equal(network.weights, expected)


def test_hidden_size_is_inferred_per_model(spark, tmp_path):
    sizes = 25, 100
    tables = {
        name: builders.handmade_tables()[name] for name in ("images", "image_labels")
    }
    tables["idx_files"] = builders.file_rows(builders.make_pair("/train", [4]))
    tables["model_weights"] = [
        (str(size), *row)
        for size in sizes
        for row in builders.weight_rows(784, size, seed=size)
    ]
    data = builders.write_tables(tmp_path, tables)
    losses = dict(
        evaluation.evaluate(spark, data).select("model_name", "loss").collect()
    )
    for name in map(str, sizes):
        model = serial.load_parameters(data, name)
        loss, _ = serial.metrics(model, serial.table_samples(data, "test"))
        assert losses[name] == pytest.approx(loss)
        probabilities = serial.forward(
            model, serial.file_records(data, ".*images.*").features
        )[1]
        (prediction,) = evaluation.score_idx_files(spark, data, name).collect()
        assert prediction.confidence == pytest.approx(probabilities.max())


def test_predict_quarantines_invalid_images(spark, handmade, tmp_path):
    evaluation.predict(spark, handmade, output=str(tmp_path))
    quarantine = spark.read.parquet(
        str(tmp_path / "predictions" / "outcome=quarantined")
    )
    reasons = dict(quarantine.select("sample_id", "reason").collect())
    all_ids = {row["sample_id"] for row in serial.read_rows(handmade, "images")}
    assert reasons.keys() == all_ids - {
        row["sample_id"] for row in serial.usable_images(handmade)
    }
    assert [reasons[k] for k in (1000, 1001, 1004)] == [
        "no_pixels",
        "wrong_length",
        "bad_pixel",
    ]


def test_score_idx_files_reports_corrupt_files_and_shape_mismatches(
    spark, handmade, tmp_path
):
    evaluation.score_idx_files(spark, handmade, output=str(tmp_path))
    reasons = dict(spark.read.parquet(str(tmp_path / "refused_files")).collect())
    assert reasons["/cut/train-images-idx3-ubyte"] == "short_payload"
    assert reasons["/small/train-images-idx3-ubyte"] == "wrong_shape"
    assert reasons["/swapped/train-images-idx3-ubyte"] == "wrong_kind"
    assert not [path for path in reasons if path.startswith("/a/")]
