"""Jobs that train on the sample tables, with samples ordered by id."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.labels import is_valid_label
from glyphmill.functions.network import (
    DEFAULT_HIDDEN,
    DEFAULT_LEARNING_RATE,
    Network,
    count_parameters,
    parameter_keys,
)
from glyphmill.functions.pixels import is_digit_image
from glyphmill.operators.fitting import (
    FitResult,
    ModelSpec,
    Splits,
    fit,
    evaluate_history,
    open_trainer,
    build_initial_models,
)
from glyphmill.operators.fleet import fit_fleet
from glyphmill.operators.full_batch import train_full_batch
from glyphmill.operators.models import (
    INITIAL_MODEL,
    SERVING_MODEL,
    TRAINED_MODEL,
    Model,
    load_stored_network,
    to_weights_table,
)
from glyphmill.operators.numbering import number_rows
from glyphmill.operators.packing import pack_pixels
from glyphmill.operators.samples import SPLITS, build_packed_samples, join_labels
from glyphmill.operators.scoring import classify, evaluate_model_rows
from glyphmill.operators.sharding import DEFAULT_SHARDS, require_count
from glyphmill.operators.training import DEFAULT_ROUNDS, shuffled
from glyphmill.sources.scratch import materialize, output_folder
from glyphmill.sources.tables import read_images_and_labels, read_table, write_table


def train_shards(
    spark: SparkSession, data_dir: str, n_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Train one epoch on each shard from the stored initial model, and return all shard models."""
    spec = ModelSpec(
        TRAINED_MODEL, load_stored_network(spark, data_dir, INITIAL_MODEL), n_shards
    )
    models = _train_shard_models(
        Splits.of(_load_samples(spark, data_dir, ["train"]), ["sample_id"]), spec
    )
    models_with_counts = models.withColumn("n_samples", F.expr("n_train DIV n_shards"))
    return to_weights_table(models_with_counts, ["shard_no", "n_samples"]).select(
        "shard_no", "layer", "i", "j", "n_samples", "weight"
    )


def validate_trained_shards(
    spark: SparkSession,
    data_dir: str,
    model: str = INITIAL_MODEL,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Train one epoch on each shard, and evaluate its model on that shard and on the test split.

    A model that performs much better on its own shard than on the test split indicates an
    unrepresentative shard, which will bias the average. Returns no rows if the test split is empty.
    """
    spec = ModelSpec(model, load_stored_network(spark, data_dir, model), n_shards)
    splits = _load_splits(spark, data_dir)
    models = materialize(
        _train_shard_models(splits, spec).withColumn("split", F.lit("test"))
    )
    shards = spec.shards(splits).withColumnRenamed("position", "record_no")
    train_metrics = evaluate_model_rows(models, shards, ["shard_no"], on=["shard_no"])
    test_metrics = evaluate_model_rows(models, splits.test, ["shard_no"], on=["split"])
    return train_metrics.toDF(
        "shard_no", "n_train", "train_loss", "train_accuracy"
    ).join(
        test_metrics.toDF("shard_no", "n_test", "test_loss", "test_accuracy"),
        "shard_no",
    )


def fit_averaged(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Train reproducibly from the stored initial model, and return each round's test metrics."""
    spec = ModelSpec(
        TRAINED_MODEL, load_stored_network(spark, data_dir, INITIAL_MODEL), n_shards
    )
    fit_result = fit(_load_splits(spark, data_dir), [spec], rounds)
    return fit_result.save(output_folder(spark, output, "fit")).history.drop(
        "model_name"
    )


def fit_full_batch(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Train with one full-batch step per round, so record order within a shard has no effect."""
    require_count("rounds", rounds, 1)
    spec = ModelSpec(
        TRAINED_MODEL, load_stored_network(spark, data_dir, INITIAL_MODEL), n_shards
    )
    splits = _load_splits(spark, data_dir)
    models = []
    if spec.count_records(splits):
        networks = train_full_batch(spec.shards(splits), n_shards, spec.start, rounds)
        models = [
            Model(spec.name, network, round_no)
            for round_no, network in enumerate(networks, 1)
        ]
    final_specs = [
        ModelSpec(model.name, model.network, n_shards) for model in models[-1:]
    ]
    fit_result = FitResult(
        build_initial_models(splits, final_specs, rounds),
        evaluate_history(splits, [spec], models),
    )
    history = fit_result.save(output_folder(spark, output, "fit-full-batch")).history
    return history.select("round_no", "loss", "accuracy")


def fit_warm_start(
    spark: SparkSession,
    data_dir: str,
    model: str = SERVING_MODEL,
    n_shards: int = 64,
    rounds: int = DEFAULT_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Continue training a stored model on all samples; round 0 reports its baseline metrics.

    The result is saved as ``<model>_continued``, leaving the original model unchanged.
    """
    spec = ModelSpec(
        f"{model}_continued",
        load_stored_network(spark, data_dir, model),
        n_shards,
        "last",
    )
    fit_result = fit(_load_splits(spark, data_dir), [spec], rounds, report_start=True)
    history = fit_result.save(output_folder(spark, output, "fit-warm")).history
    return history.select("round_no", "n_train", "loss", "accuracy")


def fit_per_dataset(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Train one classifier per dataset, named by dataset id, and return their final metrics."""
    require_count("n_shards", n_shards, 1)
    initial_network = load_stored_network(spark, data_dir, INITIAL_MODEL)
    samples = _load_samples(spark, data_dir, SPLITS, "dataset_id").withColumnRenamed(
        "pixels", "inputs"
    )
    records, split_sizes = number_rows(samples, ["split", "dataset_id"], ["sample_id"])
    dataset_sizes = split_sizes.groupBy("dataset_id").agg(
        F.expr(
            f"sum(IF(split = 'train', n_records - n_records % {n_shards}, 0)) AS n_train"
        ),
        F.expr("sum(IF(split = 'test', n_records, 0)) AS n_test"),
    )
    plans = dataset_sizes.filter("n_train > 0").selectExpr(
        "string(dataset_id) AS model_name",
        "dataset_id AS train_set",
        "dataset_id AS test_set",
        "n_train",
        "n_test",
        f"{n_shards} AS n_shards",
        f"{DEFAULT_LEARNING_RATE}D AS learning_rate",
        f"{initial_network.n_inputs} AS n_inputs",
        f"{initial_network.n_hidden} AS n_hidden",
    )
    train = records.filter("split = 'train'").withColumnRenamed(
        "dataset_id", "train_set"
    )
    test = records.filter("split = 'test'").withColumnRenamed("dataset_id", "test_set")
    fit_result = fit_fleet(plans, train, test, lambda *_: initial_network, rounds)
    history = fit_result.save(output_folder(spark, output, "fit-per-dataset")).history
    return history.filter(F.col("round_no") == rounds).selectExpr(
        "bigint(model_name) AS dataset_id", "n_train", "n_test", "loss", "accuracy"
    )


def sweep_shard_counts(
    spark: SparkSession,
    data_dir: str,
    shard_counts: Sequence[int] = (4, 16, 64, 256),
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Compare model quality across shard counts, using the same data and initial model."""
    initial_network = load_stored_network(spark, data_dir, INITIAL_MODEL)
    specs = [
        ModelSpec(str(n_shards), initial_network, n_shards) for n_shards in shard_counts
    ]
    return fit(_load_splits(spark, data_dir), specs, rounds).history.selectExpr(
        "int(model_name) AS n_shards", "round_no", "n_train", "loss", "accuracy"
    )


def sweep_scale_factors(
    spark: SparkSession,
    data_dir: str,
    scales: Sequence[int] = (1, 2, 3),
    n_shards: int = 16,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Compare training on one or more copies of the training table, without scaled-up files."""
    initial_network = load_stored_network(spark, data_dir, INITIAL_MODEL)
    specs = [
        ModelSpec(str(scale), initial_network, n_shards, copies=scale)
        for scale in scales
    ]
    return fit(_load_splits(spark, data_dir), specs, rounds).history.selectExpr(
        "int(model_name) AS scale_factor", "round_no", "n_train", "loss", "accuracy"
    )


def sweep_training_options(
    spark: SparkSession,
    data_dir: str,
    hidden_sizes: Sequence[int] = (25, 50, 100),
    learning_rates: Sequence[float] = (0.001, 0.01),
    rounds: int = DEFAULT_ROUNDS,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Run a grid search over hidden layer sizes and learning rates, and return final metrics."""
    initial_networks = [
        Network.random(n_hidden=size, seed=seed) for size in hidden_sizes
    ]
    specs = [
        ModelSpec(f"hidden_{network.n_hidden}_rate_{rate}", network, learning_rate=rate)
        for network, rate in product(initial_networks, learning_rates)
    ]
    fit_result = fit(_load_splits(spark, data_dir), specs, rounds, shuffled(seed))
    summary = fit_result.save(output_folder(spark, output, "sweep-options")).summary()
    n_parameters = count_parameters(F.col("n_inputs").cast("bigint"), F.col("n_hidden"))
    metrics = summary.filter("n_test > 0").withColumn("n_parameters", n_parameters)
    return metrics.select(
        "n_hidden", "learning_rate", "n_parameters", "n_test", "loss", "accuracy"
    )


def fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Train and save a classifier, then reload it to classify images outside the training set."""
    spec = ModelSpec(TRAINED_MODEL, Network.random(seed=seed), n_shards)
    output = output_folder(spark, output, "fit-and-predict")
    raw_images, labels = read_images_and_labels(spark, data_dir)
    valid_images = raw_images.filter(is_digit_image()).select(
        "sample_id", "split", "pixels"
    )
    images = materialize(join_labels(pack_pixels(valid_images), labels, "left"))
    splits = Splits.of(images.filter(is_valid_label()), ["sample_id"])
    if not spec.count_records(splits):
        return spark.createDataFrame(
            [], "sample_id bigint, prediction int, confidence double"
        )
    fit(splits, [spec], rounds, shuffled(seed)).save(output)

    unseen_images = images.filter(
        ~(F.col("split").eqNullSafe("train") & is_valid_label())
    )
    stored_network = load_stored_network(spark, output, spec.name)
    predictions = classify(
        unseen_images.select("sample_id", "pixels"), stored_network
    ).drop("probability")
    return write_table(predictions, f"{output}/predictions")


def fit_vector_classifier(
    spark: SparkSession,
    data_dir: str,
    n_inputs: int = 64,
    n_shards: int = DEFAULT_SHARDS,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Train a classifier on the labelled vectors in ``embeddings``, holding out every fifth id."""
    all_finite = "forall(embedding, value -> abs(value) < double('inf'))"
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(f"size(embedding) = {n_inputs} AND {all_finite}")
        .filter(is_valid_label())
        .withColumn("split", F.expr("IF(pmod(vec_id, 5) = 4, 'test', 'train')"))
    )
    spec = ModelSpec(
        TRAINED_MODEL, build_deterministic_network(n_inputs, DEFAULT_HIDDEN), n_shards
    )
    history = fit(Splits.of(vectors, ["vec_id"], "embedding"), [spec], rounds).history
    return history.select("round_no", "loss", "accuracy")


def build_deterministic_network(n_inputs: int, n_hidden: int) -> Network:
    """Initialize a network from a fixed formula, so any tool can reproduce it without an RNG."""
    layer, i, j = parameter_keys(n_inputs, n_hidden)
    kernel = ((31 * i + 17 * j + 7 * layer) % 101 - 50) / 500
    return Network(n_inputs, n_hidden, np.where(i < 0, 0.0, kernel))


def _train_shard_models(splits: Splits, spec: ModelSpec) -> DataFrame:
    with open_trainer(splits, [spec]) as trainer:
        return trainer.train_shards(build_initial_models(splits, [spec]))


def _load_samples(
    spark: SparkSession, data_dir: str, splits: Sequence[str], *columns: str
) -> DataFrame:
    return build_packed_samples(
        *read_images_and_labels(spark, data_dir, splits), "split", *columns
    )


def _load_splits(spark: SparkSession, data_dir: str) -> Splits:
    return Splits.of(_load_samples(spark, data_dir, SPLITS), ["sample_id"])
