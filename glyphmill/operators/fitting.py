"""Fit one model, or a few variants of it, on one training set and follow its test metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.labels import N_CLASSES
from glyphmill.functions.network import DEFAULT_LEARNING_RATE, Network
from glyphmill.operators.metrics import loss_and_accuracy
from glyphmill.operators.models import (
    Model,
    network_from_row,
    network_to_row,
    to_stored_weights,
)
from glyphmill.operators.numbering import number_rows
from glyphmill.operators.samples import SPLITS
from glyphmill.operators.scoring import score_records
from glyphmill.operators.sharding import (
    DEFAULT_SHARDS,
    Remainder,
    cut_into_shards,
    repeat_records,
    require_count,
)
from glyphmill.operators.training import (
    DEFAULT_ROUNDS,
    NO_SHUFFLE,
    MODEL_SCHEMA,
    SHARD_COLUMNS,
    ShardTrainer,
    TrainingOptions,
    SharedShardSource,
)
from glyphmill.sources.tables import local_table, table_path, write_table

HISTORY_SCHEMA = "model_name string, round_no int, n_train bigint, n_test bigint, loss double, accuracy double"


@dataclass(frozen=True)
class Splits:
    """Training and test records, each with ``record_no``, ``n_records``, ``inputs``, ``label``."""

    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int

    @classmethod
    def of(
        cls, records: DataFrame, order: Sequence[str], inputs: str = "pixels"
    ) -> Splits:
        """Number the records of ``split`` 'train' and 'test' in the given order, and count them."""
        selected = records.selectExpr("split", *order, f"{inputs} AS inputs", "label")
        numbered = number_rows(
            selected.filter(F.col("split").isin(*SPLITS)), ["split"], order
        )
        sizes = dict(numbered.sizes.collect())
        train = numbered.rows.filter("split = 'train'")
        test = numbered.rows.filter("split = 'test'")
        return cls(train, test, sizes.get("train", 0), sizes.get("test", 0))


@dataclass(frozen=True)
class ModelSpec:
    """One model to train: where it starts, and how the training split is laid out for it."""

    name: str
    start: Network
    n_shards: int = DEFAULT_SHARDS
    remainder: Remainder = "drop"
    copies: int = 1
    learning_rate: float = DEFAULT_LEARNING_RATE

    def __post_init__(self):
        require_count("n_shards", self.n_shards, 1)
        require_count("copies", self.copies, 0)

    def count_records(self, splits: Splits) -> int:
        """How many records the shards hold; 0 if there are too few to fill them."""
        available = splits.n_train * self.copies
        if available < self.n_shards:
            return 0
        return (
            available - available % self.n_shards
            if self.remainder == "drop"
            else available
        )

    def shards(self, splits: Splits, first_shard: int = 0) -> DataFrame:
        """The training split, repeated and cut as this recipe says."""
        records = repeat_records(splits.train, self.copies)
        owner = {"model_name": F.lit(self.name), "first_shard": F.lit(first_shard)}
        shards = cut_into_shards(records, self.n_shards, self.remainder)
        return shards.withColumns(owner).select(SHARD_COLUMNS)

    def model_row(self, splits: Splits, first_shard: int, round_no: int) -> dict:
        """The starting model, following ``MODEL_SCHEMA``."""
        return network_to_row(self.start) | {
            "model_name": self.name,
            "round_no": round_no,
            "n_shards": self.n_shards,
            "first_shard": first_shard,
            "n_train": self.count_records(splits),
            "learning_rate": self.learning_rate,
        }


@dataclass(frozen=True)
class FitResult:
    """The final ``models`` (``MODEL_SCHEMA``) and their ``history`` (``HISTORY_SCHEMA``)."""

    models: DataFrame
    history: DataFrame

    def summary(self) -> DataFrame:
        """Each model's layer sizes and settings, with the metrics of its last round."""
        settings = self.models.drop("weights", "first_shard")
        described = settings.withColumn("n_classes", F.lit(N_CLASSES))
        return described.join(
            self.history.drop("n_train"), ["model_name", "round_no"], "left"
        )

    def save(
        self, output: str, write: Callable[[DataFrame, str], DataFrame] = write_table
    ) -> FitResult:
        """Write ``model_weights.parquet``, ``history`` and ``summary``; read the history back."""
        write(to_stored_weights(self.models), table_path(output, "model_weights"))
        saved = FitResult(self.models, write(self.history, f"{output}/history"))
        write(saved.summary(), f"{output}/summary")
        return saved


def fit(
    splits: Splits,
    recipes: Sequence[ModelSpec],
    rounds: int = DEFAULT_ROUNDS,
    options: TrainingOptions = NO_SHUFFLE,
    report_start: bool = False,
) -> FitResult:
    """Train all recipes side by side, so that they share the jobs of each round.

    A recipe with more shards than records is left out. The history has no rows without test
    records; ``report_start`` adds the starting models to it as round 0.
    """
    start = build_initial_models(splits, recipes)
    with open_trainer(splits, recipes, options) as trainer:
        trained = trainer.train_rounds(start, rounds)
    reported = fetch_models(start.union(trained) if report_start else trained)
    return FitResult(
        trained.filter(f"round_no = {rounds}"),
        evaluate_history(splits, recipes, reported),
    )


def build_initial_models(
    splits: Splits, recipes: Sequence[ModelSpec], round_no: int = 0
) -> DataFrame:
    """One model row for each recipe that has enough records."""
    if len({recipe.name for recipe in recipes}) < len(recipes):
        raise ValueError("every recipe needs a name of its own")
    rows = [
        recipe.model_row(splits, first, round_no)
        for recipe, first in _assign_shard_offsets(recipes)
    ]
    trainable = [row for row in rows if row["n_train"]]
    return local_table(splits.train.sparkSession, trainable, MODEL_SCHEMA)


def open_trainer(
    splits: Splits, recipes: Sequence[ModelSpec], options: TrainingOptions = NO_SHUFFLE
) -> ShardTrainer:
    """Place the shards of all recipes for training."""
    shards = [
        recipe.shards(splits, first) for recipe, first in _assign_shard_offsets(recipes)
    ]
    models = build_initial_models(splits, recipes)
    return ShardTrainer(
        reduce(DataFrame.union, shards),
        models,
        options,
        _find_shared_shard_layouts(recipes),
    )


def fetch_models(models: DataFrame) -> Iterator[Model]:
    """Model rows as objects. There is one per recipe and round, however large the data."""
    for row in models.collect():
        yield Model(row.model_name, network_from_row(row), row.round_no)


def evaluate_history(
    splits: Splits, recipes: Sequence[ModelSpec], models: Iterable[Model]
) -> DataFrame:
    """Test the models of many rounds in a single pass over the test split."""
    metrics = loss_and_accuracy(
        score_records(splits.test, models), ["model_name", "round_no"]
    )
    n_train = F.map_from_arrays(
        F.lit([recipe.name for recipe in recipes]),
        F.lit([recipe.count_records(splits) for recipe in recipes]),
    )
    return metrics.sortWithinPartitions("model_name", "round_no").select(
        "model_name",
        "round_no",
        n_train[F.col("model_name")].cast("bigint").alias("n_train"),
        F.col("n_samples").alias("n_test"),
        "loss",
        "accuracy",
    )


def _assign_shard_offsets(
    recipes: Sequence[ModelSpec],
) -> Iterator[tuple[ModelSpec, int]]:
    """Large networks get the first lanes, so that the longest tasks of a round start first."""
    recipes = sorted(recipes, key=lambda recipe: -recipe.start.weights.size)
    return zip(recipes, accumulate((recipe.n_shards for recipe in recipes), initial=0))


def _find_shared_shard_layouts(
    recipes: Sequence[ModelSpec],
) -> dict[str, SharedShardSource]:
    """For each recipe that cuts the same shards as an earlier one, the first of those."""
    owners, twins = {}, {}
    for recipe, first in _assign_shard_offsets(recipes):
        layout = recipe.n_shards, recipe.remainder, recipe.copies
        owner, owners_first = owners.setdefault(layout, (recipe.name, first))
        if owner != recipe.name:
            twins[recipe.name] = SharedShardSource(owner, first - owners_first)
    return twins
