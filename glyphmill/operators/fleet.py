"""Fit many independent models, one per row of a plan table, each on its own records.

For a small model, shuffling its weights every round costs far more than training it, so a single
task runs all its rounds. Larger models are trained with their shards distributed across the
cluster. Both strategies produce the same result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.batches import ddl_to_arrow_schema, as_labels, as_matrix
from glyphmill.functions.network import Network, count_parameters
from glyphmill.operators.exchange import cogroup
from glyphmill.operators.fitting import FitResult
from glyphmill.operators.models import network_from_row, network_to_row
from glyphmill.operators.numbering import add_exclusive_prefix_sum
from glyphmill.operators.scoring import evaluate_model_rows
from glyphmill.operators.sharding import cut_into_shards, require_count
from glyphmill.operators.training import (
    DEFAULT_ROUNDS,
    EPOCH_COLUMNS,
    NO_SHUFFLE,
    MODEL_SCHEMA,
    ShardTrainer,
    TrainingOptions,
    compute_partial_mean,
    train_epochs,
)
from glyphmill.sources.scratch import materialize

# Upper limits for a small model: total record bytes, and about a second of compute per round.
SMALL_MODEL_BYTES = 16 << 20
SMALL_MODEL_WORK = 2e9

# A final model with the test metrics of all its rounds.
RESULT_SCHEMA = (
    f"{MODEL_SCHEMA},"
    " history array<struct<round_no: int, n_test: bigint, loss: double, accuracy: double>>"
)

_SETTINGS = [
    "model_name",
    "n_shards",
    "n_train",
    "learning_rate",
    "n_inputs",
    "n_hidden",
]
_HISTORY_COLUMNS = ["model_name", "round_no", "n_train", "n_test", "loss", "accuracy"]

NetworkInitializer = Callable[[int, int], Network]
Materializer = Callable[[DataFrame], DataFrame]


def work_per_round() -> Column:
    """Estimate a plan's cost as records times parameters, with one batch of overhead per shard."""
    n_parameters = count_parameters(
        F.expr("double(n_inputs)"), F.expr("double(n_hidden)")
    )
    return (
        F.expr(f"n_train + n_test + {NO_SHUFFLE.batch_size}L * n_shards") * n_parameters
    )


def fits_one_task(small_bytes: int = SMALL_MODEL_BYTES) -> Column:
    """Return whether a plan is small enough for one task to run all its rounds."""
    return (_record_bytes() <= small_bytes) & (work_per_round() <= SMALL_MODEL_WORK)


def fit_fleet(
    plans: DataFrame,
    train: DataFrame,
    test: DataFrame,
    start: NetworkInitializer,
    rounds: int = DEFAULT_ROUNDS,
    options: TrainingOptions = NO_SHUFFLE,
    small_bytes: int = SMALL_MODEL_BYTES,
    store: Materializer = materialize,
) -> FitResult:
    """Train one model for each row of ``plans`` and evaluate it after every round.

    A plan has ``model_name``, ``n_shards``, ``learning_rate``, ``n_inputs`` and ``n_hidden``, the
    join keys ``train_set`` and ``test_set``, and the counts ``n_train`` (records in shards, must be
    positive) and ``n_test``. ``train`` has ``train_set``, ``record_no``, ``n_records``, packed
    ``inputs`` and ``label``; ``test`` likewise has ``test_set``. ``start`` initializes a network
    from its layer sizes. A model without test records has null metrics.

    ``store`` writes the results (``RESULT_SCHEMA``) and reads them back. Callers that save the
    models can pass their own writer to avoid a temporary copy of all the weights.
    """
    require_count("rounds", rounds, 1)
    plans = materialize(plans.withColumn("is_small", fits_one_task(small_bytes)))
    n_large, total_small_bytes = plans.select(
        F.expr("count_if(NOT is_small)"),
        F.sum(F.when(F.col("is_small"), _record_bytes())),
    ).first()

    # Training costs far more per byte than Spark's automatic partition sizing assumes.
    cores = plans.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(2 * cores, math.ceil((total_small_bytes or 0) / SMALL_MODEL_BYTES))
    fleet = _Fleet(train, test, start, rounds, options)
    results = fleet.fit_within_tasks(plans.filter("is_small"), n_tasks)
    if n_large:
        results = results.unionByName(
            fleet.fit_across_tasks(plans.filter("NOT is_small"), cores)
        )
    results = store(results)
    history = results.selectExpr("model_name", "n_train", "inline(history)")
    return FitResult(results.drop("history"), history.select(_HISTORY_COLUMNS))


@dataclass(frozen=True)
class _Fleet:
    train: DataFrame
    test: DataFrame
    start: NetworkInitializer
    rounds: int
    options: TrainingOptions

    def fit_within_tasks(self, plans: DataFrame, n_tasks: int) -> DataFrame:
        initializer = self.start
        rounds = self.rounds
        options = self.options
        arrow_schema = ddl_to_arrow_schema(RESULT_SCHEMA)

        def fit_model(train_table: pa.Table, test_table: pa.Table) -> pa.Table:
            model = _initial_model_row(
                train_table.select(_SETTINGS)[:1].to_pylist()[0], initializer
            )
            inputs = as_matrix(test_table["inputs"], model["n_inputs"])
            labels = as_labels(test_table["label"])
            history = []
            for round_no in range(1, rounds + 1):
                model["round_no"] = round_no
                model["weights"] = compute_partial_mean(
                    model, train_epochs(train_table, model, {}, options)
                )
                metrics = {"round_no": round_no, "n_test": len(labels)}
                if len(labels):
                    predictions, losses = network_from_row(model).score(inputs, labels)
                    metrics |= {
                        "loss": losses.mean(),
                        "accuracy": (predictions == labels).mean(),
                    }
                history.append(metrics)
            return pa.Table.from_pylist([model | {"history": history}], arrow_schema)

        shards = options.deal_into_windows(self._shards(plans)).select(
            *_SETTINGS, *EPOCH_COLUMNS
        )
        test_records = self.test.join(plans, "test_set").select(
            "model_name", "inputs", "label"
        )
        partitioned = (
            df.repartition(n_tasks, "model_name") for df in (shards, test_records)
        )
        return cogroup(*partitioned, ["model_name"]).applyInArrow(
            fit_model, RESULT_SCHEMA
        )

    def fit_across_tasks(self, plans: DataFrame, n_tasks: int) -> DataFrame:
        initializer = self.start
        arrow_schema = ddl_to_arrow_schema(MODEL_SCHEMA)

        def initialize_models(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for settings in batch.to_pylist():
                    model = _initial_model_row(settings, initializer)
                    yield pa.RecordBatch.from_pylist([model], arrow_schema)

        # Assigning shards round-robin by size keeps each lane at most one shard above average load.
        sized_plans = plans.selectExpr(
            "*", "n_train DIV n_shards * n_inputs AS shard_bytes"
        )
        order_by = ["shard_bytes", "model_name"]
        plans = materialize(
            add_exclusive_prefix_sum(
                sized_plans, [], order_by, "n_shards", "first_shard"
            )
        )
        settings = plans.select(*_SETTINGS, "first_shard").repartition(
            n_tasks, "model_name"
        )
        initial_models = settings.mapInArrow(initialize_models, MODEL_SCHEMA)
        with ShardTrainer(self._shards(plans), plans, self.options) as trainer:
            trained = trainer.train_rounds(initial_models, self.rounds)

        join_keys = ["model_name", "round_no"]
        eval_models = trained.join(plans.select("model_name", "test_set"), "model_name")
        metrics = evaluate_model_rows(
            eval_models, self.test, join_keys, ["test_set"]
        ).drop("n_test")
        plan_rounds = plans.selectExpr(
            "*", f"explode(sequence(1, {self.rounds})) AS round_no"
        )
        history = (
            plan_rounds.join(metrics, join_keys, "left")
            .groupBy("model_name")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(round_no, n_test, loss, accuracy))) AS history"
                )
            )
        )
        return trained.filter(f"round_no = {self.rounds}").join(history, "model_name")

    def _shards(self, plans: DataFrame) -> DataFrame:
        return cut_into_shards(self.train.join(plans, "train_set"), "n_shards")


def _record_bytes() -> Column:
    return F.expr("(n_train + n_test) * n_inputs")


def _initial_model_row(settings: dict, start: NetworkInitializer) -> dict:
    return (
        settings
        | network_to_row(start(settings["n_inputs"], settings["n_hidden"]))
        | {"round_no": 0}
    )
