"""Distributed training by weight averaging, for any number of models at once.

In each round, every shard trains for one epoch from its model's weights with a fresh optimiser, and
the unweighted mean of the shard models becomes the new model (McDonald, Hall and Mann, 2010). The
result therefore depends on the number of shards, but not on the size of the cluster.

Records are shuffled once into *lanes*, partitions that are each processed by one task. After that
only weights are transferred, and each lane pre-aggregates its shards. If a round's weights fit a
fixed size limit, they are broadcast and collected. Otherwise they stay in DataFrames: they are
shuffled to the lanes, averaged on the executors and checkpointed.

The steps of an epoch are sequential, so a long shard is split into *legs*, segments of bounded size
that run in order and pass on the optimiser state. Only small lanes are cached and loaded in full.
For the rest, one job writes sorted files to shared storage and each task streams its file, so task
memory does not depend on the length of a leg.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.batches import (
    ddl_to_arrow_schema,
    as_labels,
    as_matrix,
    consecutive_groups,
    consecutive_streams,
    align_batches_to_groups,
)
from glyphmill.functions.network import Adam, count_parameters
from glyphmill.operators.exchange import tree_sum_vectors, replicate_rows
from glyphmill.operators.models import (
    MAX_BROADCAST_BYTES,
    NETWORK_SCHEMA,
    network_from_row,
)
from glyphmill.operators.sharding import require_count
from glyphmill.sources.filesystem import list_folder, resolve_filesystem
from glyphmill.sources.scratch import checkpoint, scratch_folder
from glyphmill.sources.tables import local_table

DEFAULT_ROUNDS = 10

# Lanes up to about this size are cached. Lanes written to files are read in READ_BYTES chunks.
CACHED_LANE_BYTES = 8 << 20
READ_BYTES = 1 << 20

# Each task that writes lanes sorts about this many bytes, or one leg of one lane.
SORT_BYTES = 64 << 20

# Schema of a model in training. ``n_train`` is the record count across its shards. ``first_shard``
# is the shard count of all preceding models, an offset used to assign shards to lanes round-robin.
MODEL_SCHEMA = (
    "model_name string, round_no int, n_shards int, first_shard bigint, n_train bigint,"
    f" learning_rate double, {NETWORK_SCHEMA}"
)
SHARD_COLUMNS = [
    "model_name",
    "first_shard",
    "shard_no",
    "position",
    "shard_size",
    "inputs",
    "label",
]

EPOCH_COLUMNS = ["shard_no", "windows_to_go", "position", "inputs", "label"]

_OPTIMISER_STATE_SCHEMA = (
    "lane int, model_name string, shard_no int, n_steps bigint, weights binary"
)

TrainedShards = Iterator[tuple[int, Adam]]
ShardFinalizer = Callable[[dict, TrainedShards], Iterable[dict]]
ModelRecords = Iterator[tuple[str, Iterator[pa.RecordBatch]]]


class SharedShardSource(NamedTuple):
    """An earlier model with identical shards, whose ``first_shard`` is lower by ``distance``."""

    model_name: str
    distance: int


@dataclass(frozen=True)
class TrainingOptions:
    """Batching, shuffling and memory settings for training.

    With ``shuffle``, a shard's records are randomly assigned to *windows* of about
    ``window_batches`` batches, and each window is reshuffled every round. Both are determined by
    ``seed``. The size limits do not affect results: ``leg_bytes`` is the approximate maximum input
    that a task reads per shard, and ``broadcast_bytes`` is the maximum size of the weights that
    may be broadcast, collected or kept in memory.
    """

    batch_size: int = 32
    shuffle: bool = False
    seed: int = 0
    window_batches: int = 256
    leg_bytes: int = 128 << 20
    broadcast_bytes: int = MAX_BROADCAST_BYTES

    def __post_init__(self):
        require_count("batch_size", self.batch_size, 1)
        require_count("window_batches", self.window_batches, 1)

    @property
    def window_records(self) -> int:
        """Records per window (one batch without shuffling). Legs split on window boundaries."""
        return self.batch_size * (self.window_batches if self.shuffle else 1)

    def deal_into_windows(self, shards: DataFrame) -> DataFrame:
        """Add ``windows_to_go``, the number of windows left in the shard after the record's own.

        Records are assigned round-robin, starting each cycle at a random window, so every window
        samples the whole shard evenly regardless of its sort order. The remainder is assigned in
        whole batches, so that only the epoch's final batch can be partial.
        """
        batch_size = f"{self.batch_size}L"
        remaining = f"(shard_size - 1) DIV {batch_size} - position DIV {batch_size}"
        if self.shuffle:
            n_windows = f"((shard_size - 1) DIV {self.window_records} + 1)"
            start = f"pmod(xxhash64({self.seed}L, shard_no, position DIV {n_windows}), {n_windows})"
            cutoff = f"shard_size - shard_size % ({n_windows} * {batch_size})"
            remaining = f"IF(position < {cutoff}, ({start} + position) % {n_windows}, {remaining})"
        return shards.withColumn("windows_to_go", F.expr(remaining))


NO_SHUFFLE = TrainingOptions()


def shuffled(seed: int = 0) -> TrainingOptions:
    """Return options that shuffle each epoch reproducibly."""
    return TrainingOptions(shuffle=True, seed=seed)


class ShardTrainer:
    """Trains models on sharded records. Use as a context manager to release its cache or files.

    ``shards`` has ``SHARD_COLUMNS``. ``models`` follows ``MODEL_SCHEMA`` and is only used here to
    size the lanes and legs. ``twins`` maps a model name to the source model whose files it reads,
    so that identical shards are sorted and stored once.
    """

    def __init__(
        self,
        shards: DataFrame,
        models: DataFrame,
        options: TrainingOptions = NO_SHUFFLE,
        twins: Mapping[str, SharedShardSource] | None = None,
    ):
        self._spark = shards.sparkSession
        self._options = options
        record_bytes = (
            "n_inputs" if dict(shards.dtypes)["inputs"] == "binary" else "8 * n_inputs"
        )
        leg_windows = (
            f"{options.leg_bytes} DIV ({options.window_records}L * {record_bytes})"
        )
        full_legs = f"least(n_shards, n_train * {record_bytes} / {options.leg_bytes})"
        sizes = models.agg(
            F.expr("count(*) AS n_models"),
            F.expr("nvl(sum(n_shards), 1) AS n_shards"),
            F.expr(
                "nvl(max(n_train DIV n_shards + n_train % n_shards), 1) AS longest_shard"
            ),
            F.expr(f"greatest(min({leg_windows}), 1) AS leg_windows"),
            F.expr(f"nvl(ceil(sum({full_legs})), 0) AS full_legs"),
            F.expr(f"nvl(max({record_bytes}), 1) AS record_bytes"),
            F.expr(
                f"nvl(max(n_train DIV n_shards * {record_bytes}), 0) AS shard_bytes"
            ),
            F.expr(f"nvl(sum(n_train * {record_bytes}), 0) AS n_bytes"),
            F.max(
                count_parameters(F.expr("bigint(n_inputs)"), F.col("n_hidden"))
            ).alias("widest"),
        ).first()

        parallelism = shards.sparkSession.sparkContext.defaultParallelism
        self._n_shards = sizes.n_shards
        self._n_lanes = min(sizes.n_shards, max(parallelism, sizes.full_legs))
        self._n_legs = math.ceil(
            sizes.longest_shard / (sizes.leg_windows * options.window_records)
        )
        model_bytes = 8 * (sizes.widest or 0)
        self._kept_bytes = sizes.n_models * model_bytes
        self._moved_bytes = (
            min(sizes.n_shards, sizes.n_models * self._n_lanes) * model_bytes
        )

        records = options.deal_into_windows(shards).selectExpr(
            self._lane("shard_no"), "model_name", *EPOCH_COLUMNS
        )
        lane_bytes = max(sizes.shard_bytes, sizes.n_bytes / self._n_lanes)
        self._cached = self._folder = self._read = None
        if self._n_legs == 1 and lane_bytes <= CACHED_LANE_BYTES:
            self._cached = self._cache(records)
        else:
            if twins:
                records = records.filter(~F.col("model_name").isin(*twins))
            self._folder = self._store(records, sizes.leg_windows, sizes.n_bytes)
            read = partial(
                _read_partition, self._folder, max(READ_BYTES // sizes.record_bytes, 1)
            )
            self._read = partial(
                _read_with_shared_shards, read, twins or {}, self._n_lanes
            )

    def __enter__(self) -> ShardTrainer:
        return self

    def __exit__(self, *_) -> None:
        if self._cached is not None:
            self._cached.unpersist()
        else:
            filesystem, path = resolve_filesystem(self._folder)
            filesystem.delete_dir(path)

    def train_rounds(self, models: DataFrame, rounds: int = 1) -> DataFrame:
        """Train for ``rounds`` rounds and return each round's models, resilient to executor loss."""
        require_count("rounds", rounds, 1)
        if self._can_broadcast(rounds):
            rows = [row.asDict() for row in models.collect()]
            history = []
            for _ in range(rounds):
                rows = self._round_by_broadcast(rows)
                history += rows
            return local_table(models.sparkSession, history, MODEL_SCHEMA)

        round_results = []
        for _ in range(rounds):
            partials = self._run_epochs(
                models, _emit_partial_mean, f"lane int, {MODEL_SCHEMA}"
            )
            models = checkpoint(
                tree_sum_vectors(partials, ["model_name"], "weights", self._n_lanes)
            )
            round_results.append(models)
        return reduce(DataFrame.union, round_results)

    def next_round(self, model: dict) -> dict:
        """Like :meth:`train_rounds`, for one round of the only model, held on the driver."""
        if self._can_broadcast(1):
            return self._round_by_broadcast([model])[0]
        return (
            self.train_rounds(local_table(self._spark, [model], MODEL_SCHEMA))
            .first()
            .asDict()
        )

    def train_shards(self, models: DataFrame) -> DataFrame:
        """Train for one epoch and return each shard's model and ``shard_no``, without averaging."""
        return checkpoint(
            self._run_epochs(
                models, _emit_shard_models, f"shard_no int, {MODEL_SCHEMA}"
            )
        )

    def average(self, shard_models: DataFrame) -> DataFrame:
        """Average the shard models from :meth:`train_shards` into the round's new models."""

        @F.arrow_udf("binary")
        def divide_vectors(vectors: pa.Array, divisors: pa.Array) -> pa.Array:
            pairs = zip(vectors.to_pylist(), divisors.to_pylist())
            return pa.array(
                [(np.frombuffer(vector) / n).tobytes() for vector, n in pairs]
            )

        lane_models = shard_models.withColumnRenamed("shard_no", "lane")
        sums = tree_sum_vectors(lane_models, ["model_name"], "weights", self._n_shards)
        return checkpoint(
            sums.withColumn("weights", divide_vectors("weights", "n_shards"))
        )

    def _can_broadcast(self, rounds: int) -> bool:
        required_bytes = max(self._moved_bytes, rounds * self._kept_bytes)
        return self._n_legs == 1 and required_bytes <= self._options.broadcast_bytes

    def _lane(self, shard_no: str) -> str:
        return f"int((first_shard + {shard_no}) % {self._n_lanes}) AS lane"

    def _cache(self, records: DataFrame) -> DataFrame:
        """Partition the records by lane id and cache them.

        Hash partitioning would put several lanes in one task and leave other tasks idle.
        """
        partitioned = (
            records.repartitionById(self._n_lanes, "lane")
            .sortWithinPartitions("lane", "model_name")
            .persist()
        )
        # The planner only uses a cache's partitioning once the cache is materialized.
        partitioned.count()
        return partitioned

    def _store(self, records: DataFrame, leg_windows: int, n_bytes: int) -> str:
        """Write a Parquet file in training order for each leg and lane, and return their folder.

        Legs are aligned to the end of the epoch: every shard finishes in the last one, and a short
        shard starts late instead of passing its state through legs in which it has no records.
        """
        folder = scratch_folder(records.sparkSession)
        partition_columns = ["legs_to_go", "lane"]
        leg_records = records.withColumn(
            "legs_to_go", F.expr(f"windows_to_go DIV {leg_windows}")
        )
        n_tasks = min(
            self._n_legs * self._n_lanes, self._n_lanes + n_bytes // SORT_BYTES
        )
        partition_id = F.expr(f"int((legs_to_go * {self._n_lanes} + lane) % {n_tasks})")
        leg_records.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            *partition_columns,
            "model_name",
            "shard_no",
            F.desc("windows_to_go"),
            "position",
        ).write.parquet(folder, partitionBy=partition_columns)
        return folder

    def _round_by_broadcast(self, rows: list[dict]) -> list[dict]:
        read, options = self._read, self._options
        models = {
            row["model_name"]: row | {"round_no": row["round_no"] + 1} for row in rows
        }
        broadcast_models = self._spark.sparkContext.broadcast(models)

        def train_groups(
            groups: Iterable[tuple], epoch_fn: Callable
        ) -> Iterator[pa.RecordBatch]:
            for name, records in groups:
                model = broadcast_models.value[name]
                partial_mean = compute_partial_mean(
                    model, epoch_fn(records, model, {}, options)
                )
                yield pa.record_batch({"model_name": [name], "weights": [partial_mean]})

        def train_cached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return train_groups(consecutive_groups(batches, "model_name"), train_epochs)

        def read_and_train(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lane in batch["id"].to_pylist():
                    yield from train_groups(read(0, lane), stream_epochs)

        lanes, train_fn = self._cached, train_cached
        if lanes is None:
            lanes = self._spark.range(0, self._n_lanes, 1, self._n_lanes)
            train_fn = read_and_train
        means = defaultdict(float)
        for name, partial_mean in lanes.mapInArrow(
            train_fn, "model_name string, weights binary"
        ).collect():
            means[name] += np.frombuffer(partial_mean)
        broadcast_models.destroy()
        return [
            model | {"weights": means[name].tobytes()} for name, model in models.items()
        ]

    def _run_epochs(
        self, models: DataFrame, finalize: ShardFinalizer, schema: str
    ) -> DataFrame:
        copies = replicate_rows(
            models, "copy_no", f"least(n_shards, {self._n_lanes})", self._n_lanes
        )
        initial_models = copies.selectExpr(
            self._lane("copy_no"), *models.columns
        ).withColumn("round_no", F.expr("round_no + 1"))
        input_states = initial_models
        for legs_to_go in range(self._n_legs - 1, 0, -1):
            optimiser_states = checkpoint(
                self._visit(
                    legs_to_go,
                    input_states,
                    _emit_optimiser_states,
                    _OPTIMISER_STATE_SCHEMA,
                )
            )
            input_states = initial_models.unionByName(
                optimiser_states, allowMissingColumns=True
            )
        return self._visit(0, input_states, finalize, schema)

    def _visit(
        self,
        legs_to_go: int,
        input_states: DataFrame,
        finalize: ShardFinalizer,
        schema: str,
    ) -> DataFrame:
        """Shuffle models and in-progress optimiser states to their lanes, and train one leg."""
        arrow_schema = ddl_to_arrow_schema(schema)
        options = self._options
        read = self._read

        def train_groups(
            groups: Iterable[tuple], states: pa.Table, epoch_fn: Callable
        ) -> pa.Table:
            rows = []
            for name, records in groups:
                state_rows = _filter_by_model(states, name).to_pylist()
                states_by_shard = {row.pop("shard_no", None): row for row in state_rows}
                model = states_by_shard.pop(None)
                rows += finalize(
                    model, epoch_fn(records, model, states_by_shard, options)
                )
            return pa.Table.from_pylist(rows, arrow_schema)

        def train_cached(records: pa.Table, states: pa.Table) -> pa.Table:
            names = records["model_name"].unique()
            groups = ((name, _filter_by_model(records, name)) for name in names)
            return train_groups(groups, states, train_epochs)

        def read_and_train(states: pa.Table) -> pa.Table:
            return train_groups(
                read(legs_to_go, states["lane"][0].as_py()), states, stream_epochs
            )

        lanes = input_states.repartitionById(self._n_lanes, "lane").groupBy("lane")
        if self._cached is None:
            return lanes.applyInArrow(read_and_train, schema)
        return (
            self._cached.groupBy("lane")
            .cogroup(lanes)
            .applyInArrow(train_cached, schema)
        )


def train_epochs(
    records: pa.Table, model: dict, handovers: dict[int, dict], options: TrainingOptions
) -> TrainedShards:
    """Train each shard in ``records`` with its own optimiser. Runs inside a task.

    ``handovers`` maps shard numbers to the optimiser state to resume from.
    """
    inputs = as_matrix(records["inputs"], model["n_inputs"])
    labels = as_labels(records["label"])
    shard_nos = records["shard_no"].to_numpy()
    windows_to_go = records["windows_to_go"].to_numpy()
    order = np.lexsort([records["position"].to_numpy(), -windows_to_go, shard_nos])
    for indices in _split_on_key_change(order, shard_nos):
        shard_no = int(shard_nos[indices[0]])
        adam = _build_optimiser(model, handovers.get(shard_no))
        for batch in _iter_batches(
            indices, windows_to_go, model["round_no"], shard_no, options
        ):
            adam.step(adam.network.gradient(inputs[batch], labels[batch]))
        yield shard_no, adam


def stream_epochs(
    records: Iterable[pa.RecordBatch],
    model: dict,
    handovers: dict[int, dict],
    options: TrainingOptions,
) -> TrainedShards:
    """Like :func:`train_epochs`, for a stream in training order. Buffers about one window."""
    for shard_no, shard in consecutive_streams(records, "shard_no"):
        adam = _build_optimiser(model, handovers.get(shard_no))
        for windows in align_batches_to_groups(shard, "windows_to_go"):
            inputs = as_matrix(windows["inputs"], model["n_inputs"])
            labels = as_labels(windows["label"])
            indices = np.arange(len(windows))
            windows_to_go = windows["windows_to_go"].to_numpy()
            for batch in _iter_batches(
                indices, windows_to_go, model["round_no"], shard_no, options
            ):
                adam.step(adam.network.gradient(inputs[batch], labels[batch]))
        yield shard_no, adam


def compute_partial_mean(model: dict, trained: TrainedShards) -> bytes:
    """Sum the given shards' weights and divide by the model's total shard count."""
    return (
        sum(adam.network.weights for _, adam in trained) / model["n_shards"]
    ).tobytes()


def _read_partition(
    folder: str, n_rows: int, legs_to_go: int, lane: int
) -> ModelRecords:
    """Stream one leg of a stored lane, grouped by model name, ``n_rows`` records at a time."""
    partition_dir = f"{folder}/legs_to_go={legs_to_go}/lane={lane}"

    def read_batches() -> Iterator[pa.RecordBatch]:
        # One task wrote this partition, so its file names differ only in a variable-width counter.
        names = [file.base_name for file in list_folder(partition_dir)]
        for name in sorted(names, key=lambda name: (len(name), name)):
            if name.startswith("part-"):
                filesystem, path = resolve_filesystem(f"{partition_dir}/{name}")
                with pq.ParquetFile(
                    path,
                    filesystem=filesystem,
                    buffer_size=READ_BYTES,
                    pre_buffer=False,
                ) as file:
                    yield from file.iter_batches(n_rows, use_threads=False)

    return consecutive_streams(read_batches(), "model_name")


def _read_with_shared_shards(
    read: Callable,
    twins: Mapping[str, SharedShardSource],
    n_lanes: int,
    legs_to_go: int,
    lane: int,
) -> ModelRecords:
    """Yield a lane's stored records, then its shared shards from their source models' lanes."""
    yield from read(legs_to_go, lane)
    for name, source in twins.items():
        for stored_name, records in read(
            legs_to_go, (lane - source.distance) % n_lanes
        ):
            if stored_name == source.model_name:
                yield name, records


def _filter_by_model(rows: pa.Table, name: str | pa.Scalar) -> pa.Table:
    return rows.filter(pc.equal(rows["model_name"], name))


def _build_optimiser(model: dict, saved_state: dict | None) -> Adam:
    adam = Adam(network_from_row(model), model["learning_rate"])
    if saved_state is not None:
        adam.restore(saved_state["weights"], saved_state["n_steps"])
    return adam


def _iter_batches(
    rows: np.ndarray,
    windows_to_go: np.ndarray,
    round_no: int,
    shard_no: int,
    options: TrainingOptions,
) -> Iterator[np.ndarray]:
    """Yield this round's batches of indices. ``rows`` must cover complete windows of one shard."""
    if options.shuffle:
        for window in _split_on_key_change(rows, windows_to_go):
            seed = [options.seed, round_no, shard_no, windows_to_go[window[0]]]
            np.random.default_rng(seed).shuffle(window)
    for start in range(0, len(rows), options.batch_size):
        yield rows[start : start + options.batch_size]


def _emit_partial_mean(model: dict, trained: TrainedShards) -> Iterator[dict]:
    yield model | {"weights": compute_partial_mean(model, trained)}


def _emit_shard_models(model: dict, trained: TrainedShards) -> Iterator[dict]:
    for shard_no, adam in trained:
        yield model | {"shard_no": shard_no, "weights": adam.network.weights.tobytes()}


def _emit_optimiser_states(model: dict, trained: TrainedShards) -> Iterator[dict]:
    for shard_no, adam in trained:
        state = {"n_steps": adam.n_steps, "weights": adam.state.tobytes()}
        yield model | state | {"shard_no": shard_no}


def _split_on_key_change(rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Split ``rows`` into views, one per run of consecutive equal keys."""
    return np.split(rows, np.flatnonzero(np.diff(keys[rows])) + 1)
