"""Full-batch training: one optimizer step per shard and round, using the whole shard's gradient.

The gradient is a sum over records, so unlike a mini-batch epoch it is order-independent. Each task
aggregates its own partition, so parallelism is not limited by the number of shards.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from glyphmill.functions.batches import as_labels, as_matrix
from glyphmill.functions.network import DEFAULT_LEARNING_RATE, Adam, Network
from glyphmill.operators.exchange import tree_sum_vectors
from glyphmill.operators.models import network_from_row, network_to_row

# Rows per matrix multiplication; small enough for their features to fit in the CPU cache.
GRADIENT_ROWS = 256


def train_full_batch(
    shards: DataFrame,
    n_shards: int,
    initial_network: Network,
    rounds: int,
    learning_rate: float = DEFAULT_LEARNING_RATE,
) -> Iterator[Network]:
    """Yield the averaged network after each round.

    ``shards`` has ``shard_no``, ``shard_size``, ``inputs`` and ``label``. Each shard takes one
    step with a new Adam optimizer; the updated weights, not the gradients, are averaged.
    """
    records = shards.select("shard_no", "shard_size", "inputs", "label").persist()
    try:
        n_tasks = records.rdd.getNumPartitions()
        network = initial_network
        for _ in range(rounds):
            network = _train_round(records, n_tasks, n_shards, network, learning_rate)
            yield network
    finally:
        records.unpersist()


def _train_round(
    records: DataFrame,
    n_tasks: int,
    n_shards: int,
    initial_network: Network,
    learning_rate: float,
) -> Network:
    broadcast_model = records.sparkSession.sparkContext.broadcast(
        network_to_row(initial_network)
    )

    def compute_partial_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        network = network_from_row(broadcast_model.value)
        gradient_sums = defaultdict(float)
        for batch in batches:
            inputs = as_matrix(batch["inputs"], network.n_inputs)
            labels = as_labels(batch["label"])
            shard_nos = batch["shard_no"].to_numpy()
            shard_sizes = batch["shard_size"].to_numpy()
            for shard_no in np.unique(shard_nos).tolist():
                indices = np.flatnonzero(shard_nos == shard_no)
                for rows in np.split(
                    indices, range(GRADIENT_ROWS, len(indices), GRADIENT_ROWS)
                ):
                    fraction = len(rows) / shard_sizes[rows[0]]
                    gradient_sums[shard_no] += fraction * network.gradient(
                        inputs[rows], labels[rows]
                    )
        partition_id = TaskContext.get().partitionId()
        for shard_no, gradient in gradient_sums.items():
            yield pa.record_batch(
                {
                    "lane": [partition_id],
                    "shard_no": [shard_no],
                    "gradient": [gradient.tobytes()],
                }
            )

    def compute_scaled_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                adam = Adam(network_from_row(broadcast_model.value), learning_rate)
                adam.step(np.frombuffer(shard["gradient"]).copy())
                weight_bytes = (adam.network.weights / n_shards).tobytes()
                yield pa.record_batch(
                    {"lane": [shard["shard_no"]], "weights": [weight_bytes]}
                )

    partials = records.mapInArrow(
        compute_partial_gradients, "lane bigint, shard_no bigint, gradient binary"
    )
    gradients = tree_sum_vectors(partials, ["shard_no"], "gradient", n_tasks)
    scaled_weights = gradients.mapInArrow(
        compute_scaled_weights, "lane bigint, weights binary"
    )
    (mean,) = tree_sum_vectors(scaled_weights, [], "weights", n_shards).collect()
    broadcast_model.destroy()
    return Network(
        initial_network.n_inputs, initial_network.n_hidden, np.frombuffer(mean.weights)
    )
