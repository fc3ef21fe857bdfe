"""Load models and convert between their three representations.

A *weights table* has one row per parameter, ``(layer, i, j, weight)``, and is used for storage and
SQL queries. A *model row* has ``n_inputs``, ``n_hidden`` and all ``weights`` as one vector of
doubles, and is shuffled during training. A :class:`Model` is a Python object that can be broadcast.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.batches import as_binary, as_ragged
from glyphmill.functions.labels import N_CLASSES
from glyphmill.functions.network import (
    DEFAULT_HIDDEN,
    Network,
    count_parameters,
    parameter_keys,
)
from glyphmill.functions.pixels import DIGIT_PIXELS
from glyphmill.sources.tables import read_table

SERVING_MODEL = "current"
INITIAL_MODEL = "initial"
TRAINED_MODEL = "trained"

NETWORK_COLUMNS = ["n_inputs", "n_hidden", "weights"]
NETWORK_SCHEMA = "n_inputs int, n_hidden int, weights binary"

MAX_BROADCAST_BYTES = 64 << 20


class Model(NamedTuple):
    """A named snapshot of a network after a given number of training rounds."""

    name: str
    network: Network
    round_no: int = 0


def network_from_row(row: Mapping) -> Network:
    """Deserialize a network from a model row."""
    return Network(row["n_inputs"], row["n_hidden"], np.frombuffer(row["weights"]))


def network_to_row(network: Network) -> dict:
    """Serialize a network to the columns of a model row."""
    layer_sizes = {"n_inputs": network.n_inputs, "n_hidden": network.n_hidden}
    return layer_sizes | {"weights": network.weights.tobytes()}


def load_network(
    weights: DataFrame, name: str, n_inputs: int = DIGIT_PIXELS
) -> Network:
    """Load and validate one model from a weights table, inferring its hidden size."""
    return _build_network(_collect_weights(weights, [name]), name, n_inputs)


def load_stored_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Load a digit classifier from ``model_weights`` in a data or job output directory."""
    return load_network(read_table(spark, data_dir, "model_weights"), name)


def load_all_models(
    weights: DataFrame,
    n_inputs: int = DIGIT_PIXELS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> Iterator[Model]:
    """Load and validate every model in a weights table, in batches of at most ``max_bytes``."""
    param_counts = dict(sorted(weights.groupBy("model_name").count().collect()))
    batch_size = max(1, max_bytes // (8 * max(param_counts.values(), default=1)))
    for names in batched(param_counts, batch_size):
        table = _collect_weights(weights, names, "model_name")
        for name in names:
            rows = table.filter(pc.equal(table["model_name"], name))
            yield Model(name, _build_network(rows, name, n_inputs))


def is_valid_model() -> Column:
    """Check that a model row's weight count matches its layer sizes and all weights are finite."""

    @F.arrow_udf("boolean")
    def all_finite(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_pylist()
        return pa.array(
            [bool(row and np.isfinite(np.frombuffer(row)).all()) for row in rows]
        )

    expected_bytes = 8 * count_parameters(
        F.expr("double(n_inputs)"), F.expr("double(n_hidden)")
    )
    valid_size = F.expr("least(n_inputs, n_hidden) >= 0") & (
        F.length("weights") == expected_bytes
    )
    return all_finite(F.when(valid_size, F.col("weights")))


def to_model_rows(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a weights table into one model row per key.

    Models must be complete, and their rows must include the layer sizes.
    """

    def to_vectors(indices: pa.Array, values: pa.Array) -> pa.Array:
        offsets, indices = as_ragged(indices)
        vectors = np.empty(len(indices))
        vectors[indices + np.repeat(offsets[:-1], np.diff(offsets))] = as_ragged(
            values
        )[1]
        return as_binary(offsets, vectors)

    index_sql = f"IF(layer = 1, (i + 1) * n_hidden, (n_inputs + 1) * n_hidden + (i + 1) * {N_CLASSES}) + j"
    aggregated = weights.groupBy(*keys, "n_inputs", "n_hidden").agg(
        F.expr(f"collect_list(struct({index_sql} AS place, weight)) AS parameters")
    )
    vector = F.arrow_udf(to_vectors, "binary")("parameters.place", "parameters.weight")
    return aggregated.select(*keys, "n_inputs", "n_hidden", vector.alias("weights"))


def to_weights_table(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode model rows into ``keys`` plus ``layer``, ``i``, ``j`` and a double ``weight``."""
    keys = list(keys)

    def explode_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_no, row in enumerate(batch.select(NETWORK_COLUMNS).to_pylist()):
                network = network_from_row(row)
                key_arrays = [
                    pa.repeat(batch[key][row_no], network.weights.size) for key in keys
                ]
                indices = parameter_keys(network.n_inputs, network.n_hidden)
                names = [*keys, "layer", "i", "j", "weight"]
                yield pa.record_batch([*key_arrays, *indices, network.weights], names)

    key_schema = models.select(keys).schema.toNullable().toDDL()
    return models.select(*keys, *NETWORK_COLUMNS).mapInArrow(
        explode_weights, f"{key_schema}, layer int, i int, j int, weight double"
    )


def to_stored_weights(models: DataFrame) -> DataFrame:
    """Convert model rows to the ``model_weights`` schema, with single-precision weights."""
    return to_weights_table(models, ["model_name"]).withColumn(
        "weight", F.expr("float(weight)")
    )


def _collect_weights(
    weights: DataFrame, names: Sequence[str], *columns: str
) -> pa.Table:
    """Collect model weights, limiting rows so that a corrupt table cannot exhaust driver memory."""
    max_rows = MAX_BROADCAST_BYTES // 8
    rows = weights.filter(F.col("model_name").isin(*names))
    table = (
        rows.select(*columns, "layer", "i", "j", "weight").limit(max_rows + 1).toArrow()
    )
    if len(table) > max_rows:
        raise ValueError(f"the parameters of {list(names)} are too many to broadcast")
    return table


def _build_network(rows: pa.Table, name: str, n_inputs: int) -> Network:
    """Build a network, validating all rows against the hidden size inferred from layer 1."""
    max_hidden_index = pc.max(rows.filter(pc.field("layer") == 1)["j"]).as_py()
    n_hidden = DEFAULT_HIDDEN if max_hidden_index is None else max_hidden_index + 1
    indices = np.array([rows[column].to_numpy() for column in ("layer", "i", "j")])
    order = np.lexsort(indices[::-1])
    values = rows["weight"].to_numpy().astype(np.float64)[order]
    if not (
        len(values) == count_parameters(n_inputs, n_hidden)
        and np.array_equal(indices[:, order], parameter_keys(n_inputs, n_hidden))
        and np.isfinite(values).all()
    ):
        shape = f"{n_inputs}-{n_hidden}-{N_CLASSES}"
        raise ValueError(f"model {name!r} is not a whole and finite {shape} network")
    return Network(n_inputs, n_hidden, values)
