"""Run model inference and evaluation on records.

Small sets of models are broadcast to avoid shuffling the records. When the number of models grows
with the data, they stay in a DataFrame and are cogrouped with their test records in bounded tiles.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glyphmill.functions.batches import (
    ddl_to_arrow_schema,
    as_labels,
    as_lists,
    as_matrix,
)
from glyphmill.functions.labels import cross_entropy
from glyphmill.functions.network import Network
from glyphmill.functions.pixels import is_digit_image, pixel_validation_error
from glyphmill.operators.exchange import cogroup, replicate_rows
from glyphmill.operators.models import (
    MAX_BROADCAST_BYTES,
    NETWORK_COLUMNS,
    Model,
    network_from_row,
    network_to_row,
)
from glyphmill.operators.packing import replace_column
from glyphmill.operators.samples import join_valid_labels
from glyphmill.sources.scratch import materialize

# Target number of models and records per tile, reduced if either side would exceed TILE_BYTES.
TILE_MODELS = 32
TILE_RECORDS = 8192
TILE_BYTES = 64 << 20


def classify(rows: DataFrame, network: Network, inputs: str = "pixels") -> DataFrame:
    """Replace ``inputs`` with the class ``probability`` array, ``prediction`` and ``confidence``.

    Inputs can be packed pixels, integer pixel arrays or real-valued feature arrays. The prediction
    is the most probable class, with ties going to the lowest. Null inputs produce nulls.
    """
    broadcast = _broadcast_network(rows, network)

    def predict(values: pa.Array) -> list[pa.Array]:
        network = network_from_row(broadcast.value)
        probabilities = network.probabilities(as_matrix(values, network.n_inputs))
        predictions = probabilities.argmax(axis=1).astype(np.int32)
        return [
            as_lists(probabilities),
            pa.array(predictions),
            pa.array(probabilities.max(axis=1)),
        ]

    output_ddl = "probability array<double>, prediction int, confidence double"
    return replace_column(rows, inputs, output_ddl, predict)


def classify_or_reject(images: DataFrame, network: Network) -> DataFrame:
    """Classify images, setting a rejection ``reason`` for those that are invalid network inputs.

    ``outcome`` is 'scored' or 'quarantined', so both table partitions can be written in one pass.
    """
    validated = images.withColumn(
        "reason", pixel_validation_error(network.n_inputs)
    ).withColumn("pixels", F.expr("IF(reason IS NULL, pixels, NULL)"))
    return classify(validated, network).selectExpr(
        "*", "IF(reason IS NULL, 'scored', 'quarantined') AS outcome"
    )


def score_images(
    images: DataFrame, labels: DataFrame, network: Network, *columns: str
) -> DataFrame:
    """Return ``label``, ``prediction``, ``loss`` and any additional image ``columns`` per sample.

    Images are classified in the scan stage, before the join with labels, so only ten
    probabilities per image are shuffled instead of its pixels.
    """
    valid_images = images.where(is_digit_image()).select(
        "sample_id", *columns, "pixels"
    )
    return join_valid_labels(classify(valid_images, network), labels).select(
        "sample_id", *columns, "label", "prediction", cross_entropy().alias("loss")
    )


def score_records(
    records: DataFrame, models: Iterable[Model], max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Score every record (``inputs``, ``label``) with every model.

    Returns ``model_name``, ``round_no``, ``label``, ``prediction`` and ``loss``. Models are
    broadcast in batches of at most ``max_bytes``, and each batch takes one pass over the records.
    """
    records = records.select("inputs", "label")
    scores = [
        _score_model_batch(records, batch) for batch in _batch_models(models, max_bytes)
    ]
    return reduce(DataFrame.union, scores)


def evaluate_network(records: DataFrame, network: Network) -> dict:
    """Compute a network's ``n_test``, ``loss`` and ``accuracy`` from per-partition sums."""
    broadcast = _broadcast_network(records, network)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = network_from_row(broadcast.value)
        sums = sum((_score_sums(network, batch) for batch in batches), np.zeros(3))
        yield pa.record_batch({"sums": [sums]})

    partial_sums = records.mapInArrow(sum_partition, "sums array<double>").collect()
    broadcast.destroy()
    n, loss, correct = sum((row.sums for row in partial_sums), np.zeros(3))
    return {"n_test": int(n)} | (
        {"loss": loss / n, "accuracy": correct / n} if n else {}
    )


def evaluate_model_rows(
    models: DataFrame,
    test_records: DataFrame,
    keys: Sequence[str],
    on: Sequence[str],
    tile_models: int = TILE_MODELS,
    tile_records: int = TILE_RECORDS,
) -> DataFrame:
    """Compute ``n_test``, ``loss`` and ``accuracy`` for each model row on its own test set.

    ``keys`` identify a model, and ``on`` lists the join keys to ``test_records``, which must have
    ``record_no``, ``inputs`` and ``label``. Models without test records are omitted. Both inputs
    are read twice.

    Each test set and its models are partitioned, and a tile pairs one partition of each. This
    spreads the work across tasks even when a test set is large or shared by many models.
    """
    keys, on = list(keys), list(on)

    def score_tile(model_table: pa.Table, test_table: pa.Table) -> pa.Table:
        rows = model_table.select(NETWORK_COLUMNS).to_pylist()
        sums = np.zeros((3, len(rows)))
        for batch in test_table.combine_chunks().to_batches():
            for row_no, row in enumerate(rows):
                sums[:, row_no] += _score_sums(network_from_row(row), batch)
        return pa.table(
            [*model_table.select(keys).columns, *sums], [*keys, "n", "loss", "correct"]
        )

    records = test_records.select(
        *on, "inputs", "label", F.xxhash64("record_no").alias("draw")
    )
    key_schema = models.select(keys).schema.toNullable().toDDL()
    sums = _cogroup_tiles(
        models, records, keys, on, tile_models, tile_records
    ).applyInArrow(score_tile, f"{key_schema}, n double, loss double, correct double")
    return sums.groupBy(keys).agg(
        F.expr("bigint(sum(n)) AS n_test"),
        F.expr("sum(loss) / sum(n) AS loss"),
        F.expr("sum(correct) / sum(n) AS accuracy"),
    )


def classify_with_model_rows(
    models: DataFrame, records: DataFrame, keys: Sequence[str], on: Sequence[str]
) -> DataFrame:
    """Classify each record with every model row that shares its ``on`` keys, in bounded tiles.

    Returns the model ``keys`` and the remaining record columns, which must identify each record,
    with ``prediction`` and ``confidence`` in place of ``inputs``. Both inputs are read twice.
    """
    keys, on = list(keys), list(on)
    passthrough_cols = records.drop(*on, "inputs").columns
    fields = [*models.select(keys).schema, *records.select(passthrough_cols).schema]
    schema = (
        f"{StructType(fields).toNullable().toDDL()}, prediction int, confidence double"
    )
    arrow_schema = ddl_to_arrow_schema(schema)

    def classify_tile(model_table: pa.Table, record_table: pa.Table) -> pa.Table:
        tables = [arrow_schema.empty_table()]
        for row in model_table.to_pylist() if len(record_table) else []:
            inputs = as_matrix(record_table["inputs"], row["n_inputs"])
            probabilities = network_from_row(row).probabilities(inputs)
            key_arrays = [pa.repeat(row[key], len(probabilities)) for key in keys]
            outputs = [probabilities.argmax(axis=1), probabilities.max(axis=1)]
            columns = [
                *key_arrays,
                *record_table.select(passthrough_cols).columns,
                *outputs,
            ]
            tables.append(pa.table(columns, arrow_schema.names).cast(arrow_schema))
        return pa.concat_tables(tables)

    hashed_records = records.withColumn("draw", F.xxhash64(*passthrough_cols))
    tiles = _cogroup_tiles(models, hashed_records, keys, on, TILE_MODELS, TILE_RECORDS)
    return tiles.applyInArrow(classify_tile, schema)


def _broadcast_network(rows: DataFrame, network: Network) -> Broadcast:
    if network.weights.nbytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            "the network is too large to broadcast; pass it as a model row instead"
        )
    return rows.sparkSession.sparkContext.broadcast(network_to_row(network))


def _score_sums(network: Network, records: pa.RecordBatch) -> np.ndarray:
    """Return the record count, total loss and number of correct predictions."""
    labels = as_labels(records["label"])
    predictions, losses = network.score(
        as_matrix(records["inputs"], network.n_inputs), labels
    )
    return np.array([len(labels), losses.sum(), (predictions == labels).sum()])


def _cogroup_tiles(
    models: DataFrame,
    records: DataFrame,
    keys: list[str],
    on: list[str],
    tile_models: int,
    tile_records: int,
) -> PandasCogroupedOps:
    """Cogroup each model partition with every record partition that has the same join key.

    Records are assigned to partitions by the hash in their ``draw`` column.
    """
    part_counts = materialize(
        _count_parts(models, records, on, tile_models, tile_records)
    )
    max_parts = part_counts.selectExpr(
        "nvl(max(model_parts), 0)", "nvl(max(test_parts), 0)"
    ).first()
    tiled_models = models.join(part_counts, on).select(
        *dict.fromkeys([*on, *keys, *NETWORK_COLUMNS, "test_parts"]),
        F.pmod(F.xxhash64(*keys), "model_parts").alias("model_part"),
    )
    tiled_records = records.join(part_counts, on).selectExpr(
        *records.drop("draw").columns,
        "model_parts",
        "pmod(draw, test_parts) AS test_part",
    )
    return cogroup(
        replicate_rows(tiled_models, "test_part", "test_parts", max_parts[1]),
        replicate_rows(tiled_records, "model_part", "model_parts", max_parts[0]),
        [*on, "model_part", "test_part"],
    )


def _count_parts(
    models: DataFrame,
    test_records: DataFrame,
    on: list[str],
    tile_models: int,
    tile_records: int,
) -> DataFrame:
    """Compute the number of model partitions and record partitions for each test set."""
    model_sizes = models.groupBy(on).agg(
        F.expr("count(*) AS n_models"),
        F.expr("sum(8L * n_inputs * n_hidden) AS model_bytes"),
        F.expr("max(n_inputs) AS width"),
    )
    test_sizes = test_records.groupBy(on).agg(F.expr("count(*) AS n_test"))
    return model_sizes.join(test_sizes, on).selectExpr(
        *on,
        f"ceil(greatest(n_models / {tile_models}, model_bytes / {TILE_BYTES})) AS model_parts",
        f"ceil(greatest(n_test / {tile_records}, n_test * width / {TILE_BYTES})) AS test_parts",
    )


def _batch_models(models: Iterable[Model], max_bytes: int) -> Iterator[list[Model]]:
    batch, n_bytes = [], 0
    for model in models:
        if batch and n_bytes + model.network.weights.nbytes > max_bytes:
            yield batch
            batch, n_bytes = [], 0
        batch.append(model)
        n_bytes += model.network.weights.nbytes
    yield batch


def _score_model_batch(records: DataFrame, models: list[Model]) -> DataFrame:
    broadcast = records.sparkSession.sparkContext.broadcast(
        [
            (model.name, model.round_no, network_to_row(model.network))
            for model in models
        ]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = as_labels(batch["label"])
            for name, round_no, row in broadcast.value:
                network = network_from_row(row)
                inputs = as_matrix(batch["inputs"], network.n_inputs)
                predictions, losses = network.score(inputs, labels)
                yield pa.record_batch(
                    {
                        "model_name": pa.repeat(name, len(batch)),
                        "round_no": np.full(len(batch), round_no, np.int32),
                        "label": batch["label"],
                        "prediction": predictions.astype(np.int32),
                        "loss": losses,
                    }
                )

    return records.mapInArrow(
        score, "model_name string, round_no int, label int, prediction int, loss double"
    )
