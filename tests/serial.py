"""Single-machine NumPy reference implementation of training, used to verify the Spark jobs."""

import re
import struct
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

Parameters = list[np.ndarray]


class Records(NamedTuple):
    features: np.ndarray
    labels: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    def cut(self, start: int, end: int) -> "Records":
        return Records(self.features[start:end], self.labels[start:end])

    def repeated(self, copies: int) -> "Records":
        return Records(
            np.tile(self.features, (copies, 1)), np.tile(self.labels, copies)
        )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parameters_from_rows(rows: list[dict]) -> Parameters:
    """Build each layer's kernel and bias, as ``[w1, b1, w2, b2]``, from weights table rows."""
    parameters = []
    for layer in 1, 2:
        cells = {
            (row["i"], row["j"]): row["weight"] for row in rows if row["layer"] == layer
        }
        height, width = (max_index + 1 for max_index in max(cells))
        parameters.append(
            np.array([[cells[i, j] for j in range(width)] for i in range(height)])
        )
        parameters.append(np.array([cells[-1, j] for j in range(width)]))
    return parameters


def load_parameters(data_dir: str, name: str) -> Parameters:
    table = pq.read_table(
        f"{data_dir}/model_weights.parquet", filters=[("model_name", "=", name)]
    )
    return parameters_from_rows(table.to_pylist())


def flatten(parameters: Parameters) -> np.ndarray:
    w1, b1, w2, b2 = parameters
    return np.concatenate([b1, w1.ravel(), b2, w2.ravel()])


def unflatten(network) -> Parameters:
    n, h = network.n_inputs, network.n_hidden
    b1, w1, b2, w2 = np.split(network.weights, np.cumsum([h, n * h, 10]))
    return [w1.reshape(n, h), b1, w2.reshape(h, 10), b2]


def usable_images(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "images")
        if len(row["pixels"] or []) == 784 and set(row["pixels"]) <= set(range(256))
    ]


def table_samples(data_dir: str, split: str, dataset_id: int | None = None) -> Records:
    labels = {
        row["sample_id"]: row["label"] for row in read_rows(data_dir, "image_labels")
    }
    pixels = {
        row["sample_id"]: row["pixels"]
        for row in usable_images(data_dir)
        if row["split"] == split
        and dataset_id in (None, row["dataset_id"])
        and labels.get(row["sample_id"]) in range(10)
    }
    ids = sorted(pixels)
    return Records(
        np.array([pixels[k] for k in ids]) / 255, np.array([labels[k] for k in ids])
    )


def file_records(
    data_dir: str, pattern: str, shape: tuple[int, int] = (28, 28), copies: int = 1
) -> Records:
    """Read valid records from well-formed IDX pairs whose image path matches, in folder order."""
    files = {
        row["file_path"]: row["file_bytes"] for row in read_rows(data_dir, "idx_files")
    }
    size, images, labels = shape[0] * shape[1], [], []
    for path in sorted(files, key=lambda path: path.rpartition("/")[0]):
        image_file = files[path]
        label_file = files.get(path.replace("images-idx3", "labels-idx1"), b"")
        count = int.from_bytes(image_file[4:8])
        if (
            re.fullmatch(pattern, path)
            and image_file[:16] == struct.pack(">4I", 2051, count, *shape)
            and label_file[:8] == struct.pack(">2I", 2049, count)
            and len(image_file) >= 16 + count * size
            and len(label_file) >= 8 + count
        ):
            for k in [*range(min(count, 10_000) if "t10k" in path else count)] * copies:
                if label_file[8 + k] <= 9:
                    images.append(list(image_file[16 + k * size : 16 + (k + 1) * size]))
                    labels.append(label_file[8 + k])
    return Records(np.array(images) / 255, np.array(labels))


def forward(
    parameters: Parameters, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = parameters
    hidden = np.exp(-np.logaddexp(0, -(features @ w1 + b1)))
    logits = hidden @ w2 + b2
    return hidden, np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def losses(parameters: Parameters, records: Records) -> np.ndarray:
    probabilities = forward(parameters, records.features)[1]
    return -np.log(np.maximum(probabilities[range(len(records)), records.labels], 1e-7))


def metrics(parameters: Parameters, records: Records) -> tuple[float, float]:
    predictions = forward(parameters, records.features)[1].argmax(axis=1)
    return losses(parameters, records).mean(), (predictions == records.labels).mean()


def gradients(parameters: Parameters, records: Records) -> Parameters:
    hidden, probabilities = forward(parameters, records.features)
    d2 = (probabilities - np.eye(10)[records.labels]) / len(records)
    d1 = (d2 @ parameters[2].T) * hidden * (1 - hidden)
    return [records.features.T @ d1, d1.sum(axis=0), hidden.T @ d2, d2.sum(axis=0)]


def train_epoch(
    start: Parameters,
    records: Records,
    batch_size: int | None = 32,
    rate: float = 0.001,
) -> Parameters:
    parameters = list(start)
    batch_size = batch_size or len(records)
    m, v = [0] * 4, [0] * 4
    for t, offset in enumerate(range(0, len(records), batch_size), 1):
        for k, g in enumerate(
            gradients(parameters, records.cut(offset, offset + batch_size))
        ):
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.999 * v[k] + 0.001 * g * g
            step = (
                rate * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-8)
            )
            parameters[k] = parameters[k] - step
    return parameters


def split_into_shards(
    records: Records, n_shards: int, keep_remainder: bool = False
) -> list[Records]:
    size = len(records) // n_shards
    ends = [size * (k + 1) for k in range(n_shards)]
    if keep_remainder:
        ends[-1] = len(records)
    return [records.cut(size * k, end) for k, end in enumerate(ends)]


def train(
    start: Parameters, shards: list[Records], rounds: int, **options
) -> list[Parameters]:
    """Train each shard for one epoch per round and return every round's averaged model."""
    models = [start]
    for _ in range(rounds):
        shard_models = [train_epoch(models[-1], shard, **options) for shard in shards]
        models.append([np.mean(tensors, axis=0) for tensors in zip(*shard_models)])
    return models[1:]


def assert_history(rows: list, models: list[Parameters], test_set: Records) -> None:
    """Assert that ``rows``, ordered by ``round_no``, match the test metrics of ``models``."""
    actual = [
        (row.loss, row.accuracy) for row in sorted(rows, key=lambda row: row.round_no)
    ]
    np.testing.assert_allclose(
        actual, [metrics(model, test_set) for model in models], atol=1e-8
    )
