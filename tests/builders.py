"""Builders for synthetic test data, including deliberately malformed files and rows."""

import struct
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from glyphmill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}

# Three 2x3 images. The shape catches transposition bugs; values above 127 catch signed-byte bugs.
TINY_PIXELS = [
    [0, 51, 102, 153, 204, 255],
    [127, 128, 0, 0, 0, 1],
    [255, 255, 255, 0, 0, 0],
]
TINY_LABELS = [7, 0, 9]
TINY_IMAGE_FILE = bytes.fromhex(
    "00000803 00000003 00000002 00000003 00336699CCFF 7F8000000001 FFFFFF000000"
)
TINY_LABEL_FILE = bytes.fromhex("00000801 00000003 07 00 09")


def march_timestamp(day: float) -> datetime:
    """Return a UTC timestamp in March 2025. Day 16 is the cutoff for the replay jobs."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=day - 1)


def make_digit_pixels(label: int, seed: int, n_pixels: int = 784) -> list[int]:
    """Generate noise with every tenth pixel set high, at an offset that encodes the label."""
    noise = np.random.default_rng(abs(seed)).integers(0, 64, n_pixels)
    return (noise + 192 * (np.arange(n_pixels) % 10 == label % 10)).tolist()


def make_image_file(
    images: list[list[int]], shape: tuple[int, int] = (28, 28)
) -> bytes:
    return struct.pack(">4I", 2051, len(images), *shape) + b"".join(map(bytes, images))


def make_label_file(labels: list[int]) -> bytes:
    return struct.pack(">2I", 2049, len(labels)) + bytes(labels)


def make_pair(
    stem: str,
    labels: list[int],
    shape: tuple[int, int] = (28, 28),
    copies: int | None = None,
) -> dict[str, bytes]:
    """Build an image/label file pair keyed by path, or its enlarged form if ``copies`` is set."""
    images = [
        make_digit_pixels(label, seed, shape[0] * shape[1])
        for seed, label in enumerate(labels, len(stem))
    ]
    suffix, n_repeats = ("", 1) if copies is None else (f"-{copies}", copies)
    return make_raw_pair(
        stem,
        make_image_file(images * n_repeats, shape),
        make_label_file(labels * n_repeats),
        suffix,
    )


def make_raw_pair(
    stem: str, image_bytes: bytes, label_bytes: bytes, suffix: str = ""
) -> dict[str, bytes]:
    return {
        f"{stem}-images-idx3-ubyte{suffix}": image_bytes,
        f"{stem}-labels-idx1-ubyte{suffix}": label_bytes,
    }


def cycle_labels(n: int, step: int = 3) -> list[int]:
    """Return ``n`` labels that cycle through all classes."""
    return [step * k % 10 for k in range(n)]


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        target = root / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    files = filter(Path.is_file, root.rglob("*"))
    return {f"/{path.relative_to(root)}": path.read_bytes() for path in files}


def file_rows(files: dict[str, bytes], day: float = 1) -> list[tuple]:
    return [(path, march_timestamp(day), content) for path, content in files.items()]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Append one Parquet file to each of the given tables in ``data_dir``."""
    for name, rows in tables.items():
        fields = [field.split() for field in SCHEMAS[name].split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write then rename atomically so a running stream never sees a partial file.
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        pq.write_table(table, table_dir / ".draft")
        (table_dir / ".draft").rename(part_path)
    return str(data_dir)


def weight_rows(
    n_inputs: int, n_hidden: int, seed: int, scale: float = 0.1
) -> list[tuple]:
    """Return ``(layer, i, j, weight)`` for every parameter of a random network."""
    layer_shapes = (1, n_inputs, n_hidden), (2, n_hidden, 10)
    keys = [
        (layer, i, j)
        for layer, n, m in layer_shapes
        for i in range(-1, n)
        for j in range(m)
    ]
    weights = (
        np.random.default_rng(seed).uniform(-scale, scale, len(keys)).astype(np.float32)
    )
    return [(*key, weight) for key, weight in zip(keys, weights.tolist())]


def make_shard_report(
    run_id: int,
    round_no: int,
    shard_no: int,
    attempt: int = 0,
    day: float = 2,
    n_hidden: int = 5,
) -> list[tuple]:
    """Build the ``shard_weights`` rows of one complete attempt for a 20-input network."""
    seed = abs(hash((run_id, round_no, shard_no, attempt)))
    rows = weight_rows(20, n_hidden, seed, scale=1)
    return [
        (run_id, round_no, shard_no, attempt, *row, march_timestamp(day))
        for row in rows
    ]


@cache
def handmade_tables() -> dict[str, list[tuple]]:
    images, labels = _images_and_labels()
    scales = {"initial": 0.08, "current": 0.3, "blank": 0, "overdriven": 2000}
    return {
        "idx_files": _idx_files(),
        "enlarge_requests": _enlarge_requests(),
        "train_runs": _train_runs(),
        "shard_weights": _shard_weights(),
        "images": images,
        "image_labels": labels,
        "datasets": [
            (1, "same name", 28, 28),
            (2, "same name", 28, 28),
            (3, None, 2, 3),
            (-4, "wide", 14, 56),
            (5, "absurd", 2**31 - 1, 2**31 - 1),
            (6, "without images", 28, 28),
        ],
        "model_weights": [
            (name, *row)
            for seed, (name, scale) in enumerate(scales.items())
            for row in weight_rows(784, 50, seed, scale)
        ],
        "embeddings": _embeddings(),
    }


def _images_and_labels() -> tuple[list[tuple], list[tuple]]:
    images, labels = [], []
    ids = [-(2**63), -7, *range(100, 100 + 3 * 188, 3), 2**63 - 1]
    for k, (sample_id, label) in enumerate(zip(ids, cycle_labels(len(ids)))):
        dataset_id = 1 if k % 5 < 3 else 2
        split = "test" if k % 7 == 0 else "train"
        images.append(
            (
                sample_id,
                dataset_id,
                split,
                make_digit_pixels(label, k),
                march_timestamp(1 + k / 7),
            )
        )
        labels.append((sample_id, label, march_timestamp(1 + k / 7 + k % 19 - 9)))

    valid_pixels = make_digit_pixels(4, 0)
    week = timedelta(days=7)
    edge_cases = [
        (1, "train", None, 1),
        (1, "train", [], 1),
        (1, "train", valid_pixels[:-1], 1),
        (1, "test", valid_pixels * 3, 1),
        (1, "train", [None, *valid_pixels[1:]], 1),
        (1, "test", [None] * 784, 1),
        (1, "train", [-1, *valid_pixels[1:]], 1),
        (1, "train", [*valid_pixels[1:], 256], 1),
        (1, "train", [0] * 784, 0),
        (1, None, valid_pixels, 4),
        (1, "TRAIN", valid_pixels, 4),
        (1, "test ", valid_pixels, 4),
        *[(1, "train", valid_pixels, label) for label in (None, -1, 10, 255)],
        *[
            (3, "train", pixels, label)
            for pixels, label in zip(TINY_PIXELS, TINY_LABELS)
        ],
        (3, "test", valid_pixels, 4),
        *[(-4, "train", make_digit_pixels(label, label), label) for label in range(5)],
        (5, "train", valid_pixels, 4),
        (99, "test", valid_pixels, 4),
    ]
    for sample_id, (dataset_id, split, pixels, label) in enumerate(edge_cases, 1000):
        images.append((sample_id, dataset_id, split, pixels, march_timestamp(16)))
        labels.append((sample_id, label, march_timestamp(16)))

    # These gaps span a DST transition in the test session's time zone.
    images += [
        (2000, 2, None, valid_pixels, march_timestamp(5)),
        (2001, 2, None, valid_pixels, march_timestamp(5)),
    ]
    labels += [
        (2000, 4, march_timestamp(5) + week),
        (2001, 4, march_timestamp(5) + week + timedelta(microseconds=1)),
    ]
    images.append((3000, 1, "train", valid_pixels, march_timestamp(3)))
    labels.append((3001, 2, march_timestamp(3)))
    return (
        images + images[5:6] * 100 + images[::9],
        labels + labels[6:7] * 100 + labels[::11],
    )


def _idx_files() -> list[tuple]:
    tiny_pair = (TINY_IMAGE_FILE, TINY_LABEL_FILE)
    max_uint32 = 2**32 - 1
    early_files = {
        **make_pair("/a/train", [*cycle_labels(141), 10, 255, 3]),
        **make_pair("/a/train", [*cycle_labels(141), 10, 255, 3], copies=2),
        **make_pair("/a/train", [], copies=0),
        **make_pair("/a/t10k", [*cycle_labels(25), 12]),
        **make_pair("/A/train", sorted(cycle_labels(30))),
        **make_pair("/A/train", cycle_labels(30), copies=3),
        **make_pair("/A/train", cycle_labels(7), copies=2),
        **make_pair("/small/train", cycle_labels(70), (4, 5)),
        **make_pair("/small/train", cycle_labels(70), (5, 4), copies=2),
        **make_pair("/small/t10k", [11, *cycle_labels(10_002)], (4, 5)),
        **make_pair("/orphan/train", [1], copies=2),
        **make_pair("/empty/train", []),
        **make_raw_pair(
            "/empty/train", make_image_file([]), make_label_file([]), f"-{10**30}"
        ),
        **make_pair("/unlabelled/train", [1, 2, 3, 4]),
        **make_pair("/unlabelled/t10k", [99]),
        **make_raw_pair(
            "/train", tiny_pair[0] + b"surplus", tiny_pair[1] + b"\xff\xff"
        ),
        **make_raw_pair("/swapped/train", tiny_pair[1], tiny_pair[0]),
        **make_raw_pair("/swapped/t10k", tiny_pair[0], tiny_pair[0]),
        **make_raw_pair("/unequal/train", tiny_pair[0], make_label_file([1, 2])),
        **make_raw_pair("/cut/train", tiny_pair[0][:-1], tiny_pair[1]),
        **make_raw_pair("/cut/train", tiny_pair[0], tiny_pair[1][:-1], "-1"),
        **make_raw_pair("/cut/t10k", tiny_pair[0][:15], tiny_pair[1][:3]),
        **make_raw_pair(
            "/absurd/train",
            struct.pack(">4I", 2051, max_uint32, max_uint32, max_uint32),
            tiny_pair[1],
        ),
        **make_raw_pair(
            "/absurd/t10k",
            struct.pack(">4I", 2051, 0, max_uint32, max_uint32),
            make_label_file([]),
        ),
        **make_raw_pair(
            "/flat/train", struct.pack(">4I", 2051, 3, 0, 28), tiny_pair[1]
        ),
        **make_raw_pair(
            "/reversed/train", struct.pack("<4I", 2051, 0, 28, 28), tiny_pair[1][:7]
        ),
        "/half/train-images-idx3-ubyte": tiny_pair[0],
        "/half/t10k-labels-idx1-ubyte": tiny_pair[1],
        "/half/train-labels-idx1-ubyte._COPYING_": tiny_pair[1],
        "/a/_SUCCESS": b"",
        "/a/notes.txt": b"a made-up note, not an IDX file",
        "/a/scan.bin": make_image_file([make_digit_pixels(4, 0)]),
    }
    image_entry, label_entry = make_pair(
        "/mail room/süd/train", cycle_labels(9)
    ).items()
    late_files = dict([label_entry]) | make_pair("/mail room/süd/t10k", cycle_labels(6))
    return file_rows(early_files | dict([image_entry]), day=15.9) + file_rows(
        late_files, day=16
    )


def _enlarge_requests() -> list[tuple]:
    image_path, label_path = make_raw_pair("/train", b"", b"")
    requests = [
        *[
            (copies, image_path, label_path)
            for copies in (2, 2, 1, 0, -1, None, 2**31 - 1)
        ],
        (2, None, label_path),
        (-1, image_path, None),
        (2, label_path, image_path),
        (2, image_path, "/nowhere"),
        (2, *make_raw_pair("/unequal/train", b"", b"")),
        (2, *make_raw_pair("/cut/train", b"", b"")),
        (2**31 - 1, *make_raw_pair("/absurd/t10k", b"", b"")),
        (2, "/half/train-images-idx3-ubyte", label_path),
        (3, *make_raw_pair("/mail room/süd/train", b"", b"")),
    ]
    return [
        (request_id, *request, march_timestamp(1))
        for request_id, request in enumerate(requests)
    ]


def _train_runs() -> list[tuple]:
    runs = [
        ("/small", None, None, 2, 20, 5),
        ("/small", 1, 1, 2, 20, 5),
        ("/small", None, 0, 1, 20, 5),
        ("/nowhere", None, None, 1, 20, 5),
        ("/small", None, None, 0, 20, 5),
        ("/a", None, None, 1, 20, 5),
        ("/a", None, None, None, None, None),
        ("/a", 2, 1, 3, 784, 16),
        ("/a", -3, None, 142, None, 2),
        ("/a", None, None, 143, None, None),
        ("/a", 5, None, None, None, None),
        ("/a", None, None, -2, None, None),
        ("/a", None, None, None, None, 0),
        (None, None, None, None, None, None),
        ("/A", None, None, None, None, None),
        ("/unlabelled", None, None, None, None, None),
    ]
    return [(run_id, *run, march_timestamp(1)) for run_id, run in enumerate(runs, 1)]


def _shard_weights() -> list[tuple]:
    def override_first_row(rows: list[tuple], **overrides: object) -> list[tuple]:
        columns = [field.split()[0] for field in SCHEMAS["shard_weights"].split(",")]
        return [tuple((dict(zip(columns, rows[0])) | overrides).values()), *rows[1:]]

    attempts = [
        make_shard_report(1, 1, 0) * 3 + make_shard_report(1, 1, 1),
        make_shard_report(1, 2, 0)
        + make_shard_report(1, 2, 1)[:9]
        + make_shard_report(1, 2, 1, attempt=1),
        make_shard_report(1, 3, 0),
        make_shard_report(1, 4, 0)
        + override_first_row(make_shard_report(1, 4, 1), weight=float("nan")),
        make_shard_report(1, 5, 0)
        + override_first_row(make_shard_report(1, 5, 1), weight=float("-inf")),
        make_shard_report(1, 6, 0)
        + make_shard_report(1, 6, 1)
        + make_shard_report(1, 6, 2)
        + make_shard_report(1, 6, -1),
        override_first_row(make_shard_report(1, 7, 0), j=5)
        + override_first_row(make_shard_report(1, 7, 1), layer=3),
        override_first_row(make_shard_report(1, 8, 0), i=-2)
        + override_first_row(make_shard_report(1, 8, 1), i=20),
        make_shard_report(1, 9, 0)
        + make_shard_report(1, 9, 1)[1:]
        + make_shard_report(1, 9, 1)[-1:],
        make_shard_report(1, 12, 0) + make_shard_report(1, 12, 1, day=20),
        make_shard_report(2, 1, 0)
        + make_shard_report(2, 1, 1)
        + make_shard_report(2, 1, 1, attempt=2, day=20)[:-1],
        make_shard_report(3, 1, 0) + make_shard_report(3, 1, 0, attempt=1, day=16),
        make_shard_report(4, 1, 0, day=20) + make_shard_report(4, 2, 0, n_hidden=6),
        make_shard_report(5, 1, 0),
        make_shard_report(6, 1, 0),
        make_shard_report(999, 1, 0),
    ]
    return [row for rows in attempts for row in rows]


def _embeddings() -> list[tuple]:
    vectors = np.random.default_rng(0).normal(size=(200, 64)).tolist()
    rows = [
        (3 * k - 50, *row)
        for k, row in enumerate(zip(vectors, cycle_labels(200, step=7)))
    ]
    tail = vectors[0][1:]
    invalid_vectors = [
        None,
        [],
        tail,
        [None, *tail],
        [float("nan"), *tail],
        [float("inf"), *tail],
    ]
    rows += [(1000 + k, vector, 1) for k, vector in enumerate(invalid_vectors)]
    return rows + [(2000, vectors[0], None), (2001, vectors[0], 10)]
