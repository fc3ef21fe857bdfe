"""Write IDX files: exports of sample tables, and enlarged copies of stored files.

Sorting and encoding are distributed and produce *parts*: self-contained image/label pairs of
bounded size. A single file and its SHA-256 can only be produced sequentially, so each final file
is written by one task that streams the encoded bytes in chunks.
"""

import math
import posixpath
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.batches import as_matrix, consecutive_groups
from glyphmill.session import limit_arrow_batch_size
from glyphmill.sources.file_store import TASK_BYTES, FileStore
from glyphmill.sources.filesystem import (
    CHUNK_BYTES,
    exists,
    resolve_filesystem,
    publish_file,
    qualify,
    read_chunks,
)
from glyphmill.sources.idx_catalog import (
    IMAGE_KIND,
    IMAGE_MAGIC,
    LABEL_KIND,
    LABEL_MAGIC,
    MAX_RECORDS,
    STEMS,
    describe_files,
)
from glyphmill.sources.scratch import checkpoint, materialize

PART_BYTES = 64 << 20

# Number of path hash buckets used to prefilter source files, and the maximum number of tasks each
# source is sent to. Their product bounds the size of the broadcast table.
PATH_HASHES = 1 << 20
TASKS_PER_SOURCE = 4

WRITTEN_FILES_SCHEMA = (
    "file_path string, n_records bigint, n_bytes bigint, sha256 string"
)
_PART_SCHEMA = (
    "folder string, piece string, file_name string, n_records bigint, shape array<int>"
)


def export_pieces(samples: DataFrame, root: str, piece_bytes: int = PART_BYTES) -> None:
    """Export samples as pairs at ``<root><folder>/part-N/<stem>-...``, all or nothing.

    ``samples`` has ``folder`` (with a leading slash), ``split``, ``sample_id``, ``n_rows``,
    ``n_cols``, binary ``pixels`` and ``label``. Part names sort in ``sample_id`` order.
    """
    with _staging_folder(qualify(samples.sparkSession, root)) as (staged_root, _):
        _write_parts(samples, staged_root, piece_bytes)


def export_pairs(
    samples: DataFrame, root: str, piece_bytes: int = PART_BYTES
) -> DataFrame:
    """Export each folder and split as one pair at ``<root><folder>/<stem>-...``, all or nothing.

    Takes the same columns as :func:`export_pieces` and returns one row per file.
    """
    with _staging_folder(qualify(samples.sparkSession, root)) as (
        staged_root,
        work_dir,
    ):

        def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file in chain.from_iterable(batch.to_pylist() for batch in batches):
                folder, file_name = file["folder"], file["file_name"]
                header = _build_header(file["n_records"], file["shape"])
                payload = chain.from_iterable(
                    read_chunks(f"{work_dir}{folder}/{part}/{file_name}", len(header))
                    for part in sorted(file["pieces"])
                )
                yield _write_file(staged_root, f"{folder}/{file_name}", header, payload)

        cores = samples.sparkSession.sparkContext.defaultParallelism
        parts_df = _write_parts(samples, work_dir, piece_bytes)
        # The header's record count limit also bounds the list of parts collected per file.
        files_df = (
            parts_df.repartition(cores, "folder", "file_name")
            .groupBy("folder", "file_name", "shape")
            .agg(
                F.expr("sum(n_records) AS n_records"),
                F.expr("collect_list(piece) AS pieces"),
            )
        )
        return checkpoint(files_df.mapInArrow(merge_parts, WRITTEN_FILES_SCHEMA))


def enlarge_files(store: FileStore, requests: DataFrame, root: str) -> DataFrame:
    """Write ``<root><file_path>-<copies>`` for each distinct request.

    ``requests`` has ``file_path``, ``copies`` and the source size ``n_bytes``. Sources must be
    valid. Each output has the source header with its count multiplied by ``copies``, followed by
    the full sequence of declared records repeated that many times.

    Returns one row per file. If an output already exists with different content, both files of
    its pair are left untouched and omitted from the result.
    """
    root = qualify(requests.sparkSession, root)
    stream = store.stream

    def enlarge_file(file: dict, records: pa.Scalar) -> pa.RecordBatch:
        header = _build_header(file["n_records"] * file["copies"], file["shape"])
        n_bytes = file["n_records"] * math.prod(file["shape"])
        payload = _repeat_payload(partial(stream, records), n_bytes, file["copies"])
        return _write_file(root, file["output_path"], header, payload)

    def enlarge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pair_rows in consecutive_groups(batches, "output_pair"):
            files = list(
                zip(pair_rows.drop_columns("records").to_pylist(), pair_rows["records"])
            )
            # Check existing files first to detect a conflict before writing either file.
            files.sort(key=lambda file: not exists(root + file[0]["output_path"]))
            with suppress(FileExistsError):
                yield from [enlarge_file(*file) for file in files]

    sources_df = limit_arrow_batch_size(_partition_sources_by_output(store, requests))
    return checkpoint(sources_df.mapInArrow(enlarge_pairs, WRITTEN_FILES_SCHEMA))


def _partition_sources_by_output(store: FileStore, requests: DataFrame) -> DataFrame:
    """Return one row per output file, with both files of a pair adjacent in the same partition.

    The partition count is based on output size. Sources are prefiltered during the scan and then
    shuffled once; the join reuses that partitioning.
    """
    path_hash = F.pmod(F.hash("file_path"), PATH_HASHES)
    pair_key = F.replace("file_path", F.lit(IMAGE_KIND), F.lit(LABEL_KIND))
    keys = {
        "path_hash": path_hash,
        "pair": pair_key,
        "lane": F.col("copies") % TASKS_PER_SOURCE,
    }
    requests = requests.select("file_path", "copies", "n_bytes").distinct()
    requests = materialize(requests.withColumns(keys))
    n_files, n_bytes = requests.selectExpr(
        "count(*)", "nvl(sum(1D * n_bytes * copies), 0)"
    ).first()
    cores = requests.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(cores, min(n_files, math.ceil(n_bytes / TASK_BYTES)))

    candidates_df = store.files.withColumn("path_hash", path_hash).join(
        F.broadcast(requests.select("path_hash", "lane").distinct()), "path_hash"
    )
    sources_df = describe_files(candidates_df).select(
        pair_key.alias("pair"),
        "lane",
        "file_path",
        "n_records",
        F.expr("array_compact(array(n_rows, n_cols)) AS shape"),
        store.cut(
            "header_bytes",
            "IF(status = 'ok' AND n_records > 0, n_records * record_bytes, 0)",
        ).alias("records"),
    )
    grouped_requests = (
        requests.repartition(n_tasks, "pair", "lane")
        .groupBy("pair", "lane")
        .agg(F.expr("collect_list(struct(file_path AS source, copies)) AS orders"))
    )
    return (
        sources_df.repartition(n_tasks, "pair", "lane")
        .join(grouped_requests.hint("shuffle_hash"), ["pair", "lane"])
        .selectExpr(
            "*", "explode(filter(orders, it -> it.source = file_path).copies) AS copies"
        )
        .selectExpr(
            "concat(pair, '-', copies) AS output_pair",
            "concat(file_path, '-', copies) AS output_path",
            "copies",
            "n_records",
            "shape",
            "records",
        )
        .sortWithinPartitions("output_pair")
    )


def _write_parts(samples: DataFrame, root: str, piece_bytes: int) -> DataFrame:
    """Range-partition and sort the samples, then write each partition as part files."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair_key, rows in consecutive_groups(batches, "pair"):
            folder, part, stem = pair_key.rsplit("/", 2)
            shape = [rows["n_rows"][0].as_py(), rows["n_cols"][0].as_py()]
            pixels = as_matrix(rows["pixels"], shape[0] * shape[1])
            labels = rows["label"].cast(pa.uint8()).to_numpy()
            for kind, dimensions, payload in (IMAGE_KIND, shape, pixels), (
                LABEL_KIND,
                [],
                labels,
            ):
                chunks = _build_header(len(rows), dimensions), np.ravel(payload)
                publish_file(f"{root}{folder}/{part}/{stem}-{kind}", chunks)
                yield pa.record_batch(
                    {
                        "folder": [folder],
                        "piece": [part],
                        "file_name": [f"{stem}-{kind}"],
                        "n_records": [len(rows)],
                        "shape": pa.array([dimensions], pa.list_(pa.int32())),
                    }
                )

    sort_keys = ["folder", "split", "sample_id"]
    part_no = f"monotonically_increasing_id() DIV greatest({piece_bytes} DIV length(pixels), 1)"
    stem = f"IF(split = 'train', '{STEMS['train']}', '{STEMS['test']}')"
    sorted_df = samples.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    keyed_df = sorted_df.selectExpr(
        f"concat(folder, '/part-', lpad({part_no}, 19, '0'), '/', {stem}) AS pair",
        "n_rows",
        "n_cols",
        "pixels",
        "label",
    )
    return checkpoint(keyed_df.mapInArrow(write_partition, _PART_SCHEMA))


def _repeat_payload(
    read: Callable[[], Iterable[bytes]], n_bytes: int, copies: int
) -> Iterator[bytes]:
    """Yield a payload ``copies`` times. A small one is read once and repeated in large chunks."""
    if n_bytes > CHUNK_BYTES:
        for _ in range(copies):
            yield from read()
    elif n_bytes:
        payload = b"".join(read())
        copies_per_chunk = CHUNK_BYTES // n_bytes
        for n_emitted in range(0, copies, copies_per_chunk):
            yield payload * min(copies_per_chunk, copies - n_emitted)


def _build_header(n_records: int, shape: list[int]) -> bytes:
    """Build an image file header for ``shape``, or a label file header if ``shape`` is empty."""
    if n_records > MAX_RECORDS:
        raise ValueError(
            f"{n_records} records do not fit one IDX file; export them as pieces"
        )
    magic = IMAGE_MAGIC if shape else LABEL_MAGIC
    return struct.pack(f">{2 + len(shape)}I", magic, n_records, *shape)


def _write_file(
    root: str, path: str, header: bytes, payload: Iterable[bytes]
) -> pa.RecordBatch:
    """Publish a file and return its metadata, with record count and size read back from storage."""
    sha256 = publish_file(root + path, chain([header], payload))
    filesystem, fs_path = resolve_filesystem(root + path)
    with filesystem.open_input_file(fs_path) as file:
        (_, n_records), n_bytes = struct.unpack(">2I", file.read(8)), file.size()
    return pa.record_batch(
        {
            "file_path": [path],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
            "sha256": [sha256],
        }
    )


@contextmanager
def _staging_folder(root: str) -> Iterator[tuple[str, str]]:
    """Yield a staged output folder, renamed to ``root`` on success, and a working folder.

    Both are inside a hidden folder that is created next to ``root`` and deleted on exit.
    """
    if exists(root):
        raise FileExistsError(f"{root} already exists")
    staging_uri = f"{posixpath.dirname(root)}/.export-{uuid.uuid4().hex}"
    filesystem, staging_path = resolve_filesystem(staging_uri)
    filesystem.create_dir(f"{staging_path}/draft")
    try:
        yield f"{staging_uri}/draft", f"{staging_uri}/workspace"
        filesystem.move(f"{staging_path}/draft", resolve_filesystem(root)[1])
    finally:
        filesystem.delete_dir(staging_path)
