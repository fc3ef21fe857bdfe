"""Expose files as a DataFrame, backed by either a directory tree or a table.

Readers split files into byte ranges called pieces (``cut``), repartition them (``spread``), and
load their bytes (``fetch``). For a directory tree, a piece is only a (URI, offset, length)
reference, so no content is shuffled and file size is unlimited. For a table, it is a slice of the
file's binary column.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.sources.filesystem import (
    exists,
    list_folder,
    resolve_filesystem,
    qualify,
    read_chunks,
)
from glyphmill.sources.scratch import materialize
from glyphmill.sources.tables import local_table, read_table, table_path

HEAD_BYTES = 16

# Target size of a read task, in bytes or in number of files opened.
TASK_BYTES = 128 << 20
FILES_PER_TASK = 1000

# Maximum size of a batch of fetched pieces. A larger row is emitted in its own batch.
FETCH_BYTES = 2 << 20

# Maximum subfolders a listing task visits before deferring the rest to the next pass.
FOLDERS_PER_TASK = 256

LISTING_SCHEMA = "file_path string, n_bytes bigint, modified_at timestamp"

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, n_bytes bigint, modified_micros bigint"
)


@dataclass(frozen=True)
class FileStore(ABC):
    """Base class for a collection of input files.

    ``files`` has one row per file: ``file_path``, ``n_bytes``, ``modified_at``, its first bytes
    as ``head``, and a ``content`` column that only :meth:`cut` interprets.
    """

    files: DataFrame

    @abstractmethod
    def cut(self, offset: str, length: str) -> Column:
        """Return the piece of each file given by the SQL expressions ``offset`` and ``length``."""

    @abstractmethod
    def spread(self, pieces_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition pieces by ``keys`` into reasonably sized tasks."""

    def fetch(self, piece: str) -> Column:
        """Load the bytes of a piece column."""
        return self.fetch_together(piece)[piece]

    @abstractmethod
    def fetch_together(self, *columns: str) -> Column:
        """Load the bytes of several piece columns into a struct with matching field names."""

    @staticmethod
    @abstractmethod
    def stream(piece: pa.Scalar) -> Iterator[bytes]:
        """Yield the bytes of one piece in chunks, for use inside a task."""


@dataclass(frozen=True)
class TableStore(FileStore):
    """File store backed by a table with one row per file."""

    @classmethod
    def from_rows(cls, rows: DataFrame) -> TableStore:
        """Create a store from a table with ``file_path``, ``modified_at`` and ``file_bytes``."""
        return cls(
            rows.selectExpr(
                "file_path",
                "bigint(length(file_bytes)) AS n_bytes",
                "modified_at",
                f"substring(file_bytes, 1, {HEAD_BYTES}) AS head",
                "file_bytes AS content",
            )
        )

    def cut(self, offset: str, length: str) -> Column:
        return F.expr(f"substring(content, int({offset}) + 1, int({length}))")

    def spread(self, pieces_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return pieces_df.repartition(*keys)

    def fetch_together(self, *columns: str) -> Column:
        return F.struct(*columns)

    @staticmethod
    def stream(piece: pa.Scalar) -> Iterator[bytes]:
        yield piece.as_buffer()


@dataclass(frozen=True)
class FolderStore(FileStore):
    """File store backed by a directory tree that every executor can access.

    Byte range references are tiny regardless of the data they point to, so Spark cannot size
    tasks from them. ``n_tasks`` is derived from the file sizes instead.
    """

    n_tasks: int

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> FolderStore:
        """Create a store of all files under ``root``, with relative paths starting with a slash."""
        root = qualify(spark, root)
        if not exists(root):
            raise FileNotFoundError(f"{root} does not exist")
        return cls.from_listing(root, list_tree(spark, root))

    @classmethod
    def from_listing(cls, root: str, listing: DataFrame) -> FolderStore:
        """Create a store from a listing of files under ``root``.

        ``listing`` must have ``file_path``, ``n_bytes`` and ``modified_at`` columns.
        """
        n_files, n_bytes = listing.selectExpr(
            "count(*)", "nvl(sum(n_bytes), 0)"
        ).first()
        cores = listing.sparkSession.sparkContext.defaultParallelism
        store = cls(
            listing,
            max(cores, math.ceil(n_bytes / TASK_BYTES + n_files / FILES_PER_TASK)),
        )
        files_df = (
            listing.repartition(n_files // FILES_PER_TASK + 1, "file_path")
            .withColumn("content", F.concat(F.lit(root), "file_path"))
            .withColumn("head", store.cut("0", f"least(n_bytes, {HEAD_BYTES})"))
            .withColumn("head", store.fetch("head"))
        )
        return cls(materialize(files_df), store.n_tasks)

    def cut(self, offset: str, length: str) -> Column:
        return F.expr(
            f"named_struct('uri', content, 'offset', {offset}, 'length', {length})"
        )

    def spread(self, pieces_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return pieces_df.repartition(self.n_tasks, *keys)

    def fetch_together(self, *columns: str) -> Column:
        arrow_type = pa.struct([(name, pa.binary()) for name in columns])

        def read_byte_ranges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                buffer, buffered_bytes = [], 0
                for row in batch.to_pylist():
                    row_bytes = sum(byte_range["length"] for byte_range in row.values())
                    if buffer and buffered_bytes + row_bytes > FETCH_BYTES:
                        yield pa.array(buffer, arrow_type)
                        buffer, buffered_bytes = [], 0
                    buffer.append(
                        {name: b"".join(read_chunks(**row[name])) for name in columns}
                    )
                    buffered_bytes += row_bytes
                yield pa.array(buffer, arrow_type)

        schema = ", ".join(f"{name} binary" for name in columns)
        return F.arrow_udf(read_byte_ranges, schema)(F.struct(*columns))

    @staticmethod
    def stream(piece: pa.Scalar) -> Iterator[bytes]:
        return read_chunks(**piece.as_py())


def has_file_table(data_dir: str) -> bool:
    """Return whether the fully qualified ``data_dir`` contains an ``idx_files`` table."""
    return exists(table_path(data_dir, "idx_files"))


def open_store(spark: SparkSession, data_dir: str) -> FileStore:
    """Open the ``idx_files`` table in ``data_dir``, falling back to the directory tree."""
    data_dir = qualify(spark, data_dir)
    if has_file_table(data_dir):
        return TableStore.from_rows(read_table(spark, data_dir, "idx_files"))
    return FolderStore.from_root(spark, data_dir)


def open_files(spark: SparkSession, data_dir: str, paths: Sequence[str]) -> FileStore:
    """Like :func:`open_store`, but for a few ``paths``. No other files are listed or opened."""
    data_dir = qualify(spark, data_dir)
    if has_file_table(data_dir):
        files_df = read_table(spark, data_dir, "idx_files")
        return TableStore.from_rows(files_df.filter(F.col("file_path").isin(*paths)))
    entries = []
    for path in set(paths):
        filesystem, fs_path = resolve_filesystem(data_dir + path)
        if (info := filesystem.get_file_info(fs_path)).is_file:
            entries.append(
                {"file_path": path, "n_bytes": info.size, "modified_at": info.mtime}
            )
    return FolderStore.from_listing(
        data_dir, local_table(spark, entries, LISTING_SCHEMA)
    )


def list_tree(
    spark: SparkSession, root: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Recursively list files under ``root`` on the executors, including hidden and empty files.

    A small tree needs one task. A large tree is listed in parallel: each pass redistributes the
    folders left unvisited by the previous pass across new tasks.
    """

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = deque(
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        entries = []
        for _ in range(len(queue) + folders_per_task):
            if not queue:
                break
            folder = queue.popleft()
            for entry in list_folder(root + folder):
                path = f"{folder}/{entry.base_name}"
                if entry.type == FileType.Directory:
                    queue.append(path)
                elif entry.is_file:
                    entries.append((path, False, entry.size, entry.mtime_ns // 1000))
        entries += [(path, True, 0, 0) for path in queue]
        if entries:
            column_names = ["file_path", "is_folder", "n_bytes", "modified_micros"]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*entries)], column_names
            )

    listings = []
    pending_df = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    n_folders = 1
    while n_folders:
        folders_df = pending_df.repartition(
            math.ceil(n_folders / folders_per_task), "file_path"
        )
        listings.append(materialize(folders_df.mapInArrow(walk_folders, _ENTRY_SCHEMA)))
        pending_df = listings[-1].filter("is_folder").select("file_path")
        n_folders = pending_df.count()
    return (
        reduce(DataFrame.union, listings)
        .filter("NOT is_folder")
        .selectExpr(
            "file_path", "n_bytes", "timestamp_micros(modified_micros) AS modified_at"
        )
    )
