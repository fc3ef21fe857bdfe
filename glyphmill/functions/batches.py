"""Conversions between Arrow columns and NumPy arrays, for use on executors.

*Packed* pixels are stored as binary, one byte per pixel. They take a quarter of the space of an
integer array and transfer between the JVM and Python in one copy instead of one call per element.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glyphmill.functions.labels import N_CLASSES


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema for building output batches."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split oversized batches evenly into chunks of about ``n_bytes``."""
    for batch in batches:
        n_chunks = min(max(round(batch.nbytes / n_bytes), 1), len(batch))
        for i in range(n_chunks):
            yield batch[i * len(batch) // n_chunks : (i + 1) * len(batch) // n_chunks]


def consecutive_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[object, pa.Table]]:
    """Group consecutive rows by ``key``, yielding each group's key value and table."""
    for key_value, group_batches in consecutive_streams(batches, key):
        yield key_value, pa.Table.from_batches(group_batches)


def consecutive_streams(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Like :func:`consecutive_groups`, but groups are lazy; consume each before advancing."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch[key]).run_ends.to_pylist()]
        )
    )
    return groupby(runs, lambda run: run[key][0].as_py())


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Realign batch boundaries so that consecutive rows with the same key are never split."""
    pending = []
    for batch in filter(len, batches):
        last_run_start = [0, *pc.run_end_encode(batch[key]).run_ends.to_pylist()][-2]
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert packed pixels or numeric lists to a matrix with ``width`` columns."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    offsets, values = as_ragged(column)
    if column.null_count or (np.diff(offsets) != width).any():
        raise ValueError(f"the network takes {width} values per record")
    return values.reshape(-1, width)


def as_labels(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Validate a label column and convert it to an array of class indices."""
    labels = column.to_numpy(zero_copy_only=False)
    if column.null_count or ((labels < 0) | (labels >= N_CLASSES)).any():
        raise ValueError(f"labels must lie in 0..{N_CLASSES - 1}")
    return labels


def as_ragged(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert numeric lists or binary ``dtype`` vectors to zero-based offsets and flat values."""
    if len(column) == 0:
        return np.zeros(1, np.int32), np.zeros(0, dtype)
    if pa.types.is_list(column.type):
        offsets = column.offsets.to_numpy()
        return offsets - offsets[0], column.values[offsets[0] : offsets[-1]].to_numpy()
    column = column.cast(pa.binary())
    _, offset_buffer, value_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(column) + 1, 4 * column.offset)
    values = np.frombuffer(value_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def as_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each row's values into one binary value, in native byte order."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def restore_nulls(results: pa.Array, source: pa.Array) -> pa.Array:
    """Reinsert nulls into ``results``, which were computed on the non-null rows of ``source``."""
    if not source.null_count:
        return results
    is_valid = pc.is_valid(source).to_numpy(zero_copy_only=False)
    return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))
