"""Convert between the pixel arrays stored in tables and the packed binary used in shuffles."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glyphmill.functions.batches import (
    as_binary,
    as_ragged,
    restore_nulls,
    split_batches,
)
from glyphmill.functions.pixels import MAX_PIXEL_VALUE, has_valid_pixels
from glyphmill.session import BATCH_BYTES, limit_arrow_batch_size


def replace_column(
    rows: DataFrame,
    source: str,
    output_ddl: str,
    convert: Callable[[pa.Array], list[pa.Array]],
    growth: int = 1,
) -> DataFrame:
    """Replace ``source`` with the ``output_ddl`` columns, applying ``convert`` per Arrow batch.

    Nulls are not passed to ``convert``: a null ``source`` produces null outputs. ``growth`` is the
    ratio of output size to input size; input batches are made smaller by that factor.
    """
    index = rows.columns.index(source)
    fields = rows.schema.fields
    new_fields = StructType.fromDDL(output_ddl).fields
    schema = StructType(
        [*fields[:index], *new_fields, *fields[index + 1 :]]
    ).toNullable()
    names = schema.names

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES // growth):
            columns = batch.columns
            values = columns[index]
            results = [
                restore_nulls(result, values) for result in convert(values.drop_null())
            ]
            yield pa.record_batch(
                [*columns[:index], *results, *columns[index + 1 :]], names
            )

    return limit_arrow_batch_size(rows).mapInArrow(convert_batches, schema)


def pack_pixels(rows: DataFrame) -> DataFrame:
    """Pack ``pixels`` arrays with values in 0..255 into binary, one byte per pixel."""

    def pack(pixel_lists: pa.Array) -> list[pa.Array]:
        offsets, values = as_ragged(pixel_lists)
        return [as_binary(offsets, values.astype(np.uint8))]

    return replace_column(rows, "pixels", "pixels binary", pack)


def unpack_pixels(rows: DataFrame) -> DataFrame:
    """Unpack binary ``pixels`` into integer arrays."""

    def unpack(packed: pa.Array) -> list[pa.Array]:
        offsets, values = as_ragged(packed)
        return [pa.ListArray.from_arrays(offsets, values.astype(np.int32))]

    return replace_column(rows, "pixels", "pixels array<int>", unpack, growth=4)


def pack_pixels_lossless(rows: DataFrame) -> DataFrame:
    """Pack ``pixels``, preserving arrays that cannot be encoded as bytes in ``damaged_pixels``."""
    is_packable = has_valid_pixels()
    pixel_columns = {
        "pixels": F.when(is_packable, F.col("pixels")),
        "damaged_pixels": F.when(~is_packable, F.col("pixels")),
    }
    return pack_pixels(rows.withColumns(pixel_columns))


def unpack_pixels_lossless(rows: DataFrame) -> DataFrame:
    """Restore the pixel arrays packed by :func:`pack_pixels_lossless`."""
    unpacked = unpack_pixels(rows).withColumn(
        "pixels", F.coalesce("pixels", "damaged_pixels")
    )
    return unpacked.drop("damaged_pixels")


def sum_pixels(rows: DataFrame) -> DataFrame:
    """Replace packed ``pixels`` with their sum, ``ink``."""
    return replace_column(
        rows,
        "pixels",
        "ink bigint",
        lambda packed: [_row_sums(*as_ragged(packed), np.int64)],
    )


def to_feature_lists(rows: DataFrame) -> DataFrame:
    """Replace packed ``pixels`` with ``features``, an array of pixel values divided by 255."""

    def scale(packed: pa.Array) -> list[pa.Array]:
        offsets, values = as_ragged(packed)
        return [pa.ListArray.from_arrays(offsets, values / MAX_PIXEL_VALUE)]

    return replace_column(rows, "pixels", "features array<double>", scale, growth=8)


def add_feature_vectors(rows: DataFrame) -> DataFrame:
    """Scale packed ``pixels`` and add them as ``features``, a binary vector of doubles.

    Parquet writes and reads binary vectors several times faster than arrays.
    """

    def scale(packed: pa.Array) -> list[pa.Array]:
        offsets, values = as_ragged(packed)
        return [packed, as_binary(offsets, values / MAX_PIXEL_VALUE)]

    return replace_column(
        rows, "pixels", "pixels binary, features binary", scale, growth=9
    )


def sum_feature_vectors(rows: DataFrame) -> DataFrame:
    """Replace the binary vector ``features`` with its sum, ``feature_sum``."""

    def sum_vectors(vectors: pa.Array) -> list[pa.Array]:
        return [_row_sums(*as_ragged(vectors, np.float64), np.float64)]

    return replace_column(rows, "features", "feature_sum double", sum_vectors)


def _row_sums(offsets: np.ndarray, values: np.ndarray, dtype: type) -> pa.Array:
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return pa.array(sums)
