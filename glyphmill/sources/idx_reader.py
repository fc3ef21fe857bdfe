"""Read the records of IDX files as rows.

Records have a fixed width, so any block of them can be read by offset. Blocks are repartitioned
before decoding, so one large file is no slower to read than many small ones.

Each reader takes files with parsed headers (see ``describe_files``) and skips invalid ones. If the
input has ``start_record`` or ``end_record`` columns, only that half-open range is read, clamped to
the file's record count. Pixels are returned as binary, one byte each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.sources.file_store import FileStore
from glyphmill.sources.idx_catalog import (
    IMAGE_MAGIC,
    LABEL_MAGIC,
    PAIR_KEY,
    is_valid_file,
    is_valid_member,
    pair_members,
    scale_suffix,
)
from glyphmill.sources.scratch import materialize

# A test split is the first 10,000 records of its pair.
TEST_RECORDS = 10_000

BLOCK_RECORDS = 4096
BLOCK_BYTES = 8 << 20

_PIXELS = "substring(image_block, int(offset * record_bytes) + 1, int(record_bytes)) AS pixels"


def read_images(
    store: FileStore, df: DataFrame, block_records: int = BLOCK_RECORDS
) -> DataFrame:
    """Read the image files listed in ``df``, returning one row per image.

    The columns are ``file_path``, ``record_no``, ``n_rows``, ``n_cols`` and ``pixels``.
    """
    blocks_df = _split_into_blocks(
        store, df.filter(is_valid_file(IMAGE_MAGIC)), block_records
    ).select(
        "file_path",
        "n_rows",
        "n_cols",
        "record_bytes",
        "block_start",
        "block_size",
        "piece",
    )
    fetched_df = store.spread(blocks_df, ["file_path", "block_start"]).withColumn(
        "image_block", store.fetch("piece")
    )
    return _explode_blocks(fetched_df).selectExpr(
        "file_path",
        "record_no",
        "int(n_rows) AS n_rows",
        "int(n_cols) AS n_cols",
        _PIXELS,
    )


def read_labels(
    store: FileStore,
    df: DataFrame,
    block_records: int = BLOCK_RECORDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read the label files listed in ``df``, returning one row per label.

    The columns are ``file_path``, the passthrough columns in ``carry``, ``record_no`` and
    ``label``. A label may exceed 9.
    """
    blocks_df = _split_into_blocks(
        store, df.filter(is_valid_file(LABEL_MAGIC)), block_records
    ).select("file_path", *carry, "block_start", "block_size", "piece")
    fetched_df = store.spread(blocks_df, ["file_path", "block_start"]).withColumn(
        "label_block", store.fetch("piece")
    )
    return _explode_blocks(fetched_df).selectExpr(
        "file_path", *carry, "record_no", _label_expr("block_start")
    )


def read_pairs(
    store: FileStore,
    members: DataFrame,
    block_records: int = BLOCK_RECORDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read the valid image/label pairs in ``members``, returning one row per record.

    The columns are the pair key, the image file's passthrough columns in ``carry``,
    ``record_no``, ``n_rows``, ``n_cols``, ``pixels``, ``label`` and ``ready_at``, the later
    modification time of the two files. Multiple ranges of the same pair must not overlap.

    Image and label files are split in one pass, and their blocks are matched in the same shuffle
    that distributes them. The block key includes the declared record count, so incomplete pairs
    and pairs with mismatched counts are dropped without an extra pass.
    """
    block_key = [*PAIR_KEY, "n_records", "label_start"]
    pieces_df = _split_into_blocks(
        store, members.filter(is_valid_member()), block_records
    ).selectExpr(
        *PAIR_KEY,
        *carry,
        "n_records",
        f"greatest(block_start - block_start % {block_records}, start_record) AS label_start",
        "holds_images",
        "n_rows",
        "n_cols",
        "record_bytes",
        "block_start",
        "block_size",
        "modified_at",
        "IF(holds_images, piece, NULL) AS image_piece",
        "IF(holds_images, NULL, piece) AS label_piece",
    )
    block_window = Window.partitionBy(block_key)
    window_columns = {
        "label_piece": F.first("label_piece", ignorenulls=True).over(block_window),
        "ready_at": F.max("modified_at").over(block_window),
    }
    blocks_df = (
        store.spread(pieces_df, block_key)
        .withColumns(window_columns)
        .filter("holds_images AND label_piece IS NOT NULL")
    )
    bytes_df = blocks_df.withColumn(
        "contents", store.fetch_together("image_piece", "label_piece")
    )
    fetched_df = bytes_df.selectExpr(
        "*",
        "contents.image_piece AS image_block",
        "contents.label_piece AS label_block",
    )
    return _explode_blocks(fetched_df).selectExpr(
        *PAIR_KEY,
        *carry,
        "record_no",
        "int(n_rows) AS n_rows",
        "int(n_cols) AS n_cols",
        _PIXELS,
        _label_expr("label_start"),
        "ready_at",
    )


def split_members(
    store: FileStore,
    scales: Sequence[int] | None = (1,),
    max_test_records: int = TEST_RECORDS,
) -> DataFrame:
    """Select each folder's test files and its training files at the given scale factors.

    ``scales=None`` selects all factors. The test split is never enlarged and is limited to
    ``max_test_records``.
    """
    is_training = F.col("split") == "train"
    if scales is not None:
        is_training &= F.col("suffix").isin([scale_suffix(scale) for scale in scales])
    return (
        pair_members(store.files)
        .filter(is_training | F.expr("split = 'test' AND suffix = ''"))
        .withColumn(
            "end_record", F.expr(f"IF(split = 'test', {max_test_records}, NULL)")
        )
    )


def materialize_without_images(members: DataFrame) -> DataFrame:
    """Materialize metadata and label content so pair validation and label reads share one scan."""
    return materialize(
        members.withColumn("content", F.expr("IF(holds_images, NULL, content)"))
    )


def _split_into_blocks(
    store: FileStore, df: DataFrame, block_records: int
) -> DataFrame:
    """Split each file's record range into rows with ``block_start``, ``block_size`` and ``piece``.

    Blocks of very large images hold fewer records. The stride is always a power of two, so an
    image block always falls within a single label block.
    """
    if block_records < 1 or block_records & (block_records - 1):
        raise ValueError(f"block_records must be a power of two, not {block_records}")
    start = "start_record" if "start_record" in df.columns else "NULL"
    end = "end_record" if "end_record" in df.columns else "NULL"
    max_stride = (
        f"shiftleft(1L, int(log2(greatest({BLOCK_BYTES} DIV record_bytes, 1))))"
    )
    ranges = df.withColumns(
        {
            "start_record": F.expr(f"greatest({start}, 0L)"),
            "end_record": F.expr(f"least({end}, n_records)"),
            "stride": F.expr(f"least({max_stride}, {block_records})"),
        }
    )
    starts = "sequence(start_record - start_record % stride, end_record - 1, stride)"
    return (
        ranges.selectExpr(
            "*", f"explode(IF(start_record < end_record, {starts}, NULL)) AS grid_line"
        )
        .selectExpr("*", "greatest(grid_line, start_record) AS block_start")
        .selectExpr(
            "*",
            "int(least(grid_line + stride, end_record) - block_start) AS block_size",
        )
        .withColumn(
            "piece",
            store.cut(
                "header_bytes + block_start * record_bytes", "block_size * record_bytes"
            ),
        )
    )


def _explode_blocks(blocks_df: DataFrame) -> DataFrame:
    records_df = blocks_df.selectExpr(
        "*", "explode(sequence(0, block_size - 1)) AS offset"
    )
    return records_df.selectExpr("*", "block_start + offset AS record_no")


def _label_expr(start_col: str) -> str:
    byte_expr = f"substring(label_block, int(record_no - {start_col}) + 1, 1)"
    return f"int(conv(hex({byte_expr}), 16, 10)) AS label"
