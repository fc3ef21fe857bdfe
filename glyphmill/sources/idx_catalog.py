"""Parse IDX headers and file names, validate the files, and pair image files with label files.

An image file is four unsigned big-endian 32-bit integers (magic, count, rows, columns) followed by
one byte per pixel. A label file is two such integers (magic, count) followed by one byte per label.
A file is *valid* if it has such a header and all the records it declares. A pair is valid if both
files are valid, each is of the expected kind, and their record counts match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# IDX format constants: magic numbers, header sizes, and the maximum record count in a header.
IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
IMAGE_HEADER_BYTES = 16
LABEL_HEADER_BYTES = 8
MAX_RECORDS = 2**32 - 1

# File naming convention: <folder>/<stem>-<kind>, followed by -<k> for files enlarged k times.
STEMS = {"train": "train", "test": "t10k"}
IMAGE_KIND = "images-idx3-ubyte"
LABEL_KIND = "labels-idx1-ubyte"

PAIR_KEY = ["folder", "split", "suffix"]

_PAIR_NAME = (
    rf"(?s)\A(.*)/({'|'.join(STEMS.values())})-({IMAGE_KIND}|{LABEL_KIND})(-[0-9]+|)\z"
)


def _header_field(index: int) -> str:
    return f"bigint(conv(hex(substring(head, {4 * index + 1}, 4)), 16, 10))"


def _has_magic(magic: int) -> str:
    return f"substring(head, 1, 4) = X'{magic:08x}'"


def describe_files(files_df: DataFrame) -> DataFrame:
    """Add parsed header fields and a ``status`` ('ok' or the first error) to a store's files."""
    is_images = _has_magic(IMAGE_MAGIC)
    is_labels = _has_magic(LABEL_MAGIC)
    has_image_header = f"{is_images} AND n_bytes >= {IMAGE_HEADER_BYTES}"
    has_label_header = f"{is_labels} AND n_bytes >= {LABEL_HEADER_BYTES}"
    headers_df = files_df.selectExpr(
        "*",
        f"IF(n_bytes >= 4, {_header_field(0)}, NULL) AS magic",
        f"IF({has_image_header} OR {has_label_header}, {_header_field(1)}, NULL) AS n_records",
        f"IF({has_image_header}, {_header_field(2)}, NULL) AS n_rows",
        f"IF({has_image_header}, {_header_field(3)}, NULL) AS n_cols",
        f"IF({is_images}, {IMAGE_HEADER_BYTES}, {LABEL_HEADER_BYTES}) AS header_bytes",
    )
    # Sizes from a corrupt header can overflow 64 bits. A double is exact for any real file size.
    return headers_df.selectExpr(
        "*",
        f"IF({is_images}, try_multiply(n_rows, n_cols), 1) AS record_bytes",
        f"""CASE WHEN n_bytes < header_bytes THEN 'short_header'
                 WHEN NOT ({is_images} OR {is_labels}) THEN 'bad_magic'
                 WHEN n_rows = 0 OR n_cols = 0 THEN 'bad_shape'
                 WHEN n_bytes - header_bytes < n_records * coalesce(double(n_rows) * n_cols, 1)
                      THEN 'short_payload'
                 ELSE 'ok' END AS status""",
    )


def is_valid_file(magic: int) -> Column:
    """Check that a file from :func:`describe_files` is valid and has the given magic number."""
    return F.expr(f"{_has_magic(magic)} AND status = 'ok'")


def is_valid_member() -> Column:
    """Check that a pair member is valid and its magic number matches its file name."""
    magic_matches = (
        f"IF(holds_images, {_has_magic(IMAGE_MAGIC)}, {_has_magic(LABEL_MAGIC)})"
    )
    return F.expr(f"{magic_matches} AND status = 'ok'")


def find_invalid_files(metadata_df: DataFrame) -> DataFrame:
    """Return the path and failure reason of each invalid IDX file."""
    return metadata_df.filter("status != 'ok'").selectExpr(
        "file_path", "status AS reason"
    )


def pair_members(files_df: DataFrame) -> DataFrame:
    """Select files that follow the naming convention and parse their names and headers.

    Adds the pair key, ``holds_images`` and the columns from :func:`describe_files`.
    ``holds_images`` comes from the file name; :func:`is_valid_member` checks it against the header.
    """
    folder, stem, kind, suffix = (
        F.regexp_extract("file_path", _PAIR_NAME, n) for n in range(1, 5)
    )
    matched_df = files_df.filter(F.col("file_path").rlike(_PAIR_NAME)).withColumns(
        {
            "folder": folder,
            "split": F.when(stem == STEMS["train"], "train").otherwise("test"),
            "suffix": suffix,
            "holds_images": kind == IMAGE_KIND,
        }
    )
    return describe_files(matched_df)


def describe_pairs(members: DataFrame) -> DataFrame:
    """Return one row of metadata for each pair with at least one existing file.

    ``images`` and ``labels`` hold each file's path, size and modification time, or null if it is
    missing. ``status`` is 'ok' or the first error. Count and shape come from the image file.
    """
    holds_images = F.col("holds_images")
    file_info = F.struct("file_path", "n_bytes", "modified_at")
    header = F.struct("n_records", "n_rows", "n_cols", "record_bytes")
    files_df = members.select(
        *PAIR_KEY,
        F.when(holds_images, file_info).alias("images"),
        F.when(~holds_images, file_info).alias("labels"),
        F.when(holds_images & is_valid_member(), header).alias("header"),
        F.when(~holds_images & is_valid_member(), F.col("n_records")).alias("n_labels"),
    )
    pairs_df = files_df.groupBy(PAIR_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in ["images", "labels", "header", "n_labels"]
        )
    )
    return pairs_df.selectExpr(
        *PAIR_KEY,
        "images",
        "labels",
        "header.*",
        """CASE WHEN images IS NULL THEN 'missing_images'
                WHEN labels IS NULL THEN 'missing_labels'
                WHEN header IS NULL THEN 'bad_images'
                WHEN n_labels IS NULL THEN 'bad_labels'
                WHEN header.n_records != n_labels THEN 'count_mismatch'
                ELSE 'ok' END AS status""",
    )


def find_invalid_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return the key and failure reason of each invalid pair."""
    return pairs_df.filter("status != 'ok'").selectExpr(*PAIR_KEY, "status AS reason")


def scale_suffix(scale: int) -> str:
    """Return the file name suffix of the training pair for a scale factor."""
    return f"-{scale}" if scale > 1 else ""
