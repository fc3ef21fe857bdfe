"""Jobs that export the sample tables as IDX files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.pixels import DIGIT_COLS, DIGIT_ROWS
from glyphmill.operators.numbering import add_exclusive_prefix_sum
from glyphmill.operators.packing import pack_pixels, unpack_pixels
from glyphmill.operators.samples import (
    SPLITS,
    check_images,
    check_samples,
    build_packed_samples,
)
from glyphmill.sources.file_store import FileStore, FolderStore
from glyphmill.sources.idx_catalog import PAIR_KEY, describe_pairs, pair_members
from glyphmill.sources.idx_reader import read_pairs
from glyphmill.sources.idx_writer import PART_BYTES, export_pairs, export_pieces
from glyphmill.sources.scratch import materialize, output_folder
from glyphmill.sources.tables import read_images_and_labels, read_table, write_table


def idx_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each dataset as standard training and test files in ``files/<dataset_id>``.

    Returns the record count, size in bytes and SHA-256 of each file. Images that cannot be exported
    are listed in the ``refused_images`` table.
    """
    output = output_folder(spark, output, "export")
    images, labels = read_images_and_labels(spark, data_dir)
    checked_images = check_images(
        images.drop("scanned_at"), read_table(spark, data_dir, "datasets")
    )
    packed_images = pack_pixels(
        checked_images.withColumn("pixels", F.expr("IF(reason IS NULL, pixels, NULL)"))
    )
    samples = materialize(check_samples(packed_images, labels))
    rejected_images = samples.filter("reason != 'no_image'").select(
        "sample_id", "dataset_id", "reason"
    )
    write_table(rejected_images, f"{output}/refused_images")

    valid_samples = samples.filter("reason IS NULL").selectExpr(
        "*", "concat('/', dataset_id) AS folder"
    )
    return export_pairs(valid_samples, f"{output}/files").selectExpr(
        "bigint(split_part(file_path, '/', 2)) AS dataset_id",
        "split_part(file_path, '/', 3) AS file_name",
        "n_records",
        "n_bytes",
        "sha256",
    )


def idx_write_pieces_round_trip(
    spark: SparkSession,
    data_dir: str,
    piece_bytes: int = PART_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Export each split to ``files/<split>`` as self-contained part file pairs, then read it back.

    This layout is for datasets too large for a single file. The training jobs read it directly.
    """
    root = f"{output_folder(spark, output, 'export-pieces')}/files"
    samples = build_packed_samples(
        *read_images_and_labels(spark, data_dir, SPLITS), "split"
    ).selectExpr(
        "*",
        "concat('/', split) AS folder",
        f"{DIGIT_ROWS} AS n_rows",
        f"{DIGIT_COLS} AS n_cols",
    )
    export_pieces(samples, root, piece_bytes)
    return unpack_pixels(read_combined_dataset(FolderStore.from_root(spark, root)))


def read_combined_dataset(store: FileStore) -> DataFrame:
    """Read all valid file pairs, numbering each split's records by folder and suffix order.

    Each part's starting offset comes from the preceding headers, which avoids sorting the records.
    """
    pair_files = pair_members(store.files)
    parts = (
        describe_pairs(pair_files)
        .filter("status = 'ok'")
        .select(*PAIR_KEY, "n_records")
    )
    offsets = add_exclusive_prefix_sum(
        parts, ["split"], ["folder", "suffix"], "n_records", "first_record"
    )
    files_with_offsets = pair_files.join(offsets.drop("n_records"), PAIR_KEY)
    return read_pairs(store, files_with_offsets, carry=["first_record"]).selectExpr(
        "split", "first_record + record_no AS record_no", "pixels", "label"
    )
