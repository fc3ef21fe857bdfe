"""Input table schemas and helpers for reading and writing Parquet."""

import posixpath
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from glyphmill.functions.batches import ddl_to_arrow_schema
from glyphmill.sources.filesystem import exists, resolve_filesystem

SCHEMAS = {
    "idx_files": "file_path string, modified_at timestamp, file_bytes binary",
    "enlarge_requests": (
        "request_id bigint, nr_copies int, images_path string, labels_path string,"
        " requested_at timestamp"
    ),
    "train_runs": (
        "run_id bigint, folder string, scale_factor int, caching int, nr_tasks int,"
        " n_inputs int, n_hidden int, submitted_at timestamp"
    ),
    "datasets": "dataset_id bigint, dataset_name string, n_rows int, n_cols int",
    "images": (
        "sample_id bigint, dataset_id bigint, split string, pixels array<int>,"
        " scanned_at timestamp"
    ),
    "image_labels": "sample_id bigint, label int, labelled_at timestamp",
    "model_weights": "model_name string, layer int, i int, j int, weight float",
    "shard_weights": (
        "run_id bigint, round_no int, shard_no int, attempt int, layer int, i int, j int,"
        " weight float, finished_at timestamp"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_images_and_labels(
    spark: SparkSession, data_dir: str, splits: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read ``images`` and ``image_labels``, optionally filtering the images by split."""
    images_df = read_table(spark, data_dir, "images")
    if splits is not None:
        images_df = images_df.filter(images_df["split"].isin(*splits))
    return images_df, read_table(spark, data_dir, "image_labels")


def local_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a small list of local rows. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, ddl_to_arrow_schema(schema))
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, but idempotent, so the job can be safely restarted.

    The table is written to a temporary location and renamed to the fully qualified ``path`` once
    complete. The write is skipped if ``path`` already exists.
    """
    if not exists(path):
        temp_uri = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        rows.write.parquet(temp_uri)
        filesystem, target_path = resolve_filesystem(path)
        filesystem.move(resolve_filesystem(temp_uri)[1], target_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
