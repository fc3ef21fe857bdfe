"""Readers for the text tables in a data directory, and shared DataFrame helpers."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.session import limit_arrow_batch_size
from glyphmill.sources.fingerprints import list_table_files
from glyphmill.sources.scratch import materialize
from glyphmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Broadcast a table only if its measured size is at most this many bytes.
BROADCAST_BYTES = 16 << 20

# A Parquet file up to this size often has one row group, so it gets one task however costly it is
# to process. Such tables are repartitioned at MIN_TASK_BYTES or more per task; larger ones are not.
MAX_REPARTITION_BYTES = 128 << 20
MIN_TASK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table listed in ``SCHEMAS``, repartitioning small tables for parallelism."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    n_files = len(df.inputFiles())
    n_cores = spark.sparkContext.defaultParallelism
    if n_files >= n_cores:
        return df
    n_bytes = sum(file.length for file in list_table_files(spark, [path]).collect())
    n_partitions = min(n_cores, n_bytes // MIN_TASK_BYTES)
    if n_partitions <= n_files or n_bytes > MAX_REPARTITION_BYTES:
        return df
    return df.repartition(n_partitions, df.columns[0]).sortWithinPartitions(
        df.columns[0]
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols`` from rows that have an id."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``. Uses CRC32 so any tool can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit, unless the session already sets its own."""
    return limit_arrow_batch_size(df).mapInArrow(func, schema)


def prepare_join_side(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Materialize ``df`` for a broadcast join if it is small enough, or a shuffle join otherwise.

    Materializing lets Spark split skewed keys in the shuffle join, which it cannot do when one
    side is an aggregate that shares the join's shuffle.
    """
    materialized = materialize(df)
    n_bytes = materialized.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(materialized) if n_bytes <= BROADCAST_BYTES else materialized


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``excluded_docs``."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    excluded_ids = prepare_join_side(excluded_docs.select("doc_id"))
    return valid_docs.join(
        excluded_ids, valid_docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the ``max_rows`` lowest-hashing labelled ids.

    ``labels`` has ``doc_id`` and ``label``. Null labels are ignored, and conflicts resolve to the
    lowest label. Sampling shuffles no text and sorts only about twice as many ids as it needs.
    """
    texts = select_texts(docs)
    labelled = materialize(
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labelled.filter(sample_key * labelled.count() <= 2 * max_rows + 100)
    return texts.join(
        F.broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_rows)), "doc_id"
    )
