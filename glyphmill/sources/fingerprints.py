"""Fingerprints of job inputs, used to check whether stored results are still valid."""

import hashlib

from pyspark.sql import DataFrame, SparkSession


def fingerprint(df: DataFrame, *settings: object) -> str:
    """Hash ``df`` and ``settings``, ignoring row order. Rows must be distinct."""
    checksums = df.selectExpr(
        "count(*)", "bit_xor(xxhash64(*))", "bit_xor(hash(*))"
    ).first()
    return hashlib.sha256(repr((*checksums, *settings)).encode()).hexdigest()[:32]


def list_table_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the path, size and modification time of the tables' data files without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select("path", "length", "modificationTime")
