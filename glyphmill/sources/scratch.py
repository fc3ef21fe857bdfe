"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from glyphmill.sources.filesystem import resolve_filesystem, qualify
from glyphmill.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="glyphmill-"))
    return sc.getCheckpointDir()


def persistent_folder(spark: SparkSession) -> str:
    """Return the checkpoint root shared across applications, or :func:`shared_folder` if unset."""
    return spark.conf.get(CHECKPOINT_SETTING, None) or shared_folder(spark)


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a unique shared path."""
    if output is not None:
        return qualify(spark, output)
    return f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for a scratch table."""
    return f"{_scope.get() or shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so they are computed only once.

    Downstream steps can prune its columns, and the planner knows its actual size when choosing
    between a broadcast join and a shuffle join.
    """
    return write_table(rows, scratch_folder(rows.sparkSession), partition_by)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Write this context's scratch tables to a temporary folder that is deleted on exit.

    Intended for work that repeats indefinitely, such as streaming micro-batches.
    """
    scope_uri = f"{shared_folder(spark)}/scope-{uuid.uuid4().hex}"
    filesystem, path = resolve_filesystem(scope_uri)
    filesystem.create_dir(path)
    token = _scope.set(scope_uri)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.delete_dir(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage. Faster than a table for data read in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
