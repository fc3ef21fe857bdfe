"""Spark session setup, with settings tuned for image tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Pixel arrays decode to about 15x their stored size, so use smaller partitions than usual.
SQL_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Row sizes vary too much for a row count limit to bound Python worker memory.
BATCH_BYTES = 8 << 20
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}

# For small datasets on a single Linux machine, where job startup overhead dominates run time.
SINGLE_MACHINE_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and cluster configuration override ``SQL_DEFAULTS``."""
    spark = SparkSession.builder.config(
        map=STARTUP_SETTINGS | (settings or {})
    ).getOrCreate()
    apply_default_settings(spark, SQL_DEFAULTS)
    return spark


def apply_default_settings(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply ``defaults`` to config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit to ``BATCH_BYTES`` if unset, and return ``df``."""
    apply_default_settings(df.sparkSession, BATCH_SETTINGS)
    return df


@contextmanager
def side_steps(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that runs ``step(*args)`` concurrently with the caller's Spark jobs.

    Each step starts only after the previous one succeeds, and the context manager waits for the
    last step on exit.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: None)

        def submit_step(step: Callable, *args: object) -> None:
            nonlocal future
            future.result()
            future = pool.submit(inheritable_thread_target(spark)(step), *args)

        yield submit_step
        future.result()
