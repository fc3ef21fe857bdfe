"""Read input tables as streams and run queries that checkpoint under their output directory."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from glyphmill.session import apply_default_settings
from glyphmill.sources.file_store import LISTING_SCHEMA, list_tree
from glyphmill.sources.filesystem import exists, resolve_filesystem, qualify
from glyphmill.sources.scratch import materialize, short_lived_scratch
from glyphmill.sources.tables import SCHEMAS

# Process a backlog in micro-batches of this size so a failure loses at most one batch of work.
BYTES_PER_BATCH = 256 << 30

# The state partition count is fixed on the first run, when the cluster may still be scaling up.
MIN_CLUSTER_STATE_PARTITIONS = 200

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Feed:
    """Runs a streaming query with a given batch size, trigger and output directory.

    With an ``interval``, such as '1 minute', the query polls for new files until it is stopped.
    Without one, it processes the data available at startup and terminates.
    """

    spark: SparkSession
    output: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read_table(self, data_dir: str, name: str) -> DataFrame:
        """Read an input table as a Parquet file stream."""
        # The file source rejects a path to a single file but accepts a glob that matches one.
        return (
            self._reader()
            .schema(SCHEMAS[name])
            .parquet(f"{data_dir}/{{{name}.parquet}}")
        )

    def process_batches(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        poll_source: Callable[[], None] | None = None,
    ) -> None:
        """Run a streaming query that calls ``batch_fn`` with each micro-batch and its ID.

        The last batch may be replayed after a restart, so ``batch_fn`` must be idempotent. In a
        stateful query it must fully consume even a replayed batch, or state will not be updated.
        ``poll_source`` is called once per ``interval`` to append to the stream's source table.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                batch_fn(batch_df, batch_id)

        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(run_batch),
            poll_source,
        )

    def process_new_files(
        self, root: str, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Like :meth:`process_batches`, but each batch lists new files under ``root``.

        Spark's file source skips empty files and names that start with ``_`` or ``.``, so the
        executors list the directory tree instead. New paths are appended to the ``listed`` table,
        one Parquet file per batch, and the stream reads that table.
        """
        output = qualify(self.spark, self.output)
        if exists(f"{output}/arrivals"):
            # Batch IDs would reset, and batch functions skip IDs they have already committed.
            raise ValueError(
                f"{output} keeps its progress in an older layout; use a new folder"
            )
        listing_dir = f"{output}/listed"
        filesystem, path = resolve_filesystem(listing_dir)
        filesystem.create_dir(path)

        def discover_files() -> None:
            with short_lived_scratch(self.spark):
                known_df = self.spark.read.schema(LISTING_SCHEMA).parquet(listing_dir)
                new_df = materialize(
                    list_tree(self.spark, root).join(known_df, "file_path", "left_anti")
                )
                if n_batches := self._count_batches(new_df):
                    new_df.repartition(n_batches).write.parquet(
                        listing_dir, mode="append"
                    )

        discover_files()
        reader = replace(self, files_per_batch=1)._reader()
        self.process_batches(
            reader.schema(LISTING_SCHEMA).parquet(listing_dir), batch_fn, discover_files
        )

    def append_to_table(
        self, stream_df: DataFrame, table: str, *partition_by: str
    ) -> DataFrame:
        """Append a stream to a Parquet table with exactly-once semantics and return the table."""
        path = f"{self.output}/{table}"
        writer = stream_df.writeStream.format("parquet").option("path", path)
        self._run(writer.partitionBy(*partition_by))
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def _reader(self) -> DataStreamReader:
        """Build a stream reader that limits batches by file count if set, otherwise by bytes."""
        # By default, Spark ignores files more than a week older than the latest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch is None:
            return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        return reader.option("maxFilesPerTrigger", self.files_per_batch)

    def _count_batches(self, files_df: DataFrame) -> int:
        n_files, n_bytes = files_df.selectExpr(
            "count(*)", "nvl(sum(n_bytes + 1), 0)"
        ).first()
        if self.files_per_batch is None:
            return math.ceil(n_bytes / BYTES_PER_BATCH)
        return math.ceil(n_files / self.files_per_batch)

    def _interval_seconds(self) -> float:
        millis_sql = "SELECT unix_millis(timestamp_millis(0) + CAST(? AS INTERVAL))"
        return max(self.spark.sql(millis_sql, [self.interval]).first()[0], 1) / 1000

    def _run(
        self, writer: DataStreamWriter, poll_source: Callable[[], None] | None = None
    ) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.output}/progress").trigger(
            **trigger
        )

        # Duplicate or late rows can arrive at any time, so state is unbounded. Unless the session
        # overrides it, keep state off-heap in RocksDB, with one partition per core.
        sc = self.spark.sparkContext
        min_partitions = (
            1 if sc.master.startswith("local") else MIN_CLUSTER_STATE_PARTITIONS
        )
        state_settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
            "spark.sql.shuffle.partitions": str(
                max(min_partitions, sc.defaultParallelism)
            ),
        }
        applied_keys = apply_default_settings(self.spark, state_settings)
        try:
            query = writer.start()
        finally:
            # The query copies the session config on start, so it is safe to restore it now.
            for key in applied_keys:
                self.spark.conf.unset(key)
        if poll_source and self.interval:
            try:
                poll_seconds = self._interval_seconds()
                while not query.awaitTermination(poll_seconds):
                    poll_source()
            finally:
                query.stop()
        query.awaitTermination()
