"""Append-only, versioned Parquet tables that stay consistent if a job is interrupted.

Each write goes to its own directory, ``version=N/write_id=ID``, and is committed once its
``_SUCCESS`` marker exists. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glyphmill.functions.batches import ddl_to_arrow_schema
from glyphmill.sources.filesystem import exists, list_folder, publish_file, qualify
from glyphmill.sources.scratch import materialize


class VersionedTable:
    """A table of numbered versions, read together as a log or individually as snapshots."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = qualify(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = partition_by
        self._finished: dict[int, str] = {}

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._finished_folders())

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 1 for an empty table."""
        return max(self.versions(), default=0) + 1

    def write(self, rows: DataFrame, version: int | None = None) -> int:
        """Write ``rows`` as ``version`` (default: the next), unless it is already committed."""
        if version is None:
            version = self.next_version()
        if version not in self._finished_folders():
            write_dir = self._new_folder(version)
            rows.select(self._columns).write.parquet(
                write_dir, partitionBy=self._partition_by
            )
        return version

    def write_parts(self, partitions: Mapping[str, DataFrame]) -> int:
        """Write the next version from one DataFrame per partition value, avoiding a sort.

        Partition values must be path-safe, as they are not escaped. Missing columns are null.
        """
        version = self.next_version()
        write_dir = self._new_folder(version)
        empty_df = self.read([]).drop("version", self._partition_by)
        for value, partition_df in partitions.items():
            aligned_df = empty_df.limit(0).unionByName(
                partition_df, allowMissingColumns=True
            )
            aligned_df.select(empty_df.columns).write.parquet(
                f"{write_dir}/{self._partition_by}={value}"
            )
        publish_file(f"{write_dir}/_SUCCESS", [])
        return version

    def write_row(self, row: dict, version: int | None = None) -> None:
        """Like :meth:`write`, but write a single row from the driver without a Spark job."""
        if version is None:
            version = self.next_version()
        if version not in self._finished_folders():
            write_dir = self._new_folder(version)
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_pylist([row], ddl_to_arrow_schema(self._schema)), buffer
            )
            publish_file(f"{write_dir}/part-0.parquet", [buffer.getvalue()])
            publish_file(f"{write_dir}/_SUCCESS", [])

    def add_missing(self, rows: DataFrame) -> None:
        """Idempotently append the ``rows`` that are not already in any version."""
        if self.versions():
            rows = rows.select(self._columns).subtract(self.read().drop("version"))
            if rows.isEmpty():
                return
        self.write(rows)

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions (default: all), including a ``version`` column."""
        committed_dirs = self._finished_folders()
        paths = [
            committed_dirs[version]
            for version in (committed_dirs if versions is None else versions)
        ]
        reader = self._spark.read.schema(f"{self._schema}, version bigint")
        if paths:
            reader = reader.option("basePath", self._path)
        return reader.parquet(*paths).select(*self._columns, "version")

    def versions_with(self, keys: DataFrame) -> list[int]:
        """Return the versions that contain any of ``keys``, scanning only the key columns."""
        if not self.versions():
            return []
        matched_df = self.read().join(keys, keys.columns, "left_semi")
        return sorted(matched_df.agg(F.collect_set("version")).first()[0])

    def latest(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read(self.versions()[-1:]).drop("version")

    def _new_folder(self, version: int) -> str:
        return f"{self._path}/version={version}/write_id=w{uuid.uuid4().hex}"

    def _finished_folders(self) -> dict[int, str]:
        """Map committed versions to directories. Commits are immutable, so they are cached."""
        for entry in list_folder(self._path):
            name, _, version = entry.base_name.partition("=")
            if name == "version" and int(version) not in self._finished:
                for write_entry in list_folder(f"{self._path}/{entry.base_name}"):
                    write_dir = (
                        f"{self._path}/{entry.base_name}/{write_entry.base_name}"
                    )
                    if exists(f"{write_dir}/_SUCCESS"):
                        self._finished[int(version)] = write_dir
        return self._finished


class KeyedTable:
    """A merge-on-read table that atomically upserts or deletes all rows for a key.

    An update writes only the changed keys; reads resolve each key to its latest version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._key = list(key)
        self._log = VersionedTable(spark, path, f"{schema}, is_row boolean")

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, version: int | None = None
    ) -> None:
        """Upsert ``rows`` by key, and delete any of ``keys`` that have no new rows."""
        changes_df = rows.withColumn("is_row", F.lit(True))
        if keys is not None:
            tombstones_df = keys.select(*self._key, F.lit(False).alias("is_row"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._log.write(changes_df, version)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later updates."""
        log_df = self._log.read()
        latest_versions_df = log_df.groupBy(self._key).agg(
            F.max("version").alias("version")
        )
        current_df = log_df.filter("is_row").join(
            latest_versions_df, [*self._key, "version"], "left_semi"
        )
        return current_df.drop("is_row", "version")


class DerivedTable:
    """A table refreshed incrementally from a source, recomputing only new or changed keys.

    A manifest records each key's ``source`` column values and the version that stores its rows.
    The manifest is written last and alone determines what readers see, so each key is upserted
    or deleted atomically and an interrupted refresh has no visible effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        source: str,
        rows: str,
        partition_by: str | None = None,
    ):
        """``key``, ``source`` and ``rows`` are DDL schemas for the key, source and data columns."""
        self._key = StructType.fromDDL(key).names
        self._manifest = VersionedTable(
            spark, f"{path}/manifest", f"{key}, {source}, stored_in bigint"
        )
        self._rows = VersionedTable(
            spark, f"{path}/rows", f"{key}, {rows}", partition_by
        )

    def is_new(self) -> bool:
        """Return True if no refresh has been committed yet."""
        return not self._manifest.versions()

    def manifest(self) -> DataFrame:
        """Return a snapshot of the manifest, one row per key, unaffected by later refreshes."""
        return self._manifest.latest()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows for ``keys`` (default: all), scanning only their versions."""
        manifest_df = self.manifest().selectExpr(*self._key, "stored_in AS version")
        if keys is not None:
            manifest_df = manifest_df.join(
                keys.select(self._key), self._key, "left_semi"
            )
        versions = self._rows.versions()
        if len(versions) > 1:
            (versions,) = manifest_df.agg(F.collect_set("version")).first()
        return (
            self._rows.read(versions)
            .join(manifest_df, manifest_df.columns, "left_semi")
            .drop("version")
        )

    def follow(
        self,
        source_df: DataFrame,
        compute: Callable[[DataFrame], DataFrame],
        keep_unmatched: bool = False,
    ) -> DataFrame:
        """Incrementally refresh the table from ``source_df``, which has key and source columns.

        Keys absent from the source are deleted unless ``keep_unmatched`` is set. ``compute`` maps
        new or changed source rows to output rows. Returns each source key with a ``was_stored``
        flag that is true if the key was already up to date.
        """
        version = self._rows.next_version()
        requested_df = source_df.withColumn("is_wanted", F.lit(True))
        diff_df = materialize(
            requested_df.join(self.manifest(), source_df.columns, "full")
        )
        n_new, n_stale = diff_df.selectExpr(
            "count_if(stored_in IS NULL)", "count_if(is_wanted IS NULL)"
        ).first()

        if n_new:
            new_df = diff_df.filter("stored_in IS NULL").select(source_df.columns)
            self._rows.write(compute(new_df), version)
        current_df = diff_df.filter("is_wanted")
        manifest_df = current_df.fillna({"stored_in": version})
        if keep_unmatched:
            manifest_df = manifest_df.unionByName(
                diff_df.join(current_df, self._key, "left_anti")
            )
        if n_new or (n_stale and not keep_unmatched):
            self._manifest.write(manifest_df)
        return current_df.selectExpr(*self._key, "stored_in IS NOT NULL AS was_stored")
