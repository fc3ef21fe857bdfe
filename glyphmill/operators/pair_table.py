"""Tables derived from IDX pairs and refreshed incrementally from the file store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.labels import N_CLASSES, is_valid_label, to_one_hot
from glyphmill.functions.pixels import MAX_PIXEL_VALUE
from glyphmill.operators.packing import add_feature_vectors
from glyphmill.sources.file_store import FileStore
from glyphmill.sources.idx_catalog import PAIR_KEY, pair_members
from glyphmill.sources.idx_reader import TEST_RECORDS, read_pairs
from glyphmill.sources.versioned import DerivedTable, VersionedTable

PAIR_KEY_SCHEMA = "folder string, split string, suffix string"
SAMPLE_ROW_SCHEMA = (
    "record_no bigint, n_rows int, n_cols int, pixels binary, label int, ready_at timestamp,"
    " reason string, outcome string"
)

_FILE_METADATA_TYPE = (
    "struct<file_path: string, n_bytes: bigint, modified_at: timestamp>"
)


class PairTable(DerivedTable):
    """Records derived from IDX pairs, with a manifest of each file's path, size and mtime."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        prepare: Callable[[DataFrame], DataFrame],
        settings: str = "",
        partition_by: str | None = None,
    ):
        """``prepare`` transforms decoded records into the pair key and the ``schema`` columns.

        Records prepared with different ``settings`` are considered stale.
        """
        source_ddl = f"images {_FILE_METADATA_TYPE}, labels {_FILE_METADATA_TYPE}, settings string"
        super().__init__(spark, path, PAIR_KEY_SCHEMA, source_ddl, schema, partition_by)
        self._prepare = prepare
        self._settings = f"{schema}; {settings}"

    def refresh(
        self, store: FileStore, pairs: DataFrame, keep_others: bool = False
    ) -> DataFrame:
        """Sync the table with the valid entries in ``pairs``, decoding only new or changed ones.

        Other stored pairs are removed unless ``keep_others`` is set. Returns the valid pairs' keys
        with an ``action`` of 'kept' or 'prepared'.
        """

        def decode(changed_pairs: DataFrame) -> DataFrame:
            pair_files = pair_members(store.files).join(
                changed_pairs, PAIR_KEY, "left_semi"
            )
            return self._prepare(read_pairs(store, pair_files))

        sources = pairs.filter("status = 'ok'").select(
            *PAIR_KEY, "images", "labels", F.lit(self._settings).alias("settings")
        )
        return self.follow(sources, decode, keep_others).selectExpr(
            *PAIR_KEY, "IF(was_stored, 'kept', 'prepared') AS action"
        )


def rejected_pairs_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table in which a rerunnable job records unreadable pairs."""
    return VersionedTable(
        spark, f"{output}/refused_pairs", f"{PAIR_KEY_SCHEMA}, reason string"
    )


def feature_cache(spark: SparkSession, path: str) -> PairTable:
    """Return a table that caches the features and one-hot target of every valid record.

    Features are stored as a binary vector of doubles alongside the packed pixels. Training reads
    only the pixels, which are an eighth of the size.
    """

    def prepare(records: DataFrame) -> DataFrame:
        valid = records.filter(is_valid_label()).select(
            *PAIR_KEY, "record_no", "pixels", "label"
        )
        return add_feature_vectors(valid).withColumn("target", to_one_hot())

    schema = "record_no bigint, pixels binary, features binary, label int, target array<double>"
    return PairTable(
        spark, path, schema, prepare, f"divisor={MAX_PIXEL_VALUE}, classes={N_CLASSES}"
    )


def read_cached_splits(cache: PairTable, pairs: DataFrame) -> DataFrame:
    """Read cached training inputs for ``pairs``, truncating test splits to ``TEST_RECORDS``."""
    cached = cache.read(pairs).filter(f"split = 'train' OR record_no < {TEST_RECORDS}")
    return cached.select(*PAIR_KEY, "record_no", "pixels", "label")


def to_sample_rows(records: DataFrame) -> DataFrame:
    """Convert pair records to sample rows, with an ``outcome`` of 'loaded' or 'quarantined'."""
    return records.withColumns(
        {
            "reason": F.when(~is_valid_label(), "bad_label"),
            "outcome": F.when(is_valid_label(), "loaded").otherwise("quarantined"),
        }
    )
