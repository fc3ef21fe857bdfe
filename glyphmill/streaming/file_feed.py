"""Streaming ingestion of IDX files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators.packing import unpack_pixels
from glyphmill.operators.pair_table import (
    PAIR_KEY_SCHEMA,
    SAMPLE_ROW_SCHEMA,
    rejected_pairs_table,
    to_sample_rows,
)
from glyphmill.sources.file_store import (
    FileStore,
    FolderStore,
    TableStore,
    has_file_table,
)
from glyphmill.sources.filesystem import qualify
from glyphmill.sources.idx_catalog import (
    PAIR_KEY,
    describe_pairs,
    pair_members,
    find_invalid_pairs,
)
from glyphmill.sources.idx_reader import read_pairs
from glyphmill.sources.scratch import materialize, output_folder
from glyphmill.sources.versioned import VersionedTable
from glyphmill.streaming.feeds import Feed


def stream_idx_ingest(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append the records of each image/label pair to ``samples`` once both files have arrived.

    Unmatched files are buffered indefinitely in the ``held`` table. Records with invalid labels
    go to the quarantine partition, and invalid pairs go to ``refused_pairs``. Each table commits
    one version per batch, so replaying a batch is idempotent.
    """
    feed = Feed(
        spark, output_folder(spark, output, "stream-ingest"), files_per_batch, interval
    )
    samples_table = VersionedTable(
        spark,
        f"{feed.output}/samples",
        f"{PAIR_KEY_SCHEMA}, {SAMPLE_ROW_SCHEMA}",
        "outcome",
    )
    rejected_table = rejected_pairs_table(spark, feed.output)

    def ingest_batch(store: FileStore, batch_id: int) -> None:
        new_files_df = pair_members(store.files).filter("suffix = ''")
        pending_table = VersionedTable(
            spark, f"{feed.output}/held", new_files_df.schema.toNullable().toDDL()
        )
        # Each path arrives only once, so a buffered file is matched exactly once.
        keys_df = new_files_df.select(PAIR_KEY)
        pending_df = pending_table.read(
            version
            for version in pending_table.versions_with(keys_df)
            if version < batch_id
        )
        members_df = new_files_df.unionByName(
            pending_df.join(keys_df, PAIR_KEY, "left_semi").drop("version")
        )

        pairs_df = materialize(describe_pairs(members_df))
        is_incomplete = F.expr("images IS NULL OR labels IS NULL")
        pending_table.write(
            new_files_df.join(pairs_df.filter(is_incomplete), PAIR_KEY, "left_semi"),
            batch_id,
        )
        rejected_table.write(
            find_invalid_pairs(pairs_df.filter(~is_incomplete)), batch_id
        )
        samples_table.write(to_sample_rows(read_pairs(store, members_df)), batch_id)

    root = qualify(spark, data_dir)
    if has_file_table(root):
        files_df = feed.read_table(root, "idx_files")
        feed.process_batches(
            files_df,
            lambda df, batch_id: ingest_batch(TableStore.from_rows(df), batch_id),
        )
    else:
        feed.process_new_files(
            root,
            lambda df, batch_id: ingest_batch(
                FolderStore.from_listing(root, df), batch_id
            ),
        )
    loaded_df = samples_table.read().filter("outcome = 'loaded'")
    return unpack_pixels(
        loaded_df.select("folder", "split", "record_no", "pixels", "label", "ready_at")
    )
