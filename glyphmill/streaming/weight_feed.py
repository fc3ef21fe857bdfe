"""Streaming aggregation of the model weights reported by training tasks."""

from pyspark.sql import DataFrame, SparkSession

from glyphmill.operators.shard_results import (
    ROUND_KEY,
    average_results,
    check_results,
    filter_complete_rounds,
    get_attempt_rows,
)
from glyphmill.sources.scratch import output_folder
from glyphmill.sources.tables import SCHEMAS, read_table
from glyphmill.sources.versioned import KeyedTable, VersionedTable
from glyphmill.streaming.feeds import Feed

ROUND_SCHEMA = "run_id bigint, round_no int"
AVERAGE_SCHEMA = f"{ROUND_SCHEMA}, layer int, i int, j int, weight double"


def stream_average_weights(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain the average weights of each complete round in the ``averages`` table.

    A retry can arrive at any time and replace or invalidate a round, so reports are stored in a
    table rather than in streaming state. Each batch revalidates only the rounds it affects and
    reads only the earlier batches that contain those rounds.
    """
    feed = Feed(
        spark, output_folder(spark, output, "stream-average"), files_per_batch, interval
    )
    runs_df = read_table(spark, data_dir, "train_runs")
    reports_table = VersionedTable(
        spark, f"{feed.output}/reports", SCHEMAS["shard_weights"]
    )
    round_index = VersionedTable(spark, f"{feed.output}/touched_rounds", ROUND_SCHEMA)
    averages_table = KeyedTable(
        spark, f"{feed.output}/averages", AVERAGE_SCHEMA, ROUND_KEY
    )

    def update_averages(batch_df: DataFrame, batch_id: int) -> None:
        reports_table.write(batch_df, batch_id)
        round_index.write(
            reports_table.read([batch_id]).select(ROUND_KEY).distinct(), batch_id
        )
        affected_rounds_df = round_index.read([batch_id]).select(ROUND_KEY)
        candidates_df = reports_table.read(
            round_index.versions_with(affected_rounds_df)
        )

        reports_df = candidates_df.join(affected_rounds_df, ROUND_KEY, "left_semi")
        complete_df = filter_complete_rounds(check_results(reports_df, runs_df))
        averages_table.replace(
            average_results(get_attempt_rows(reports_df, complete_df)),
            affected_rounds_df,
            batch_id,
        )

    feed.process_batches(feed.read_table(data_dir, "shard_weights"), update_averages)
    return averages_table.read()
