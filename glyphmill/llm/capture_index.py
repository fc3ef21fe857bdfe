"""Merge captures from multiple archives into one index, ordered by URL key and time.

Each task sorts its captures into a *run* and range-partitions it on shared bounds (*splitters*).
The chunks of each range are shuffled to one task and merged with a loser tree, without re-sorting.
Splitters are full sort keys, so a skewed host or URL can be split across ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.batches import consecutive_groups
from glyphmill.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from glyphmill.llm.corpus import Batches, map_batches
from glyphmill.sources.scratch import materialize
from glyphmill.sources.tables import local_table

# Each range targets RANGE_CAPTURES rows, and grows only when the count is capped at MAX_RANGES.
RANGE_CAPTURES = 100_000
MAX_RANGES = 1 << 17
SAMPLES_PER_RANGE = 8

# Skips the optional scheme, user info and "www.", then captures host, port, path and query.
URL_PARTS = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?"
    r"([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: ``com,example)/path?a=1&b=2``.

    Ignores case, scheme, "www.", default ports, the fragment and query parameter order.
    """
    clean = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "")
    host, port, path, query = (
        F.regexp_extract(clean, URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def merge_captures(
    captures: DataFrame, range_captures: int = RANGE_CAPTURES
) -> DataFrame:
    """Index ``captures`` (``page_id``, ``url``, ``fetched_at``, plus any extras) by URL and time.

    Adds or replaces ``url_key``, ``index_no`` (global row number) and ``capture_no`` (row number
    within the URL key); both numbers are zero-based. Ties on key and time are broken by page id,
    and duplicate rows are kept and numbered consecutively. Nulls sort first.
    """
    captures = captures.drop("url_key", "index_no", "capture_no")
    keyed = captures.select(
        F.struct("*").alias("row"),
        url_key(F.col("url")).alias("url_key"),
        F.concat_ws(
            " ",
            _to_sortable_string(F.unix_micros("fetched_at")),
            _to_sortable_string("page_id"),
        ).alias("key"),
    )
    keyed = materialize(keyed.withColumn("key", F.concat_ws(" ", "url_key", "key")))
    splitters = _sample_range_bounds(keyed, range_captures)
    split_runs = partial(_partition_sorted_runs, splitters)
    chunks = map_batches(
        keyed.sortWithinPartitions("key"), split_runs, "range_no long, piece binary"
    )

    index_cols = {
        name: F.lit(None).cast("long") for name in ("range_no", "seat", "capture_no")
    }
    schema = keyed.drop("key").withColumns(index_cols).schema.toNullable()
    partitioned = chunks.repartitionById(
        len(splitters) + 1, F.col("range_no").cast("int")
    )
    merged = materialize(map_batches(partitioned, _merge_ranges, schema))
    return merged.join(F.broadcast(_range_offsets(merged)), "range_no").selectExpr(
        "row.*",
        "url_key",
        "rows_before + seat AS index_no",
        "capture_no + if(capture_no = seat, captures_before, 0) AS capture_no",
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs, with one comparison per tree level per item.

    Each internal node stores the loser of its match, so a new item replays only its path to root.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run_index: int) -> tuple:
        item = next(iterators[run_index], None)
        return item is None, item, run_index

    winners = [None] * k + [next_entry(run_index) for run_index in range(k)]
    losers = [None] * k
    for node in reversed(range(1, k)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_index = winners[1] if k else (True, None, None)
    while not exhausted:
        yield item
        winner = next_entry(run_index)
        node = (k + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_index = winner


def _to_sortable_string(column: Column | str) -> Column:
    """Encode a long as a hex string that preserves its sort order."""
    value = F.col(column) if isinstance(column, str) else column
    unsigned = value.cast("long").bitwiseXOR(F.lit(-(1 << 63)))
    return F.coalesce(F.lpad(F.hex(unsigned), 16, "0"), F.lit(""))


def _sample_range_bounds(keyed: DataFrame, range_captures: int) -> list[str]:
    n_captures = keyed.count()
    n_cores = keyed.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(MAX_RANGES, max(n_cores, math.ceil(n_captures / range_captures)))
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / max(1, n_captures))
    sample = keyed.select("key").sample(fraction, seed=0).toArrow().sort_by("key")
    return sample["key"][SAMPLES_PER_RANGE::SAMPLES_PER_RANGE].to_pylist()


def _partition_sorted_runs(splitters: list[str], batches: Batches) -> Batches:
    """Split runs by range, serialising each chunk as one value since shuffles can reorder rows."""
    for batch in batches:
        range_ids = np.array(
            [bisect_right(splitters, key) for key in batch["key"].to_pylist()]
        )
        starts = np.flatnonzero(run_starts(range_ids))
        chunks = [
            _serialize_batch(batch[start:end])
            for start, end in pairwise([*starts, len(batch)])
        ]
        yield pa.record_batch({"range_no": range_ids[starts], "piece": chunks})


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    return batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()


def _merge_ranges(batches: Batches) -> Batches:
    for _, group in consecutive_groups(batches, "range_no"):
        yield from _merge_sorted_runs(group).to_batches()


def _merge_sorted_runs(group: pa.Table) -> pa.Table:
    chunks = [
        pa.ipc.open_stream(chunk.as_buffer()).read_all() for chunk in group["piece"]
    ]
    offsets = lengths_to_offsets([len(chunk) for chunk in chunks]).tolist()
    runs = [
        zip(chunk["key"].to_pylist(), count(offset))
        for chunk, offset in zip(chunks, offsets)
    ]
    merged = pa.concat_tables(chunks).take([row for _, row in loser_tree_merge(runs)])
    captures_per_url = (
        merged["url_key"].combine_chunks().value_counts().field("counts").to_numpy()
    )
    return (
        merged.drop_columns("key")
        .append_column("range_no", pa.repeat(group["range_no"][0], len(merged)))
        .append_column("seat", pa.array(np.arange(len(merged))))
        .append_column("capture_no", pa.array(concat_ranges(0, captures_per_url)))
    )


def _range_offsets(merged: DataFrame) -> DataFrame:
    """Count the rows preceding each range, and how many of those share its first URL key."""
    range_stats = merged.groupBy("range_no").agg(
        F.count("*"),
        F.min("url_key"),
        F.max("url_key"),
        F.max_by("capture_no", "seat") + 1,
    )
    offsets = []
    rows_before = 0
    prev_key = None
    prev_count = 0
    for range_no, n_rows, first_key, last_key, last_key_count in sorted(
        range_stats.collect()
    ):
        carry = prev_count if first_key == prev_key else 0
        offsets.append(
            dict(range_no=range_no, rows_before=rows_before, captures_before=carry)
        )
        rows_before += n_rows
        prev_key = last_key
        prev_count = last_key_count + (carry if last_key == first_key else 0)
    schema = "range_no long, rows_before long, captures_before long"
    return local_table(merged.sparkSession, offsets, schema)
