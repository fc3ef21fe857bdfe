"""Exact deduplication of long substrings using a bucketed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *core* is its minimizer, the substring
with the smallest hash. Equal windows have equal cores, so suffixes can be bucketed by core.
Adjacent windows usually share a core and are shuffled together as one *segment*.

1. Shuffle only the core hashes, and prune the windows whose core occurs once.
2. Extract the remaining segments from their texts and shuffle them by bucket.
3. Suffix-sort each bucket with ``deep_shallow``. Equal adjacent entries are duplicate windows.

Both shuffles use a map-side combine: of the identical cores or segments in a batch, only one is
sent to their shared key. Buckets that are still skewed, for example by a licence line that appears
in many different contexts, are split using longer cores.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.functions.batches import as_binary, as_ragged
from glyphmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    row_sums,
    run_starts,
    mix64,
    rebatch_by_group,
)
from glyphmill.llm.corpus import Batches, prepare_join_side, map_batches, select_texts
from glyphmill.llm.deep_shallow import in_non_singleton_group, sort_suffixes
from glyphmill.sources.scratch import materialize

MIN_BYTES = 200

# Buckets with more segments than this are split. Each segment yields at most FAN_OUT parts.
BUCKET_SEGMENTS = 4096
FAN_OUT = 6

# Limits on how much data a task processes at a time.
HASH_CHUNK_SIZE = 1 << 15
EXTRACT_CHUNK_SIZE = 1 << 16
SORT_CHUNK_SIZE = 1 << 16

# A segment's windows start at first .. first + n_windows - 1, and its core at first + lead.
ADDRESS_SCHEMA = "first int, n_windows int, lead int"
SPANS_TYPE = "array<struct<start:int,end:int>>"


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents with a duplicate substring of ``min_bytes``.

    Spans are the sorted, maximal, half-open UTF-8 byte ranges covered by such substrings. Every
    occurrence counts, including overlapping ones in the same document. Row order must be
    deterministic across task retries, as it is for any stored table.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string has at least one byte")
    texts = _select_binary_texts(docs)
    core_bytes = max(1, min_bytes // 3)
    candidates = _find_candidate_segments(texts, min_bytes, core_bytes)
    source_df = texts.join(candidates.hint("shuffle_hash"), "doc_id").withColumn(
        "origin", F.lit(0)
    )

    duplicate_runs = []
    while True:
        segments = _extract_segments(source_df, min_bytes, core_bytes)
        duplicate_df = segments.filter("copied")
        duplicate_runs.append(duplicate_df.selectExpr("doc_id", "first", "n_windows"))
        distinct_df = segments.filter("bucket IS NOT NULL")
        bucket_sizes = distinct_df.groupBy("bucket").count()
        skewed_buckets = prepare_join_side(
            bucket_sizes.filter(F.col("count") > bucket_segments).select("bucket")
        )
        if core_bytes == min_bytes or skewed_buckets.isEmpty():
            duplicate_runs.append(_sort_buckets(distinct_df, min_bytes))
            return _merge_windows(
                reduce(DataFrame.unionByName, duplicate_runs), min_bytes
            )
        duplicate_runs.append(
            _sort_buckets(
                distinct_df.join(skewed_buckets, "bucket", "left_anti"), min_bytes
            )
        )
        n_offsets = -(-(min_bytes - core_bytes + 1) // FAN_OUT)
        core_bytes = min_bytes - n_offsets + 1
        source_df = _split_segments(
            distinct_df.join(skewed_buckets, "bucket", "left_semi"), n_offsets
        )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Remove the spans from ``find_repeats``; return ``n_bytes``, ``spans`` and ``kept`` per document.

    ``kept`` holds the remaining text as binary, since a span may end mid-character. Nothing is
    removed from null, empty or short texts. A duplicate row counts as another occurrence of its
    text and produces a duplicate output row. Rows with a null id are dropped, and different texts
    with the same id share their spans. Other columns are ignored, and empty input returns no rows.
    """
    spans_df = prepare_join_side(
        find_repeats(docs, min_bytes, bucket_segments), 48 + 32 * F.size("spans")
    )
    joined_df = _select_binary_texts(docs).join(spans_df, "doc_id", "left")
    return map_batches(
        joined_df.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))),
        _remove_spans,
        f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary",
    )


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", F.col("text").cast("binary"))


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, core_bytes: int
) -> DataFrame:
    """Return, per ``doc_id``, the addresses of the ``segments`` whose core occurs more than once."""
    cores = map_batches(
        texts,
        partial(_list_cores, min_bytes=min_bytes, core_bytes=core_bytes),
        f"route long, seen_twice boolean, doc_id long, {ADDRESS_SCHEMA}",
    )
    is_duplicate = F.col("seen_twice") | (
        F.count("*").over(Window.partitionBy("route")) > 1
    )
    candidates = cores.withColumn("shared", is_duplicate).filter("shared")
    return candidates.groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "n_windows", "lead")).alias("segments")
    )


def _list_cores(batches: Batches, min_bytes: int, core_bytes: int) -> Batches:
    """Emit one row per segment. Only a core's first occurrence in a batch is keyed by its hash."""
    for batch in batches:
        offsets, data = as_ragged(batch["text"])
        blocks = list(_segment_blocks(data, offsets, min_bytes, core_bytes))
        if not blocks:
            continue
        hashes, rows, first, n_windows, core_offsets = map(np.concatenate, zip(*blocks))
        _, unique_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        shuffle_keys = mix64(mix64(doc_ids.view(np.uint64)) + first.astype(np.uint64))
        shuffle_keys[unique_indices] = hashes[unique_indices]
        is_duplicate = np.ones(len(shuffle_keys), bool)
        is_duplicate[unique_indices] = counts > 1
        yield pa.record_batch(
            {
                "route": shuffle_keys.view(np.int64),
                "seen_twice": is_duplicate,
                "doc_id": doc_ids,
            }
            | _as_ints(first=first, n_windows=n_windows, lead=core_offsets)
        )


def _segment_blocks(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, core_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the core hash, row index and address of each segment, one block of windows at a time."""
    windows_end = np.maximum(offsets[:-1], offsets[1:] - min_bytes + 1)
    boundaries = np.sort(np.concatenate([offsets, windows_end]))
    for start in range(0, len(data) - min_bytes + 1, HASH_CHUNK_SIZE):
        hashes = _rolling_hashes(
            data[start : start + HASH_CHUNK_SIZE + min_bytes - 1], core_bytes
        )
        cores = _leftmost_minima(hashes, min_bytes - core_bytes + 1)
        is_start = run_starts(cores)
        is_start[
            boundaries[slice(*np.searchsorted(boundaries, [start, start + len(cores)]))]
            - start
        ] = True
        segment_starts = np.flatnonzero(is_start)
        lengths = np.diff(segment_starts, append=len(cores))
        rows = np.searchsorted(offsets, start + segment_starts, "right") - 1
        in_bounds = start + segment_starts < windows_end[rows]
        segment_starts = segment_starts[in_bounds]
        lengths = lengths[in_bounds]
        rows = rows[in_bounds]
        cores = cores[segment_starts].astype(np.int64)
        yield hashes[cores], rows, start + segment_starts - offsets[
            rows
        ], lengths, cores - segment_starts


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from one position to ``width`` by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each position. A collision only enlarges a bucket."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(width):
        left = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        left ^= left >> 29
        hashes = np.add(left, hashes[step:], out=left)
    return hashes


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of every ``width`` consecutive hashes, by their low 32 bits."""
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        minima = np.minimum(minima[:-step], minima[step:])
    return minima.astype(np.uint32)


def _extract_segments(
    source_df: DataFrame, min_bytes: int, core_bytes: int
) -> DataFrame:
    """Extract and materialize the ``segments`` of each ``text``.

    ``origin`` is the byte offset of ``text`` in its document. Duplicate segments within a batch are
    flagged as ``copied``, and only one of them retains ``text`` and ``bucket``.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in batches:
            offsets, data = as_ragged(batch["text"])
            rows = pc.list_parent_indices(batch["segments"]).to_numpy()
            first, n_windows, core_offsets = (
                f.to_numpy() for f in batch["segments"].flatten().flatten()
            )
            starts = offsets[rows] + first - batch["origin"].to_numpy()[rows]
            ends = starts + n_windows + min_bytes - 1
            addresses = pa.record_batch(
                {"doc_id": batch["doc_id"].take(rows)}
                | _as_ints(first=first, n_windows=n_windows, lead=core_offsets)
            )
            valid_indices, content = (
                np.flatnonzero(ends <= offsets[rows + 1]),
                data.tobytes(),
            )
            for chunk in np.split(
                valid_indices,
                range(EXTRACT_CHUNK_SIZE, len(valid_indices), EXTRACT_CHUNK_SIZE),
            ):
                segment_texts = [
                    content[a:b]
                    for a, b in zip(starts[chunk].tolist(), ends[chunk].tolist())
                ]
                yield _deduplicate_segments(
                    addresses.take(chunk), segment_texts, core_bytes
                )

    schema = f"doc_id long, {ADDRESS_SCHEMA}, copied boolean, bucket long, text binary"
    return materialize(map_batches(source_df, extract_batches, schema))


def _deduplicate_segments(
    addresses: pa.RecordBatch, segment_texts: list[bytes], core_bytes: int
) -> pa.RecordBatch:
    texts = pa.array(segment_texts, pa.binary())
    text_ids = texts.dictionary_encode().indices.to_numpy()
    _, unique_indices, counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    core_offsets = addresses["lead"].to_numpy()[unique_indices].tolist()
    buckets = np.zeros(len(text_ids), np.uint64)
    is_redundant = np.ones(len(text_ids), bool)
    buckets[unique_indices] = [
        xxhash.xxh3_64_intdigest(segment_texts[i][offset : offset + core_bytes])
        for i, offset in zip(unique_indices.tolist(), core_offsets)
    ]
    is_redundant[unique_indices] = False
    return (
        addresses.append_column("copied", pa.array(counts[text_ids] > 1))
        .append_column("bucket", pa.array(buckets.view(np.int64), mask=is_redundant))
        .append_column("text", pc.if_else(is_redundant, None, texts))
    )


def _split_segments(segments: DataFrame, n_offsets: int) -> DataFrame:
    """Split each segment's windows by core offset, with ``n_offsets`` offsets per part.

    The windows in a part share a substring longer than the core, which becomes their new core.
    It still depends only on a window's own bytes, so equal windows stay in the same bucket.
    """
    parts_expr = f"""
        transform(
            sequence((lead - n_windows + 1) div {n_offsets}, lead div {n_offsets}),
            part -> int(lead - part * {n_offsets}))"""
    offset_expr = f"greatest(core - {n_offsets} + 1, 0)"
    addresses_expr = f"""
        transform({parts_expr}, core -> struct(
            first + {offset_expr} AS first,
            least(core + 1, n_windows) - {offset_expr} AS n_windows,
            core - {offset_expr} AS lead))"""
    return segments.selectExpr(
        "doc_id", "text", f"{addresses_expr} AS segments", "first AS origin"
    )


def _sort_buckets(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Sort each bucket to find runs of duplicate windows (``doc_id``, ``first``, ``n_windows``)."""

    def find_duplicate_runs(batches: Batches) -> Batches:
        for batch in rebatch_by_group(
            batches, ["bucket"], "n_windows", SORT_CHUNK_SIZE
        ):
            offsets, data = as_ragged(batch["text"])
            n_windows = batch["n_windows"].to_numpy()
            group_starts = np.zeros(n_windows.sum(), bool)
            group_starts[lengths_to_offsets(n_windows)[:-1]] = run_starts(
                batch["bucket"].to_numpy()
            )
            suffixes, group_starts = sort_suffixes(
                data, concat_ranges(offsets[:-1], n_windows), group_starts, min_bytes
            )

            duplicates = np.sort(suffixes[in_non_singleton_group(group_starts)])
            rows = np.searchsorted(offsets, duplicates, "right") - 1
            runs = np.flatnonzero(
                run_starts(rows, duplicates - np.arange(len(duplicates)))
            )
            rows = rows[runs]
            first = batch["first"].to_numpy()[rows] + duplicates[runs] - offsets[rows]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(rows)}
                | _as_ints(first=first, n_windows=np.diff(runs, append=len(duplicates)))
            )

    projected_df = segments.select("bucket", "doc_id", "first", "n_windows", "text")
    sorted_df = projected_df.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_df, find_duplicate_runs, "doc_id long, first int, n_windows int"
    )


def _merge_windows(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each document's runs of duplicate windows into maximal byte spans."""

    def merge_spans(batches: Batches) -> Batches:
        for batch in batches:
            rows = pc.list_parent_indices(batch["spans"]).to_numpy()
            starts, ends = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
            max_ends = np.maximum.accumulate(rows << 32 | ends)
            group_starts = np.flatnonzero(
                (rows << 32 | starts) > np.append(-1, max_ends[:-1])
            )
            spans = pa.StructArray.from_arrays(
                [starts[group_starts], np.maximum.reduceat(ends, group_starts)],
                ["start", "end"],
            )
            offsets = np.searchsorted(rows[group_starts], np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.ListArray.from_arrays(offsets, spans),
                }
            )

    span = F.expr(f"struct(first AS start, first + n_windows + {min_bytes - 1} AS end)")
    spans_df = runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return map_batches(spans_df, merge_spans, f"doc_id long, spans {SPANS_TYPE}")


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        offsets, data = as_ragged(batch["text"])
        span_offsets = lengths_to_offsets(
            pc.list_value_length(batch["spans"]).to_numpy()
        )
        rows = row_numbers(span_offsets)
        starts, ends = (
            np.minimum(offsets[rows] + field.to_numpy(), offsets[rows + 1])
            for field in batch["spans"].flatten().flatten()
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        n_bytes = np.diff(offsets).astype(np.int64)
        kept_offsets = lengths_to_offsets(
            n_bytes - row_sums(ends - starts, span_offsets, np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "spans": batch["spans"],
                "kept": as_binary(kept_offsets.astype(np.int32), data[keep_mask]),
            }
        )


def _as_ints(**columns: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in columns.items()}
