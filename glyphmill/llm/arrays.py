"""NumPy and Arrow helpers for processing ragged arrays on executors.

A ragged array is stored as flat values plus ``offsets``: row i is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Strings are deduplicated before hashing in chunks of this size, to keep the dictionary small.
HASH_CHUNK_SIZE = 1 << 17


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every position where any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; oversized rows get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``n_bytes`` of ``text`` each."""
    for batch in batches:
        for span in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), n_bytes):
            yield batch[span]


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], weight: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` to about ``limit`` total weight, never splitting a group."""
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        starts = np.flatnonzero(run_starts(*(batch[key].to_numpy() for key in keys)))
        for span in slice_by_size(
            np.diff(lengths_to_offsets(batch[weight].to_numpy())[starts]), limit
        ):
            yield batch[starts[span.start] : starts[span.stop]]
        pending_group = batch[starts[-1] :]
    if pending_group is not None:
        yield pending_group


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace, returning per-text offsets and a flat array of words."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = tokens.offsets.to_numpy()
    n_empty_before = np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return offsets - n_empty_before, tokens.values.filter(non_empty)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across tasks."""
    hashes = np.empty(len(strings), np.uint64)
    for start in range(0, len(strings), HASH_CHUNK_SIZE):
        span = slice(start, start + HASH_CHUNK_SIZE)
        encoded = strings[span].cast(pa.binary()).dictionary_encode()
        digests = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes[span] = np.fromiter(digests, np.uint64)[encoded.indices.to_numpy()]
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each input bit affects all output bits."""
    # The shifts and multipliers come from the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def plan_time_steps(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Plan a vectorised iteration over all rows, advancing one position per time step.

    Returns the row indices sorted by descending length and the number of active rows per step.
    """
    lengths = np.diff(offsets)
    n_finished = np.cumsum(np.bincount(lengths))[:-1]
    return np.argsort(-lengths, kind="stable"), len(lengths) - n_finished
