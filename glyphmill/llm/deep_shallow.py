"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the buckets within one task.

Multikey quicksort orders the suffixes by their first few bytes. Suffixes that remain tied share a
long prefix, which makes quicksort slow, so they are sorted with blind tries. Both phases are
vectorized across all groups.

A *group* is a contiguous range of the suffix array whose suffixes are still tied.
``is_group_start`` marks the first position of each group.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from glyphmill.llm.arrays import run_starts

# Quicksort compares this many bytes at once, as one big-endian integer.
KEY_BYTES = 8
SHALLOW_DEPTH = 16

# Full suffix comparisons run in chunks of this size to bound memory use.
COMPARE_CHUNK_SIZE = 1 << 12


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes, per bucket.

    Every suffix must have at least ``depth`` bytes. Returns the suffix array and a mask of the
    entries that start a bucket or differ from the previous entry within ``depth`` bytes.
    """
    suffixes = starts.copy()
    is_group_start = is_bucket_start.copy()
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % KEY_BYTES)
    for offset in range(0, shallow_depth, KEY_BYTES):
        keys = np.ndarray(len(data) - KEY_BYTES + 1, ">u8", data, strides=(1,))
        _quicksort_groups(suffixes, is_group_start, keys[offset:])
    if shallow_depth < depth:
        _trie_sort_groups(
            suffixes,
            is_group_start,
            sliding_window_view(data[shallow_depth:], depth - shallow_depth),
        )
    return suffixes, is_group_start


def in_non_singleton_group(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in groups with more than one element."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


def _group_starts_and_sizes(
    is_group_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(is_group_start)
    return starts, np.diff(starts, append=len(is_group_start))


def _quicksort_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray, key_at: np.ndarray
) -> None:
    """Run one level of multikey quicksort, partitioning until each group has a single key.

    The partition equal to the pivot is done at this level; the next call sorts it by the next key.
    """
    rng = np.random.default_rng(0)
    positions = np.flatnonzero(in_non_singleton_group(is_group_start))
    keys = key_at[suffixes[positions]].astype(np.uint64)
    while len(positions):
        starts, sizes = _group_starts_and_sizes(is_group_start[positions])
        pivots = np.repeat(keys[starts + rng.integers(sizes)], sizes)
        side = (keys >= pivots).view(np.int8) + (keys > pivots).view(np.int8)
        partition_ids = np.repeat(3 * np.arange(len(starts)), sizes) + side
        order = _stable_order(partition_ids)
        suffixes[positions] = suffixes[positions[order]]
        is_group_start[positions] = is_run_start = run_starts(partition_ids[order])
        needs_sort = in_non_singleton_group(is_run_start) & (side[order] != 1)
        positions = positions[needs_sort]
        keys = keys[order[needs_sort]]


def _trie_sort_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray, tails: np.ndarray
) -> None:
    """Sort each group into the leaf order of its blind trie, built one path at a time.

    A blind trie stores only the depth of each branching node and the first byte of each branch.
    One comparison with a pivot leaf gives the depth and byte at which a suffix diverges from that
    leaf's path. Branches with a smaller byte sort before the pivot, shallowest first, and the rest
    after it, deepest first. Suffixes on the same branch form a subtrie for the next iteration.
    """
    rng = np.random.default_rng(0)
    width = tails.shape[1]
    positions = np.flatnonzero(in_non_singleton_group(is_group_start))
    while len(positions):
        starts, sizes = _group_starts_and_sizes(is_group_start[positions])
        members = suffixes[positions]
        pivots = np.repeat(members[starts + rng.integers(sizes)], sizes)
        depths = _first_differences(tails, members, pivots)
        branch_bytes = tails[members, depths]
        pivot_bytes = tails[pivots, depths]
        visit_order = np.select(
            [branch_bytes < pivot_bytes, branch_bytes > pivot_bytes],
            [depths, 2 * width - depths],
            width,
        )
        ranks = (
            np.repeat(starts, sizes) * (2 * width + 1) + visit_order
        ) * 256 + branch_bytes
        order = np.argsort(ranks)
        suffixes[positions] = members[order]
        is_group_start[positions] = is_run_start = run_starts(ranks[order])
        positions = positions[
            in_non_singleton_group(is_run_start) & (visit_order[order] != width)
        ]


def _first_differences(
    tails: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of the first mismatch in each pair of tails, or 0 if they are equal."""
    depths = np.zeros(len(left), np.int64)
    pairs = np.flatnonzero(left != right)
    for start in range(0, len(pairs), COMPARE_CHUNK_SIZE):
        chunk = pairs[start : start + COMPARE_CHUNK_SIZE]
        depths[chunk] = (tails[left[chunk]] != tails[right[chunk]]).argmax(axis=1)
    return depths


def _stable_order(partition_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``partition_ids``. Faster than ``argsort``."""
    return np.sort(partition_ids << 32 | np.arange(len(partition_ids))) & 0xFFFFFFFF
