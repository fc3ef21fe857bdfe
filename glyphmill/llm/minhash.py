"""Batch shingle sets, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which every MinHash sample flips one bit. Samples shared by two
documents cancel out in the XOR of their sketches, so its popcount measures only their symmetric
difference. The estimate gets more precise as similarity increases.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glyphmill.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    row_sums,
    run_starts,
    mix64,
    split_words,
)

N_SAMPLES = 512
SKETCH_BITS = 1024

# Maximum probability that a pair exactly at the threshold shares no LSH band. The sketch filter's
# margin, in standard deviations, is chosen to give a similar false negative rate.
MISS_PROBABILITY = 1e-6
SKETCH_DEVIATIONS = 5


class Sets(NamedTuple):
    """Ragged rows of distinct, sorted 64-bit shingle hashes."""

    offsets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: at least ``min_percent`` Jaccard similarity of word shingles."""

    shingle_words: int = 5
    min_percent: int = 80
    band_samples: int = 5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must lie in 1..100"
            )
        if self.n_bands * self.band_samples > N_SAMPLES:
            raise ValueError("so low a threshold needs fewer samples to a band")

    @property
    def n_bands(self) -> int:
        """The number of LSH bands needed to stay within ``MISS_PROBABILITY``."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_samples
        return (
            math.ceil(math.log(MISS_PROBABILITY, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def lowest_estimate(self) -> float:
        """The lowest estimated similarity at which a pair may still reach the threshold."""
        threshold = self.min_percent / 100
        n_unshared = 2 * N_SAMPLES * (1 - threshold)
        sampling_var = 4 * N_SAMPLES * threshold * (1 - threshold)
        sketch_var = (
            SKETCH_BITS / 4 * math.expm1(4 * n_unshared / SKETCH_BITS) - n_unshared
        )
        return threshold - SKETCH_DEVIATIONS * math.sqrt(sampling_var + sketch_var) / (
            2 * N_SAMPLES
        )

    def shingle_sets(self, texts: pa.Array) -> Sets:
        """Return the set of word shingle hashes for each text.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it is blank.
        """
        offsets, words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(offsets)
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(lengths + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = hash_strings(words)
        hashes = padded[: starts[-1]]
        for shift in range(1, self.shingle_words):
            hashes = mix64(hashes) + padded[shift : shift + starts[-1]]

        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        offsets = lengths_to_offsets(counts)
        values = hashes[concat_ranges(starts[:-1], counts)]
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = run_starts(values)
        is_first[offsets[:-1][counts > 0]] = True
        return Sets(
            lengths_to_offsets(row_sums(is_first, offsets, np.int64)), values[is_first]
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each signature."""
        banded = signatures[:, : self.n_bands * self.band_samples]
        return (
            banded.reshape(-1, self.n_bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )


def minhash_samples(sets: Sets) -> np.ndarray:
    """Return each set's signature: its minimum per permutation, hashed with the permutation id."""
    permutation_ids = np.arange(1, N_SAMPLES + 1, dtype=np.uint64)
    multipliers = mix64(permutation_ids).astype(np.uint32) | 1
    minima = np.zeros((len(sets.offsets) - 1, N_SAMPLES), np.uint64)
    sizes = np.diff(sets.offsets)
    non_empty_rows = np.flatnonzero(sizes)
    for chunk in slice_by_size(sizes[non_empty_rows], 1 << 16):
        rows = non_empty_rows[chunk]
        start = sets.offsets[rows[0]]
        end = sets.offsets[rows[-1] + 1]
        values, offsets = (
            sets.values[start:end].astype(np.uint32),
            sets.offsets[rows] - start,
        )
        minima[rows] = np.transpose(
            [np.minimum.reduceat(values * m, offsets) for m in multipliers]
        )
    return mix64(minima | permutation_ids << 32)


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compress each signature into a parity bitmap, packed as 64-bit words."""
    rows = np.arange(len(signatures))[:, None]
    bit_indices = rows * SKETCH_BITS + (signatures % SKETCH_BITS).astype(np.int64)
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def estimate_similarity(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from XOR popcounts. Dissimilar pairs score near or below 0."""
    popcount = np.bitwise_count(other_sketches ^ sketch).sum(axis=-1)
    n_unshared = (
        -SKETCH_BITS / 2 * np.log(np.maximum(1 - popcount * (2 / SKETCH_BITS), 1e-9))
    )
    return 1 - n_unshared / (2 * N_SAMPLES)
