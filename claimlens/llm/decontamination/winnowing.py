"""Fingerprint text by selecting the k-gram with the minimum hash in each sliding window of words.

The selection depends only on the words in the window, so two texts that share a window also share a fingerprint.
Adjacent windows usually select the same k-gram, so only about two in five k-grams are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, explode, expr, shiftright
from xxhash import xxh3_64_intdigest

# The high bits of minimum hashes are biased, so the Bloom filter probes with the lowest 28 bits and the next 28.
_PROBE_SHIFTS = (0, 28)
MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_ENTRY = 256


class Fingerprints(NamedTuple):
    """Selected `hashes`, each with the word range (`starts` to `ends`, exclusive) of the windows that selected it."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )


@dataclass(frozen=True)
class Winnowing:
    """Winnowing settings for finding every match of `window` consecutive words, using hashes of `gram` words.

    Results depend only on `window`. A smaller `gram` gives fewer fingerprints but more false candidates.
    `filter_bits` caps the size of the broadcast Bloom filter, at 32 MB by default.
    """

    window: int = 10
    gram: int = 7
    filter_bits: int = MAX_FILTER_BITS

    def __post_init__(self) -> None:
        if (
            min(self.window, self.gram) < 1
            or not 64 <= self.filter_bits <= MAX_FILTER_BITS
        ):
            raise ValueError(
                f"Expected at least one word per window and gram, and 64 to {MAX_FILTER_BITS} bits."
            )

    def select(self, hashes: np.ndarray, width: int) -> Fingerprints:
        """Select fingerprints for windows of `width` words. Requires at least `width` hashes from `hash_words`."""
        gram_size = min(self.gram, width)
        gram_hashes = np.convolve(hashes, _hash_multipliers(gram_size), "valid")
        min_indices = sliding_window_view(gram_hashes, width - gram_size + 1).argmin(
            axis=1
        )
        min_indices += np.arange(len(min_indices))
        boundaries = np.flatnonzero(
            np.concatenate(([True], min_indices[1:] != min_indices[:-1], [True]))
        )
        return Fingerprints(
            gram_hashes[min_indices[boundaries[:-1]]].view(np.int64),
            boundaries[:-1],
            boundaries[1:] + width - 1,
        )


@dataclass(frozen=True)
class BloomFilter:
    """A fingerprint filter with no false negatives and a false positive rate of 1 in 16,000 (higher over capacity)."""

    cells: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame, count: int, max_bits: int) -> BloomFilter:
        """Build a filter for `count` `fingerprint` values. Spark sets the bits; only non-zero cells are collected."""
        n_bits = 1 << min(
            (max(count, 1) * _FILTER_BITS_PER_ENTRY).bit_length(),
            max_bits.bit_length() - 1,
        )
        probes = array(
            *(
                shiftright("fingerprint", shift).bitwiseAND(n_bits - 1)
                for shift in _PROBE_SHIFTS
            )
        )
        nonzero_cells = (
            fingerprints.select(explode(probes).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, CAST(bit & 63 AS int))")).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(n_bits >> 6, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        probe1, probe2 = (
            hashes >> shift & (len(self.cells) * 64 - 1) for shift in _PROBE_SHIFTS
        )
        return (self.cells[probe1 >> 6] >> (probe1 & 63)) & (
            self.cells[probe2 >> 6] >> (probe2 & 63)
        ) & 1 == 1
