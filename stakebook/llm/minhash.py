"""Word n-gram sets and MinHash locality-sensitive hashing (LSH) for finding similar sets."""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from stakebook.llm.ragged import (
    TokenizedTexts,
    get_utf8_buffers,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)

# Sized so that a batch of n-grams stays in the CPU cache while all hash functions are applied to it.
_NGRAM_BATCH_SIZE = 1 << 16


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _odd_multipliers(count: int) -> np.ndarray:
    return _splitmix64(np.arange(count)) | 1


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = get_utf8_buffers(words)
    return _splitmix64(
        np.add.reduceat(
            _splitmix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets[:-1]
        )
    )


class NgramSets(NamedTuple):
    """The sorted, distinct 64-bit hashes of each text's word n-grams. Sets are never empty."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> NgramSets:
        """Hash each text's n-grams. Texts under ``n`` words yield one padded n-gram; those without words count as one word."""
        tokens = TokenizedTexts.split(texts)
        word_counts = np.diff(tokens.offsets)
        starts = lengths_to_offsets(np.maximum(word_counts, n))
        padded = np.zeros(starts[-1] + n - 1, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = _hash_words(tokens.distinct)[
            tokens.codes
        ]
        for text_index in np.flatnonzero(word_counts == 0):
            padded[starts[text_index]] = xxhash.xxh3_64_intdigest(
                texts[text_index].as_py().encode()
            )

        ngram_counts = np.diff(starts) - (n - 1)
        window_hashes = sum(
            padded[shift : shift + starts[-1]] * multiplier
            for shift, multiplier in enumerate(_odd_multipliers(n))
        )
        hashes = window_hashes[concat_ranges(starts[:-1], ngram_counts)]
        offsets = lengths_to_offsets(ngram_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    def as_bytes(self) -> list[bytes]:
        return [
            self.hashes[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        ]

    def minima(self, num_hashes: int) -> np.ndarray:
        """Return each set's MinHash signature. Two sets agree on each value with probability equal to their Jaccard similarity."""
        multipliers = _odd_multipliers(num_hashes).astype(np.uint32)
        signatures = np.empty((num_hashes, len(self.offsets) - 1), np.uint32)
        for batch in iter_batch_slices(self.offsets, _NGRAM_BATCH_SIZE):
            batch_start = self.offsets[batch.start]
            batch_end = self.offsets[batch.stop]
            values = (self.hashes[batch_start:batch_end] >> 32).astype(np.uint32)
            starts = self.offsets[batch] - batch_start
            for row, multiplier in zip(signatures, multipliers):
                row[batch] = np.minimum.reduceat(values * multiplier, starts)
        return signatures.T


class LshBanding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Choose the most rows per band, and so the fewest false positives, that achieve ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            band_miss_rate = 1 - threshold**rows
            if band_miss_rate ** (max_hashes // rows) <= 1 - recall:
                return cls(
                    (
                        math.ceil(math.log(1 - recall, band_miss_rate))
                        if band_miss_rate
                        else 1
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: NgramSets) -> np.ndarray:
        """Return one 64-bit bucket key per set and band. Keys are salted by position so that they differ across bands."""
        num_hashes = self.bands * self.rows
        salted_hashes = _splitmix64(
            np.arange(num_hashes) << 32 | sets.minima(num_hashes)
        )
        return (
            salted_hashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)
        )
