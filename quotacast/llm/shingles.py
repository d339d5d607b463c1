"""Word shingles and their MinHash signatures (Broder 1997)."""

from __future__ import annotations

import math

import numpy as np

from quotacast.llm.text_blocks import TextBlock, counts_to_offsets, concat_ranges
from quotacast.llm.words import WHITE_SPACE, Words, mix64

# Shingles are ranked under all permutations in batches, so the rank matrix fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 2048


def build_shingle_sets(texts: TextBlock, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = Words.of(texts, WHITE_SPACE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that short texts still form a full shingle.
    text_starts = words.offsets[:-1] + shingle_size * np.arange(texts.size)
    padded = np.zeros(len(words.starts) + shingle_size * (texts.size + 1), np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = words.hashes()
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(hashes + padded[offset : offset - shingle_size])
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _deduplicate_sorted(shingles)
        for shingles in np.split(
            hashes[concat_ranges(text_starts, shingle_counts)],
            counts_to_offsets(shingle_counts)[1:-1],
        )
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Return one signature row per set, with a 64-bit key for each (permutation index, MinHash value) pair.

    The MinHash value is the lowest-ranked shingle under that permutation, so two sets agree on it
    with a probability equal to their Jaccard similarity.
    """
    coefficients = (
        mix64(np.arange(1, 2 * num_permutations + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(2, -1, 1)
    )
    multipliers = coefficients[0] | 1
    increments = coefficients[1]

    def select_min_shingles(shingles: np.ndarray) -> np.ndarray:
        ranks = multipliers * shingles.astype(np.uint32)
        ranks += increments
        return shingles[ranks.argmin(axis=1)]

    signatures = np.zeros((len(shingle_sets), num_permutations), np.uint64)
    for row, shingles in enumerate(shingle_sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE]
            signatures[row] = select_min_shingles(
                np.concatenate([signatures[row], batch]) if start else batch
            )
    return mix64(signatures + np.arange(num_permutations, dtype=np.uint64)).view(
        np.int64
    )


def compute_match_threshold(
    num_permutations: int, similarity: float, max_false_negative_rate: float
) -> int:
    """Return the most matching signature values that can be required within ``max_false_negative_rate``."""
    false_negative_rate = 0.0
    for matches in range(num_permutations):
        false_negative_rate += (
            math.comb(num_permutations, matches)
            * similarity**matches
            * (1 - similarity) ** (num_permutations - matches)
        )
        if false_negative_rate > max_false_negative_rate:
            if not matches:
                raise ValueError(
                    f"{num_permutations} coordinates are too few for a similarity of {similarity}."
                )
            return matches
    return num_permutations


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
