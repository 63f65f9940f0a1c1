"""Shingle sets and bottom-k sketches: NumPy routines that near-duplicate detection runs on the executors.

A set is stored as the sorted array of its 64-bit shingle hashes, so its sketch is simply its first k values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_PADDING = np.iinfo(np.int64).max


class SimilarityConfig(NamedTuple):
    """The Jaccard threshold for near-duplicates, and the shingle and sketch settings used to find candidates."""

    threshold: Fraction
    shingle_words: int
    sketch_size: int
    allowed_misses: int


def allowed_misses(threshold: float, sketch_size: int, miss_rate: float) -> int:
    """Return how many sketch mismatches to allow so that a pair at the threshold exceeds it at most at ``miss_rate``."""
    tail_probability = 0.0
    for misses in range(sketch_size, 0, -1):
        tail_probability += (
            math.comb(sketch_size, misses)
            * (1 - threshold) ** misses
            * threshold ** (sketch_size - misses)
        )
        if tail_probability > miss_rate:
            return min(misses, sketch_size - 1)
    return 0


def compute_shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of UTF-8 text. Lowercasing and whitespace splitting are ASCII-only."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes.view(np.int64)
    width = min(shingle_words, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    sorted_hashes = np.sort(hashes.view(np.int64))
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def find_spanning_edges(
    sets: list[np.ndarray],
    components: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Compare the left sets with the right sets, and yield only the edges that merge two connected components."""
    sizes = np.array([len(values) for values in sets])
    components = components.copy()
    sketches = np.full((len(sets), config.sketch_size), _SKETCH_PADDING)
    for sketch, values in zip(sketches, sets):
        sketch[: len(values)] = values[: config.sketch_size]
    is_pending = is_right.copy()
    for left in np.flatnonzero(is_left):
        is_pending[left] = False
        has_similar_size = _meets_threshold(
            np.minimum(sizes, sizes[left]), np.maximum(sizes, sizes[left]), config
        )
        candidates = np.flatnonzero(
            is_pending & has_similar_size & (components != components[left])
        )
        if len(candidates):
            candidates = candidates[
                count_sketch_mismatches(sketches[left], sketches[candidates])
                <= config.allowed_misses
            ]
        if not len(candidates):
            continue
        overlaps = _intersection_sizes(
            sets[left], [sets[right] for right in candidates], sizes[candidates]
        )
        for right in candidates[
            _meets_threshold(
                overlaps, sizes[left] + sizes[candidates] - overlaps, config
            )
        ]:
            if components[right] != components[left]:
                components[components == components[right]] = components[left]
                yield left, right


def count_sketch_mismatches(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate row, count how many of the k smallest values of its union with ``sketch`` are not in both.

    Those k values are a uniform sample of the two sets' union, so the fraction in both estimates their Jaccard
    similarity (Broder, 1997).
    """
    sketch_size = len(sketch)
    is_present = candidates != _SKETCH_PADDING
    rank_in_sketch = sketch.searchsorted(candidates)
    is_shared = is_present & (
        sketch[np.minimum(rank_in_sketch, sketch_size - 1)] == candidates
    )
    cumulative_shared = is_shared.cumsum(axis=1)
    rank_in_union = rank_in_sketch + np.arange(sketch_size) - (cumulative_shared - 1)
    union_size = (
        np.count_nonzero(sketch != _SKETCH_PADDING)
        + is_present.sum(axis=1)
        - cumulative_shared[:, -1]
    )
    return np.minimum(union_size, sketch_size) - (
        is_shared & (rank_in_union < sketch_size)
    ).sum(axis=1)


def _intersection_sizes(
    values: np.ndarray, candidates: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    candidate_values = np.concatenate(candidates)
    is_shared = (
        values.take(values.searchsorted(candidate_values), mode="clip")
        == candidate_values
    )
    return np.add.reduceat(is_shared, sizes.cumsum() - sizes, dtype=np.int64)


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    return (
        numerator * config.threshold.denominator
        >= denominator * config.threshold.numerator
    )
