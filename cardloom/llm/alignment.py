"""Verify near-duplicate candidates by banded alignment of their k-mer sequences.

The similarity of two sequences is the fraction of matching columns in their optimal alignment:
`matches / (length + other_length - matches)`. This equals their Jaccard similarity when shared
k-mers appear in the same order, and is lower otherwise.
"""

from fractions import Fraction

import numpy as np

from cardloom.llm import ragged
from cardloom.llm.order_minhash import label_occurrences

_STRIPE_ROWS = 64
_INITIAL_BAND_MARGIN = 64


def min_required_matches(
    total_length: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the minimum matches for two sequences of this total length to meet `threshold`."""
    return -(
        -total_length
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def has_alignment(left: np.ndarray, right: np.ndarray, min_matches: int) -> bool:
    """Return whether the sequences have an alignment with at least `min_matches` matches.

    The common prefix and suffix are matched directly. In between, a qualifying alignment has few
    gaps, so it stays within a diagonal band. Narrower bands are tried first.
    """
    for _ in ("start", "end"):
        prefix_len = _common_prefix_length(left, right)
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
        min_matches = min_matches - prefix_len
    if min_matches <= 0:
        return True
    min_length = min(len(left), len(right))
    margin = _INITIAL_BAND_MARGIN
    while True:
        # The band contains every alignment that has at least this many matches.
        cutoff = max(min_matches, min_length - margin)
        if cutoff > min_length:
            return False
        if (
            count_banded_matches(left, right, len(left) - cutoff, len(right) - cutoff)
            >= min_matches
        ):
            return True
        if cutoff == min_matches:
            return False
        margin *= 8


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.append(left[: len(right)] == right[: len(left)], False).argmin())


def count_banded_matches(
    left: np.ndarray, right: np.ndarray, lower_width: int, upper_width: int
) -> int:
    """Count the matches of an alignment at least as good as any within the given diagonal band.

    Each DP table row is one integer, with a 0 bit wherever its value increases (Crochemore,
    Iliopoulos, Pinzon and Reid: A fast and practical bit-vector algorithm for the LCS, 2001).
    """
    matches = increments = band_start = 0
    for stripe_start in range(0, len(left), _STRIPE_ROWS):
        shift = max(0, stripe_start - lower_width) - band_start
        matches += (increments & ((1 << shift) - 1)).bit_count()
        band_start += shift
        band = right[band_start : stripe_start + _STRIPE_ROWS + upper_width]
        band_mask = (1 << len(band)) - 1
        row = band_mask & ~(increments >> shift)
        is_equal = left[stripe_start : stripe_start + _STRIPE_ROWS, None] == band
        for match_mask in np.packbits(is_equal, axis=1, bitorder="little"):
            matched_bits = row & int.from_bytes(match_mask, "little")
            row = (row + matched_bits) | (row - matched_bits)
        increments = band_mask & ~row
    return matches + increments.bit_count()


def merge_similar_clusters(
    sequences: list[np.ndarray],
    buckets: list[np.ndarray],
    labels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Merge the clusters of similar sequences that share a bucket, keeping the lowest label.

    Alignment is skipped for pairs that are already in the same cluster or share too few k-mers.
    """
    labels = labels.copy()
    sizes = np.array(list(map(len, sequences)))
    kmers = _SharedValues(list(map(label_occurrences, sequences)))
    bucket_members: dict[int, list[int]] = {}
    could_match = kmers.counts * threshold.denominator >= sizes * threshold.numerator
    for i in np.flatnonzero(could_match):
        is_candidate = np.zeros(len(labels), bool)
        for bucket in buckets[i].tolist():
            is_candidate[bucket_members.setdefault(bucket, [])] = True
            bucket_members[bucket].append(i)
        min_matches = min_required_matches(sizes + sizes[i], threshold)
        is_candidate &= labels != labels[i]
        candidates = np.flatnonzero(
            is_candidate & (kmers.counts.clip(max=kmers.counts[i]) >= min_matches)
        )
        for j in candidates[kmers.in_common(i, candidates) >= min_matches[candidates]]:
            low, high = sorted((labels[i], labels[j]))
            if low != high and has_alignment(
                sequences[i], sequences[j], int(min_matches[j])
            ):
                labels[labels == high] = low
    return labels


class _SharedValues:
    """An index of the values that occur in more than one of the given sets."""

    def __init__(self, sets: list[np.ndarray]):
        _, values, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = frequencies.take(values) > 1
        self._values = values[is_shared]
        self._marks = np.zeros(len(frequencies), np.int32)
        self._offsets = ragged.lengths_to_offsets(is_shared)[
            ragged.lengths_to_offsets(list(map(len, sets)))
        ]
        self.counts = np.diff(self._offsets)

    def in_common(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set `index` with each candidate set.

        Every candidate must contain at least one shared value.
        """
        query_values = self._values[self._offsets[index] : self._offsets[index + 1]]
        counts = self.counts[candidates]
        self._marks[query_values] = 1
        hits = self._marks.take(
            self._values.take(ragged.concat_ranges(self._offsets[candidates], counts))
        )
        self._marks[query_values] = 0
        return np.add.reduceat(hits, ragged.lengths_to_offsets(counts)[:-1])
