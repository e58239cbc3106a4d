"""Order MinHash sketches of texts (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 2019).

A text is represented as a sequence of k-mers: shingles of consecutive words. Each is labelled with
its occurrence number, so repeats stay distinct. A sketch consists of the few labelled k-mers that
rank lowest under a random permutation, in text order. Texts in which a fraction `s` of all k-mers
can be aligned get the same sketch with probability at least about `s ** minima`; the same k-mers
in a different order rarely collide.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cardloom.llm import ragged
from cardloom.llm.words import mix64, split_words

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_RANKS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Computes sketches. The defaults miss fewer than 1 in 10,000 pairs at similarity 0.8."""

    shingle_words: int = 5
    minima: int = 5
    sketches: int = 24

    def kmers(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the hashed k-mers of each text.

        A text shorter than one shingle yields a single k-mer; a text without words is hashed whole.
        """
        vocabulary, word_ids, counts = split_words(texts)
        starts = ragged.lengths_to_offsets(counts + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ragged.concat_ranges(starts[:-1], counts)] = _hash_words(
            vocabulary
        ).take(word_ids)
        shingles = padded.copy()
        for shift in range(1, self.shingle_words):
            shingles *= _ODD_MULTIPLIER
            shingles[:-shift] += padded[shift:]
        for text_index in np.flatnonzero(counts == 0):
            shingles[starts[text_index]] = xxh3_64_intdigest(
                texts[text_index].as_buffer()
            )
        sizes = (counts - self.shingle_words + 1).clip(min=1)
        return [shingles[start : start + size] for start, size in zip(starts, sizes)]

    def summarize(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's k-mer sequence signature, k-mer count and hashed sketches."""
        sequences = self.kmers(texts)
        return [
            pa.array(map(xxh3_128_digest, sequences), pa.binary()),
            pa.array(map(len, sequences), pa.int64()),
            pa.array(map(self.sketch, sequences), pa.list_(pa.int64())),
        ]

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        padding, permutations, position_weights = self._constants
        labelled = np.concatenate([padding, label_occurrences(kmers)])
        values = labelled.astype(np.uint32)
        step = max(1, _RANKS_PER_BATCH // len(labelled))
        min_indices = np.empty(position_weights.shape, np.int64)
        for start in range(0, self.sketches, step):
            ranks = permutations[start : start + step] * values
            min_indices[start : start + step] = ranks.argpartition(self.minima - 1)[
                :, : self.minima
            ]
        min_indices.sort()
        return (
            (labelled.take(min_indices) * position_weights).sum(axis=1).view(np.int64)
        )

    @cached_property
    def _constants(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padding so one k-mer can fill a sketch, and odd multipliers for permuting and hashing."""
        count = (self.sketches + 1) * (self.minima + 1)
        hashes = (
            mix64(np.arange(1, count + 1, dtype=np.uint64)).reshape(-1, self.minima + 1)
            | 1
        )
        return hashes[0, 2:], hashes[1:, :1].astype(np.uint32), hashes[1:, 1:]


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence number so that repeated k-mers get distinct values."""
    prior_counts = np.zeros_like(kmers)
    if len(ragged.distinct(kmers)) < len(kmers):
        order = np.argsort(kmers, kind="stable")
        prior_counts[order] = ragged.positions_in_runs(kmers.take(order))
    return mix64(kmers + prior_counts)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = ragged.flatten_to_bytes(words)
    positions = ragged.concat_ranges(np.ones(len(words), np.int64), np.diff(offsets))
    return mix64(
        np.add.reduceat(mix64((positions << 8 | data).view(np.uint64)), offsets[:-1])
    )
