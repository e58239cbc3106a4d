"""Toxicity scores from a linear model of character n-grams, scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams", ACL 2012. Each feature is the square root of a
hashed n-gram's frequency, times the log ratio of its frequency in toxic versus clean texts. With
this scaling, regularization allows large weights for discriminative n-grams and shrinks the rest.
Binary features could not distinguish a text that repeats a word from a long text that happens to
contain a substring of it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardloom.llm import ragged
from cardloom.llm.expressions import valid_utf8_text
from cardloom.llm.words import split_words
from cardloom.llm.workers import with_arrow_columns

NGRAM_SIZES = (4, 5, 6)
FEATURE_BITS = 21
FEATURES = 1 << FEATURE_BITS
# Texts up to this many bytes use raw n-gram counts; longer texts are normalized to this length.
FREQUENCY_BYTES = 4000

_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights, premultiplied by their log-count ratios, and the intercept in log-odds."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        weighted_sums = np.zeros(len(texts))
        for text_ids, features, frequencies in ngram_features(texts):
            contributions = self.weights.take(features) * np.sqrt(frequencies)
            weighted_sums += np.bincount(text_ids, contributions, len(texts))
        return 0.5 + 0.5 * np.tanh((self.intercept + weighted_sums) / 2)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and `predicted`, 1 if `score` >= 0.5.

    The score depends only on the text as a whole, so one insult does not make a long text toxic.
    Null and empty texts get the intercept-only score, and duplicate rows are preserved.
    The broadcast model has a fixed size of 8 MB.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model_bc.value.score(texts))]

    scored = with_arrow_columns(documents, score, [valid_utf8_text()], "score double")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def ngram_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index, feature, frequency) arrays, sorted by text and feature."""
    offsets = ragged.flatten_to_bytes(texts)[1]
    scales = (FREQUENCY_BYTES / np.diff(offsets).clip(min=FREQUENCY_BYTES)).astype(
        np.float32
    )
    for start, stop in ragged.iter_batch_bounds(offsets, _CHUNK_BYTES):
        pairs, counts = _count_ngrams(texts[start:stop])
        text_ids = start + (pairs >> FEATURE_BITS)
        yield text_ids, pairs & (FEATURES - 1), counts.astype(np.float32) * scales.take(
            text_ids
        )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs as packed integers, and their counts.

    Each distinct word is expanded once per text, with its count packed in the sort key's low bits.
    """
    vocab, word_ids, lengths = split_words(texts)
    word_keys, counts = np.unique(
        ragged.segment_ids(lengths) << 32 | word_ids, return_counts=True
    )
    data, offsets = ragged.flatten_to_bytes(
        _word_features(vocab).take(word_keys & 0xFFFFFFFF)
    )
    bits = int(counts.max(initial=0)).bit_length()
    keys = np.repeat(
        word_keys >> 32 << (FEATURE_BITS + bits) | counts, np.diff(offsets) // 4
    )
    keys |= data.view(np.uint32).astype(np.int64) << bits
    keys.sort()
    starts = ragged.run_starts(keys >> bits)
    totals = ragged.lengths_to_offsets(keys & ((1 << bits) - 1))
    return keys.take(starts) >> bits, np.diff(totals.take(starts), append=totals[-1])


def _word_features(words: pa.Array) -> pa.Array:
    """Return each word's packed n-gram hashes. Words are space-padded to mark their boundaries."""
    data, offsets = ragged.flatten_to_bytes(
        pc.binary_join_element_wise(" ", words, " ", "")
    )
    code_points, byte_offsets = ragged.code_points(data)
    offsets = np.searchsorted(byte_offsets, offsets)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(code_points))
    hashes = np.zeros_like(code_points)
    hashes_by_size = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = ((hashes ^ hashes >> 15) + np.roll(code_points, 1 - size)) * 0x9E3779B1
        if size in NGRAM_SIZES:
            hashes_by_size.append(hashes >> (32 - FEATURE_BITS))
    in_bounds = np.flatnonzero(
        np.column_stack([remaining >= size for size in NGRAM_SIZES])
    )
    features = np.column_stack(hashes_by_size).take(in_bounds)
    return ragged.binary_array(
        features, np.searchsorted(in_bounds, offsets * len(NGRAM_SIZES))
    )
