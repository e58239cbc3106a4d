"""Language identification with a byte-level recurrent network.

The full text is split into consecutive windows, which run through the network in batches. A
language's score is its mean probability over the text's word bytes, so it is also that language's
share of the text. Digits, spaces and punctuation are labelled too, but excluded from the mean.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from cardloom.llm import ragged
from cardloom.llm.expressions import (
    passes_hash_prefilter,
    temp_column_name,
    valid_utf8_text,
)
from cardloom.llm.gru import PADDING, ByteTagger, train_tagger
from cardloom.llm.workers import with_arrow_columns
from cardloom.operators.ranking import top_per_group

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 2048
EXCERPT_CHARACTERS = 256
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_WORD_BYTE_MASK = np.array(
    [b >= 0x80 or chr(b).isalpha() for b in range(PADDING)] + [0], np.float32
)


@dataclass(frozen=True)
class LanguageModel:
    """A byte tagger and the language for each label. `tagger` is None if `languages` is empty."""

    languages: tuple[str, ...]
    tagger: ByteTagger | None

    def label_bytes(self, text: str) -> list[str]:
        """Return the most likely language of each UTF-8 byte, to locate language switches."""
        labels = []
        for symbols, _ in _iter_byte_windows(pa.array([text])):
            predicted = self.tagger.probabilities(symbols).argmax(axis=0)
            labels += predicted.T[symbols.T != PADDING].tolist()
        return [self.languages[label] for label in labels]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the mean probability over word bytes for each text and language."""
        totals = np.zeros((len(texts), len(self.languages)))
        for symbols, text_indices in _iter_byte_windows(texts):
            masked_probs = self.tagger.probabilities(symbols) * _WORD_BYTE_MASK.take(
                symbols
            )
            np.add.at(totals, text_indices, masked_probs.sum(axis=1, dtype=float).T)
        return totals / totals.sum(axis=1, keepdims=True).clip(min=1)

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the most likely language and its score for each text."""
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.tagger:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            scores[:, 1:] = self.shares(texts) * has_letter[:, None]
        names = pa.array([UNDETERMINED, *self.languages])
        return [names.take(scores.argmax(axis=1)), pa.array(scores.max(axis=1))]


def _iter_byte_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of padded byte windows, with the index of each window's source text."""
    data, offsets = ragged.flatten_to_bytes(texts)
    text_indices = ragged.segment_ids(-(-np.diff(offsets) // WINDOW_BYTES))
    starts = offsets[text_indices] + WINDOW_BYTES * ragged.positions_in_runs(
        text_indices
    )
    for batch_start in range(0, len(text_indices), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        positions = starts[batch] + np.arange(WINDOW_BYTES)[:, None]
        symbols = data.take(positions, mode="clip").astype(np.intp)
        symbols[positions >= offsets[text_indices[batch] + 1]] = PADDING
        yield symbols, text_indices[batch]


def fit_language_model(
    labelled: DataFrame,
    documents_per_language: int = 1000,
    units: int = 8,
    steps: int = 200,
) -> LanguageModel:
    """Train a model on rows with a non-null `lang` and at least one letter in `text`.

    Up to `documents_per_language` texts per language are sampled by hash, with one excerpt each.
    `units` is the hidden size per direction; eight is enough for a handful of languages, and
    inference time grows proportionally.
    """
    sample = (
        _sample_excerpts(labelled, documents_per_language)
        .orderBy("lang", "place")
        .collect()
    )
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    symbols, text_indices = map(
        np.hstack, zip(*_iter_byte_windows(pa.array([row.excerpt for row in sample])))
    )
    tagger = train_tagger(symbols, labels[text_indices], units, steps)
    return LanguageModel(tuple(languages.tolist()), tagger)


def _sample_excerpts(labelled: DataFrame, per_language: int) -> DataFrame:
    """Sample up to `per_language` distinct texts per language, with a random `excerpt` of each."""
    texts = labelled.select("lang", valid_utf8_text().alias("text")).dropna(
        subset="lang"
    )
    counts = texts.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    sizes = create_map(*(lit(value) for row in counts for value in row)).cast(
        "map<string,long>"
    )

    text, text_hash = col("text"), col("draw")
    candidates = texts.withColumn("draw", xxhash64(text)).filter(
        passes_hash_prefilter(text_hash, sizes[col("lang")], per_language)
        & text.rlike(_LETTER_PATTERN)
    )
    start = 1 + pmod(
        F.hash(text), greatest(length(text) - EXCERPT_CHARACTERS, lit(0)) + 1
    )
    excerpt = substr(text, start, lit(EXCERPT_CHARACTERS)).alias("excerpt")
    excerpts = candidates.select("lang", text_hash, excerpt).distinct()
    return top_per_group(excerpts, ["lang"], [text_hash], per_language, "place")


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the predicted language of the full `text`, and its probability `score`.

    Predictions depend only on `text`. Null texts and texts without letters get `und` with a score
    of 0, as do all texts if the model had no training data. Ties resolve to the alphabetically
    first language. Duplicate rows are preserved and labelled.
    """
    return _with_prediction(documents, model, "lang_pred", "score")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows with an identified language scoring at least `min_score`, preserving the schema.

    A model without languages cannot score texts, so only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER_PATTERN))
    lang_col = temp_column_name()
    score_col = temp_column_name()
    is_identified = (col(lang_col) != UNDETERMINED) & (col(score_col) >= min_score)
    identified = _with_prediction(documents, model, lang_col, score_col).filter(
        is_identified
    )
    return identified.drop(lang_col, score_col)


def _with_prediction(
    df: DataFrame, model: LanguageModel, lang_col: str, score_col: str
) -> DataFrame:
    return with_arrow_columns(
        df, model.predict, [valid_utf8_text()], f"{lang_col} string, {score_col} double"
    )
