import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardloom.llm import language_id, queries
from cardloom.llm.corpus import read_table
from cardloom.llm.gru import PADDING, ByteTagger
from tests.llm.support import documents, make_text, with_conflicting_columns
from tests.support import columns, collect_rows, collect_values

# Two synthetic languages: the second is derived from the first by letter substitution.
LETTER_SUBSTITUTIONS = str.maketrans("abcdfg", "örstvz")


@pytest.fixture(scope="module")
def model(spark):
    base_texts = [make_text(seed, 60) for seed in range(20)]
    texts = [
        *base_texts,
        *(text.translate(LETTER_SUBSTITUTIONS) for text in base_texts),
        "abc",
        None,
        "123",
    ]
    train_df = columns(
        spark, text=texts, lang=["aa"] * 20 + ["bb"] * 20 + [None, "cc", "cc"]
    )
    return language_id.fit_language_model(
        with_conflicting_columns(train_df, "draw"), steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    tagger = ByteTagger(
        *(weight.astype(float) for weight in ByteTagger.random(3, 4, rng))
    )
    symbols = rng.integers(5, size=(7, 4))
    labels = np.array([0, 1, 2, 1])
    symbols[4:, 1] = PADDING

    def compute_loss(weights: ByteTagger) -> float:
        true_label_probs = weights.probabilities(symbols)[labels, :, np.arange(4)].T
        return -np.log(true_label_probs[symbols != PADDING]).mean()

    for name, gradient in tagger.gradients(symbols, labels)._asdict().items():
        delta, weight = 1e-6 * rng.normal(size=gradient.shape), getattr(tagger, name)
        loss_plus, loss_minus = (
            compute_loss(tagger._replace(**{name: weight + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_padding_does_not_affect_predictions():
    tagger = ByteTagger.random(3, 4, np.random.default_rng(2))
    padded_probs = tagger.probabilities(np.array([[1], [2], [PADDING], [PADDING]]))
    assert padded_probs[:, :2] == pytest.approx(
        tagger.probabilities(np.array([[1], [2]])), abs=1e-6
    )
    assert not padded_probs[:, 2:].any()


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    result_df = queries.document_languages(spark, medium_tables)
    labels_df = read_table(spark, medium_tables, "documents").select("doc_id", "lang")
    rows = result_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97
    assert len(rows) == labels_df.count()


def test_every_byte_is_labelled_and_contributes_to_score(spark, model):
    prefix = make_text(50, 2000)
    suffix = make_text(51, 6000).translate(LETTER_SUBSTITUTIONS)
    labels = model.label_bytes(prefix + suffix)
    assert len(labels) == len((prefix + suffix).encode())
    assert labels[: len(prefix)].count("aa") > 0.95 * len(prefix)
    prediction = language_id.identify_languages(
        documents(spark, [prefix + suffix]), model
    ).first()
    assert prediction.lang_pred == "bb"
    assert prediction.score == pytest.approx(1 - len(prefix) / len(labels), abs=0.03)


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    texts = [None, "", "12 + 34 😀", make_text(52, 50_000), "ca da ba", "ca da ba"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * 6), "score", "lang_pred"
    )
    result_df = language_id.identify_languages(docs, model)
    assert model.languages == ("aa", "bb")
    assert (
        collect_rows(result_df, "lang_pred", F.round("score"))
        == [("und", 0)] * 3 + [("aa", 1)] * 3
    )
    assert (
        collect_rows(language_id.filter_by_language_score(docs, model))
        == collect_rows(docs)[3:]
    )
    assert language_id.identify_languages(docs.limit(0), model).isEmpty()


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, ["abc", "123"]).withColumn("lang", lit(None).cast("string"))
    empty_model = language_id.fit_language_model(docs)
    assert collect_values(
        language_id.identify_languages(docs, empty_model), "lang_pred"
    ) == ["und", "und"]
    assert collect_values(
        language_id.filter_by_language_score(docs, empty_model), "text"
    ) == ["abc"]
