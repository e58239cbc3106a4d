import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from cardloom.llm import queries, toxicity
from cardloom.llm.corpus import read_table
from cardloom.llm.toxicity_training import fit_toxicity_model, log_count_ratios
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import columns, collect_rows, collect_values

# Made-up insults used as toxic test data.
TOXIC_TEXT = "you Zorgwit, you plonkface"


def extract_feature_dicts(*texts: str) -> list[dict]:
    batches = toxicity.ngram_features(pa.array(texts))
    text_indices, *arrays = map(np.concatenate, zip(*batches))
    return [
        dict(zip(*(array[text_indices == i] for array in arrays)))
        for i in range(len(texts))
    ]


def test_features_are_distinct_ngrams_within_words():
    lowercase, mixed_case, longer, no_words = map(
        set, extract_feature_dicts("abcd", "ABCD!! abcd", "abcde", "?")
    )
    assert len(lowercase) == 3 + 2 + 1 and mixed_case == lowercase and no_words == set()
    assert len(longer) == 4 + 3 + 2 and len(longer & lowercase) == len(
        [" abc", "abcd", " abcd"]
    )


def test_frequencies_are_length_normalized_only_for_long_texts():
    short, long, longer = extract_feature_dicts(
        "abcd ABCD abcde", "abcd " * 1000, "abcd " * 300_000
    )
    assert sorted(short.values()) == [1] * 6 + [2] * 3 + [3] * 3
    assert list(long.values()) == pytest.approx(
        [toxicity.FREQUENCY_BYTES / len("abcd ")] * 6
    )
    assert longer == pytest.approx(long)


def test_log_count_ratios_keep_only_significant_differences():
    ratios = log_count_ratios(np.array([[0, 40, 60, 0], [40, 0, 59, 1]]))
    assert ratios.tolist() == pytest.approx([np.log(41), -np.log(41), 0, 0])


def test_predicts_held_out_labels(spark, large_tables):
    scores_df = queries.toxicity_scores(spark, large_tables)
    assert [dtype for _, dtype in scores_df.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, large_tables, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_rows(held_out_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    texts = [
        make_text(seed, 40) + f" {TOXIC_TEXT}" * (seed % 4 == 0) for seed in range(80)
    ] + [None, "x"]
    labels = [int(seed % 4 == 0) for seed in range(80)] + [0, None, 0, 1]
    labels_df = columns(spark, doc_id=[*range(82), 0, None], toxic=labels)
    model = fit_toxicity_model(
        with_conflicting_columns(documents(spark, texts), "label", "toxic"), labels_df
    )

    long_text = make_text(99, 3000)
    test_texts = [
        *EDGE_CASE_TEXTS,
        long_text * 50,
        TOXIC_TEXT,
        TOXIC_TEXT,
        f"{long_text} {TOXIC_TEXT}",
    ]
    test_df = with_conflicting_columns(
        documents(spark, test_texts, [None] * len(test_texts)), "score", "predicted"
    )
    scores, predictions = zip(
        *collect_rows(toxicity.score_toxicity(test_df, model), "score", "predicted")
    )
    assert predictions[:-1] == (0,) * (len(test_texts) - 3) + (1, 1)
    assert all(0 <= score <= 1 for score in scores) and scores[-1] > max(scores[:-3])
    assert toxicity.score_toxicity(test_df.limit(0), model).isEmpty()


def test_ambiguous_word_is_toxic_only_when_frequent(spark):
    def make_example(seed: int, is_toxic: bool) -> str:
        return make_text(seed, 60) + " zorgwit" * (8 if is_toxic else 1)

    labels = [int(seed % 4 == 0) for seed in range(80)]
    train_df = documents(spark, map(make_example, range(80), labels))
    model = fit_toxicity_model(
        train_df, columns(spark, doc_id=list(range(80)), toxic=labels)
    )
    rare_score, frequent_score = model.score(
        pa.array([make_example(100, False), make_example(101, True)])
    )
    assert rare_score < 0.5 < frequent_score


def test_predicts_non_toxic_without_training_labels(spark):
    df = documents(spark, [TOXIC_TEXT, None])
    model = fit_toxicity_model(df, columns(spark, doc_id=[0], toxic=[1]).limit(0))
    assert collect_values(toxicity.score_toxicity(df, model), "predicted") == [0, 0]
