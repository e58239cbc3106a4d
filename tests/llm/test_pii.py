"""PII detection and redaction tests. All names, addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cardloom.llm import boosting, pii, queries
from cardloom.llm.corpus import read_table
from cardloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import columns, executed_plan, collect_rows, collect_values


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_synthetic_examples(spark))


def extract_digits(value: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", value)))


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_based_spans(text: str | None) -> str:
    return ",".join(
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_rule_based_spans_match_reference_patterns(spark, model):
    fragments = [*"a@.+-_ (1😀\n", "0", "255", "256", "a@b.c", "1.2.3.4"]
    fragments += ["+1 (555) ", "4111111111111111"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "0001.02.3.4.5.6.7.8",
        *("é a@b.co" * n for n in (255, 256, 600)),
    ]
    detected_df = pii.detect_pii(documents(spark, texts), model)
    rule_spans = pii.format_spans(F.filter("spans", lambda span: span["is_certain"]))
    assert collect_rows(detected_df, rule_spans) == [
        (find_rule_based_spans(text),) for text in texts
    ]


def test_redaction_uses_context_and_leaves_non_pii_rows_unchanged(spark, model):
    redactions = {
        "Please call 4155550132 soon": "Please call [PHONE] soon",
        "Try (415) 555-0132, or a@b.org.": "Try [PHONE], or [EMAIL].",
        "x +1 (415) 555-0132 4111111111111111 y": "x [PHONE] [CARD] y",
        "The card 4111111111111112 failed": "The card [CARD] failed",
        "born 1984-03-12, SSN 078-05-1120": "born [BIRTH_DATE], SSN [NATIONAL_ID]",
        "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to [IBAN] now",
        "ask kim [at] example [dot] com": "ask [EMAIL]",
        "from 2001:db8::8a2e:7334": "from [IP]",
        "\ufeff😀 a@1.2.3.4\ufeff": "\ufeff😀 [EMAIL]\ufeff",
        "é 10.0.0.1 " * 5000: "é [IP] " * 5000,
    }
    unchanged = [
        *(
            "Your order 4155550132 shipped",
            "It was 4111111111111112.",
            "Updated 1984-03-12",
        ),
        *(
            "Version 2.0 of 1999-2004, at 12:30:05",
            "7" * 200_000,
            "a" * 200_000 + " @",
            *EDGE_CASE_TEXTS,
        ),
        *["999." * 5000] * 2,
    ]
    texts = [*redactions, *unchanged]
    df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "spans", "it", "total"
    )
    redacted_df = pii.redact(df.withColumn("size", lit(-1)), model, "size")
    assert redacted_df.columns == [*df.columns, "size"]
    expected = [(text, len(text)) for text in redactions.values()] + [
        (t, -1) for t in unchanged
    ]
    assert collect_rows(redacted_df, "text", "size") == expected


def test_empty_input_returns_no_rows(spark, model):
    assert pii.detect_pii(documents(spark, []), model).isEmpty()


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(0).integers(6, size=(400, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = boosting.fit_trees(features[:300], labels[:300], count=10)
    margins = sum(boosting.predict_tree(tree, features[300:]) for tree in trees)
    assert ((margins > 0) == labels[300:]).all()
    margin_expr = expr(
        " + ".join(boosting.tree_to_sql(tree, "f") for tree in trees)
    ).alias("margin")
    scored_df = columns(spark, f=features[300:].tolist()).select(margin_expr)
    assert collect_values(scored_df, "margin") == pytest.approx(margins)


def test_platt_scaling_recovers_parameters_and_thresholds_meet_target_precision():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < boosting.sigmoid(0.5 * margins - 1)
    assert boosting.fit_platt_scaling(margins, labels) == pytest.approx(
        (0.5, -1), abs=0.06
    )
    probabilities = np.array([0.555, 0.705, 0.8, 0.9])
    labels = np.array([True, False, True, True])
    assert pii.find_min_threshold(probabilities, labels, 0.75) == 0.5
    assert pii.find_min_threshold(probabilities, labels, 0.9) == pytest.approx(0.71)


def test_query_reports_rule_based_spans_without_python_udfs_or_shuffle(
    spark, medium_tables
):
    texts = collect_by_id(read_table(spark, medium_tables, "documents"), "text")
    result_df = queries.personal_data_spans(spark, medium_tables)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = find_rule_based_spans(texts[row.doc_id])
        assert row.base_sha256 == sha256(expected.encode()).hexdigest()
        assert list(row[1:5]) == [
            expected.count(pii_type) for pii_type in REFERENCE_RULES
        ]
        assert set(filter(None, expected.split(","))) <= set(row.spans.split(","))
    assert not re.search("Python|Arrow|Exchange", executed_plan(result_df))
