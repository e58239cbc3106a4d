"""PII detection and redaction in a single Spark SQL pass, with no Python UDFs and no shuffle.

Candidate generators produce overlapping spans. Well-formed email addresses, IP addresses, card
numbers and international phone numbers are high-confidence matches (`is_certain`). All other
candidates are scored by boosted trees on format and context features, then filtered by a
calibrated threshold for each PII kind.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    expr,
    greatest,
    inline_outer,
    length,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from cardloom.llm import boosting
from cardloom.llm.expressions import let, prefix_scan, temp_column_name, valid_utf8_text
from cardloom.llm.pii_candidates import KINDS, with_candidates

HIGH_CONFIDENCE_KINDS = KINDS[:4]
CALIBRATION_FRACTION = 0.25

_THRESHOLDS = np.linspace(0.5, 1, 51)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: list[boosting.Tree]
    slope: float
    shift: float
    thresholds: dict[str, float]

    def probability_sql(self, features: str) -> str:
        tree_exprs = ", ".join(
            boosting.tree_to_sql(tree, features) for tree in self.trees
        )
        margin = (
            f"aggregate(array({tree_exprs}), 0D, (total, output) -> total + output)"
        )
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.shift!r}D)))"


def fit_span_model(
    labelled_df: DataFrame, min_precision: float = 0.97, max_candidates: int = 50_000
) -> SpanModel:
    """Train a span classifier on texts with ground-truth `spans` (`kind`, `start`, `end`).

    At most `max_candidates` candidates are sampled by hash, excluding high-confidence ones. A
    quarter of the sample is held out to calibrate the scores and to choose, for each kind, the
    lowest threshold of at least 0.5 that achieves `min_precision`.
    """

    def matches_candidate(span: Column) -> Column:
        same_kind, same_start, same_end = (
            span[name] == col(name) for name in ("kind", "start", "end")
        )
        return same_kind & same_start & same_end

    candidates_df = with_candidates(labelled_df.select("text", "spans"), "candidates")
    exploded_df = candidates_df.select("text", "spans", inline_outer("candidates"))
    examples_df = exploded_df.filter(~col("is_certain")).select(
        xxhash64("text", "start", "features").alias("draw"),
        "kind",
        "features",
        coalesce(exists("spans", matches_candidate), lit(False)).alias("label"),
    )
    sample = examples_df.orderBy("draw", "label").take(max_candidates)
    if not sample:
        raise ValueError("The labelled texts hold no candidate to learn from")
    _, kinds, features, labels = map(np.array, zip(*sample))

    holdout_size = int(CALIBRATION_FRACTION * len(sample))
    trees = boosting.fit_trees(features[holdout_size:], labels[holdout_size:])
    kinds, features, labels = (
        kinds[:holdout_size],
        features[:holdout_size],
        labels[:holdout_size],
    )
    margins = sum(boosting.predict_tree(tree, features) for tree in trees)
    slope, shift = boosting.fit_platt_scaling(margins, labels)
    probabilities = boosting.sigmoid(slope * margins + shift)
    thresholds = {
        kind: find_min_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, shift, thresholds)


def find_min_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in _THRESHOLDS:
        selected = labels[probabilities >= threshold]
        if selected.sum() >= min_precision * len(selected):
            break
    return float(threshold)


def detect_pii(
    documents: DataFrame, model: SpanModel, output_column: str = "spans"
) -> DataFrame:
    """Add the PII spans found in the full `text`: `kind`, `start`, `end`, `is_certain`, `score`.

    Spans are sorted by kind in `KINDS` order, then by start. Offsets are in code points and ends
    are exclusive. High-confidence spans are always kept; any other span is dropped if it is nested
    in a selected one. Null and empty texts have no spans. Duplicate rows are processed separately.
    """
    candidates_column = temp_column_name()
    score_sql = f"if(it.is_certain, 1D, {model.probability_sql('it.features')})"
    scored = expr(
        f"transform({candidates_column}, it -> named_struct('kind', it.kind, 'start', it.start,"
        f" 'end', it.end, 'is_certain', it.is_certain, 'score', {score_sql}))"
    )
    kinds = lit(list(KINDS))
    thresholds = map_from_arrays(kinds, lit([model.thresholds[kind] for kind in KINDS]))
    selected = F.filter(scored, lambda span: span["score"] >= thresholds[span["kind"]])
    spans = _sort_spans(
        _drop_nested_spans(selected),
        lambda span: [array_position(kinds, span["kind"]), span["start"]],
    )
    return (
        with_candidates(documents, candidates_column)
        .withColumn(output_column, spans)
        .drop(candidates_column)
    )


def redact(
    documents: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace PII in `text` with tags such as `[EMAIL]`, merging overlapping spans into one tag.

    If given, `length_column` is updated to the length of the redacted text. Rows without PII,
    including those with null text, are unchanged.
    """
    spans_column = temp_column_name()
    redacted_column = temp_column_name()

    def redact_spans(sorted_spans: Column) -> Column:
        return when(
            size(sorted_spans) > 0,
            _replace_spans_with_tags(valid_utf8_text(), sorted_spans),
        )

    detected_df = detect_pii(documents, model, spans_column)
    updates = {"text": coalesce(redacted_column, "text")}
    if length_column:
        updates[length_column] = coalesce(length(redacted_column), length_column)
    redacted_df = detected_df.withColumn(
        redacted_column, let(_sort_by_position(col(spans_column)), redact_spans)
    )
    return redacted_df.withColumns(updates).drop(spans_column, redacted_column)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(spans, lambda span: struct(*sort_keys(span), span.alias("span")))
    return sort_array(keyed)["span"]


def _sort_by_position(spans: Column) -> Column:
    """Sort spans by start offset, breaking ties by longest span, then highest confidence."""
    return _sort_spans(
        spans, lambda s: [s["start"], -s["end"], ~s["is_certain"], -s["score"]]
    )


def _running_max_end(sorted_spans: Column) -> Column:
    """Return an array whose element `i` is the maximum end offset of the first `i` spans."""
    return prefix_scan(sorted_spans["end"], lambda acc, end: greatest(acc, end))


def _drop_nested_spans(spans: Column) -> Column:
    def drop_nested(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["is_certain"] | (s["end"] > max_ends[i])
            ),
        )

    return let(_sort_by_position(spans), drop_nested)


def _replace_spans_with_tags(text: Column, sorted_spans: Column) -> Column:
    """Replace spans with their tags.

    The text is sliced as fixed-width UTF-32 because every UTF-8 slice rescans it from the start.
    """

    def build_redacted_text(bindings: Column) -> Column:
        code_points = bindings["points"]
        max_ends = bindings["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            bom = lit("\N{BYTE ORDER MARK}".encode("utf-32-be"))
            segment = substr(code_points, 4 * start + 1, 4 * (end - start))
            return decode(concat(bom, segment), "UTF-32")

        def build_tagged_segment(span: Column, index: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            is_disjoint = span["start"] >= max_ends[index]
            return when(
                is_disjoint, concat(slice_text(max_ends[index], span["start"]), tag)
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(
            array_join(transform(sorted_spans, build_tagged_segment), ""), suffix
        )

    code_points = encode(text, "UTF-32").alias("points")
    return let(
        struct(code_points, _running_max_end(sorted_spans).alias("reach")),
        build_redacted_text,
    )
