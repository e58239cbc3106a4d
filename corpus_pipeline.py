"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input schema. Null text is treated as empty, duplicate rows are
removed, extra columns are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cardloom.llm import exact_dedup, language_id, near_dedup, packing, pii
from cardloom.llm.corpus import (
    BYTE_VOCABULARY,
    is_held_out,
    read_table,
    vocabulary_path,
)
from cardloom.llm.pii_examples import generate_synthetic_examples
from cardloom.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop texts in no known language."""
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    return language_id.filter_by_language_score(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update `n_chars`, if present, for changed texts."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return pii.redact(
        docs, pii.fit_span_model(generate_synthetic_examples(spark)), length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its position in a 2,048-token sequence."""
    return packing.packing_plan(docs, vocabulary_path(BYTE_VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
