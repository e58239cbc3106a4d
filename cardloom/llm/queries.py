"""Queries that run each corpus operator with default settings on the full tables in a folder.

Long outputs are reported as digests here; the operators themselves return them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, size

from cardloom.llm import (
    bpe,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    pii,
    search,
    token_counts,
    toxicity,
    url_filter,
)
from cardloom.llm.corpus import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    is_held_out,
    read_table,
    vocabulary_path,
)
from cardloom.llm.expressions import text_or_empty
from cardloom.llm.pii_examples import generate_synthetic_examples
from cardloom.llm.toxicity_training import fit_toxicity_model
from cardloom.llm.url_filter import ALLOW, BLOCK, Rule

CONTEXT_TOKENS = 4096
QUERY_SPACING = 100

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents")
    ).drop("row_key")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    documents = read_table(spark, folder, "documents")
    sized_df = documents.withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    return token_counts.count_tokens(
        sized_df, vocabulary_path(PIECE_VOCABULARY)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL against `URL_RULES`. Pages that match no rule are allowed."""
    classified_df = url_filter.classify_urls(
        read_table(spark, folder, "pages"), URL_RULES
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    vocabulary = vocabulary_path(BYTE_VOCABULARY)
    encoded_df = bpe.encode(read_table(spark, folder, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    documents = read_table(spark, folder, "documents")
    return packing.packing_plan(documents, vocabulary_path(BYTE_VOCABULARY))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    documents = read_table(spark, folder, "documents")
    model = language_id.fit_language_model(documents.filter(~is_held_out()))
    return language_id.identify_languages(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(documents, labels.filter(~is_held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 hits in the corpus for each document whose id is divisible by 100."""
    documents = read_table(spark, folder, "documents")
    sampled_df = documents.filter(col("doc_id") % QUERY_SPACING == 0)
    queries = sampled_df.select(col("doc_id").alias("query_id"), "text")
    return search.search_top_k(search.write_index(documents), queries)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the high-confidence ones."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("certain", lambda span: span["kind"] == kind)).cast("long")

    model = pii.fit_span_model(generate_synthetic_examples(spark))
    detected_df = pii.detect_pii(read_table(spark, folder, "documents"), model)
    return detected_df.withColumn(
        "certain", F.filter("spans", lambda span: span["is_certain"])
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.HIGH_CONFIDENCE_KINDS),
        sha2(pii.format_spans(col("certain")), 256).alias("base_sha256"),
        pii.format_spans(col("spans")).alias("spans"),
    )
