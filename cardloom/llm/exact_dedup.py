"""Exact deduplication using content-defined chunking. No Python code runs on executors.

Each text is split at content-defined boundaries, and each distinct chunk gets an identifier. A
text's *recipe* is its ordered list of identifiers. Equal recipes imply equal texts, because
identifiers are verified against the chunk bytes. Text is shuffled only once, as chunks that are
already deduplicated map-side; later stages move only eight bytes per chunk.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cardloom.llm.corpus import filter_by_row_keys, row_key
from cardloom.llm.expressions import ascii_lower, let, text_or_empty
from cardloom.operators.joins import lookup_join
from cardloom.sources.scratch import materialize

CHUNK_BYTES = 1024
# Cap the lines per chunk, since a repeated line may never trigger a chunk boundary.
MAX_CHUNK_LINES = 256

_PART_CHARACTERS = 24


def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per document with its group of exact duplicates, ignoring ASCII case.

    The columns are `doc_id`, `keep_id` (the group's largest id), `group_size`, `kept`,
    `text_sha256` (of the lowercased text) and `row_key`. Exactly one row per group is kept. Null
    and empty texts form one group. Duplicate rows count as one document, rows with the same id but
    different texts count separately, and null ids sort first. Other columns are ignored.
    """
    recipes = materialize(build_chunk_recipes(documents, chunk_bytes), "recipes")
    duplicate_groups = (
        recipes.groupBy("recipe")
        .agg(F.max("row_key").alias("keeper"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    joined_df = lookup_join(
        recipes, duplicate_groups, ["recipe"], "row_key", "left", bounded_by=recipes
    )
    canonical_key = coalesce("keeper", "row_key")
    return joined_df.select(
        col("row_key.doc_id"),
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == col("row_key")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their columns."""
    return filter_by_row_keys(
        documents, find_exact_duplicates(documents).filter("kept").select("row_key")
    )


def build_chunk_recipes(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each document's `row_key`, `text_sha256` and `recipe`.

    A chunk is identified by its fingerprint and a variant number that resolves hash collisions.
    A recipe lists all fingerprints, plus any nonzero variants and their positions.
    """
    texts = documents.select(
        row_key().alias("row_key"), ascii_lower(text_or_empty()).alias("text")
    )
    chunked_df = texts.select(
        "row_key",
        sha2("text", 256).alias("text_sha256"),
        content_defined_chunks(col("text"), chunk_bytes).alias("chunks"),
    )
    exploded_df = chunked_df.select(
        "row_key", posexplode_outer("chunks").alias("place", "chunk")
    )
    variants = (
        exploded_df.join(
            _find_fingerprint_collisions(exploded_df.select("chunk")), "chunk"
        )
        .groupBy("row_key")
        .agg(array_sort(collect_set(struct("place", "variant"))).alias("variants"))
    )
    fingerprints = chunked_df.select(
        "row_key", "text_sha256", transform("chunks", fingerprint).alias("fingerprints")
    )
    return (
        fingerprints.dropDuplicates(["row_key"])
        .join(variants, "row_key", "left")
        .select(
            "row_key", "text_sha256", struct("fingerprints", "variants").alias("recipe")
        )
    )


def content_defined_chunks(text: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Split text losslessly into chunks of about `chunk_bytes`. Empty text gives one empty chunk.

    A line's hash determines whether it ends a chunk, with probability proportional to its length,
    so an edit leaves chunks elsewhere unchanged. Overlong lines are split at spaces and treated as
    several lines; these split points resynchronize shortly after an edit.
    """

    def chunk_lines(lines: Column) -> Column:
        def boundary_after(line: Column, index: Column) -> Column:
            is_anchor = pmod(xxhash64(line), lit(chunk_bytes)) < octet_length(line)
            return when(is_anchor | (index == size(lines) - 1), index + 1)

        def chunk_range(start: Column, end: Column) -> Column:
            return transform(
                sequence(start, end - 1, lit(MAX_CHUNK_LINES)),
                lambda offset: array_join(
                    F.slice(
                        lines, offset + 1, least(end - offset, lit(MAX_CHUNK_LINES))
                    ),
                    "",
                ),
            )

        def split_at(ends: Column) -> Column:
            return transform(
                ends, lambda end, i: chunk_range(zeroifnull(get(ends, i - 1)), end)
            )

        return flatten(let(array_compact(transform(lines, boundary_after)), split_at))

    line_pattern = rf"(?<![^\n])[^\n]{{1,{chunk_bytes}}}+\n"
    fragment_pattern = rf"[^\n]{{1,{_PART_CHARACTERS}}}+[^\n ]{{0,{chunk_bytes}}}+\n?"
    return let(
        regexp_extract_all(text, lit(rf"{line_pattern}|{fragment_pattern}|\n|\A\z"), 0),
        chunk_lines,
    )


def fingerprint(chunk: Column) -> Column:
    return xxhash64(chunk)


def _find_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Return each `chunk` that collides with one sorting before it, with a 1-based `variant`.

    Chunks are deduplicated by their bytes, so all other fingerprints are guaranteed to be unique.
    """
    distinct_df = (
        chunks.dropna().distinct().withColumn("fingerprint", fingerprint(col("chunk")))
    )
    collisions = distinct_df.groupBy("fingerprint").count().filter(col("count") > 1)
    colliding_df = distinct_df.join(
        _materialize_or_empty(collisions, "clashes"), "fingerprint", "left_semi"
    )
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")) - 1
    ranked_df = colliding_df.select("chunk", variant.alias("variant"))
    return _materialize_or_empty(ranked_df.filter(col("variant") > 0), "variants")


def _materialize_or_empty(rows: DataFrame, name: str) -> DataFrame:
    """Materialize rows. If there are none, apply `limit(0)` so the optimizer can prune joins."""
    materialized_df = materialize(rows, name)
    return materialized_df.limit(0) if materialized_df.isEmpty() else materialized_df
