"""Exact BM25 top-k search using block-max WAND on each shard with corpus-wide statistics.

Queries are packed into batches of bounded size and clustered by term similarity within each batch.
Each task reads a subset of the stored shards and batches and searches every pair, so neither side
is shuffled or broadcast. Shards are searched in tiers that grow eightfold. The top hits so far set
the next tier's score thresholds, so every tier returns about as few hits as the first, regardless
of its shard count.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    log1p,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardloom.llm import ragged
from cardloom.llm.expressions import valid_utf8_text
from cardloom.llm.inverted_index import SHARD_BYTES, SHARD_SCHEMA, Shard, build_shards
from cardloom.llm.query_families import families
from cardloom.llm.wand import Bm25, QueryBatch
from cardloom.llm.words import split_words
from cardloom.llm.workers import map_batches, map_groups, with_arrow_columns
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import top_per_group
from cardloom.sources.files import StoragePath
from cardloom.sources.scratch import materialize, create_temp_folder

# Approximate limits on terms and queries per batch; whichever is reached first applies.
BATCH_TERMS = 2_500_000
BATCH_QUERIES = 10_000
TIER_GROWTH = 8

_FAMILY = pa.struct(
    [(name, pa.list_(pa.int64())) for name in ("query_ids", "sizes")]
    + [
        (name, pa.binary())
        for name in ("query_terms", "vocabulary", "word_sizes", "idf")
    ]
)
_BATCH_SCHEMA = pa.schema({"batch": pa.int64(), "families": pa.list_(_FAMILY)})
_HIT_SCHEMA = "batch long, query_id long, doc_id long, score double"


def write_index(
    documents: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Index the full `text` of every row that has a `doc_id`, and return the stored index.

    Null and empty texts count as documents with no terms, and duplicate rows as separate documents.
    `path` must not already exist. If it is omitted, the index lasts until the application ends.
    """
    spark = documents.sparkSession
    folder = StoragePath(spark, path or f"{create_temp_folder(spark, 'index')}/shards")
    uniform_hash = (pmod(xxhash64("doc_ids"), lit(1 << 40)) + 1) / (1 << 40)
    tier = floor(-log(float(TIER_GROWTH), uniform_hash))
    shards = build_shards(documents, shard_bytes).withColumn("tier", tier)
    shards.write.partitionBy("tier").parquet(str(folder))
    return spark.read.schema(f"{SHARD_SCHEMA}, tier int").parquet(folder.as_pattern())


def search_top_k(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` documents for each `query_id`, scored on the distinct terms of its `text`.

    The output columns are `query_id`, `rank` (1-based), `doc_id` and `score`; ties go to the lower
    `doc_id`. A hit must share a term with the query, so null and empty queries have no hits. Rows
    with the same id are merged into one query, and rows with a null id are dropped. Other columns
    are ignored.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one hit")
    word_count = aggregate(
        "lengths", lit(0).cast("long"), lambda acc, length: acc + length
    )
    tier_stats = (
        index.groupBy("tier").agg(F.sum(size("lengths")), F.sum(word_count)).collect()
    )
    doc_count, total_length = (
        sum(tier[column] for tier in tier_stats) for column in (1, 2)
    )
    search = partial(_search_shards, k, Bm25(max(1, total_length) / max(1, doc_count)))
    batches = _build_query_batches(queries, _compute_idf(index, doc_count))
    batch_count = max(1, batches.count())

    top_hits = batches.limit(0).select(
        "batch",
        *(lit(0).cast("long").alias(name) for name in ("query_id", "doc_id")),
        lit(0.0).alias("score"),
        lit(0).alias("rank"),
    )
    for tier in sorted((row.tier for row in tier_stats), reverse=True):
        kth_hits = top_hits.where(col("rank") == k).groupBy("batch")
        thresholds = kth_hits.agg(
            collect_list(struct("query_id", "score")).alias("floors")
        )
        # Coalesce: each batch file is read in several splits, and even empty ones scan all shards.
        tier_batches = materialize(
            batches.join(thresholds, "batch", "left"), "batches"
        ).coalesce(batch_count)
        batch_shard_pairs = tier_batches.hint("shuffle_replicate_nl").join(
            index.where(col("tier") == tier)
        )
        hits = top_hits.drop("rank").union(
            map_batches(batch_shard_pairs, search, _HIT_SCHEMA)
        )
        ranked_df = top_per_group(
            hits, ["query_id"], [desc("score"), "doc_id"], k, "rank"
        )
        top_hits = materialize(ranked_df, "hits")
    return top_hits.select("query_id", "rank", "doc_id", "score")


def _compute_idf(index: DataFrame, doc_count: int) -> DataFrame:
    """Compute the `idf` of each `term` across all shards."""
    doc_frequencies = index.select(inline(arrays_zip("terms", "frequencies"))).toDF(
        "term", "frequency"
    )
    frequency = F.sum("frequency")
    idf = log1p((doc_count - frequency + 0.5) / (frequency + 0.5))
    return doc_frequencies.groupBy("term").agg(idf.alias("idf"))


def _build_query_batches(queries: DataFrame, idf_weights: DataFrame) -> DataFrame:
    def extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
        vocabulary, term_ids, counts = split_words(texts)
        pairs = ragged.distinct(ragged.segment_ids(counts) << 32 | term_ids)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(offsets, vocabulary.take(pairs & 0xFFFFFFFF))]

    valid_df = queries.select(col("query_id").cast("long"), "text").dropna(
        subset="query_id"
    )
    tokenized_df = with_arrow_columns(
        valid_df, extract_distinct_terms, [valid_utf8_text()], "terms array<string>"
    )
    terms = materialize(
        tokenized_df.select("query_id", explode("terms").alias("term")), "terms"
    )
    term_count, query_count = terms.agg(count("*"), count_distinct("query_id")).first()
    batch_count = math.ceil(
        max(1, term_count / BATCH_TERMS, query_count / BATCH_QUERIES)
    )
    weighted_df = lookup_join(
        terms, materialize(idf_weights, "weights"), ["term"], "query_id"
    )
    batched_df = weighted_df.withColumn(
        "batch", pmod(xxhash64("query_id"), lit(batch_count))
    )
    schema = from_arrow_schema(_BATCH_SCHEMA).toDDL()
    return materialize(
        map_groups(batched_df, ["batch"], _pack_batch, schema), "batches"
    )


def _pack_batch(rows: pa.Table) -> pa.Table:
    encoded = rows["term"].combine_chunks().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    idf = np.zeros(len(encoded.dictionary), "<f8")
    idf[term_ids] = rows["idf"]
    query_ids, query_indices = np.unique(rows["query_id"], return_inverse=True)

    def pack_cluster(members: np.ndarray) -> dict:
        is_member = np.isin(query_indices, members)
        term_counts = np.bincount(term_ids[is_member])
        frequency_order = np.argsort(-term_counts, kind="stable")
        pairs = ragged.distinct(
            query_indices[is_member] << 32
            | np.argsort(frequency_order)[term_ids[is_member]]
        )
        cluster_terms = frequency_order[: np.count_nonzero(term_counts)]
        vocabulary, offsets = ragged.flatten_to_bytes(
            encoded.dictionary.take(cluster_terms)
        )
        return {
            "query_ids": query_ids[members],
            "sizes": np.bincount(pairs >> 32)[members],
            "query_terms": pairs.astype("<u4").tobytes(),
            "vocabulary": vocabulary.tobytes(),
            "word_sizes": np.diff(offsets).astype("<u4").tobytes(),
            "idf": idf[cluster_terms].tobytes(),
        }

    packed_clusters = [
        pack_cluster(members) for members in families(query_indices, term_ids)
    ]
    return pa.table([rows["batch"][:1], [packed_clusters]], schema=_BATCH_SCHEMA)


def _unpack_query_cluster(
    cluster: pa.StructScalar, thresholds: dict, k: int, bm25: Bm25
) -> QueryBatch:
    def read_array(name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(cluster[name].as_py(), dtype)

    offsets = ragged.lengths_to_offsets(read_array("word_sizes", "<u4"))
    return QueryBatch(
        ragged.binary_array(read_array("vocabulary", "u1"), offsets).cast(pa.string()),
        read_array("idf", "<f8"),
        read_array("query_terms", "<u4"),
        np.array(cluster["sizes"].values),
        np.array(
            [thresholds.get(query_id, 0.0) for query_id in cluster["query_ids"].as_py()]
        ),
        k,
        bm25,
    )


def _search_shards(
    k: int, bm25: Bm25, meetings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each (query batch, shard) row in `meetings` and yield hits that meet their thresholds.

    Score thresholds carry over between consecutive rows of the same query batch.
    """
    rows = (row for record_batch in meetings for row in record_batch.to_struct_array())
    for batch_id, batch_rows in groupby(rows, lambda row: row["batch"].as_py()):
        clusters = []
        for row in batch_rows:
            if not clusters:
                thresholds = {
                    hit["query_id"]: hit["score"] for hit in row["floors"].as_py() or ()
                }
                clusters = [
                    (
                        np.array(cluster["query_ids"].values),
                        _unpack_query_cluster(cluster, thresholds, k, bm25),
                    )
                    for cluster in row["families"]
                ]
            shard = Shard.from_row(row)
            for _, cluster in clusters:
                cluster.search(shard)
        for query_ids, cluster in clusters:
            query_indices, doc_ids, scores = cluster.hits
            yield pa.record_batch(
                {
                    "batch": np.full(len(query_indices), batch_id),
                    "query_id": query_ids[query_indices],
                    "doc_id": doc_ids,
                    "score": scores,
                }
            )
