import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from cardloom.llm import queries, search, wand
from cardloom.llm.corpus import read_table
from cardloom.llm.inverted_index import Shard
from tests.llm.support import documents, make_text, with_conflicting_columns
from tests.support import collect_rows


def brute_force_search(
    corpus: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(regex.findall(r"[\pL\pM\pN]+", (text or "").lower()))

    term_counts = [(doc_id, count_terms(text)) for doc_id, text in corpus]
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    idf = {
        term: math.log(1 + (len(corpus) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(counts.total() for _, counts in term_counts) / len(corpus)

    def score(query_terms: Counter, counts: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        shared = query_terms.keys() & counts.keys()
        return math.fsum(
            idf[t] * 2.2 * counts[t] / (counts[t] + length_norm) for t in shared
        )

    hits = []
    for query_id, query_terms in sorted(
        (query_id, count_terms(text)) for query_id, text in query_rows
    ):
        top_k = sorted(
            (-score(query_terms, counts), doc_id) for doc_id, counts in term_counts
        )[:k]
        hits += [
            (query_id, rank, doc_id, pytest.approx(-neg_score, rel=1e-6))
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
            if neg_score
        ]
    return hits


def test_query_matches_brute_force_search(spark, medium_tables):
    corpus = collect_rows(
        read_table(spark, medium_tables, "documents"), "doc_id", "text"
    )
    expected = brute_force_search(
        corpus, [row for row in corpus if row[0] % 100 == 0], 10
    )
    assert (
        sorted(collect_rows(queries.related_documents(spark, medium_tables)))
        == expected
    )


@pytest.mark.parametrize("common_terms", [3, 1024])
def test_pruning_skips_most_documents_without_losing_hits(monkeypatch, common_terms):
    monkeypatch.setattr(wand, "COMMON_TERMS", common_terms)
    lines = make_text(0, 240_000).split("\n")
    texts = [" ".join(lines[5 * i : 5 * i + 1 + i % 5]) for i in range(4000)]
    shard = Shard.of_texts(np.arange(4000), pa.array(texts))
    idf = np.log1p(
        (4000 - shard.frequencies[:60] + 0.5) / (shard.frequencies[:60] + 0.5)
    )
    bm25 = wand.Bm25(shard.lengths.mean())
    batch = wand.QueryBatch(
        shard.terms[:60], idf, np.arange(60), [3] * 20, np.zeros(20), 5, bm25
    )
    batch.search(shard)

    query_rows = [
        (i, " ".join(shard.terms[3 * i : 3 * i + 3].to_pylist())) for i in range(20)
    ]
    expected = brute_force_search(list(enumerate(texts)), query_rows, 5)
    assert list(zip(*batch.hits)) == [
        (query, doc, score) for query, _, doc, score in expected
    ]
    assert batch.pairs["skipped"] > 0.1 * 20 * 4000 > batch.pairs["pivots"]


def make_multilingual_texts(num_languages: int, num_texts: int) -> list[str]:
    """Generate synthetic texts of varying length, cycling through disjoint vocabularies."""
    rng = np.random.default_rng(0)
    ranks_per_text = (
        np.exp(rng.uniform(0, 9, rng.integers(20, 200))).astype(int)
        for _ in range(num_texts)
    )
    return [
        " ".join(f"l{i % num_languages}w{rank}" for rank in ranks)
        for i, ranks in enumerate(ranks_per_text)
    ]


def test_long_queries_skip_documents_in_other_languages():
    texts = make_multilingual_texts(4, 2000)
    shard = Shard.of_texts(np.arange(len(texts)), pa.array(texts))
    query_terms = [sorted(set(text.split())) for text in texts[:120:4]]
    vocabulary = [
        term
        for term, _ in Counter(
            term for terms in query_terms for term in terms
        ).most_common()
    ]
    doc_freqs = dict(zip(shard.terms.to_pylist(), shard.frequencies))
    idf = np.log1p(
        [
            (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            for term in vocabulary
        ]
    )
    term_ids = np.array(
        [vocabulary.index(term) for terms in query_terms for term in terms]
    )
    sizes = list(map(len, query_terms))
    bm25 = wand.Bm25(shard.lengths.mean())
    batch = wand.QueryBatch(
        pa.array(vocabulary), idf, term_ids, sizes, np.zeros(len(query_terms)), 5, bm25
    )
    batch.search(shard)

    expected = brute_force_search(
        list(enumerate(texts)), list(enumerate(texts[:120:4])), 5
    )
    assert list(zip(*batch.hits)) == [
        (query, doc, score) for query, _, doc, score in expected
    ]
    assert batch.pairs["skipped"] >= 0.75 * len(query_terms) * len(texts)


def test_queries_cluster_by_language_and_match_mixed_language_documents(spark):
    texts = make_multilingual_texts(2, 500)
    occurrences = [(i, term) for i, text in enumerate(texts) for term in text.split()]
    rows = [
        {"batch": 0, "query_id": i, "term": term, "idf": 1.0} for i, term in occurrences
    ]
    (clusters,) = search._pack_batch(pa.Table.from_pylist(rows))["families"].to_pylist()
    cluster_members = sorted(cluster["query_ids"] for cluster in clusters)
    assert cluster_members == [list(range(0, 500, 2)), list(range(1, 500, 2))]

    corpus = list(enumerate([*texts, f"{texts[0]} {texts[1]}", *[texts[2]] * 5]))
    ids, texts = zip(*corpus)
    corpus_df = documents(spark, texts, ids)
    hits_df = search.search_top_k(
        search.write_index(corpus_df), corpus_df.toDF("query_id", "text"), k=3
    )
    assert sorted(collect_rows(hits_df)) == brute_force_search(corpus, corpus, 3)


def test_handles_edge_cases_across_shards_and_batches(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(search, "BATCH_QUERIES", 3)
    texts = [None, "", "?!", make_text(1, 40_000), *["Same words, café"] * 30]
    corpus = [
        *enumerate(texts + [make_text(seed, 30) for seed in range(60)]),
        (4, texts[4]),
    ]
    query_rows = [*corpus[:5], (5, "CAFÉ café"), (6, "unheard"), *corpus[40:45]]
    ids, texts = zip(*corpus, (None, "café"))
    index_df = search.write_index(
        with_conflicting_columns(documents(spark, texts, ids), "tier"), shard_bytes=300
    )
    assert index_df.select("tier").distinct().count() > 1

    ids, texts = zip(*query_rows, query_rows[5], (None, "café"))
    queries_df = documents(spark, texts, ids).withColumnRenamed("doc_id", "query_id")
    hits_df = search.search_top_k(
        index_df, with_conflicting_columns(queries_df, "terms", "score"), k=4
    )
    assert sorted(collect_rows(hits_df)) == brute_force_search(corpus, query_rows, 4)


def test_empty_corpus_or_queries_return_no_hits(spark):
    non_empty_df = documents(spark, ["word"])
    empty_df = documents(spark, [])
    for corpus_df, queries_df in ((empty_df, non_empty_df), (non_empty_df, empty_df)):
        assert search.search_top_k(
            search.write_index(corpus_df), queries_df.toDF("query_id", "text")
        ).isEmpty()
