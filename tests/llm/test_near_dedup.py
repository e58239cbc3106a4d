import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm import alignment, near_dedup, queries
from cardloom.llm.components import find_connected_components
from cardloom.llm.corpus import read_table
from cardloom.llm.order_minhash import OrderMinHash
from cardloom.llm.words import split_words
from tests.llm.support import (
    collect_by_id,
    documents,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import columns, collect_rows


def lcs_length(left: list, right: list) -> int:
    """Return the longest common subsequence length using unbanded dynamic programming."""
    right, row = np.array(right), np.zeros(len(right) + 1, int)
    for element in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == element))
        )
    return int(row[-1])


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    kmers, clusters = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        words = regex.findall(r"[\pL\pM\pN]+", text.lower()) or [text]
        kmers[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))
        ]
    kmer_sets = {doc_id: set(sequence) for doc_id, sequence in kmers.items()}
    for a, b in combinations(texts, 2):
        if clusters[a] != clusters[b] and not kmer_sets[a].isdisjoint(kmer_sets[b]):
            matches = lcs_length(kmers[a], kmers[b])
            if Fraction(matches, len(kmers[a]) + len(kmers[b]) - matches) >= Fraction(
                4, 5
            ):
                low, high = sorted((clusters[a], clusters[b]))
                clusters = {
                    i: low if label == high else label for i, label in clusters.items()
                }
    return clusters


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    rng, result = random.Random(seed), list(words)
    for edit in range(num_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.randrange(2)] = [f"new{seed}x{edit}"] * rng.randrange(2)
    return " ".join(result)


@settings(deadline=None)
@given(st.lists(st.text("aÉß1 .\n_中😀\u0301")))
def test_words_are_runs_of_letters_marks_and_digits(texts):
    vocabulary, word_ids, counts = split_words(pa.array(texts, pa.string()))
    expected = [regex.findall(r"[\pL\pM\pN]+", text.lower()) for text in texts]
    assert vocabulary.take(word_ids).to_pylist() == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize("alphabet", [2, 20, 2000])
def test_banded_alignment_matches_full_lcs(alphabet):
    rng = np.random.default_rng(alphabet)
    for _ in range(40):
        left = rng.integers(alphabet, size=rng.integers(1, 900))
        subsequence = left[rng.random(len(left)) > rng.random() / 3]
        right = np.roll(np.append(subsequence, 0), rng.integers(99))
        ends = rng.integers(alphabet, size=(2, rng.integers(3)))
        left, right = (
            np.concatenate([ends[0], middle, ends[1]]) for middle in (left, right)
        )
        lcs = lcs_length(left, right)
        for pair in ((left, right), (right, left)):
            assert alignment.has_alignment(*pair, lcs) and not alignment.has_alignment(
                *pair, lcs + 1
            )


def test_sketch_collision_rate_reflects_similarity_order_and_repeats():
    minhash = OrderMinHash(sketches=2000)
    kmers = np.random.default_rng(0).integers(1 << 62, size=1000).astype(np.uint64)

    def collision_rate(left, right):
        return np.mean(minhash.sketch(left) == minhash.sketch(right))

    assert collision_rate(kmers[:900], kmers[100:]) == pytest.approx(0.8**5, abs=0.04)
    assert collision_rate(kmers, kmers[::-1]) == 0
    assert collision_rate(kmers, np.tile(kmers, 3)) < 0.02


def test_query_matches_brute_force_clusters(spark, small_tables):
    expected = brute_force_clusters(
        collect_by_id(read_table(spark, small_tables, "documents"), "text")
    )
    labels = list(expected.values())
    assert sorted(collect_rows(queries.near_copy_classes(spark, small_tables))) == [
        (i, label, labels.count(label), i == label)
        for i, label in sorted(expected.items())
    ]


def test_finds_all_near_duplicates_in_oversized_buckets(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(near_dedup, "TILE_TEXTS", 8)
    texts = [
        apply_random_edits(make_words(1, 150), seed, 1 + seed % 5) for seed in range(90)
    ]
    for seed in range(12):
        with_passage = make_words(2, 150) + make_words(100 + seed, 25)
        texts += [" ".join(with_passage), apply_random_edits(with_passage, seed, 1)][
            : 1 + seed % 2
        ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 12 < len(set(expected.values())) < 60
    assert (
        collect_by_id(
            near_dedup.find_near_duplicates(documents(spark, texts)), "class_id"
        )
        == expected
    )


def test_pruning_keeps_only_cross_cluster_candidates(spark):
    passage = make_words(1, 100)
    base_words = make_words(2, 150)
    # Two near-duplicate pairs that share a passage, one text just below the similarity
    # threshold, and two near-duplicates that are still in separate clusters.
    texts = [
        " ".join(passage + make_words(seed // 2 + 10, 60) + ["x"] * seed)
        for seed in range(4)
    ]
    texts += [" ".join(base_words[:-n] + make_words(n, n)) for n in (22, 5, 3)]
    sizes = [len(text.split()) - 4 for text in texts]
    labels = [0, 0, 2, 2, 4, 5, 6]
    bucket_df = columns(
        spark, venue=[0] * 7, seat=range(7), label=labels, text=texts, size=sizes
    )
    candidates_df = near_dedup._prune_isolated_clusters(
        bucket_df, OrderMinHash(), Fraction(4, 5)
    )
    assert sorted(collect_rows(candidates_df, "seat")) == [(5,), (6,)]


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    long_words = make_words(3, 60_000)
    halves = (make_text(4, 300), make_text(5, 300))
    nine_words = "a b c d e f g h i"
    cases = [
        *[(0, None, True), (1, "", False), (2, "???", True), (3, "!!!", True)],
        *[
            (4, "Hi, you", True),
            (4, "Hi, you", False),
            (5, "hi YOU!", False),
            (6, "hi", True),
        ],
        *[
            (7, " ".join(long_words), True),
            (8, apply_random_edits(long_words, 0, 300), False),
        ],
        *[(9, " ".join(halves), True), (10, " ".join(reversed(halves)), True)],
        # Matching four of five k-mers exactly meets the threshold; three of four falls below it.
        *[
            (11, nine_words, True),
            (12, nine_words[:-2], False),
            (13, nine_words[:-4], True),
            (None, nine_words, True),
        ],
    ]
    ids, texts, _ = zip(*cases)
    df = with_conflicting_columns(
        documents(spark, texts, ids), "node", "size", "buckets"
    )
    deduplicated_df = near_dedup.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [(doc_id,) for doc_id, _, is_retained in cases if is_retained]
    assert sorted(collect_rows(deduplicated_df, "doc_id"), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_link_nodes_to_smallest_id(spark):
    chain = random.Random(0).sample(range(12), 12)
    parents, nodes = zip(*map(sorted, zip(chain, chain[1:])), (20, 21))
    components_df = find_connected_components(
        columns(spark, node=nodes, parent=parents)
    )
    assert sorted(collect_rows(components_df)) == [
        *((node, 0) for node in range(1, 12)),
        (21, 20),
    ]
