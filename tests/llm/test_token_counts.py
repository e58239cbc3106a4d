from functools import cache
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardloom.llm import queries, token_counts
from cardloom.llm.corpus import PIECE_VOCABULARY, read_table, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_values

TEXT_FRAGMENTS = [
    "a",
    "aaaa",
    "inter",
    "nation",
    "al",
    " ",
    "     ",
    "\n",
    "▁",
    "𓀀",
    "é",
    "--",
    "<s>",
]


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))


@cache
def encoder(chunk: int, overlap: int) -> token_counts.ChunkedEncoder:
    model = Path(vocabulary_path(PIECE_VOCABULARY)).read_bytes()
    return token_counts.ChunkedEncoder(model, chunk, overlap)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text(),
    st.sampled_from([(1, 1), (5, 1), (16, 4), (7, 20)]),
)
def test_chunked_encoding_matches_full_text_encoding(text, sizes):
    assert encoder(*sizes).encode(text).tolist() == library().encode(text)


def test_overlap_grows_until_chunks_align(monkeypatch):
    merge_points = []
    find_merge_point = token_counts._seam

    def record_merge_point(*chunks):
        merge_points.append(find_merge_point(*chunks))
        return merge_points[-1]

    monkeypatch.setattr(token_counts, "_seam", record_merge_point)
    text = "the internationalisation of misunderstandings " * 20
    assert encoder(11, 1).encode(text).tolist() == library().encode(text)
    assert None in merge_points and any(merge_points)


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, make_text(1, 60_000), "twice", "twice"]
    df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens"
    )
    counts_df = token_counts.count_tokens(df, vocabulary_path(PIECE_VOCABULARY))
    assert counts_df.columns == df.columns
    assert collect_values(counts_df, "n_tokens") == [
        len(library().encode(t or "")) for t in texts
    ]
    assert token_counts.count_tokens(
        df.limit(0), vocabulary_path(PIECE_VOCABULARY)
    ).isEmpty()


def test_query_matches_sentencepiece_token_counts(spark, medium_tables):
    texts = collect_by_id(read_table(spark, medium_tables, "documents"), "text")
    counts = {i: len(library().encode(text or "")) for i, text in texts.items()}
    expected = [
        (i, len((texts[i] or "").encode()), n, n > 4096) for i, n in counts.items()
    ]
    assert sorted(
        collect_rows(queries.document_token_counts(spark, medium_tables))
    ) == sorted(expected)
