from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardloom.llm import bpe, queries
from cardloom.llm.corpus import BYTE_VOCABULARY, read_table, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

TEXT_FRAGMENTS = [
    *"ast'd1! \n\xa0\x1cé😀",
    "re",
    "ll",
    "  ",
    "aaaa",
    "\u0558",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text()


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))


@cache
def codec() -> bpe.BytePairCodec:
    return bpe.load_codec(vocabulary_path(BYTE_VOCABULARY))


def packed(text: str | None) -> bytes:
    return np.array(
        library().encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, max_size=8))
def test_batch_encoding_matches_reference_tokenizer_and_round_trips(texts):
    encoded = codec().encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(packed, texts))
    assert codec().decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(token_ids):
    decoded = codec().decode(pa.array([np.array(token_ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [
        library().decode(token_ids, skip_special_tokens=False)
    ]


def test_encodes_texts_spanning_multiple_chunks(monkeypatch):
    monkeypatch.setattr(bpe, "PORTION_BYTES", 50)
    monkeypatch.setattr(bpe, "LOT_SIZE", 8)
    texts = [
        "",
        make_text(1, 300),
        "",
        "it's  a<|endoftext|> é \n " * 30,
        "x" * 300,
        "end",
    ]
    texts += ["中文。\n\nслово \u3000 \xa0\n😀 's" * 40]
    assert codec().encode(pa.array(texts)).to_pylist() == list(map(packed, texts))


def test_round_trips_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, make_text(2, 60_000), "twice", "twice"]
    vocab_path = vocabulary_path(BYTE_VOCABULARY)
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    result_df = bpe.decode(bpe.encode(docs, vocab_path), vocab_path)
    assert collect_rows(result_df, "ids", "decoded") == [
        (packed(text), text or "") for text in texts
    ]
    assert bpe.decode(bpe.encode(docs.limit(0), vocab_path), vocab_path).isEmpty()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec(vocabulary_path("word_bpe_49k.json"))


def test_round_trip_query_digests_match_reference_tokenizer(spark, small_tables):
    expected = []
    for doc_id, text in collect_by_id(
        read_table(spark, small_tables, "documents"), "text"
    ).items():
        packed_ids = packed(text)
        text_bytes = (text or "").encode()
        digests = sha256(packed_ids).hexdigest(), sha256(text_bytes).hexdigest()
        expected.append((doc_id, len(packed_ids) // 4, *digests))
    assert sorted(collect_rows(queries.bpe_round_trip(spark, small_tables))) == sorted(
        expected
    )
