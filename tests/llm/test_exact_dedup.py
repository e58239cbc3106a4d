import hashlib

from pyspark.sql.functions import col, length

from cardloom.llm import exact_dedup, queries, queries_sql
from cardloom.llm.corpus import filter_by_row_keys, row_key
from cardloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_id,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, records_moved, collect_rows


def collect_chunks(spark, texts, chunk_bytes):
    chunks = exact_dedup.content_defined_chunks(col("text"), chunk_bytes)
    return collect_by_id(documents(spark, texts).withColumn("chunks", chunks), "chunks")


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, medium_tables):
    result_df = queries.exact_copy_groups(spark, medium_tables)
    assert_matches_sql(result_df, queries_sql.EXACT_COPY_GROUPS, medium_tables)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 3 + [
        "boolean",
        "string",
    ]
    assert not any(
        keyword in executed_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    long_text = make_text(1, 6000)
    texts = [
        long_text,
        "A new first line.\n" + long_text,
        "same\n" * 3000,
        *EDGE_CASE_TEXTS[1:],
    ]
    texts += [text.replace("\n", " ") for text in texts[:2]]
    chunks = collect_chunks(spark, texts, 256)
    assert ["".join(chunks[i]) for i in range(len(texts))] == texts
    assert len(chunks[0]) > 50 and len(set(chunks[0]) - set(chunks[1])) <= 1
    assert len(set(chunks[len(texts) - 2]) - set(chunks[len(texts) - 1])) <= 4
    assert max(map(len, chunks[2])) <= 5 * exact_dedup.MAX_CHUNK_LINES


def test_ignores_only_ascii_case_and_keeps_largest_id(spark):
    long_text = make_text(2, 50_000)
    texts = [
        "Café X",
        "café x",
        "CAFÉ X",
        None,
        "",
        " ",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    result_df = exact_dedup.find_exact_duplicates(
        with_conflicting_columns(documents(spark, texts), "recipe", "kept")
    )
    assert collect_by_id(result_df, "keep_id") == dict(
        enumerate([1, 1, 2, 4, 4, 5, 7, 7, 8])
    )
    assert collect_by_id(result_df, "group_size") == dict(
        enumerate([2, 2, 1, 2, 2, 1, 2, 2, 1])
    )
    assert (
        collect_by_id(result_df, "text_sha256")[2]
        == hashlib.sha256("cafÉ x".encode()).hexdigest()
    )


def test_distinguishes_chunks_with_colliding_fingerprints(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(
        exact_dedup, "fingerprint", lambda chunk: length(chunk).cast("long")
    )
    texts = ["aa\nbb\n", "bb\naa\n", "AA\nbb\n", "aa\ncc\n", "aa\n"] + ["cc\ncc\n"] * 40
    result_df = exact_dedup.find_exact_duplicates(
        documents(spark, texts), chunk_bytes=2
    )
    assert collect_by_id(result_df, "keep_id") == dict(
        enumerate([2, 1, 2, 3, 4] + [44] * 40)
    )


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    docs = documents(spark, ["a", "a", "b", "c", "c", "d"], [1, 1, 1, None, 2, None])
    docs = with_conflicting_columns(docs, "row_key", "kept")
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(collect_rows(deduped_df, "text", "doc_id")) == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
        ("d", None),
    ]


def test_filter_by_row_keys_shuffles_documents_once(spark, as_if_huge):
    docs = documents(spark, map(str, range(100)))
    keys_df = materialize(docs.select(row_key().alias("key")).limit(10), "keys")
    with records_moved(spark) as metrics:
        assert len(filter_by_row_keys(docs, keys_df).collect()) == 10
    assert metrics["shuffled"] == 100 + 10


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).isEmpty()
