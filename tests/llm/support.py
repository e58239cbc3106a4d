"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "a",
    "1234567890",
    "It's they'll 'S ''re  two  spaces \xa0 end ",
    "<s> </s> <unk> <|endoftext|> <|endoftext|><|endoftext",
    "ÀÉÎ İstanbul ß ﬁ 中文字符 😀😀 𓀀 ▁x \x00\x1c\x85\ufeff",
    "a" * 20_001,
    " " * 9_000 + "x",
]


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`. Ids are sequential from 0 by default."""
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def make_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words with a Zipf frequency distribution."""
    ranks = range(1, vocab_size + 1)
    sampled_ranks = random.Random(seed).choices(
        ranks, [1 / rank for rank in ranks], k=num_words
    )
    return [
        "".join("bcdfghklmn"[int(digit)] + "a" for digit in str(rank))
        for rank in sampled_ranks
    ]


def make_text(seed: int, num_words: int) -> str:
    """Generate a text of `num_words` synthetic words, twelve per line."""
    words = make_words(seed, num_words)
    return ".\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(map(tuple, df.select("doc_id", column).collect()))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    cursor = connection.execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert sorted(map(tuple, result_df.collect())) == sorted(cursor.fetchall())
