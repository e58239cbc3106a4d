"""Helpers for corpus tables, vocabulary paths, the holdout split and filtering documents by key."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    struct,
    xxhash64,
)

from cardloom.llm.expressions import text_or_empty, temp_column_name
from cardloom.sources.files import StoragePath

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (StoragePath(spark, folder) / f"{name}.parquet").as_pattern()
    )


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% excluded from all training. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))


def row_key() -> Column:
    """Build a key from `doc_id` and a text hash, to distinguish rows with null or duplicate ids."""
    # Match the type read back from Parquet. Casting the join key would cause an extra shuffle.
    key_type = "struct<doc_id: long, text_hash: long>"
    return struct("doc_id", xxhash64(text_or_empty())).cast(key_type)


def filter_by_row_keys(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is in the single-column `row_keys`, deduplicated by key.

    The join and deduplication share one shuffle of the text. Duplicates are first reduced map-side.
    """
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    keyed_df = documents.withColumn(key_col, row_key())
    ranked_df = keyed_df.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    deduped_df = ranked_df.filter(col(row_num_col) == 1)
    return deduped_df.join(row_keys.toDF(key_col), key_col, "left_semi").drop(
        key_col, row_num_col
    )
