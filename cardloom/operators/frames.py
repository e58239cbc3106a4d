"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def literal_rows(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, e.g. for a report's fixed rows."""
    structs = [
        struct(
            *(lit(value).alias(name) for name, value in zip(columns, row, strict=True))
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
