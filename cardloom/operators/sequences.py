"""Pair each transaction with the previous one on the same card, within a lookback interval.

A window partitioned by card would sort a hot card in a single task. Since the lookback is bounded,
each card's history is split into time slices instead. Rows near the end of a slice are copied into
the next, where they serve only as input to `lag`. A slice that is still skewed, for example by a
repeatedly replayed payment, is split further into chunks by row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lag,
    posexplode,
    sequence,
    when,
)

from cardloom.functions.dates import seconds_between, timestamp_literal
from cardloom.operators.joins import HotKeys, fits_broadcast
from cardloom.operators.ranking import with_row_index

# Slice length in lookback intervals, so about one row in thirty is copied.
LOOK_BACKS_PER_SLICE = 30
ROWS_PER_RUN = 500

_TIME_ORDER = ("date", "id")


def with_previous_transaction(
    transactions: DataFrame,
    lookback_seconds: int,
    *columns: str,
    same: Sequence[str] = ("card_id",),
    probe: bool = True,
) -> DataFrame:
    """Add `gap_seconds`, `prev_date` and `prev_<column>` for each of `columns`.

    Rows are partitioned by the `same` columns (null-safe) and ordered by date and id. The added
    columns are null unless the previous transaction is less than `lookback_seconds` earlier.
    `probe=False` skips the skew detection job without changing the result.
    """
    sliced, partition_keys = _split_with_overlap(
        transactions, lookback_seconds, same, probe
    )
    window = Window.partitionBy(*partition_keys).orderBy(*_TIME_ORDER)
    lag_columns = {
        f"prev_{name}": lag(name).over(window) for name in ("date", *columns)
    }
    lagged = sliced.withColumns(lag_columns).filter(col("_copy") == 0)

    gap = seconds_between("prev_date", "date")
    is_recent = gap < lookback_seconds
    return lagged.select(
        *transactions.columns,
        *(when(is_recent, col(name)).alias(name) for name in lag_columns),
        when(is_recent, gap).alias("gap_seconds"),
    )


def _split_with_overlap(
    transactions: DataFrame, lookback_seconds: int, same: Sequence[str], probe: bool
) -> tuple[DataFrame, list[str]]:
    """Return the transactions plus overlap rows (`_copy` = 1), and the window partition keys."""
    epoch_seconds = seconds_between(timestamp_literal("1970-01-01"), "date")

    def get_slice_id(seconds: Column) -> Column:
        """Return the slice id. Rows with a null date cannot be paired, so distribute them by id."""
        return coalesce(
            floor(seconds / (lookback_seconds * LOOK_BACKS_PER_SLICE)), "id"
        )

    key = [*same, "_slice"]
    slice_ids = sequence(
        get_slice_id(epoch_seconds), get_slice_id(epoch_seconds + lookback_seconds)
    )
    sliced = transactions.select("*", posexplode(slice_ids).alias("_copy", "_slice"))
    if (
        not probe
        or fits_broadcast(transactions)
        or not (hot_slices := HotKeys(sliced, key)).hashes
    ):
        return sliced, key

    is_hot = hot_slices.contain(key)
    chunked = _split_slices_into_chunks(sliced.filter(is_hot), key)
    return chunked.unionByName(sliced.filter(~is_hot), allowMissingColumns=True), [
        *key,
        "_run",
    ]


def _split_slices_into_chunks(sliced: DataFrame, key: Sequence[str]) -> DataFrame:
    """Split slices into `_run` chunks of `ROWS_PER_RUN` rows, copying each last row to the next."""
    position = col("_position")
    chunk_ids = sequence(
        floor(position / ROWS_PER_RUN), floor((position + 1) / ROWS_PER_RUN)
    )
    return (
        with_row_index(sliced, *key, *_TIME_ORDER)
        .select("*", posexplode(chunk_ids).alias("_carried", "_run"))
        .withColumn("_copy", greatest("_copy", "_carried"))
    )
