"""Tables that store streaming job results and state across micro-batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    count,
    desc,
    lit,
    unix_date,
)
from pyspark.sql.types import StructType

from cardloom.functions import is_in_literals
from cardloom.operators.joins import build_key_prefilter
from cardloom.operators.ranking import top_per_group
from cardloom.sources.tables import Table


class UpsertTable:
    """A keyed merge-on-read table whose write cost scales with the changes, not the table size.

    Each batch appends its changed rows, and reads return the latest row per key.
    """

    def __init__(self, table: Table, columns: str, key: Sequence[str]):
        schema = StructType.fromDDL(f"{columns}, _batch bigint, _removed boolean")
        table.create(schema)
        self.table = table
        self.key = list(key)
        self._stored_columns = schema.names

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally prefiltered to a superset of the keys in `keys_of`."""
        changelog_df = self.table.read()
        if keys_of is not None:
            changelog_df = changelog_df.filter(build_key_prefilter(keys_of, *self.key))
        return self._latest(changelog_df).drop("_batch", "_removed")

    def upsert(
        self, df: DataFrame, batch_id: int, remove: Column | None = None
    ) -> None:
        """Upsert rows by key, or delete them where `remove` is true. Idempotent per `batch_id`."""
        metadata_cols = {
            "_batch": lit(batch_id),
            "_removed": lit(False) if remove is None else remove,
        }
        self.table.append(
            df.withColumns(metadata_cols).select(self._stored_columns), batch_id
        )

    def compact(self) -> None:
        self.table.replace(self._latest(self.table.read()))

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        latest_df = top_per_group(changelog_df, self.key, [desc("_batch")], 1, "_age")
        return latest_df.filter(~col("_removed")).drop("_age")


class RowStats(NamedTuple):
    """Row count, approximate distinct key count and distinct epoch days of a DataFrame."""

    rows: int
    keys: int
    day_numbers: list[int]


class HistoryTable:
    """Append-only history with each row's batch id in `batch`. `dated_by` names the date column."""

    def __init__(self, table: Table, dated_by: str):
        self.table = table
        self.dated_by = dated_by

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it was already written, and return its stored rows."""
        tagged_df = df.withColumns(
            {"day_number": self._day_number(), "batch": lit(batch_id)}
        )
        self.table.append(tagged_df.sortWithinPartitions("day_number"), batch_id)
        return self.table.read(batch_id)

    def add_measured(
        self, df: DataFrame, batch_id: int, key: str
    ) -> tuple[DataFrame, RowStats]:
        """Like `add`, but also return row statistics. Only a replayed batch needs an extra scan."""
        if batch_id in self.table.batches():
            stored_df = self.table.read(batch_id)
            return stored_df, self._extent(stored_df, key)
        observation = Observation()
        stored_df = self.add(df.observe(observation, *self._measures(key)), batch_id)
        return stored_df, RowStats(**observation.get)

    def near(
        self, df: DataFrame, key: str, days: int = 0, stats: RowStats | None = None
    ) -> DataFrame:
        """Return a superset of the stored rows within `days` of a row in `df` with the same `key`.

        The scan skips all other days, and nearly all other keys are filtered out before a shuffle.
        Pass precomputed `stats` for `df` to avoid an extra scan of it.
        """
        stats = stats or self._extent(df, key)
        days_to_scan = {
            day + offset
            for day in stats.day_numbers
            for offset in range(-days, days + 1)
        }
        day_filter = is_in_literals("day_number", map(str, sorted(days_to_scan)))
        return self.table.read().filter(
            day_filter & build_key_prefilter(df, key, count=stats.keys)
        )

    def compact(self) -> None:
        if self.table.exists():
            rebalanced_df = self.table.read().hint("rebalance", "day_number")
            self.table.replace(rebalanced_df.sortWithinPartitions("day_number"))

    def _extent(self, df: DataFrame, key: str) -> RowStats:
        return RowStats(*df.agg(*self._measures(key)).first())

    def _measures(self, key: str) -> list[Column]:
        return [
            count("*").alias("rows"),
            approx_count_distinct(key).alias("keys"),
            collect_set(self._day_number()).alias("day_numbers"),
        ]

    def _day_number(self) -> Column:
        return unix_date(col(self.dated_by).cast("date"))
