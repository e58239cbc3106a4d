"""Access to database tables and the aggregates shared across reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardloom import model
from cardloom.operators import totals
from cardloom.operators.joins import HotKeys
from cardloom.operators.spending import user_period_summary
from cardloom.session import run_concurrently
from cardloom.sources.database import Database
from cardloom.sources.layouts import DAY_COLUMN
from cardloom.sources.scratch import materialize


class Warehouse:
    """Loads each table once so that reports sharing an instance see the same snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._database = Database(spark, path)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Warehouse:
        return source if isinstance(source, Warehouse) else cls(spark, source)

    def has(self, relation: model.Relation) -> bool:
        return self._database.has(relation)

    def read(self, relation: model.Relation) -> DataFrame:
        df = self._open(relation)
        return df.drop(DAY_COLUMN) if relation is model.TRANSACTIONS else df

    def _open(self, relation: model.Relation) -> DataFrame:
        if relation.name not in self._opened:
            self._opened.setdefault(
                relation.name, self._database.read(relation, with_days=True)
            )
        return self._opened[relation.name]

    def with_transactions(self, transactions: DataFrame) -> Warehouse:
        """Return a copy with the transactions replaced, e.g. by a sample or another layout."""
        warehouse = Warehouse(self.spark, self._database.path)
        warehouse._opened = {**self._opened, model.TRANSACTIONS.name: transactions}
        return warehouse

    def precompute(self, *aggregates: str) -> Warehouse:
        """Eagerly materialize the named aggregates to avoid recomputing them in every report."""

        def materialize_aggregate(name: str) -> None:
            setattr(self, name, materialize(getattr(self, name), name))

        run_concurrently(self.spark, materialize_aggregate, aggregates)
        return self

    def summary_of(self, **period: str) -> DataFrame:
        """Return the per-user summary from `start` to `end`, or for the default period."""
        return self._summarize(**period) if period else self.period_summary

    def _summarize(self, **period: str) -> DataFrame:
        return user_period_summary(
            self.transactions_by_day, self.cards, self.users, **period
        )

    @property
    def users(self) -> DataFrame:
        return self.read(model.USERS)

    @property
    def cards(self) -> DataFrame:
        return self.read(model.CARDS)

    @property
    def transactions(self) -> DataFrame:
        return self.read(model.TRANSACTIONS)

    @property
    def transactions_by_day(self) -> DataFrame:
        """Transactions with the day column retained, so date-range filters can prune the scan."""
        return self._open(model.TRANSACTIONS)

    @property
    def errors(self) -> DataFrame:
        return self.read(model.TRANSACTION_ERRORS)

    @property
    def categories(self) -> DataFrame:
        return self.read(model.MERCHANT_CATEGORIES)

    @property
    def zip_codes(self) -> DataFrame:
        return self.read(model.ZIP_CODES)

    @cached_property
    def hot_cards(self) -> HotKeys:
        return HotKeys(self.transactions, ["card_id"])

    @cached_property
    def hot_zips(self) -> HotKeys:
        return HotKeys(self.transactions, ["zip"])

    @cached_property
    def period_summary(self) -> DataFrame:
        return self._summarize()

    @cached_property
    def client_totals(self) -> DataFrame:
        return totals.client_totals(self.transactions, self.cards)

    @cached_property
    def client_card_usage(self) -> DataFrame:
        return totals.client_card_usage(self.transactions, self.cards)

    @cached_property
    def brand_totals(self) -> DataFrame:
        return totals.aggregate_totals(self.transactions, self.cards, "card_brand")

    @cached_property
    def yearly_totals(self) -> DataFrame:
        return totals.yearly_totals(self.transactions, self.cards)

    @cached_property
    def monthly_totals(self) -> DataFrame:
        return totals.monthly_totals(self.transactions, self.cards)

    @cached_property
    def monthly_activity(self) -> DataFrame:
        return totals.monthly_activity(self.transactions, self.cards)


# A report's data source: a database path, or a Warehouse shared with other reports.
Source = str | Warehouse
