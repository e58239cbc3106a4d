"""Spark SQL queries over the stored tables and the two predefined views."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardloom.model import TABLES
from cardloom.plans.screens import rapid_txn_alerts
from cardloom.plans.spending import user_period_summary
from cardloom.plans.warehouse import Source, Warehouse

ACTIVE_USER_ALERTS = """
    WITH card_alerts AS (
        SELECT card_id, count(*) AS alerts FROM rapid_txn_alerts GROUP BY card_id
    ),
    client_alerts AS (
        SELECT cards.client_id AS id, sum(alerts) AS alerts
        FROM card_alerts JOIN cards ON cards.id = card_alerts.card_id
        GROUP BY cards.client_id
    )
    SELECT id, total_transactions, total_spent, coalesce(alerts, 0) AS alert_count
    FROM user_period_summary LEFT JOIN client_alerts USING (id)
    WHERE gender = :gender AND total_transactions >= :least_transactions
"""


def register_views(spark: SparkSession, source: Source, probe: bool = False) -> None:
    """Make the stored tables, `user_period_summary` and `rapid_txn_alerts` known by name.

    This reads nothing, unless it is to `probe` for a card whose payments crowd into a single hour.
    """
    warehouse = Warehouse.of(spark, source)
    for table in filter(warehouse.has, TABLES):
        warehouse.read(table).createOrReplaceTempView(table.name)
    user_period_summary(spark, warehouse)
    rapid_txn_alerts(spark, warehouse, probe=probe)


def run_sql(
    spark: SparkSession,
    source: Source,
    statement: str,
    parameters: Mapping | Sequence | None = None,
) -> DataFrame:
    """Register the views and run `statement`, binding `parameters` to `:name` or `?` markers."""
    register_views(spark, source, probe=rapid_txn_alerts.__name__ in statement.lower())
    return spark.sql(statement, args=parameters)


def sql_over_views(
    spark: SparkSession,
    source: Source,
    gender: str = "Female",
    least_transactions: int = 2,
) -> DataFrame:
    """Count rapid-transaction alerts per user, filtered by gender and minimum transaction count."""
    parameters = {"gender": gender, "least_transactions": least_transactions}
    return run_sql(spark, source, ACTIVE_USER_ALERTS, parameters)
