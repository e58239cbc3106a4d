"""Reports on fraud, failed payments and linked clients."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import geography, networks, refunds, screens
from cardloom.plans.warehouse import Source, Warehouse
from cardloom.sources.database import Database


def amount_spike_alerts(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return the largest transactions that far exceed their client's average amount."""
    warehouse = Warehouse.of(spark, source)
    tables = (
        warehouse.transactions,
        warehouse.cards,
        warehouse.client_totals,
        warehouse.zip_codes,
    )
    return screens.amount_spike_alerts(
        *tables, hot_cards=warehouse.hot_cards, hot_zips=warehouse.hot_zips, **options
    )


def rapid_txn_alerts(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Flag rapid card use across merchants and register the `rapid_txn_alerts` temp view."""
    alerts = screens.rapid_txn_alerts(
        Warehouse.of(spark, source).transactions_by_day, **options
    )
    alerts.createOrReplaceTempView("rapid_txn_alerts")
    return alerts


def duplicate_charges(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return likely duplicate charges that may need a refund."""
    return screens.duplicate_charges(
        Warehouse.of(spark, source).transactions, **options
    )


def weekly_count_outliers(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return the weeks in which a client's transaction count was unusually high or low."""
    warehouse = Warehouse.of(spark, source)
    return screens.weekly_count_outliers(
        warehouse.transactions, warehouse.cards, **options
    )


def unusual_spenders(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Return the users with the most payments well above their own average amount."""
    warehouse = Warehouse.of(spark, source)
    tables = (
        warehouse.transactions,
        warehouse.cards,
        warehouse.client_totals,
        warehouse.users,
    )
    return screens.unusual_spenders(*tables, hot_cards=warehouse.hot_cards, **options)


def out_of_state_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return out-of-state payment streaks with the time since the last home-state payment."""
    warehouse = Warehouse.of(spark, source)
    return geography.find_out_of_state_streaks(
        warehouse.transactions, warehouse.cards, warehouse.zip_codes
    )


def match_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """Match refunds to their original purchases, flagging unmatched and excess refunds."""
    return refunds.match_refunds(Warehouse.of(spark, source).transactions)


def fraud_watchlist(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return clients flagged by any fraud rule and write them to a table in `output` for review."""
    warehouse = Warehouse.of(spark, source)
    watchlist = screens.fraud_watchlist(warehouse.transactions_by_day, warehouse.cards)
    stored_df = Database.at(spark, output).store("fraud_watchlist", watchlist)
    return stored_df.orderBy(stored_df["signals"].desc(), "client_id")


def error_rates_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rate of each error type by payment channel (swipe, chip or online)."""
    warehouse = Warehouse.of(spark, source)
    return screens.error_rates_by_channel(warehouse.transactions, warehouse.errors)


def linked_client_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group users linked by home location or card number to find households and fraud rings."""
    warehouse = Warehouse.of(spark, source)
    return networks.linked_client_groups(warehouse.users, warehouse.cards)


def merchant_exposure_scores(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Score each merchant by graph proximity to cards found on the dark web."""
    warehouse = Warehouse.of(spark, source)
    return networks.merchant_exposure_scores(
        warehouse.transactions, warehouse.cards, **options
    )
