"""Spending aggregations by client, age, gender, card brand, merchant category and location.

The `client_totals` and `brand_totals` arguments are totals per `client_id` and `card_brand`,
as produced by `cardloom.operators.totals`. Sums are net of refunds unless labelled gross.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct

from cardloom.functions.bands import (
    AGE_BRACKETS,
    AGE_GROUPS,
    AGE_SEGMENTS,
    SIZE_TIERS,
    Bands,
    list_position,
)
from cardloom.functions.money import (
    AMOUNT_TYPE,
    exact_mean,
    format_dollars,
    safe_divide,
    sum_money,
)
from cardloom.model import ALLOWED_VALUES
from cardloom.operators.joins import HotKeys, join_cards, join_users
from cardloom.operators.ranking import top_per_group, with_rank
from cardloom.operators.totals import (
    as_totals,
    mean_amount,
    monthly_totals,
    net_spend,
    roll_up,
    aggregate_totals,
)
from cardloom.sources.layouts import filter_by_period

# Dollar thresholds used by the large-transaction and size-tier reports.
SIZE_TIER_THRESHOLDS = (100, 500)
# Exclusive lower bound and card columns for the large-transaction report.
LARGE_TXN_THRESHOLD = 100
CARD_DETAIL_COLUMNS = ("card_brand", "card_type", "client_id")
# Default date ranges for the transaction list and the user summary.
LIST_START = "2018-07-12 00:00:00"
LIST_END = "2018-07-12 23:59:59"
SUMMARY_START = "2019-01-01"
SUMMARY_END = "2019-02-01"


def _spending_summary(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.select(
        *keys,
        col("transactions").alias("total_transactions"),
        net_spend().alias("total_spending"),
        mean_amount().alias("avg_transaction_amount"),
    )


def _category_names(categories: DataFrame, output_col: str) -> DataFrame:
    return categories.select(
        col("mcc_code").alias("mcc"), col("description").alias(output_col)
    )


def txns_in_range(
    transactions: DataFrame, start: str = LIST_START, end: str = LIST_END
) -> DataFrame:
    """Return transactions between `start` and `end` (inclusive), ordered by timestamp."""
    in_range = filter_by_period(transactions, start, end, end_included=True)
    # A global sort reads its input twice. Repartition first so it rereads only the filtered rows.
    return (
        in_range.select("id", "amount", "date").repartition("id").orderBy("date", "id")
    )


def large_txns_with_card(
    transactions: DataFrame,
    cards: DataFrame,
    threshold: int = LARGE_TXN_THRESHOLD,
    hot_cards: HotKeys | None = None,
) -> DataFrame:
    """Return transactions above `threshold` dollars with their card details, largest first.

    The join is skipped if the input already has all `CARD_DETAIL_COLUMNS`.
    """
    large_txns = transactions.filter(col("amount") > threshold)
    if not set(CARD_DETAIL_COLUMNS) <= set(large_txns.columns):
        large_txns = join_cards(
            large_txns, cards, *CARD_DETAIL_COLUMNS, hot_cards=hot_cards
        )
    return large_txns.select(
        col("id").alias("transaction_id"),
        col("date").alias("transaction_date"),
        "amount",
        *CARD_DETAIL_COLUMNS,
    ).orderBy(desc("amount"), "transaction_id")


def spend_rank_by_age(
    client_totals: DataFrame, users: DataFrame, age_bands: Bands = AGE_GROUPS
) -> DataFrame:
    """Rank users with transactions by spending within their age group. Ties share a rank."""
    spenders = join_users(client_totals, users, "current_age").select(
        col("client_id").alias("id"),
        age_bands.of("current_age").alias("age_group"),
        net_spend().alias("total_spending"),
    )
    ranked = with_rank(
        spenders, "age_group", "total_spending", key="id", rank="spending_rank"
    )
    return ranked.orderBy("age_group", "spending_rank", "id")


def user_period_summary(
    transactions: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    start: str = SUMMARY_START,
    end: str = SUMMARY_END,
) -> DataFrame:
    """Return transaction count and spending per active user from `start` to `end` (exclusive)."""
    profile_cols = ("gender", "current_age", "credit_score")
    totals = aggregate_totals(
        filter_by_period(transactions, start, end), cards, "client_id"
    )
    return join_users(totals, users, *profile_cols).select(
        col("client_id").alias("id"),
        *profile_cols,
        col("transactions").alias("total_transactions"),
        net_spend().alias("total_spent"),
    )


def frequent_low_spenders(period_summary: DataFrame, k: int = 10) -> DataFrame:
    """The `k` busiest users of a `user_period_summary` who pay more often but less than average."""
    txn_count = col("total_transactions")
    total_spent = col("total_spent")
    means = period_summary.select(
        struct(
            exact_mean(txn_count).alias("count"), exact_mean(total_spent).alias("spent")
        )
    ).scalar()
    return (
        period_summary.filter(
            (txn_count > means["count"]) & (total_spent < means["spent"])
        )
        .withColumn(
            "avg_per_transaction", safe_divide(total_spent, txn_count).cast(AMOUNT_TYPE)
        )
        .orderBy(txn_count.desc(), "id")
        .limit(k)
    )


def top_spenders_by_segment(
    client_totals: DataFrame,
    users: DataFrame,
    k: int = 10,
    age_bands: Bands = AGE_SEGMENTS,
) -> DataFrame:
    """Return the top `k` spenders per gender and age group, breaking ties by lowest id."""
    spenders = join_users(client_totals, users, "gender", "current_age").select(
        col("client_id").alias("user_id"),
        "gender",
        age_bands.of("current_age").alias("age_group"),
        net_spend().alias("total_spent"),
    )
    keys = ["gender", "age_group"]
    ranked = top_per_group(
        spenders, keys, [desc("total_spent"), "user_id"], k, "spending_rank"
    )
    return ranked.orderBy(*keys, "spending_rank")


def top_zips(transactions: DataFrame, zip_codes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` known ZIP codes by sales. ZIP codes without sales rank last."""
    sales = roll_up(as_totals(transactions, "zip"), "zip").select(
        "zip", net_spend().alias("sales")
    )
    return (
        zip_codes.join(sales, "zip", "left")
        .orderBy(desc("sales"), "zip")
        .limit(k)
        .select("city", "zip", format_dollars("sales").alias("total_amount"))
    )


def last_large_txn_debt_free(
    transactions: DataFrame, cards: DataFrame, users: DataFrame, threshold: int = 100
) -> DataFrame:
    """Return the timestamp of the latest transaction above `threshold` dollars, as a single row.

    Only users whose total debt is exactly 0 are considered.
    """
    totals = aggregate_totals(
        transactions.filter(col("amount") > threshold), cards, "client_id"
    )
    debt_free = join_users(totals, users.filter(col("total_debt") == 0))
    return debt_free.agg(F.max("last_date").alias("last_transaction_date"))


def spend_by_age_bracket(
    client_totals: DataFrame, users: DataFrame, age_bands: Bands = AGE_BRACKETS
) -> DataFrame:
    """Return total and mean transaction amount per age bracket, formatted as dollar strings."""
    spenders = join_users(client_totals, users, "current_age")
    return (
        roll_up(spenders, age_bands.of("current_age").alias("age_bracket"))
        .select(
            "age_bracket",
            format_dollars(net_spend()).alias("total_transaction_amount"),
            format_dollars(mean_amount()).alias("avg_transaction_amount"),
        )
        .orderBy("age_bracket")
    )


def spend_by_gender(client_totals: DataFrame, users: DataFrame) -> DataFrame:
    """Return transaction count, total and mean amount per gender, highest total first."""
    totals = roll_up(join_users(client_totals, users, "gender"), "gender")
    return _spending_summary(totals, "gender").orderBy(desc("total_spending"), "gender")


def avg_txn_by_brand(brand_totals: DataFrame) -> DataFrame:
    """Return transaction count and mean amount per card brand, highest mean first."""
    summary = _spending_summary(brand_totals, "card_brand").drop("total_spending")
    return summary.orderBy(desc("avg_transaction_amount"), "card_brand")


def brand_spend_rank(brand_totals: DataFrame) -> DataFrame:
    """Rank card brands by spending. The unpartitioned window holds only one row per brand."""
    summary = _spending_summary(brand_totals, "card_brand").drop(
        "avg_transaction_amount"
    )
    rank = F.rank().over(Window.orderBy(desc("total_spending")))
    return summary.withColumn("spending_rank", rank).orderBy(
        "spending_rank", "card_brand"
    )


def brand_spend_over(
    transactions: DataFrame, cards: DataFrame, min_amount: int = 100
) -> DataFrame:
    """Return count, total and mean per card brand for amounts of at least `min_amount` dollars."""
    totals = aggregate_totals(
        transactions.filter(col("amount") >= min_amount), cards, "card_brand"
    )
    return _spending_summary(totals, "card_brand").orderBy(
        desc("total_spending"), "card_brand"
    )


def txn_tier_by_card_type(
    transactions: DataFrame, cards: DataFrame, sizes: Bands = SIZE_TIERS
) -> DataFrame:
    """Return transaction count, total and mean amount per card type and size tier."""
    keys = ("card_type", "transaction_tier")
    tiered_txns = transactions.withColumn("transaction_tier", sizes.of("amount"))
    summary = _spending_summary(aggregate_totals(tiered_txns, cards, *keys), *keys)
    return summary.orderBy("card_type", desc("total_spending"), "transaction_tier")


def credit_utilization(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return peak monthly net spend and utilization per used credit card with a positive limit."""
    credit_cards = cards.filter(
        (col("card_type") == "Credit") & (col("credit_limit") > 0)
    )
    totals = monthly_totals(
        transactions, credit_cards, "card_id", "client_id", "credit_limit"
    )
    peak_spend = F.max(net_spend())
    return totals.groupBy("card_id", "client_id", "credit_limit").agg(
        peak_spend.alias("peak_month_spend"),
        safe_divide(peak_spend, "credit_limit")
        .cast("decimal(22,4)")
        .alias("peak_utilization"),
        count_if(net_spend() > col("credit_limit")).alias("months_over_limit"),
    )


def top_categories_per_brand(
    transactions: DataFrame, cards: DataFrame, categories: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` merchant categories by spending for each card brand.

    MCCs with the same description form one category. Brands are sorted in their declared order.
    """
    keys = ("card_brand", "merchant_category")
    mcc_totals = aggregate_totals(transactions, cards, "card_brand", "mcc")
    joined = mcc_totals.join(_category_names(categories, "merchant_category"), "mcc")
    summary = _spending_summary(roll_up(joined, *keys), *keys).drop(
        "avg_transaction_amount"
    )
    order_by = [desc("total_spending"), "merchant_category"]
    return top_per_group(summary, ["card_brand"], order_by, k, "category_rank").orderBy(
        list_position("card_brand", ALLOWED_VALUES["card_brand"]),
        "card_brand",
        "category_rank",
    )


def top_categories_gross(
    transactions: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` merchant categories by gross spend, counting refunds as positive."""
    gross_by_mcc = (
        transactions.filter(col("amount") != 0)
        .groupBy("mcc")
        .agg(sum_money(F.abs("amount")).alias("turnover"))
    )
    return (
        gross_by_mcc.join(_category_names(categories, "category"), "mcc")
        .groupBy("category")
        .agg(sum_money("turnover").alias("total_spending"))
        .orderBy(desc("total_spending"), "category")
        .limit(k)
    )
