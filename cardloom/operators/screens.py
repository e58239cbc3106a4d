"""Rule-based fraud and anomaly detection."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    try_divide,
)

from cardloom.functions.dates import WEEK_NUMBERS, sunday_week
from cardloom.functions.money import AMOUNT_TYPE, safe_divide, sum_money, to_cents
from cardloom.operators.frames import union_all
from cardloom.operators.joins import (
    HotKeys,
    select_card_columns,
    lookup_join,
    join_users,
)
from cardloom.operators.sequences import with_previous_transaction
from cardloom.operators.spending import CARD_DETAIL_COLUMNS, LARGE_TXN_THRESHOLD
from cardloom.operators.totals import (
    as_totals,
    mean_amount,
    partial_totals,
    roll_up,
    rollup_measures,
    aggregate_totals,
)
from cardloom.sources.layouts import filter_by_period
from cardloom.sources.scratch import materialize

SPIKE_FACTOR = 5
UNUSUAL_FACTOR = 2
RAPID_MINUTES = 2
RAPID_START = "2019-01-01 00:00:00"
RAPID_END = "2019-12-31 23:59:59"
OUTLIER_Z_THRESHOLD = 3
OUTLIER_COUNT_THRESHOLD = 2


def card_thresholds(
    cards: DataFrame,
    client_totals: DataFrame,
    *factors: float,
    columns: Sequence[str] = ("client_id",),
    how: str = "inner",
) -> DataFrame:
    """Return each card with its client, `client_mean` and `threshold_cents` (factor times mean).

    With several `factors`, the lowest threshold applies; for a negative mean, that comes from the
    largest factor. An integer amount in cents exceeds a number if and only if it exceeds its
    floor, so flooring the threshold gives the same result as using the unrounded mean.

    `columns` selects the card columns to keep. `how="left"` also keeps cards without a client.
    """
    multiples = (col("cents") * lit(Decimal(str(factor))) for factor in factors)
    scaled_cents = reduce(least, multiples)
    thresholds = client_totals.select(
        "client_id",
        mean_amount().alias("client_mean"),
        floor(try_divide(scaled_cents, "amounts"))
        .cast("bigint")
        .alias("threshold_cents"),
    )
    card_details = select_card_columns(cards, *columns)
    return lookup_join(
        card_details, thresholds, ["client_id"], "card_id", how, bounded_by=cards
    )


def filter_above_threshold(
    transactions: DataFrame,
    thresholds: DataFrame,
    bounded_by: DataFrame | None = None,
    hot_cards: HotKeys | None = None,
) -> DataFrame:
    """Return transactions above their `card_thresholds`, with `client_id` and `client_mean`."""
    joined = lookup_join(
        transactions,
        thresholds,
        ["card_id"],
        "id",
        bounded_by=bounded_by,
        hot_keys=hot_cards,
    )
    return joined.filter(to_cents("amount") > col("threshold_cents")).drop(
        "threshold_cents"
    )


def filter_above_client_mean(
    transactions: DataFrame,
    cards: DataFrame,
    client_totals: DataFrame,
    factor: float,
    hot_cards: HotKeys | None = None,
) -> DataFrame:
    """Return transactions exceeding `factor` times their client's mean amount."""
    thresholds = card_thresholds(cards, client_totals, factor)
    return filter_above_threshold(transactions, thresholds, cards, hot_cards)


def find_high_value_transactions(
    transactions: DataFrame,
    cards: DataFrame,
    client_totals: DataFrame,
    hot_cards: HotKeys,
) -> DataFrame:
    """Prefilter transactions for three reports at their default thresholds, using one join.

    Rows include the card details for `large_txns_with_card`. `is_above_mean` flags the candidates
    for `amount_spike_alerts` and `unusual_spenders`.
    """
    factors = SPIKE_FACTOR, UNUSUAL_FACTOR
    thresholds = card_thresholds(
        cards, client_totals, *factors, columns=CARD_DETAIL_COLUMNS, how="left"
    )
    client_cutoff = col("threshold_cents")
    fixed_cutoff = to_cents(lit(LARGE_TXN_THRESHOLD))
    min_thresholds = thresholds.withColumns(
        {
            "own_cents": client_cutoff,
            "threshold_cents": least(client_cutoff, fixed_cutoff),
        }
    )
    is_above_mean = (to_cents("amount") > col("own_cents")).alias("is_above_mean")
    candidates = filter_above_threshold(
        transactions, min_thresholds.drop("client_mean"), cards, hot_cards
    )
    return candidates.select(
        "id", "date", "card_id", "amount", "zip", *CARD_DETAIL_COLUMNS, is_above_mean
    )


def amount_spike_alerts(
    transactions: DataFrame,
    cards: DataFrame,
    client_totals: DataFrame,
    zip_codes: DataFrame,
    factor: float = SPIKE_FACTOR,
    k: int = 20,
    hot_cards: HotKeys | None = None,
    hot_zips: HotKeys | None = None,
) -> DataFrame:
    """Return the `k` largest transactions at a known zip above `factor` times the client's mean."""
    spikes = filter_above_client_mean(
        transactions, cards, client_totals, factor, hot_cards
    )
    hot_zips = hot_zips or HotKeys(transactions, ["zip"])
    return (
        lookup_join(spikes, zip_codes, ["zip"], "id", hot_keys=hot_zips)
        .select(
            col("id").alias("trans_id"), "client_id", "amount", "date", "city", "state"
        )
        .orderBy(desc("amount"), "trans_id")
        .limit(k)
    )


def unusual_spenders(
    transactions: DataFrame,
    cards: DataFrame,
    client_totals: DataFrame,
    users: DataFrame,
    factor: float = UNUSUAL_FACTOR,
    k: int = 10,
    hot_cards: HotKeys | None = None,
) -> DataFrame:
    """Return the `k` users with the most transactions above `factor` times their own mean."""
    count = F.count("*")
    high_value_stats = (
        filter_above_client_mean(transactions, cards, client_totals, factor, hot_cards)
        .groupBy("client_id", col("client_mean").alias("user_normal_avg"))
        .agg(
            count.alias("unusually_high_transactions"),
            safe_divide(sum_money("amount"), count)
            .cast(AMOUNT_TYPE)
            .alias("avg_high_transaction"),
        )
    )
    measures = ("unusually_high_transactions", "avg_high_transaction")
    return (
        join_users(high_value_stats, users, "gender")
        .select("client_id", "gender", *measures, "user_normal_avg")
        .orderBy(*map(desc, measures), "client_id")
        .limit(k)
    )


def is_rapid_alert() -> Column:
    """Check whether both amount and merchant changed in a `with_previous_transaction` row."""
    return (col("amount") != col("prev_amount")) & (
        col("merchant_id") != col("prev_merchant_id")
    )


def rapid_alert_columns() -> list[Column]:
    return [
        col("id"),
        col("card_id"),
        col("merchant_id").alias("current_merchant_id"),
        col("date").alias("current_trans_time"),
        col("prev_date").alias("prev_trans_time"),
        col("amount").alias("current_amount"),
        col("prev_amount"),
        F.abs(col("amount") - col("prev_amount"))
        .cast(AMOUNT_TYPE)
        .alias("amount_diff"),
    ]


def rapid_txn_alerts(
    transactions: DataFrame,
    start: str = RAPID_START,
    end: str = RAPID_END,
    minutes: int = RAPID_MINUTES,
    probe: bool = True,
) -> DataFrame:
    """Find payments within `minutes` of the card's previous one that differ in merchant and amount.

    `start` and `end` are inclusive. Refunds and payments outside the period never count as previous.
    """
    payments = filter_by_period(transactions, start, end, end_included=True).filter(
        col("amount") > 0
    )
    lagged = with_previous_transaction(
        payments, minutes * 60, "amount", "merchant_id", probe=probe
    )
    return lagged.filter(is_rapid_alert()).select(rapid_alert_columns())


def duplicate_charges(
    transactions: DataFrame, minutes: int = RAPID_MINUTES
) -> DataFrame:
    """Find payments that repeat the card, merchant and amount of another within `minutes`."""
    duplicate_keys = ["card_id", "merchant_id", "amount"]
    payments = transactions.dropna(subset=["date", *duplicate_keys]).filter(
        col("amount") > 0
    )
    return (
        with_previous_transaction(payments, minutes * 60, "id", same=duplicate_keys)
        .filter(col("prev_id").isNotNull())
        .select(
            "id",
            col("prev_id").alias("repeats_id"),
            *duplicate_keys,
            "date",
            "gap_seconds",
        )
    )


def weekly_count_outliers(
    transactions: DataFrame,
    cards: DataFrame,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
    count_threshold: int = OUTLIER_COUNT_THRESHOLD,
) -> DataFrame:
    """Find each client's weekly counts above `count_threshold` with |z-score| above `z_threshold`.

    Weeks start on Sunday and are pooled by week number across years, so one row holds a client's
    54 counts. Small counts often fall exactly on the threshold, where floating-point comparison
    is unreliable, so the test uses exact integer arithmetic.
    """
    dated_txns = transactions.dropna(subset="date").withColumn(
        "week_number", sunday_week("date")
    )
    outliers = _find_outlier_weeks(
        partial_totals(dated_txns, cards, "client_id", "week_number"),
        z_threshold,
        count_threshold,
    )
    # A global sort reads its input twice. Shuffle the few outliers first to compute them only once.
    keys = ("client_id", "week_number")
    return outliers.repartition(*keys).orderBy(desc("weekly_transactions"), *keys)


def _find_outlier_weeks(
    partial_counts: DataFrame, z_threshold: float, count_threshold: int
) -> DataFrame:
    """Find outlier weeks from partial `transactions` counts by `client_id` and `week_number`."""
    weekly_sums_sql = ", ".join(
        f"sum(if(week_number = {week}, transactions, NULL))" for week in WEEK_NUMBERS
    )
    by_client = partial_counts.dropna(subset="client_id").groupBy("client_id")
    active_counts = array_compact("weeks")
    zero = lit(0).cast("decimal(38,0)")
    decimal_counts = active_counts.cast("array<decimal(15,0)>")
    moments = by_client.agg(
        expr(f"array({weekly_sums_sql})").alias("weeks")
    ).withColumns(
        {
            "n": size(active_counts).cast("decimal(2,0)"),
            "sum": aggregate(decimal_counts, zero, lambda acc, x: acc + x).cast(
                "decimal(15,0)"
            ),
            "squares": aggregate(decimal_counts, zero, lambda acc, x: acc + x * x),
        }
    )
    moments = moments.select(
        "*", posexplode("weeks").alias("week_number", "transactions")
    )
    count = col("transactions").cast("decimal(15,0)")

    # Scale the deviation by n and the variance by n squared so that both remain integers.
    n, total = col("n"), col("sum")
    scaled_deviation = n * count - total
    scaled_variance = n * col("squares") - total * total

    mean = safe_divide(total, n).cast("decimal(22,4)")
    stddev = sqrt(scaled_variance) / n
    return (
        moments.filter(col("transactions") > count_threshold)
        .filter(
            scaled_deviation * scaled_deviation
            > scaled_variance * lit(Decimal(str(z_threshold)) ** 2)
        )
        .select(
            "client_id",
            "week_number",
            col("transactions").alias("weekly_transactions"),
            mean.alias("customer_mean"),
            stddev.alias("customer_std"),
            F.round((count - mean) / stddev, 2).alias("z_score"),
        )
    )


def _build_card_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate totals per card, with transaction counts by week number in `weeks`."""
    totals = as_totals(
        transactions, "card_id", sunday_week("date").alias("week_number")
    )
    weekly_counts = collect_list(struct("week_number", "transactions")).alias("weeks")
    by_card = roll_up(totals, "card_id", "week_number").groupBy("card_id")
    return by_card.agg(*rollup_measures(), weekly_counts)


def fraud_watchlist(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return clients with amount spikes, rapid payments, outlier weeks or compromised cards.

    Each signal type has a count column, and `signals` is the number of types triggered. Weekly
    counts, client means and hot card keys all come from a single pass over the transactions.
    """
    profiles = materialize(_build_card_profiles(transactions), "card_profiles")
    hot_cards = HotKeys(profiles, ["card_id"], weight="transactions")
    client_totals = aggregate_totals(profiles, cards, "client_id")
    spikes = filter_above_client_mean(
        transactions, cards, client_totals, SPIKE_FACTOR, hot_cards
    )
    card_owners = select_card_columns(cards, "client_id")
    weekly_counts = profiles.join(card_owners, "card_id").select(
        "client_id", inline("weeks")
    )
    rapid_counts = rapid_txn_alerts(transactions).groupBy("card_id").count()
    unit_weight = lit(1)
    signals = {
        "spike_count": (spikes, unit_weight),
        "rapid_alerts": (rapid_counts.join(card_owners, "card_id"), col("count")),
        "outlier_weeks": (
            _find_outlier_weeks(
                weekly_counts, OUTLIER_Z_THRESHOLD, OUTLIER_COUNT_THRESHOLD
            ),
            unit_weight,
        ),
        "dark_web_cards": (cards.filter(col("card_on_dark_web") == "Yes"), unit_weight),
    }
    signal_counts = union_all(
        df.select(
            "client_id",
            *((weight if name == signal else lit(0)).alias(name) for name in signals),
        )
        for signal, (df, weight) in signals.items()
    )
    return (
        signal_counts.filter(col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(*(F.sum(name).alias(name) for name in signals))
        .withColumn("signals", sum((col(name) > 0).cast("int") for name in signals))
    )


def error_rates_by_channel(transactions: DataFrame, errors: DataFrame) -> DataFrame:
    """Compute the failure count, failed amount and error rate per channel and error type."""
    failures = (
        transactions.join(errors.withColumnRenamed("transaction_id", "id"), "id")
        .groupBy("use_chip", "error")
        .agg(
            F.count("*").alias("failed_transactions"),
            sum_money("amount").alias("failed_amount"),
        )
    )
    channel_counts = transactions.groupBy(col("use_chip").alias("channel")).agg(
        F.count("*").alias("channel_transactions")
    )
    return (
        failures.join(channel_counts, col("use_chip").eqNullSafe(col("channel")))
        .drop("channel")
        .withColumn(
            "error_rate", col("failed_transactions") / col("channel_transactions")
        )
    )
