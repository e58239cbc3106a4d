"""Geographic spend rollups and out-of-state payment streaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from cardloom.functions.dates import seconds_between
from cardloom.functions.money import sum_money
from cardloom.operators.frames import literal_rows
from cardloom.operators.joins import (
    HotKeys,
    select_card_columns,
    lookup_join,
    join_cards,
)
from cardloom.operators.ranking import forward_fill
from cardloom.operators.totals import as_totals, net_spend, roll_up, rollup_measures
from cardloom.sources.scratch import materialize

GEO_LEVELS = ("state", "city", "zip")


def spend_by_geography(
    transactions: DataFrame, cards: DataFrame, zip_codes: DataFrame
) -> DataFrame:
    """Aggregate transactions, distinct clients and spend by zip, city and state.

    `level` identifies the grain of each row. The result always includes an `all` row and an
    `unplaced` row, which covers null and unknown zips.
    """
    totals = roll_up(as_totals(transactions, "card_id", "zip"), "card_id", "zip")
    totals = materialize(totals, "visits")
    with_client = lookup_join(
        totals, select_card_columns(cards, "client_id"), ["card_id"], "zip", "left"
    )
    zip_lookup = zip_codes.withColumn("is_placed", lit(True))
    hot_zips = HotKeys(totals, ["zip"])
    with_geo = lookup_join(
        with_client, zip_lookup, ["zip"], "card_id", "left", hot_keys=hot_zips
    )

    def build_geo_key(level: str, depth: int = 0) -> Column:
        fields = (
            when(lit(n in GEO_LEVELS[:depth]), col(n)).alias(n) for n in GEO_LEVELS
        )
        return struct(lit(level).alias("level"), *fields)

    matched_keys = (
        build_geo_key(level, depth) for depth, level in enumerate(("all", *GEO_LEVELS))
    )
    unmatched_keys = array(build_geo_key("all"), build_geo_key("unplaced"))
    geo_keys = when(col("is_placed"), array(*matched_keys)).otherwise(unmatched_keys)
    key_cols = ("level", *GEO_LEVELS)
    per_client = roll_up(
        as_totals(with_geo, "client_id", inline(geo_keys)), *key_cols, "client_id"
    )
    required_rows = literal_rows(
        transactions.sparkSession, ["level"], [("all",), ("unplaced",)]
    )
    return (
        per_client.unionByName(required_rows, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*rollup_measures(), count("client_id").alias("active_customers"))
        .select(
            *key_cols,
            zeroifnull("transactions").alias("total_transactions"),
            "active_customers",
            net_spend().alias("total_spend"),
        )
    )


def find_out_of_state_streaks(
    transactions: DataFrame, cards: DataFrame, zip_codes: DataFrame
) -> DataFrame:
    """Find streaks of consecutive payments outside each client's home (most frequent) state.

    Only payments with a date, a client and a known state are included, ordered by date and id
    across all of the client's cards. Each streak is keyed by the preceding home-state payment, so
    no single task has to process a client's full history.
    """
    positive_txns = transactions.dropna(subset="date").filter(col("amount") > 0)
    with_client = join_cards(
        positive_txns, cards.dropna(subset="client_id"), "client_id"
    )
    states = zip_codes.select("zip", "state").dropna()
    with_state = lookup_join(
        with_client, states, ["zip"], "id", hot_keys=HotKeys(transactions, ["zip"])
    )
    payments = materialize(
        with_state.select("id", "client_id", "date", "amount", "state"), "payments"
    )

    top_state = min_by("state", struct(-col("count"), "state")).alias("home_state")
    home_states = (
        payments.groupBy("client_id", "state")
        .count()
        .groupBy("client_id")
        .agg(top_state)
    )
    is_home_state = col("state") == col("home_state")
    filled = forward_fill(
        lookup_join(payments, materialize(home_states, "homes"), ["client_id"], "id"),
        "left_home",
        when(is_home_state, struct("id", "date")),
        group=["client_id"],
        order=["date", "id"],
    )
    streaks = filled.filter(~is_home_state).groupBy(
        "client_id", "home_state", "left_home"
    )
    measures = {
        "started": F.min("date"),
        "ended": F.max("date"),
        "payment_count": count("*"),
        "state_count": count_distinct("state"),
        "total_amount": sum_money("amount"),
    }
    first_id = min_by("id", struct("date", "id")).alias("first_id")
    return streaks.agg(
        first_id, *(value.alias(name) for name, value in measures.items())
    ).select(
        "first_id",
        "client_id",
        "home_state",
        *measures,
        seconds_between("left_home.date", "started").alias("seconds_since_home"),
    )
