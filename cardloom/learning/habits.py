"""Unsupervised anomaly scoring of transactions against per-client behavior profiles.

A client's profile holds their transaction counts by time of day, state and merchant category,
their refund rate, and the mean and variance of their log-scaled amounts. Each transaction is scored
against the client's *other* transactions (leave-one-out), smoothed with a global prior, so that an
outlier cannot mask itself and a new client falls back to the global profile. Each feature's score
is its surprisal (negative log-likelihood).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    rint,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cardloom.operators.joins import (
    HotKeys,
    select_card_columns,
    lookup_join,
    join_cards,
)
from cardloom.sources.scratch import materialize

# Weight of the global prior, as an equivalent number of the client's own transactions.
PRIOR_WEIGHT = 10
HOURS_PER_DAYPART = 4
# Number of amount buckets per factor of e.
AMOUNT_STEPS = 4
# Degrees of freedom of the Student's t-distribution used for amounts, which are heavy-tailed.
AMOUNT_DEGREES = 8
# Profiles embed counts for this many top category codes. The remaining counts are joined.
LISTED_CODES = 256

COUNTED_TRAITS = ("time", "place", "category")
TRAITS = ("amount", *COUNTED_TRAITS)

_SHOWN = ("id", "client_id", "date", "amount")


def anomaly_scores(
    transactions: DataFrame, cards: DataFrame, zip_codes: DataFrame
) -> DataFrame:
    """Return each transaction's per-feature surprisals, their sum and the top contributor.

    The sum is `anomaly_score`, to which missing values contribute zero. Transactions without a
    client are scored against the global profile only.
    """
    features_df = _add_feature_values(transactions, zip_codes)
    hot_cards = HotKeys(transactions, ["card_id"])
    client_features_df = join_cards(
        features_df, cards, "client_id", hot_cards=hot_cards
    )
    counts = materialize(_count_feature_values(client_features_df), "trait_counts")
    global_counts = counts.groupBy("trait", "value").agg(F.sum("n").alias("n"))
    global_counts = materialize(global_counts, "common_counts")
    top_categories = (
        _filter_category_counts(global_counts)
        .orderBy(desc("n"), "value")
        .take(LISTED_CODES + 1)
    )
    top_codes = [row.value for row in top_categories[:LISTED_CODES]]
    has_other_codes = len(top_categories) > LISTED_CODES
    card_profiles = lookup_join(
        select_card_columns(cards, "client_id"),
        _build_behavior_profiles(counts, top_codes, "client_id"),
        ["client_id"],
        "card_id",
        bounded_by=counts,
    )
    card_profiles = materialize(
        card_profiles.withColumnRenamed("habits", "own"), "card_habits"
    )
    enriched_df = lookup_join(
        features_df, card_profiles, ["card_id"], "id", "left", hot_keys=hot_cards
    )
    enriched_df = _prune_profiles(
        enriched_df.withColumn(
            "common", _build_behavior_profiles(global_counts, top_codes).scalar()
        )
    )
    if has_other_codes:
        enriched_df = _join_remaining_category_counts(
            enriched_df, top_codes, counts, global_counts
        )

    scored_df = enriched_df.withColumn(
        "category_surprise", _surprise("category")
    ).select(*_SHOWN, *(f"{feature}_surprise" for feature in TRAITS))
    scores = {feature: col(f"{feature}_surprise") for feature in TRAITS}
    max_score = greatest(*scores.values())
    reasons = (
        when((score > 0) & (score == max_score), feature)
        for feature, score in scores.items()
    )
    return scored_df.withColumns(
        {"anomaly_score": sum(scores.values()), "main_reason": coalesce(*reasons)}
    )


def _add_feature_values(transactions: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Encode each feature as an integer in `<feature>_value`. Refunds get negative buckets."""
    location = (
        when(col("use_chip") == "Online Transaction", "online")
        .when(col("zip").isNull(), "abroad")
        .otherwise(col("state"))
    )
    bucket = rint(log1p(F.abs("amount")) * AMOUNT_STEPS)
    values = {
        "amount": when(col("amount") < 0, -1 - bucket).otherwise(bucket),
        "time": floor(hour("date") / HOURS_PER_DAYPART),
        "place": when(location.isNotNull(), xxhash64(location)),
        "category": col("mcc"),
    }
    with_state_df = lookup_join(
        transactions, zip_codes.select("zip", "state"), ["zip"], "id", "left"
    )
    return with_state_df.withColumns(
        {f"{feature}_value": values[feature].cast("bigint") for feature in TRAITS}
    )


def _count_feature_values(df: DataFrame) -> DataFrame:
    """Count occurrences (`n`) per client, feature index (`trait`) and `value`.

    Features are unpivoted only after the join to cards, where tasks can partially aggregate them.
    """
    values = array(*(f"{feature}_value" for feature in TRAITS))
    unpivoted_df = df.select(
        "client_id", posexplode(values).alias("trait", "value")
    ).dropna()
    return unpivoted_df.groupBy(unpivoted_df.columns).agg(count("*").alias("n"))


def _filter_category_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(col("trait") == TRAITS.index("category"))


def _build_behavior_profiles(
    counts: DataFrame, top_codes: list[int], *keys: str
) -> DataFrame:
    """Build one `habits` struct per key, with amount moments and the other features' value counts.

    The value counts cover the six dayparts, the states in the zip table and the categories in
    `top_codes`.
    """
    value, n = col("value"), col("n")

    def when_feature(feature: str, column: Column) -> Column:
        return when(col("trait") == TRAITS.index(feature), column)

    amount_stats = struct(
        F.sum(when_feature("amount", n)).alias("n"),
        F.sum(when_feature("amount", n * _amount_bucket(value))).alias("sum"),
        F.sum(
            when_feature("amount", n * _amount_bucket(value) * _amount_bucket(value))
        ).alias("squares"),
        F.sum(when_feature("amount", n * (value < 0).cast("int"))).alias("refunds"),
    )
    frequency_stats = [
        struct(
            F.sum(when_feature(feature, n)).alias("n"),
            map_from_entries(
                collect_list(when_feature(feature, struct(value, n)))
            ).alias("counts"),
        ).alias(feature)
        for feature in ("time", "place")
    ]
    top_code_entry = when_feature(
        "category", when(value.isin(top_codes), struct(value, n))
    )
    category_stats = struct(
        F.sum(when_feature("category", n)).alias("n"),
        map_from_entries(collect_list(top_code_entry)).alias("counts"),
    ).alias("category")
    profile = struct(amount_stats.alias("amount"), *frequency_stats, category_stats)
    return counts.groupBy(*keys).agg(profile.alias("habits"))


def _prune_profiles(df: DataFrame) -> DataFrame:
    """Keep only the profile values each transaction needs, as profiles are many times its size."""
    columns = [
        _surprise(feature).alias(f"{feature}_surprise")
        for feature in TRAITS
        if feature != "category"
    ]
    for scope in ("own", "common"):
        category = col(f"{scope}.category")
        columns.append(category["counts"][col("category_value")].alias(f"{scope}_seen"))
        columns.append(
            struct(struct(category["n"].alias("n")).alias("category")).alias(scope)
        )
    return df.select(*_SHOWN, "category_value", *columns)


def _join_remaining_category_counts(
    df: DataFrame, top_codes: list[int], counts: DataFrame, global_counts: DataFrame
) -> DataFrame:
    """Join the counts for categories outside `top_codes`, since their cardinality is unbounded."""
    is_rare = col("category_value").isNotNull() & ~col("category_value").isin(top_codes)
    rare_df = df.filter(is_rare).drop("own_seen", "common_seen")
    for scope, source_df, keys in (
        ("own", counts, ["client_id"]),
        ("common", global_counts, []),
    ):
        join_keys = [*keys, "category_value"]
        lookup_df = (
            _filter_category_counts(source_df)
            .select(*keys, "value", "n")
            .toDF(*join_keys, f"{scope}_seen")
        )
        rare_df = lookup_join(
            rare_df, lookup_df, join_keys, "id", "left", bounded_by=source_df
        )
    return df.filter(~is_rare).unionByName(rare_df)


def _surprise(feature: str) -> Column:
    return coalesce(
        _amount_surprisal() if feature == "amount" else _feature_surprisal(feature),
        lit(0.0),
    )


def _amount_bucket(amount_value: Column) -> Column:
    return greatest(amount_value, -1 - amount_value)


def _smoothed_leave_one_out_mean(
    feature: str, client_sum: Column, this: Column, global_mean: Column
) -> Column:
    """Return the client's mean excluding `this` transaction, smoothed toward the global mean."""
    other_count = coalesce(col(f"own.{feature}.n") - 1, lit(0))
    other_sum = coalesce(client_sum - this, lit(0))
    return (other_sum + PRIOR_WEIGHT * global_mean) / (other_count + PRIOR_WEIGHT)


def _feature_surprisal(feature: str) -> Column:
    value = col(f"{feature}_value")
    client_count, global_count = (
        (
            col(f"{scope}_seen")
            if feature == "category"
            else col(f"{scope}.{feature}.counts")[value]
        )
        for scope in ("own", "common")
    )
    return when(
        value.isNotNull(), _surprisal_from_counts(feature, client_count, global_count)
    )


def _surprisal_from_counts(
    feature: str, client_count: Column, global_count: Column
) -> Column:
    global_rate = (zeroifnull(global_count) + 1) / (col(f"common.{feature}.n") + 1)
    return -log(
        _smoothed_leave_one_out_mean(feature, client_count, lit(1), global_rate)
    )


def _amount_surprisal() -> Column:
    """Return the combined surprisal of an amount's magnitude and its refund status."""
    value = _amount_bucket(col("amount_value"))
    client_stats = col("own.amount")
    global_stats = col("common.amount")
    same_sign_counts = (
        when(col("amount") < 0, stats["refunds"]).otherwise(
            stats["n"] - stats["refunds"]
        )
        for stats in (client_stats, global_stats)
    )
    mean = _smoothed_leave_one_out_mean(
        "amount", client_stats["sum"], value, global_stats["sum"] / global_stats["n"]
    )
    mean_square = _smoothed_leave_one_out_mean(
        "amount",
        client_stats["squares"],
        value * value,
        global_stats["squares"] / global_stats["n"],
    )
    variance = greatest(mean_square - mean * mean, lit(1.0))
    squared_z = (value - mean) * (value - mean) / variance
    magnitude_surprisal = (AMOUNT_DEGREES + 1) / 2 * log1p(squared_z / AMOUNT_DEGREES)
    return magnitude_surprisal + _surprisal_from_counts("amount", *same_sign_counts)
