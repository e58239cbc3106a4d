"""Transaction fraud detection, trained on labels from past investigations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, greatest, hour, lit, log1p

from cardloom.functions.dates import timestamp_literal
from cardloom.learning.risk_model import RiskModel, build_feature_columns
from cardloom.operators.joins import HotKeys, select_card_columns, lookup_join
from cardloom.operators.sequences import with_previous_transaction
from cardloom.sources.scratch import materialize

# A stolen card tends to be used several times within minutes.
BURST_SECONDS = 600
LAST_NIGHT_HOUR = 4
# Errors typical of card testing, where an attacker guesses a card's details.
CARD_TESTING_ERRORS = ("Bad Card Number", "Bad CVV", "Bad Expiration")

_NON_FEATURE_COLUMNS = ("id", "date", "is_fraud")


def resolve_fraud_labels(fraud_labels: DataFrame) -> DataFrame:
    """Return one label per transaction: true if any of its labels is true, null if all are null."""
    return fraud_labels.groupBy(col("transaction_id").alias("id")).agg(
        bool_or("is_fraud").alias("is_fraud")
    )


def transaction_features(
    transactions: DataFrame,
    cards: DataFrame,
    errors: DataFrame,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return each transaction's `id` and `date` with the features available at transaction time.

    If `only` is given, the result is limited to its ids. Other transactions still contribute to
    the lag features but are dropped before the joins.
    """
    lagged_df = with_previous_transaction(
        transactions, BURST_SECONDS, "merchant_id", "zip"
    )
    if only is not None:
        lagged_df = lagged_df.join(only, "id", "left_semi")
    error_flags = errors.groupBy(col("transaction_id").alias("id")).agg(
        bool_or(col("error").isin(*CARD_TESTING_ERRORS)).alias("guessed")
    )
    enriched_df = lookup_join(
        lagged_df.join(error_flags, "id", "left"),
        select_card_columns(cards, "card_on_dark_web", "has_chip"),
        ["card_id"],
        "id",
        "left",
        hot_keys=HotKeys(transactions, ["card_id"]),
    )

    amount = col("amount").cast("double")
    is_online = col("use_chip").eqNullSafe("Online Transaction")
    in_burst = col("card_id").isNotNull() & col("gap_seconds").isNotNull()
    features = {
        "log_amount": log1p(greatest(amount, lit(0))),
        "refund": amount < 0,
        "online": is_online,
        "abroad": ~is_online & col("zip").isNull(),
        "night": hour("date") <= LAST_NIGHT_HOUR,
        "in_burst": in_burst,
        "burst_across_merchants": in_burst
        & (col("merchant_id") != col("prev_merchant_id")),
        "burst_without_zip": in_burst & col("zip").isNull() & col("prev_zip").isNull(),
        "failed": col("guessed").isNotNull(),
        "guessed_details": col("guessed"),
        "leaked_card": col("card_on_dark_web") == "Yes",
        "no_chip": col("has_chip") == "NO",
    }
    return enriched_df.select("id", "date", *build_feature_columns(features))


def train(features: DataFrame, labels: DataFrame) -> RiskModel:
    """Train on the `transaction_features` with a non-null label from `resolve_fraud_labels`."""
    examples = materialize(features.join(labels.dropna(), "id"), "fraud_examples")
    feature_names = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    return RiskModel.fit(examples, feature_names, "is_fraud")


def score(features: DataFrame, model: RiskModel) -> DataFrame:
    return features.select("id", model.score().alias("fraud_score"))


def backtest(
    transactions: DataFrame,
    cards: DataFrame,
    errors: DataFrame,
    fraud_labels: DataFrame,
    cutoff: str,
) -> tuple[RiskModel, DataFrame]:
    """Train on data before `cutoff`; return the model and the scores and labels from then on."""
    labels = resolve_fraud_labels(fraud_labels)
    event_time = col("date")
    cutoff_time = timestamp_literal(cutoff)
    training_features = transaction_features(
        transactions.filter(event_time < cutoff_time), cards, errors, only=labels
    )
    model = train(training_features, labels)

    lookback_start = datetime.fromisoformat(cutoff) - timedelta(seconds=BURST_SECONDS)
    recent_df = transactions.filter(
        event_time >= timestamp_literal(str(lookback_start))
    )
    scores = score(
        transaction_features(recent_df, cards, errors).filter(
            event_time >= cutoff_time
        ),
        model,
    )
    return model, scores.join(labels, "id", "left").select(
        "id", "is_fraud", "fraud_score"
    )
