"""Test the models for accuracy on held-out data and for leakage of future data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from cardloom.learning import churn, clusters, forecast, fraud, habits
from cardloom.learning.risk_model import RiskModel
from cardloom.model import CARDS, FRAUD_LABELS, TRANSACTIONS, USERS, ZIP_CODES
from cardloom.plans import models
from cardloom.plans.common_sql import USER_PAYMENTS
from cardloom.plans.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_df,
    collect_rows,
    collect_values,
)

# Per model: a range check for its predictions and the reference SQL for its other columns.
OUTPUTS = {
    models.churn_prediction: (
        "churn_score BETWEEN 0 AND 1",
        f"""
        SELECT client_id,
               DATE '2018-12-31' - max(date::DATE) FILTER (year(date) = 2018) AS days_inactive,
               NOT bool_or(year(date) = 2019) AS churned
        FROM {USER_PAYMENTS} GROUP BY 1 HAVING days_inactive IS NOT NULL
        """,
    ),
    models.fraud_prediction: (
        "fraud_score BETWEEN 0 AND 1",
        """
        SELECT id, (SELECT max(is_fraud) FROM fraud_labels WHERE transaction_id = id) AS is_fraud
        FROM card_transactions WHERE year(date) >= 2019
        """,
    ),
    models.rfm_clusters: (
        "cluster BETWEEN 1 AND 4",
        f"""
        SELECT client_id, DATE '2019-12-31' - max(date::DATE) AS days_inactive,
               count(*) AS frequency, coalesce(sum(amount), 0) AS monetary
        FROM {USER_PAYMENTS} WHERE date IS NOT NULL GROUP BY 1
        """,
    ),
    models.category_spend_forecast: (
        "abs(forecast_spend) < double('infinity')",
        """
        SELECT mcc, format('2019-{:02d}', number) AS month,
               coalesce(sum(amount) FILTER (year(date) = 2019 AND month(date) = number), 0)
               AS actual_spend
        FROM (SELECT *, unnest(range(1, 13)) AS number FROM card_transactions)
        WHERE mcc IS NOT NULL GROUP BY mcc, number HAVING min(year(date)) < 2019
        """,
    ),
    models.learned_anomaly_scores: (
        "anomaly_score BETWEEN 0 AND 1000",
        """
        SELECT card_transactions.id, client_id, date, amount
        FROM card_transactions LEFT JOIN cards ON cards.id = card_id
        """,
    ),
}


def roc_auc(scored_df, label_col: str, score_col: str) -> float:
    pdf = pd.DataFrame(
        collect_rows(scored_df.dropna(), label_col, score_col),
        columns=["outcome", "score"],
    )
    positives = pdf.outcome.sum()
    negatives = (~pdf.outcome).sum()
    assert min(positives, negatives) >= 100
    rank_sum = pdf.score.rank()[pdf.outcome].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
@pytest.mark.parametrize("report", OUTPUTS, ids=lambda report: report.__name__)
@pytest.mark.usefixtures("as_if_huge")
def test_every_row_has_a_valid_prediction(spark, request, report, tables):
    tables_dir = request.getfixturevalue(tables)
    result, (range_check, statement) = report(spark, tables_dir), OUTPUTS[report]
    assert result.where(f"({range_check}) IS NOT TRUE").isEmpty()
    sql_cols = [
        column[0]
        for column in connect_duckdb(tables_dir).execute(statement).description
    ]
    assert_matches_sql(result.select(sql_cols), statement, tables_dir)


def test_churn_prediction_uses_only_historical_data(spark, large_tables, tmp_path):
    scores = models.churn_prediction(spark, large_tables, str(tmp_path))
    assert roc_auc(scores, "churned", "churn_score") >= 0.75
    expected = pytest.approx(
        dict(collect_rows(scores, "client_id", "churn_score")), abs=2e-6
    )

    warehouse = Warehouse(spark, large_tables)
    history = churn.client_years(
        warehouse.transactions.where("year(date) <= 2018"),
        warehouse.cards,
        warehouse.users,
    )
    for model in (churn.train(history, 2018), RiskModel.load(spark, str(tmp_path))):
        assert (
            dict(
                collect_rows(
                    churn.score(history, model, 2018), "client_id", "churn_score"
                )
            )
            == expected
        )


def test_fraud_prediction_has_no_label_leakage(spark, large_tables, tmp_path):
    scores = models.fraud_prediction(spark, large_tables, str(tmp_path))
    assert roc_auc(scores, "is_fraud", "fraud_score") >= 0.9
    expected = pytest.approx(dict(collect_rows(scores, "id", "fraud_score")), abs=2e-6)

    warehouse = Warehouse(spark, large_tables)
    train_ids = warehouse.transactions.where("year(date) < 2019").selectExpr(
        "id AS transaction_id"
    )
    train_labels = warehouse.read(FRAUD_LABELS).join(train_ids, "transaction_id")
    _, holdout_scores = fraud.backtest(
        warehouse.transactions,
        warehouse.cards,
        warehouse.errors,
        train_labels,
        "2019-01-01",
    )
    assert dict(collect_rows(holdout_scores, "id", "fraud_score")) == expected

    features = fraud.transaction_features(
        warehouse.transactions, warehouse.cards, warehouse.errors
    )
    saved_model_scores = fraud.score(
        features.where("year(date) >= 2019"), RiskModel.load(spark, str(tmp_path))
    )
    assert dict(collect_rows(saved_model_scores)) == expected


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_clusters_are_compact_and_converged(spark, request, tables):
    result = models.rfm_clusters(spark, request.getfixturevalue(tables))
    _, recency, frequency, spend, cluster = np.array(
        collect_rows(result), dtype=float
    ).T
    points = np.column_stack([recency, np.log1p(frequency), np.log1p(spend.clip(0))])
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[cluster == cluster_id].mean(0) for cluster_id in (1, 2, 3, 4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), cluster.astype(int) - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.45 * (points**2).sum()
    assert centroids[0, 2] == centroids[:, 2].max()


def test_four_distinct_points_form_four_clusters_despite_duplicates(spark):
    amounts = [10] * 300 + ["10.01", "10.02", 5000]
    users = make_df(spark, USERS, [{}] * len(amounts))
    cards = users.selectExpr("id", "id AS client_id")
    transactions = [
        {"card_id": n, "date": "2019-01-01", "amount": amount}
        for n, amount in enumerate(amounts, 1)
    ]
    result = clusters.rfm_clusters(
        make_df(spark, TRANSACTIONS, transactions), cards, users
    )
    assert set(collect_values(result, "cluster")) == {1, 2, 3, 4}


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables):
    transactions = Warehouse(spark, request.getfixturevalue(tables)).transactions

    def collect_forecasts(df, year=2019):
        rows = forecast.category_spend_forecast(df, year).collect()
        return {(row.mcc, row.month[-2:]): row for row in rows}

    this_year = collect_forecasts(transactions)
    last_year = collect_forecasts(transactions, 2018)
    forecast_error = baseline_error = 0
    for key, row in this_year.items():
        forecast_error += abs(row.forecast_spend - float(row.actual_spend))
        baseline = last_year[key].actual_spend if key in last_year else 0
        baseline_error += abs(float(baseline - row.actual_spend))
    assert forecast_error <= 0.9 * baseline_error

    train_only_forecasts = collect_forecasts(transactions.where(F.year("date") < 2019))
    assert [
        train_only_forecasts[key].forecast_spend for key in this_year
    ] == pytest.approx([row.forecast_spend for row in this_year.values()])


def test_forecast_ignores_single_outlier(spark):
    regular = [
        {"mcc": 1, "date": datetime(year, month, 1), "amount": 10}
        for year in (2017, 2018)
        for month in range(1, 13)
    ]
    outlier = {"mcc": 1, "date": "2017-06-01", "amount": 10**9}
    result = forecast.category_spend_forecast(
        make_df(spark, TRANSACTIONS, [*regular * 50, outlier])
    )
    assert collect_values(result, "forecast_spend") == [500] * 12


def test_detects_per_client_anomalies_and_reports_main_reason(spark):
    """Each anomaly is normal for the other client, so detection requires per-client profiles."""

    def make_transaction(card_id, day, hour, amount, zip_code, mcc):
        timestamp = datetime(2019, 1, 1, hour) + timedelta(day)
        return {
            "card_id": card_id,
            "date": timestamp,
            "amount": amount,
            "zip": zip_code,
            "mcc": mcc,
        }

    anomalies = [
        make_transaction(1, 0, 9, 2000, "1", 10),
        make_transaction(1, 0, 22, 20, "1", 10),
        make_transaction(1, 0, 9, 20, "2", 10),
        make_transaction(1, 0, 9, 20, "1", 20),
    ]
    normal = [make_transaction(1, day, 9, 18 + day % 5, "1", 10) for day in range(100)]
    normal += [make_transaction(2, day, 22, 1900 + day, "2", 20) for day in range(100)]
    scores = habits.anomaly_scores(
        make_df(spark, TRANSACTIONS, anomalies + normal),
        make_df(spark, CARDS, [{"client_id": 1}, {"client_id": 2}]),
        make_df(
            spark, ZIP_CODES, [{"zip": "1", "state": "QK"}, {"zip": "2", "state": "QZ"}]
        ),
    )
    top_scores = scores.orderBy(desc("anomaly_score")).limit(4)
    assert sorted(collect_rows(top_scores, "id", "main_reason")) == list(
        enumerate(habits.TRAITS, 1)
    )


def test_scores_are_invariant_to_mcc_renumbering_and_flag_first_refund(spark):
    def compute_scores(common_mcc: int, rare_mcc: int) -> list[tuple]:
        record = {"card_id": 1, "date": "2019-01-01", "amount": 20, "mcc": common_mcc}
        transactions = [
            {**record, "mcc": rare_mcc},
            {**record, "amount": -20},
            *[record] * 50,
        ]
        result = habits.anomaly_scores(
            make_df(spark, TRANSACTIONS, transactions),
            make_df(spark, CARDS, [{"client_id": 1}]),
            make_df(spark, ZIP_CODES, []),
        )
        return collect_rows(
            result.orderBy("id"), "category_surprise", "amount_surprise"
        )

    rare_mcc_row, refund_row, normal_row, *_ = baseline_scores = compute_scores(10, 20)
    assert compute_scores(10_010, 2**40) == baseline_scores
    assert min(rare_mcc_row[0], refund_row[1]) > 3 and max(normal_row) < 0.1


def test_scores_are_independent_of_listed_codes_limit(spark, monkeypatch):
    codes = [10] * 5 + [20] * 3 + [30, None]
    transactions = [
        {"card_id": card_id, "date": "2019-01-01", "amount": 20, "mcc": mcc}
        for offset, card_id in enumerate([1, 2, 3, 4, 99, None])
        for mcc in codes[offset:]
    ]
    tables = (
        make_df(spark, TRANSACTIONS, [*transactions, {"card_id": 99, "mcc": 40}]),
        make_df(
            spark, CARDS, [{"client_id": client_id} for client_id in (1, 1, 2, None)]
        ),
        make_df(spark, ZIP_CODES, []),
    )
    expected = collect_rows(habits.anomaly_scores(*tables).orderBy("id"))
    monkeypatch.setattr(habits, "LISTED_CODES", 1)
    assert collect_rows(habits.anomaly_scores(*tables).orderBy("id")) == expected


@pytest.mark.parametrize("other_payments", [900, 1100])
def test_forecast_does_not_treat_large_recurring_payments_as_outliers(
    spark, other_payments
):
    months = [
        datetime(year, month, 1) for year in (2017, 2018) for month in range(1, 13)
    ]
    rent = [{"mcc": 1, "date": month, "amount": 2000} for month in months]
    small_payments = [
        {"mcc": 2, "date": month, "amount": 10} for month in months
    ] * other_payments
    result = forecast.category_spend_forecast(
        make_df(spark, TRANSACTIONS, rent + small_payments)
    )
    assert collect_values(result.where("mcc = 1"), "forecast_spend") == [2000] * 12
