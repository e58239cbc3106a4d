"""Check that approximate reports match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from cardloom.operators.estimates import (
    approx_active_customers,
    monthly_customer_sketches,
)
from cardloom.plans import estimates
from cardloom.plans.common_sql import CARD_PAYMENTS
from cardloom.plans.lifecycle_sql import RFM_MEASURES
from tests.support import assert_matches_sql, connect_duckdb, collect_rows


@pytest.fixture(params=["large_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customers(spark, tables):
    exact = connect_duckdb(tables).execute(f"""
        SELECT period, count(*), count(DISTINCT client_id)
        FROM {CARD_PAYMENTS},
             unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) periods(period)
        WHERE date IS NOT NULL AND client_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """)
    assert sorted(collect_rows(estimates.approx_active_customers(spark, tables))) == [
        (period, count, pytest.approx(client_count, rel=0.05, abs=2))
        for period, count, client_count in exact.fetchall()
    ]


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    cards = spark.range(300_000).withColumn("client_id", col("id"))
    transactions = spark.range(400_000).selectExpr(
        "id",
        "id % 300000 AS card_id",
        "make_timestamp_ntz(2019, id DIV 200000 + 1, 1, 0, 0, 0) AS date",
    )
    sketches = monthly_customer_sketches(transactions, cards)
    assert sketches.agg(F.max(length("clients"))).first()[0] < 33_000
    estimated = dict(
        collect_rows(approx_active_customers(sketches), "period", "active_customers")
    )
    exact = {"2019-01": 200_000, "2019-02": 200_000, "2019": 300_000, "all": 300_000}
    assert estimated == pytest.approx(exact, rel=0.02)


def test_rfm_scores(spark, tables):
    scored_df = estimates.approx_rfm_scores(spark, tables)
    measures_df = scored_df.drop("r_score", "f_score", "m_score")
    assert_matches_sql(
        measures_df, f"FROM ({RFM_MEASURES}) WHERE client_id IS NOT NULL", tables
    )

    sort_keys = {
        "r_score": -col("recency_days"),
        "f_score": "frequency",
        "m_score": "monetary",
    }
    for score_col, sort_key in sort_keys.items():
        pairs = collect_rows(scored_df.select(sort_key, score_col))
        assert all((value is None) == (score is None) for value, score in pairs)
        non_null = sorted(pair for pair in pairs if pair[0] is not None)
        values = [value for value, _ in non_null]
        scores = [score for _, score in non_null]
        assert scores == sorted(scores)
        assert len(set(non_null)) == len(set(values))
        quintile_size = len(non_null) / 5
        tolerance = len(non_null) / 100 + 1
        for value, score in non_null:
            assert bisect_left(values, value) <= score * quintile_size + tolerance
            assert (
                bisect_right(values, value) >= (score - 1) * quintile_size - tolerance
            )


def test_amount_percentiles(spark, tables):
    query = "SELECT mcc, list(amount ORDER BY amount) FROM card_transactions WHERE amount > 0"
    amounts_by_mcc = dict(
        connect_duckdb(tables).execute(f"{query} GROUP BY 1").fetchall()
    )
    rows = estimates.approx_amount_percentiles(spark, tables).collect()
    assert {row.mcc: row.total_transactions for row in rows} == {
        mcc: len(amounts) for mcc, amounts in amounts_by_mcc.items()
    }
    for row in rows:
        amounts = amounts_by_mcc[row.mcc]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.001) * len(amounts) - 1
            )
