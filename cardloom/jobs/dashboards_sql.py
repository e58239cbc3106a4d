"""DuckDB reference SQL for the results of the dashboard refresh jobs."""

from cardloom.plans.lifecycle_sql import CHURN_KPIS, CHURN_SUMMARY
from cardloom.plans.profiles_sql import (
    CARDS_BY_BRAND,
    CREDIT_TIER_BY_AGE,
    DEBT_BY_CREDIT_GROUP,
)
from cardloom.plans.spending_sql import (
    TOP_CATEGORIES_GROSS,
    TOP_SPENDERS_BY_SEGMENT,
    TOP_SPENDERS_NESTED,
)
from cardloom.plans.trends_sql import (
    AVAILABLE_YEARS,
    LATEST_YEAR_KPIS,
    MONTHLY_GROSS_SPEND,
    MONTHLY_YOY_YEAR,
)

COMBINED_DASHBOARD = " UNION ALL ".join(
    f"""
    SELECT '{panel}' AS panel, ({label_expr})::VARCHAR AS label, {value_column}::DOUBLE AS value FROM ({query})
    """
    for panel, query, label_expr, value_column in (
        (
            "debt_by_credit_group",
            DEBT_BY_CREDIT_GROUP,
            "credit_score_group",
            "avg_debt",
        ),
        (
            "credit_tier_by_age",
            CREDIT_TIER_BY_AGE,
            "age_group || '|' || credit_tier",
            "num_users",
        ),
        ("cards_by_brand", CARDS_BY_BRAND, "card_brand", "total_cards"),
        ("top_spenders_by_segment", TOP_SPENDERS_BY_SEGMENT, "user_id", "total_spent"),
        ("monthly_yoy_year", MONTHLY_YOY_YEAR, "month", "yoy_pct_change"),
        ("churn_summary", CHURN_SUMMARY, "activity_status", "customer_count"),
        ("monthly_gross_spend", MONTHLY_GROSS_SPEND, "month", "total_spending"),
        ("top_categories_gross", TOP_CATEGORIES_GROSS, "category", "total_spending"),
    )
)

INSIGHTS_DASHBOARD = f"""
    FROM (
        SELECT coalesce(string_agg(year::VARCHAR, ',' ORDER BY year DESC), '') AS available_years
        FROM ({AVAILABLE_YEARS})
    )
    POSITIONAL JOIN ({LATEST_YEAR_KPIS})
    POSITIONAL JOIN ({CHURN_KPIS})
"""

SPENDERS_DASHBOARD = TOP_SPENDERS_NESTED
