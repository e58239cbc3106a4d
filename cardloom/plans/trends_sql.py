"""DuckDB SQL equivalents of the monthly and yearly trend reports."""

from cardloom.plans.common_sql import CARD_PAYMENTS, mean, ratio

MONTHLY_FIGURES = f"""
    SELECT strftime(date, '%Y-%m') AS month, year(date)::INT AS year,
           count(*) AS total_transactions, count(DISTINCT client_id) AS active_customers,
           sum(amount) AS total_spend, {mean("amount")} AS avg_transaction_size
    FROM {CARD_PAYMENTS} WHERE date IS NOT NULL GROUP BY 1, 2
"""

_PERCENT = ratio("100 * (total_spend - base)", "base", 1)


def _with_lagged_spend(offset: int, condition: str = "true") -> str:
    return f"""(
        SELECT *, lag(total_spend, {offset}) OVER calendar AS base
        FROM ({MONTHLY_FIGURES}) WHERE {condition} WINDOW calendar AS (ORDER BY month)
    )"""


MONTHLY_MOM = f"""
    SELECT * EXCLUDE (year, base), {_PERCENT} AS mom_pct_change FROM {_with_lagged_spend(1)} ORDER BY 1
"""

_CHANGES = f"total_spend - base AS yoy_spend_change, {_PERCENT} AS yoy_pct_change"

MONTHLY_YOY_YEAR = f"""
    SELECT * EXCLUDE (year, base), {_CHANGES}
    FROM {_with_lagged_spend(12, "year >= 2017")} WHERE year = 2018 ORDER BY 1
"""

MONTHLY_YOY_ALL = f"""
    SELECT * EXCLUDE (base), {_CHANGES} FROM {_with_lagged_spend(12)} WHERE year >= 2014 ORDER BY 1
"""

MONTHLY_ROLLING_CUMULATIVE = f"""
    SELECT month, total_spend,
           {ratio("sum(total_spend) OVER recent", "count(total_spend) OVER recent")}
           AS rolling_3mo_avg,
           sum(total_spend) OVER so_far AS cumulative_spend
    FROM ({MONTHLY_FIGURES})
    WINDOW so_far AS (ORDER BY month), recent AS (ORDER BY month ROWS 2 PRECEDING)
    ORDER BY 1
"""

MONTHLY_GROSS_SPEND = """
    SELECT strftime(date, '%Y-%m') AS month, sum(abs(amount)) AS total_spending
    FROM card_transactions GROUP BY 1 HAVING month IS NOT NULL AND total_spending > 0 ORDER BY 1
"""

_MEAN_GROWTH = f"coalesce({mean('yoy_pct_change', 1, half_even=True)}, 0)"
_BEST_GROWTH = "coalesce(max(yoy_pct_change), 0)"

YOY_KPIS = f"""
    SELECT coalesce(
               first(month ORDER BY total_spend DESC, month) FILTER (total_spend IS NOT NULL),
               'Dec 2018'
           ) AS peak_month,
           {_MEAN_GROWTH} AS avg_yoy, {_BEST_GROWTH} AS best_yoy
    FROM ({MONTHLY_YOY_YEAR})
"""

AVAILABLE_YEARS = f"""
    SELECT DISTINCT year, year = max(year) OVER () AS is_latest
    FROM ({MONTHLY_YOY_ALL}) ORDER BY 1 DESC
"""

_LATEST_YEAR = f"(SELECT * FROM ({MONTHLY_YOY_ALL}) QUALIFY year = max(year) OVER ())"

LATEST_YEAR_KPIS = f"""
    SELECT coalesce(max(year), 2018) AS latest_year,
           coalesce(first(month ORDER BY coalesce(total_spend, 0) DESC, month), '—') AS peak_month,
           {_MEAN_GROWTH} AS avg_yoy_pct, {_BEST_GROWTH} AS best_yoy_pct,
           coalesce(sum(total_spend), 0) AS total_volume
    FROM {_LATEST_YEAR}
"""

YOY_METRIC_SERIES = f"""
    SELECT month,
           unnest(['spend', 'transactions', 'customers']) AS metric,
           unnest([total_spend, total_transactions, active_customers]) AS value,
           yoy_pct_change, (yoy_pct_change < 0) IS TRUE AS is_decline
    FROM {_LATEST_YEAR}
"""
