"""DuckDB reference queries for the client value and churn reports."""

from cardloom.plans.common_sql import (
    CARD_PAYMENTS,
    USER_PAYMENTS,
    churn_status,
    mean,
    ratio,
)

RFM_MEASURES = f"""
    SELECT client_id, (max(date)::DATE - DATE '2019-12-31')::INT AS recency_days,
           count(*) AS frequency, sum(amount) AS monetary
    FROM {CARD_PAYMENTS} GROUP BY 1
"""


def _quintile(order: str) -> str:
    return f"ntile(5) OVER (ORDER BY {order}, client_id NULLS FIRST)::INT"


RFM_SEGMENTS = f"""
    SELECT * EXCLUDE (points), {ratio("points", "3")} AS rfm_composite,
           if(points >= 13, 'Champions', if(points >= 10, 'Loyal',
              if(points >= 7, 'At Risk', 'Dormant'))) AS customer_segment
    FROM (
        SELECT *, {_quintile("recency_days DESC NULLS LAST")} AS r_score,
               {_quintile("frequency")} AS f_score, {_quintile("monetary NULLS FIRST")} AS m_score,
               r_score + f_score + m_score AS points
        FROM ({RFM_MEASURES})
    )
    WHERE client_id IN (SELECT id FROM users) ORDER BY points DESC, client_id
"""

_LIFETIMES = f"""(
    SELECT client_id, gender, current_age, credit_score, yearly_income, total_debt,
           max(date) AS last_transaction_date,
           (DATE '2019-12-31' - max(date)::DATE)::INT AS days_inactive,
           count(*) AS lifetime_transactions, round(sum(amount)) AS lifetime_spend,
           count(DISTINCT card_id) AS cards_used,
           {churn_status("days_inactive")} AS activity_status
    FROM {USER_PAYMENTS} GROUP BY 1, 2, 3, 4, 5, 6
)"""

CHURN_DETAIL = f"FROM {_LIFETIMES} ORDER BY days_inactive DESC NULLS LAST, client_id"

CHURN_FOUR_TIER = f"""
    SELECT client_id, credit_score, yearly_income, days_inactive, lifetime_transactions,
           lifetime_spend,
           if(days_inactive BETWEEN 91 AND 180, 'Cooling', activity_status) AS activity_status
    FROM {_LIFETIMES} ORDER BY 7, 6 DESC NULLS LAST, 1
"""

CHURN_SUMMARY = f"""
    SELECT activity_status, count(*) AS customer_count,
           {mean("credit_score", 0)}::INT AS avg_credit_score, sum(lifetime_spend) AS total_spend
    FROM {_LIFETIMES} GROUP BY 1 ORDER BY 1
"""

CHURN_SEGMENT_PLAN = f"""
    WITH segments AS (
        SELECT activity_status, action, count(client_id) AS n,
               coalesce(sum(lifetime_spend), 0) AS spend, coalesce(sum(credit_score), 0) AS credit
        FROM (
            VALUES ('Churned', 'Analyze & learn'), ('At Risk', 'Outreach now'),
                   ('Active', 'Loyalty reward')
        ) actions(activity_status, action)
        LEFT JOIN {_LIFETIMES} USING (activity_status) GROUP BY 1, 2
    )
    SELECT activity_status, n AS customer_count, spend AS total_spend,
           coalesce({ratio("spend", "n", 0, half_even=True)}, 0) AS avg_spend,
           coalesce({ratio("credit", "n", 0, half_even=True)}, 0)::INT AS avg_credit,
           100 * n / greatest(sum(n) OVER (), 1) AS customer_pct, action
    FROM segments ORDER BY 1 DESC
"""

CHURN_SEGMENT_STATS = (
    f"SELECT * EXCLUDE (action) FROM ({CHURN_SEGMENT_PLAN}) ORDER BY 1 DESC"
)

CHURN_KPIS = f"""
    SELECT coalesce(sum(lifetime_spend) FILTER (activity_status = 'Churned'), 0) AS revenue_lost,
           coalesce(sum(lifetime_spend) FILTER (activity_status = 'At Risk'), 0) AS revenue_at_risk,
           coalesce(sum(lifetime_spend) FILTER (activity_status = 'Active'), 0) AS revenue_retained,
           count(*) AS total_customers
    FROM {_LIFETIMES}
"""

WINBACK_LIST = f"""
    SELECT client_id, current_age, days_inactive, lifetime_spend
    FROM {_LIFETIMES} WHERE days_inactive BETWEEN 91 AND 365
    ORDER BY coalesce(lifetime_spend, 0) DESC, 3 DESC, 1 LIMIT 10
"""

CHURN_TRANSITIONS = f"""
    WITH year_ends AS (
        SELECT client_id, year, make_date(year, 12, 31) - max(date)::DATE AS idle
        FROM (SELECT *, unnest(range(2012, 2020))::INT AS year FROM {USER_PAYMENTS})
        WHERE year(date) <= year GROUP BY 1, 2
    ),
    moves AS (
        SELECT year, {churn_status("idle")} AS to_status,
               lag(to_status, 1, 'New') OVER (PARTITION BY client_id ORDER BY year) AS from_status
        FROM year_ends
    )
    SELECT year, from_status, to_status, count(*) AS customer_count
    FROM moves WHERE year > 2012 GROUP BY ALL ORDER BY ALL
"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT client_id, min(year(date))::INT AS first_year,
               count(*) OVER (PARTITION BY min(year(date))) AS members
        FROM {CARD_PAYMENTS} WHERE client_id IS NOT NULL GROUP BY 1
    ),
    paid AS (
        SELECT first_year, members, client_id, year(date)::INT AS year, amount
        FROM {CARD_PAYMENTS} JOIN cohorts USING (client_id) WHERE date IS NOT NULL
    ),
    years AS (
        SELECT *, unnest(generate_series(first_year, (SELECT max(year) FROM paid)))::INT AS year
        FROM (SELECT DISTINCT first_year, members FROM paid)
    )
    SELECT first_year, year, count(DISTINCT client_id) AS active_customers,
           active_customers / max(members) AS retention, sum(amount) AS total_spend
    FROM years LEFT JOIN paid USING (first_year, members, year) GROUP BY 1, 2 ORDER BY 1, 2
"""
