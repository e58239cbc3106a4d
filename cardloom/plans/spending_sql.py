"""DuckDB SQL equivalents of the spending reports."""

from cardloom.plans.common_sql import (
    CARD_PAYMENTS,
    USER_PAYMENTS,
    age_label,
    format_dollars,
    mean,
    ratio,
)

_COUNT = "count(*) AS total_transactions"
_SUM = "sum(amount) AS total_spending"
_MEAN = f"{mean('amount')} AS avg_transaction_amount"

TXNS_IN_RANGE = """
    SELECT id, amount, date FROM card_transactions
    WHERE date >= TIMESTAMP '2018-07-12' AND date <= TIMESTAMP '2018-07-12 23:59:59'
    ORDER BY 3, 1
"""

LARGE_TXNS_WITH_CARD = f"""
    SELECT id AS transaction_id, date AS transaction_date, amount, card_brand, card_type, client_id
    FROM {CARD_PAYMENTS} WHERE amount > 100 ORDER BY 3 DESC, 1
"""

SPEND_RANK_BY_AGE = f"""
    SELECT *, rank() OVER (PARTITION BY age_group ORDER BY total_spending DESC NULLS LAST)::INT
              AS spending_rank
    FROM (
        SELECT client_id AS id, {age_label(18, 26, 40, 60)} AS age_group, {_SUM}
        FROM {USER_PAYMENTS} GROUP BY 1, 2
    )
    ORDER BY 2, 4, 1
"""

USER_PERIOD_SUMMARY = f"""
    SELECT client_id AS id, gender, current_age, credit_score, {_COUNT}, sum(amount) AS total_spent
    FROM {USER_PAYMENTS} WHERE strftime(date, '%Y-%m') = '2019-01' GROUP BY 1, 2, 3, 4
"""

FREQUENT_LOW_SPENDERS = f"""
    SELECT *, {ratio("total_spent", "total_transactions")} AS avg_per_transaction
    FROM ({USER_PERIOD_SUMMARY})
    QUALIFY total_transactions * count(*) OVER () > sum(total_transactions) OVER ()
        AND total_spent * count(total_spent) OVER () < sum(total_spent) OVER ()
    ORDER BY 5 DESC, 1 LIMIT 10
"""


def top_spenders(user_payments: str) -> str:
    return f"""
        SELECT *, (row_number() OVER segment)::INT AS spending_rank
        FROM (
            SELECT client_id AS user_id, gender, {age_label(18, 30, 50)} AS age_group,
                   sum(amount) AS total_spent
            FROM {user_payments} GROUP BY ALL
        )
        WINDOW segment AS (
            PARTITION BY gender, age_group ORDER BY total_spent DESC NULLS LAST, user_id
        )
        QUALIFY spending_rank <= 10
        ORDER BY 2 NULLS FIRST, 3, 5
    """


TOP_SPENDERS_BY_SEGMENT = top_spenders(USER_PAYMENTS)

TOP_SPENDERS_NESTED = f"""
    WITH top AS ({TOP_SPENDERS_BY_SEGMENT})
    SELECT gender, age_group,
           coalesce(
               list(struct_pack(spending_rank, user_id, total_spent) ORDER BY spending_rank)
               FILTER (user_id IS NOT NULL),
               []
           ) AS users,
           (SELECT coalesce(max(total_spent)::DOUBLE * 1.1, 1000) FROM top) AS chart_max
    FROM (
        SELECT gender, unnest(['18-29', '30-49', '50+']) AS age_group
        FROM (VALUES ('Male'), ('Female')) genders(gender)
    )
    LEFT JOIN top USING (gender, age_group)
    GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""

TOP_ZIPS = f"""
    SELECT city, zip, {format_dollars("sales")} AS total_amount
    FROM (
        SELECT *, (SELECT sum(amount) FROM card_transactions WHERE zip = zip_codes.zip) AS sales
        FROM zip_codes
    )
    ORDER BY sales DESC NULLS LAST, zip LIMIT 10
"""

LAST_LARGE_TXN_DEBT_FREE = f"""
    SELECT max(date) FILTER (total_debt = 0 AND amount > 100) AS last_transaction_date
    FROM {USER_PAYMENTS}
"""

SPEND_BY_AGE_BRACKET = f"""
    SELECT {age_label(18, 25, 35, 45, 55, 65)} AS age_bracket,
           {format_dollars("sum(amount)")} AS total_transaction_amount,
           {format_dollars(mean("amount"))} AS avg_transaction_amount
    FROM {USER_PAYMENTS} GROUP BY 1 ORDER BY 1
"""

SPEND_BY_GENDER = f"""
    SELECT gender, {_COUNT}, {_SUM}, {_MEAN}
    FROM {USER_PAYMENTS} GROUP BY 1 ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
"""

AVG_TXN_BY_BRAND = f"""
    SELECT card_brand, {_COUNT}, {_MEAN}
    FROM {CARD_PAYMENTS} GROUP BY 1 ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
"""

BRAND_SPEND_RANK = f"""
    SELECT card_brand, {_COUNT}, {_SUM},
           rank() OVER (ORDER BY sum(amount) DESC NULLS LAST)::INT AS spending_rank
    FROM {CARD_PAYMENTS} GROUP BY 1 ORDER BY 4, 1 NULLS FIRST
"""

BRAND_SPEND_OVER = f"""
    SELECT card_brand, {_COUNT}, {_SUM}, {_MEAN}
    FROM {CARD_PAYMENTS} WHERE amount >= 100 GROUP BY 1 ORDER BY 3 DESC, 1 NULLS FIRST
"""

TXN_TIER_BY_CARD_TYPE = f"""
    SELECT card_type,
           if(amount >= 500, 'High Value', if(amount >= 100, 'Medium Value', 'Low Value'))
           AS transaction_tier,
           {_COUNT}, {_SUM}, {_MEAN}
    FROM {CARD_PAYMENTS} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 4 DESC NULLS LAST, 2
"""

CREDIT_UTILIZATION = f"""
    SELECT card_id, client_id, credit_limit, max(spend) AS peak_month_spend,
           {ratio("max(spend)", "credit_limit::BIGINT", 4)} AS peak_utilization,
           count(*) FILTER (spend > credit_limit) AS months_over_limit
    FROM (
        SELECT card_id, client_id, credit_limit, sum(amount) AS spend FROM {CARD_PAYMENTS}
        WHERE card_type = 'Credit' AND credit_limit > 0 AND date IS NOT NULL
        GROUP BY 1, 2, 3, year(date), month(date)
    )
    GROUP BY 1, 2, 3
"""

TOP_CATEGORIES_PER_BRAND = f"""
    SELECT card_brand, description AS merchant_category, {_COUNT}, {_SUM},
           (row_number() OVER brand)::INT AS category_rank
    FROM {CARD_PAYMENTS} JOIN merchant_categories ON mcc_code = mcc
    GROUP BY 1, 2
    WINDOW brand AS (
        PARTITION BY card_brand ORDER BY sum(amount) DESC NULLS LAST, description NULLS FIRST
    )
    QUALIFY category_rank <= 3
    ORDER BY list_position(['Visa', 'Mastercard', 'Amex', 'Discover'], card_brand) NULLS FIRST,
             1 NULLS FIRST, 5
"""

TOP_CATEGORIES_GROSS = """
    SELECT description AS category, sum(abs(amount)) AS total_spending
    FROM card_transactions JOIN merchant_categories ON mcc_code = mcc AND amount <> 0
    GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
"""

SPEND_BY_GEOGRAPHY = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, {state}::VARCHAR AS state, {city}::VARCHAR AS city,
           {zip_code}::VARCHAR AS zip, count(*) AS total_transactions,
           count(DISTINCT client_id) AS active_customers, sum(amount) AS total_spend
    FROM card_transactions paid LEFT JOIN cards ON cards.id = card_id
    LEFT JOIN zip_codes place ON place.zip = paid.zip {clauses}
    """
    for level, state, city, zip_code, clauses in (
        ("all", "NULL", "NULL", "NULL", ""),
        ("unplaced", "NULL", "NULL", "NULL", "WHERE place.zip IS NULL"),
        ("state", "state", "NULL", "NULL", "WHERE place.zip IS NOT NULL GROUP BY 2"),
        ("city", "state", "city", "NULL", "WHERE place.zip IS NOT NULL GROUP BY 2, 3"),
        (
            "zip",
            "state",
            "city",
            "place.zip",
            "WHERE place.zip IS NOT NULL GROUP BY 2, 3, 4",
        ),
    )
)
