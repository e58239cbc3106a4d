"""DuckDB SQL equivalents of the reports on fraud, failed payments and linked clients."""

from cardloom.plans.common_sql import CARD_PAYMENTS, mean, ratio


def _above_client_mean(factor: int) -> str:
    return f"""(
        SELECT *, sum(amount) OVER client AS spent, count(amount) OVER client AS priced
        FROM {CARD_PAYMENTS} WHERE client_id IS NOT NULL
        WINDOW client AS (PARTITION BY client_id)
        QUALIFY amount * priced > {factor} * spent
    )"""


AMOUNT_SPIKE_ALERTS = f"""
    SELECT id AS trans_id, client_id, amount, date, city, state
    FROM {_above_client_mean(5)} JOIN zip_codes USING (zip)
    ORDER BY 3 DESC, 1 LIMIT 20
"""

UNUSUAL_SPENDERS = f"""
    SELECT client_id, gender,
           count(*) AS unusually_high_transactions,
           {mean("amount")} AS avg_high_transaction,
           {ratio("max(spent)", "max(priced)")} AS user_normal_avg
    FROM {_above_client_mean(2)} JOIN users ON users.id = client_id
    GROUP BY 1, 2 ORDER BY 3 DESC, 4 DESC, 1 LIMIT 10
"""


def rapid_alerts(condition: str) -> str:
    """Build the rapid-transaction alert query for payments matching `condition`."""
    return f"""
        WITH numbered AS (
            SELECT *, row_number() OVER (ORDER BY card_id, date, id) AS place
            FROM card_transactions WHERE amount > 0 AND {condition}
        )
        SELECT later.id, later.card_id,
               later.merchant_id AS current_merchant_id,
               later.date AS current_trans_time, earlier.date AS prev_trans_time,
               later.amount AS current_amount, earlier.amount AS prev_amount,
               abs(later.amount - earlier.amount) AS amount_diff
        FROM numbered later JOIN numbered earlier ON later.place = earlier.place + 1
        WHERE later.card_id IS NOT DISTINCT FROM earlier.card_id
          AND later.date < earlier.date + INTERVAL 120 SECOND
          AND later.amount <> earlier.amount AND later.merchant_id <> earlier.merchant_id
    """


RAPID_TXN_ALERTS = rapid_alerts("year(date) = 2019")

DUPLICATE_CHARGES = """
    SELECT id, lag(id) OVER alike AS repeats_id, card_id, merchant_id, amount, date,
           floor(epoch(date - lag(date) OVER alike))::BIGINT AS gap_seconds
    FROM card_transactions
    WHERE amount > 0 AND card_id IS NOT NULL AND merchant_id IS NOT NULL
    WINDOW alike AS (PARTITION BY card_id, merchant_id, amount ORDER BY date, id)
    QUALIFY gap_seconds < 120
"""

WEEKLY_COUNT_OUTLIERS = f"""
    WITH weeks AS (
        SELECT client_id, strftime(date, '%U')::INT AS week_number, count(*) AS x
        FROM {CARD_PAYMENTS} WHERE client_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
    ),
    clients AS (
        SELECT client_id, count(*) AS n, sum(x) AS total, sum(x * x) AS squares,
               {mean("x", 4)} AS customer_mean
        FROM weeks GROUP BY 1
    )
    SELECT client_id, week_number, x AS weekly_transactions, customer_mean,
           sqrt(n * squares - total * total) / n AS customer_std,
           round((x - customer_mean) / customer_std, 2) AS z_score
    FROM weeks JOIN clients USING (client_id)
    WHERE x > 2 AND (n * x - total) * (n * x - total) > 9 * (n * squares - total * total)
    ORDER BY 3 DESC, 1, 2
"""

FRAUD_WATCHLIST = f"""
    WITH findings AS (
        SELECT client_id, 'spike' AS kind FROM {_above_client_mean(5)}
        UNION ALL
        SELECT client_id, 'rapid' FROM ({RAPID_TXN_ALERTS}) JOIN cards ON cards.id = card_id
        UNION ALL
        SELECT client_id, 'week' FROM ({WEEKLY_COUNT_OUTLIERS})
        UNION ALL
        SELECT client_id, 'leak' FROM cards WHERE card_on_dark_web = 'Yes'
    )
    SELECT client_id,
           count(*) FILTER (kind = 'spike') AS spike_count,
           count(*) FILTER (kind = 'rapid') AS rapid_alerts,
           count(*) FILTER (kind = 'week') AS outlier_weeks,
           count(*) FILTER (kind = 'leak') AS dark_web_cards,
           count(DISTINCT kind)::INT AS signals
    FROM findings WHERE client_id IS NOT NULL GROUP BY 1 ORDER BY 6 DESC, 1
"""

ERROR_RATES_BY_CHANNEL = """
    SELECT use_chip, error, count(*) AS failed_transactions, sum(amount) AS failed_amount,
           channel_transactions, count(*) / channel_transactions AS error_rate
    FROM (
        SELECT *, count(*) OVER (PARTITION BY use_chip) AS channel_transactions
        FROM card_transactions
    )
    JOIN transaction_errors ON transaction_id = id
    GROUP BY use_chip, error, channel_transactions
"""

LINKED_CLIENT_GROUPS = """
    WITH RECURSIVE shared AS (
        SELECT id, 'home ' || latitude || ' ' || longitude AS thing FROM users
        UNION
        SELECT users.id, 'card ' || card_number FROM users JOIN cards ON client_id = users.id
    ),
    spokes AS (
        SELECT id, min(id) OVER (PARTITION BY thing) AS hub FROM shared WHERE thing IS NOT NULL
    ),
    steps AS (SELECT id AS here, hub AS there FROM spokes UNION SELECT hub, id FROM spokes),
    reached(origin, here) AS (
        SELECT id, id FROM users WHERE id NOT IN (SELECT id FROM spokes WHERE hub < id)
        UNION
        SELECT origin, there FROM reached JOIN steps USING (here) WHERE there > origin
    )
    SELECT here AS client_id, min(origin) AS group_id,
           count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY here
"""

_EXPOSURE_ITERATION = """
    merchants_{this} AS MATERIALIZED (
        SELECT merchant_id, count(*) AS card_count, sum(score / card_links) AS exposure
        FROM links JOIN cards_{last} USING (card_id) GROUP BY 1
    ),
    cards_{this} AS MATERIALIZED (
        SELECT card_id, 0.15 * max(seed) + 0.85 * sum(exposure / card_count) AS score
        FROM links JOIN merchants_{this} USING (merchant_id) GROUP BY 1
    )
"""

MERCHANT_EXPOSURE_SCORES = f"""
    WITH links AS MATERIALIZED (
        SELECT card_id, merchant_id, max(if(card_on_dark_web = 'Yes', 1, 0))::DOUBLE AS seed,
               count(*) OVER (PARTITION BY card_id) AS card_links
        FROM {CARD_PAYMENTS} WHERE merchant_id IS NOT NULL GROUP BY 1, 2
    ),
    cards_0 AS (SELECT DISTINCT card_id, seed AS score FROM links),
    {",".join(_EXPOSURE_ITERATION.format(last=i, this=i + 1) for i in range(10))}
    FROM merchants_10
"""

OUT_OF_STATE_RUNS = f"""
    WITH payments AS (
        FROM {CARD_PAYMENTS} JOIN zip_codes USING (zip)
        WHERE amount > 0 AND date IS NOT NULL AND client_id IS NOT NULL AND state IS NOT NULL
    ),
    homes AS (
        SELECT client_id, first(state ORDER BY n DESC, state) AS home_state
        FROM (SELECT client_id, state, count(*) AS n FROM payments GROUP BY 1, 2) GROUP BY 1
    ),
    in_order AS (
        SELECT *, lag(date) OVER time_line AS before,
               sum((state = home_state)::INT) OVER time_line AS run
        FROM payments JOIN homes USING (client_id)
        WINDOW time_line AS (PARTITION BY client_id ORDER BY date, id)
    )
    SELECT first(id ORDER BY date, id) AS first_id, client_id, home_state, min(date) AS started,
           max(date) AS ended, count(*) AS payment_count, count(DISTINCT state) AS state_count,
           sum(amount) AS total_amount,
           first(date_sub('second', before, date) ORDER BY date, id) AS seconds_since_home
    FROM in_order WHERE state <> home_state GROUP BY client_id, home_state, run
"""

MATCH_REFUNDS = """
    WITH matched AS (
        SELECT r.id AS refund_id, r.card_id, r.merchant_id, -r.amount AS refund_amount,
               p.id AS purchase_id, p.date AS purchase_date, p.amount AS purchase_amount
        FROM card_transactions r LEFT JOIN card_transactions p
          ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id
         AND p.amount >= -r.amount AND p.date <= r.date
        WHERE r.amount < 0
        QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.date DESC, p.id DESC) = 1
    )
    SELECT *, CASE sign(sum(refund_amount) OVER (PARTITION BY purchase_id) - purchase_amount)
        WHEN -1 THEN 'partial' WHEN 0 THEN 'full' WHEN 1 THEN 'excess' ELSE 'unmatched'
    END AS status
    FROM matched
"""
