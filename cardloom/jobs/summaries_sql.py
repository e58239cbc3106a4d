"""DuckDB SQL for the monthly summaries after a delivery is merged."""

from cardloom.jobs.loading_sql import LOAD_TRANSACTIONS

REFRESH_MONTHLY_SUMMARIES = f"""
    WITH added AS (FROM ({LOAD_TRANSACTIONS}) ANTI JOIN card_transactions USING (id)),
    summary AS (
        SELECT users.id, strftime(date, '%Y-%m') AS month, count(*) AS total_transactions,
               sum(amount) AS total_spent
        FROM (FROM card_transactions UNION ALL FROM added)
        JOIN cards ON cards.id = card_id JOIN users ON users.id = client_id
        WHERE date IS NOT NULL GROUP BY 1, 2
    )
    SELECT *, EXISTS (FROM added WHERE strftime(date, '%Y-%m') = month) AS refreshed FROM summary
"""
