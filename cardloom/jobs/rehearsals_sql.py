"""DuckDB SQL equivalents of the merge dry runs."""

from cardloom.jobs.loading_sql import LOAD_TRANSACTIONS, LOAD_USERS, LOAD_ZIP_CODES

APPEND_NEW_TRANSACTIONS = f"""
    SELECT strftime(date, '%Y-%m') AS month, count(*) AS row_count,
           count(*) FILTER (is_added) AS added_rows, sum(amount) AS total_amount
    FROM (
        SELECT date, amount, false AS is_added FROM card_transactions
        UNION ALL
        SELECT date, amount, true FROM ({LOAD_TRANSACTIONS}) ANTI JOIN card_transactions USING (id)
    )
    GROUP BY 1
"""

MERGE_ZIP_CODES = f"""
    SELECT *, false AS is_new FROM zip_codes
    UNION ALL
    SELECT *, true FROM ({LOAD_ZIP_CODES}) ANTI JOIN zip_codes USING (zip)
"""

UPSERT_USERS = f"""
    SELECT id, current_age, yearly_income, total_debt, credit_score, action
    FROM (
        SELECT *, if(id IN (SELECT id FROM users), 'updated', 'inserted') AS action
        FROM ({LOAD_USERS})
        UNION ALL
        SELECT *, 'kept' FROM users ANTI JOIN raw_users USING (id)
    )
"""
