"""DuckDB SQL equivalent of the `sql_over_views` query, written against the base tables."""

from cardloom.plans.screens_sql import RAPID_TXN_ALERTS
from cardloom.plans.spending_sql import USER_PERIOD_SUMMARY

SQL_OVER_VIEWS = f"""
    WITH alerts AS (SELECT client_id FROM ({RAPID_TXN_ALERTS}) JOIN cards ON cards.id = card_id)
    SELECT id, total_transactions, total_spent,
           (SELECT count(*) FROM alerts WHERE client_id = id) AS alert_count
    FROM ({USER_PERIOD_SUMMARY}) WHERE gender = 'Female' AND total_transactions >= 2
"""
