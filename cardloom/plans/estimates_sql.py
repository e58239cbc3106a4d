"""DuckDB reference queries for the transaction sample and its accuracy."""

SYSTEMATIC_SAMPLE = "FROM card_transactions WHERE id % 133 = 0 ORDER BY id LIMIT 100000"

SAMPLE_SPEND_ACCURACY = """
    SELECT strftime(date, '%Y-%m') AS month,
           count(*) AS total_transactions,
           count(*) FILTER (id % 133 = 0) AS sample_transactions,
           coalesce(sum(amount), 0) AS total_spend,
           133 * coalesce(sum(amount) FILTER (id % 133 = 0), 0) AS estimated_spend,
           (estimated_spend - total_spend)::DOUBLE / nullif(abs(total_spend), 0) AS relative_error
    FROM card_transactions WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
