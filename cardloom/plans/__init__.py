"""Named reports: functions that take a SparkSession and a database path and return a DataFrame.

Each report passes stored tables to an operator and forwards any keyword options. A module's `*_sql`
counterpart holds the DuckDB reference queries that give the tests their exact expected results.
"""
