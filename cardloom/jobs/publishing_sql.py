"""DuckDB SQL for the row counts of the published reports."""

from cardloom.jobs.publishing import ANALYSIS_REPORTS
from cardloom.plans import (
    lifecycle_sql,
    profiles_sql,
    screens_sql,
    spending_sql,
    trends_sql,
)

REPORT_STATEMENTS = {
    name.lower(): statement
    for module in (lifecycle_sql, profiles_sql, screens_sql, spending_sql, trends_sql)
    for name, statement in vars(module).items()
    if name.isupper()
}

PUBLISH_ANALYSIS_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({REPORT_STATEMENTS[name]})"
    for name in (report.__name__ for report in ANALYSIS_REPORTS)
)
