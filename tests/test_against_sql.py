"""Check each report and job that has a query in a `*_sql` module against DuckDB's result."""

import importlib
import inspect
import pkgutil
import re

import pytest

from cardloom import jobs, plans
from tests.support import assert_matches_sql

# If a statement ends in ORDER BY, row order must match as well.
_FINAL_ORDER = re.compile(r"ORDER BY(?:[^()]|\([^()]*\))*\Z")
_STORED_UNORDERED = {"systematic_sample", "feed_to_top_spenders"}


def _discover_cases():
    for package in (plans, jobs):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if not module_info.name.endswith("_sql") or module_info.name.endswith(
                "common_sql"
            ):
                continue
            sql_module = importlib.import_module(module_info.name)
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if hasattr(sql_module, name.upper()):
                    yield pytest.param(
                        function, getattr(sql_module, name.upper()), id=name
                    )


pytestmark = pytest.mark.parametrize(("report", "statement"), list(_discover_cases()))


def _assert_report_matches_sql(spark, report, statement, tables_dir):
    check_order = (
        bool(_FINAL_ORDER.search(statement))
        and report.__name__ not in _STORED_UNORDERED
    )
    assert_matches_sql(report(spark, tables_dir), statement, tables_dir, check_order)


def test_matches_sql_on_typical_tables(spark, report, statement, medium_tables):
    _assert_report_matches_sql(spark, report, statement, medium_tables)


@pytest.mark.usefixtures("as_if_huge")
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, report, statement, odd_tables
):
    _assert_report_matches_sql(spark, report, statement, odd_tables)


def test_matches_sql_on_empty_tables(spark, report, statement, empty_tables):
    _assert_report_matches_sql(spark, report, statement, empty_tables)
