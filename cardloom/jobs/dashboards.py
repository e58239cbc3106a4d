"""Datasets for three dashboards, exported as JSON Lines with numeric money values.

Each dataset is a table in `output` and is fully overwritten on refresh.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from cardloom.jobs.publishing import bind_reports, export_reports
from cardloom.operators import panels
from cardloom.operators.frames import union_all
from cardloom.plans import lifecycle, profiles, spending, trends
from cardloom.plans.warehouse import Source, Warehouse
from cardloom.sources.database import Database


def _read_exported_report(target_db: Database, name: str) -> DataFrame:
    return target_db.table(name, "json").read()


def _chart_axes() -> dict[str, tuple[Column, str]]:
    """Return the label expression and value column for each panel of the combined dashboard."""
    return {
        "debt_by_credit_group": (col("credit_score_group"), "avg_debt"),
        "credit_tier_by_age": (concat_ws("|", "age_group", "credit_tier"), "num_users"),
        "cards_by_brand": (col("card_brand"), "total_cards"),
        "top_spenders_by_segment": (col("user_id").cast("string"), "total_spent"),
        "monthly_yoy_year": (col("month"), "yoy_pct_change"),
        "churn_summary": (col("activity_status"), "customer_count"),
        "monthly_gross_spend": (col("month"), "total_spending"),
        "top_categories_gross": (col("category"), "total_spending"),
    }


def combined_dashboard(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh the main dashboard's eight panels and return their data points."""
    warehouse = Warehouse.of(spark, source).precompute("client_totals")
    target_db = Database.at(spark, output)
    panel_reports = bind_reports(
        warehouse,
        profiles.debt_by_credit_group,
        profiles.credit_tier_by_age,
        profiles.cards_by_brand,
        spending.top_spenders_by_segment,
        trends.monthly_yoy_year,
        lifecycle.churn_summary,
        trends.monthly_gross_spend,
        spending.top_categories_gross,
    )
    export_reports(panel_reports, target_db, "json")

    panel_dfs = {name: _read_exported_report(target_db, name) for name in panel_reports}
    derived_reports = {
        "credit_age_pivot": lambda: panels.credit_age_pivot(
            panel_dfs["credit_tier_by_age"]
        ),
        "yoy_kpis": lambda: panels.yoy_kpis(panel_dfs["monthly_yoy_year"]),
        "top_spenders_nested": lambda: panels.top_spenders_nested(
            panel_dfs["top_spenders_by_segment"]
        ),
    }
    export_reports(derived_reports, target_db, "json")

    return union_all(
        panel_dfs[name].select(
            lit(name).alias("panel"),
            label_expr.alias("label"),
            col(value_column).cast("double").alias("value"),
        )
        for name, (label_expr, value_column) in _chart_axes().items()
    )


def insights_dashboard(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh the trend and churn dashboard and return a single row of headline KPIs."""
    warehouse = Warehouse.of(spark, source).precompute(
        "monthly_activity", "client_card_usage"
    )
    # Each precomputed aggregate is the base aggregate plus one column, so it can be reused here.
    warehouse.monthly_totals, warehouse.client_totals = (
        warehouse.monthly_activity,
        warehouse.client_card_usage,
    )

    def build_headline() -> DataFrame:
        return panels.insights_headline(
            trends.monthly_yoy_all(spark, warehouse),
            lifecycle.churn_segment_stats(spark, warehouse),
        )

    reports = bind_reports(
        warehouse,
        trends.monthly_yoy_all,
        trends.monthly_rolling_cumulative,
        lifecycle.churn_detail,
        lifecycle.churn_segment_plan,
        lifecycle.winback_list,
    )
    target_db = Database.at(spark, output)
    export_reports({"headline": build_headline} | reports, target_db, "json")
    return _read_exported_report(target_db, "headline")


def spenders_dashboard(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh the card counts by brand and the top spenders grid, and return the grid."""
    warehouse = Warehouse.of(spark, source)
    target_db = Database.at(spark, output)
    reports = bind_reports(
        warehouse, spending.top_spenders_nested, profiles.cards_by_brand
    )
    export_reports(reports, target_db, "json")
    return _read_exported_report(target_db, "top_spenders_nested")
