"""Reports reshaped for dashboards: dense grids, chart series and KPIs.

Every input is the output of another operator. KPI means use half-even rounding.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bround,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    create_map,
    desc,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from cardloom.functions import ColumnOrName
from cardloom.functions.bands import (
    AGE_GROUPS,
    AGE_SEGMENTS,
    CHURN_STATUSES,
    CREDIT_TIERS,
    list_position,
)
from cardloom.functions.money import (
    PERCENT_TYPE,
    TOTAL_TYPE,
    WHOLE_DOLLARS_TYPE,
    exact_mean,
    safe_divide,
)
from cardloom.operators.frames import literal_rows
from cardloom.operators.trends import REPORT_YEAR

# Dashboard display settings and fallback values for missing data.
GRID_GENDERS = ("Male", "Female")
CHART_HEADROOM = 1.1
EMPTY_CHART_MAX = 1000.0
NO_MONTH = "—"
CHART_METRICS = {
    "spend": "total_spend",
    "transactions": "total_transactions",
    "customers": "active_customers",
}
SEGMENT_ACTIONS = {
    "Churned": "Analyze & learn",
    "At Risk": "Outreach now",
    "Active": "Loyalty reward",
}
SEGMENT_REVENUES = {
    "Churned": "revenue_lost",
    "At Risk": "revenue_at_risk",
    "Active": "revenue_retained",
}


def _coalesce_zero(value: ColumnOrName, data_type: str) -> Column:
    return coalesce(value, lit(0)).cast(data_type)


def _aggregate_fixed_groups(df: DataFrame, group_structs: list[Column]) -> DataFrame:
    """Return one row per struct of aggregates. Unlike `groupBy`, this preserves empty groups."""
    return df.agg(array(*group_structs).alias("rows")).select(inline("rows"))


def credit_age_pivot(credit_tier_by_age: DataFrame) -> DataFrame:
    """Pivot user counts into a dense matrix: a row per credit tier and a column per age group."""
    age_groups = list(AGE_GROUPS.labels)
    all_tiers = literal_rows(
        credit_tier_by_age.sparkSession,
        ["credit_tier"],
        [(tier,) for tier in CREDIT_TIERS.labels],
    )
    age_columns = [
        "age_" + label.replace("-", "_").replace("+", "_plus") for label in age_groups
    ]
    return (
        credit_tier_by_age.unionByName(all_tiers, allowMissingColumns=True)
        .groupBy("credit_tier")
        .pivot("age_group", age_groups)
        .sum("num_users")
        .toDF("credit_tier", *age_columns)
        .fillna(0)
        .orderBy(list_position("credit_tier", CREDIT_TIERS.labels))
    )


def top_spenders_nested(top_spenders: DataFrame) -> DataFrame:
    """Collect ranked spenders into an array per cell of a fixed gender by age group grid.

    `chart_max` is the charts' shared axis maximum. It also covers genders outside the grid.
    """
    spender = struct("spending_rank", "user_id", "total_spent")
    chart_max = coalesce(F.max("total_spent") * CHART_HEADROOM, lit(EMPTY_CHART_MAX))

    def aggregate_cell(gender: str, age_group: str) -> Column:
        in_cell = (col("gender") == gender) & (col("age_group") == age_group)
        return struct(
            lit(gender).alias("gender"),
            lit(age_group).alias("age_group"),
            sort_array(collect_list(when(in_cell, spender))).alias("users"),
            chart_max.alias("chart_max"),
        )

    grid = product(GRID_GENDERS, AGE_SEGMENTS.labels)
    return _aggregate_fixed_groups(
        top_spenders, [aggregate_cell(gender, age_group) for gender, age_group in grid]
    )


def _peak_month(spend: Column) -> Column:
    """Aggregate to the month with the highest non-null `spend`, taking the earliest on ties."""
    return min_by("month", when(spend.isNotNull(), struct(-spend, "month")))


def _mean_growth() -> Column:
    return _coalesce_zero(bround(exact_mean("yoy_pct_change"), 1), PERCENT_TYPE)


def _max_growth() -> Column:
    return _coalesce_zero(F.max("yoy_pct_change"), PERCENT_TYPE)


def _filter_latest_year(monthly_yoy: DataFrame) -> DataFrame:
    latest_year = F.max("year").over(Window.partitionBy())
    return monthly_yoy.withColumn("is_latest", col("year") == latest_year).filter(
        "is_latest"
    )


def yoy_kpis(monthly_yoy: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return one row with the peak month and the mean and maximum YoY growth for `year`."""
    return monthly_yoy.filter(col("month").startswith(f"{year:04d}-")).agg(
        coalesce(_peak_month(col("total_spend")), lit(f"Dec {year}")).alias(
            "peak_month"
        ),
        _mean_growth().alias("avg_yoy"),
        _max_growth().alias("best_yoy"),
    )


def available_years(monthly_yoy: DataFrame) -> DataFrame:
    """Return the distinct years in descending order. `is_latest` flags the dashboard default."""
    latest_year = F.max("year").over(Window.partitionBy())
    years = monthly_yoy.select("year").distinct()
    return years.withColumn("is_latest", col("year") == latest_year).orderBy(
        desc("year")
    )


def latest_year_kpis(monthly_yoy: DataFrame) -> DataFrame:
    """Summarize the latest year of `monthly_yoy_all` in one row: peak month, growth and volume."""
    peak_month = _peak_month(_coalesce_zero("total_spend", TOTAL_TYPE))
    return _filter_latest_year(monthly_yoy).agg(
        coalesce(F.max("year"), lit(REPORT_YEAR)).alias("latest_year"),
        coalesce(peak_month, lit(NO_MONTH)).alias("peak_month"),
        _mean_growth().alias("avg_yoy_pct"),
        _max_growth().alias("best_yoy_pct"),
        _coalesce_zero(F.sum("total_spend"), TOTAL_TYPE).alias("total_volume"),
    )


def yoy_metric_series(monthly_yoy: DataFrame, year: int | None = None) -> DataFrame:
    """Unpivot one year of `monthly_yoy_all` (default: the latest) to a row per month and metric.

    `yoy_pct_change` and `is_decline` always refer to spend, regardless of the row's metric.
    """
    months = (
        _filter_latest_year(monthly_yoy)
        if year is None
        else monthly_yoy.filter(col("year") == year)
    )
    metrics = [
        col(column).cast(TOTAL_TYPE).alias(name)
        for name, column in CHART_METRICS.items()
    ]
    return (
        months.unpivot(["month", "yoy_pct_change"], metrics, "metric", "value")
        .select(
            "month",
            "metric",
            "value",
            "yoy_pct_change",
            coalesce(col("yoy_pct_change") < 0, lit(False)).alias("is_decline"),
        )
        .orderBy("month", list_position("metric", list(CHART_METRICS)))
    )


def churn_segment_stats(statuses: DataFrame) -> DataFrame:
    """Aggregate `client_statuses` into customer count, share and value per churn status.

    Empty segments are included. A null spend or credit score counts as 0 in the means.
    """

    def aggregate_segment(status: str) -> Column:
        in_segment = col("activity_status") == status
        client_count = count_if(in_segment)
        total_spend = F.sum(when(in_segment, col("lifetime_spend")))
        score_sum = F.sum(when(in_segment, col("credit_score")))
        return struct(
            lit(status).alias("activity_status"),
            client_count.alias("customer_count"),
            _coalesce_zero(total_spend, WHOLE_DOLLARS_TYPE).alias("total_spend"),
            _coalesce_zero(
                bround(safe_divide(total_spend, client_count)), WHOLE_DOLLARS_TYPE
            ).alias("avg_spend"),
            _coalesce_zero(bround(safe_divide(score_sum, client_count)), "int").alias(
                "avg_credit"
            ),
            _coalesce_zero(try_divide(client_count * 100, count("*")), "double").alias(
                "customer_pct"
            ),
        )

    return _aggregate_fixed_groups(
        statuses, [aggregate_segment(status) for status in CHURN_STATUSES.labels]
    )


def churn_segment_plan(segment_stats: DataFrame) -> DataFrame:
    """Add each segment's recommended action to `churn_segment_stats`."""
    action_map = create_map(
        *(lit(text) for pair in SEGMENT_ACTIONS.items() for text in pair)
    )
    return segment_stats.withColumn("action", action_map[col("activity_status")])


def churn_kpis(segment_stats: DataFrame) -> DataFrame:
    """Return one row with lost, at-risk and retained lifetime spend, and the customer count."""

    def sum_revenue(status: str) -> Column:
        spend = when(col("activity_status") == status, col("total_spend"))
        return _coalesce_zero(F.sum(spend), WHOLE_DOLLARS_TYPE)

    return segment_stats.agg(
        *(sum_revenue(status).alias(name) for status, name in SEGMENT_REVENUES.items()),
        _coalesce_zero(F.sum("customer_count"), "bigint").alias("total_customers"),
    )


def insights_headline(monthly_yoy: DataFrame, segment_stats: DataFrame) -> DataFrame:
    """Combine the available years, `latest_year_kpis` and `churn_kpis` into one row."""
    years = sort_array(collect_set("year"), asc=False).cast("array<string>")
    trend_kpis = latest_year_kpis(monthly_yoy)
    return trend_kpis.select(
        monthly_yoy.select(array_join(years, ",")).scalar().alias("available_years"),
        "*",
        churn_kpis(segment_stats).select(struct("*")).scalar().alias("churn"),
    ).select("available_years", *trend_kpis.columns, "churn.*")
