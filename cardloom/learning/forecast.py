"""A top-down forecast of monthly spending per merchant category.

A single category's monthly series is too noisy to estimate trend or seasonality. Both are estimated
on the total across categories, which is then allocated by each category's recency-weighted share.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_date,
    month,
    regr_sxx,
    regr_sxy,
    sequence,
    size,
    sort_array,
    try_divide,
)

from cardloom.functions.dates import month_label, truncate_to_month
from cardloom.functions.money import TOTAL_TYPE, sum_money
from cardloom.sources.scratch import materialize

# Exponential decay factor for category shares: each year's weight relative to the following year.
YEARLY_DECAY = 0.85
# Fraction of a category's monthly totals to winsorize in each tail. It is below 1/12 so that
# annual seasonal peaks are preserved.
WINSORIZE_FRACTION = 0.05


def category_spend_forecast(transactions: DataFrame, year: int = 2019) -> DataFrame:
    """Return 12 months of `forecast_spend` and `actual_spend` for each MCC seen before `year`."""
    monthly_spend = (
        transactions.dropna(subset=["date", "mcc"])
        .groupBy("mcc", truncate_to_month("date").alias("month_start"))
        .agg(sum_money("amount").alias("spend"))
        .withColumns(
            {"age": year - F.year("month_start"), "season": month("month_start")}
        )
    )
    monthly_spend = materialize(monthly_spend, "category_months")
    history = _winsorize(monthly_spend.filter(col("age") > 0))
    actuals = monthly_spend.filter(col("age") == 0).select("mcc", "season", "spend")

    category_months = _compute_category_shares(history).withColumn(
        "season", explode(sequence(lit(1), lit(12)))
    )
    forecast = col("share") * col("total")
    return (
        category_months.join(_forecast_monthly_totals(history), "season", "left")
        .join(actuals, ["mcc", "season"], "left")
        .select(
            "mcc",
            month_label(make_date(lit(year), "season", lit(1))).alias("month"),
            coalesce("spend", lit(0)).cast(TOTAL_TYPE).alias("actual_spend"),
            coalesce(F.round(forecast, 2), lit(0.0)).alias("forecast_spend"),
        )
    )


def _winsorize(history: DataFrame) -> DataFrame:
    """Clip each category's monthly totals to that category's lower and upper quantiles.

    Outliers are capped rather than dropped. Each window partition holds one category's months.
    """
    spend = coalesce(col("spend").cast("double"), lit(0.0))
    sorted_spend = sort_array(collect_list(spend).over(Window.partitionBy("mcc")))
    bound_index = (floor(size("in_order") * WINSORIZE_FRACTION) + 1).cast("int")
    lower_bound = element_at("in_order", bound_index)
    upper_bound = element_at("in_order", -bound_index)
    clipped_spend = least(greatest(spend, lower_bound), upper_bound)
    return (
        history.withColumn("in_order", sorted_spend)
        .withColumn("spend", clipped_spend)
        .drop("in_order")
    )


def _compute_category_shares(history: DataFrame) -> DataFrame:
    """Compute each category's `share` of total spend, weighting recent years more heavily."""
    weighted_spend = F.sum(col("spend") * F.pow(lit(YEARLY_DECAY), "age"))
    grand_total = history.select(weighted_spend).scalar()
    category_totals = history.groupBy("mcc").agg(weighted_spend.alias("weighted"))
    return category_totals.select(
        "mcc", try_divide("weighted", grand_total).alias("share")
    )


def _forecast_monthly_totals(history: DataFrame) -> DataFrame:
    """Forecast each calendar month's `total` as its historical mean scaled by the overall trend.

    The trend compares only the same calendar month across years, so seasonality is not mistaken
    for growth. The unpartitioned window covers at most twelve rows.
    """
    totals = history.groupBy("season", "age").agg(
        F.sum("spend").cast("double").alias("spend")
    )
    seasonal_stats = totals.groupBy("season").agg(
        avg("spend").alias("level"),
        avg("age").alias("mean_age"),
        regr_sxy("spend", "age").alias("covariation"),
        regr_sxx("spend", "age").alias("variation"),
    )
    global_window = Window.partitionBy()
    yearly_growth = -try_divide(
        F.sum("covariation").over(global_window),
        F.sum(col("variation") * col("level")).over(global_window),
    )
    growth_factor = greatest(
        1 + coalesce(yearly_growth, lit(0.0)) * col("mean_age"), lit(0.0)
    )
    return seasonal_stats.select(
        "season", (col("level") * growth_factor).alias("total")
    )
