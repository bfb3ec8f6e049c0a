"""Reports on monthly sales trends, profit correlations and shipping time percentiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    expr,
    lag,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.arithmetic import percent, ratio
from tallyhouse.functions.measures import DAYS_TO_SHIP, PERIODS
from tallyhouse.operators.columns import merge_on
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import compute_percentiles
from tallyhouse.reports.summary import SUB_CATEGORY, summarize
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize

_AMOUNT_COLUMNS = ["total_gross_sales", "total_profit"]


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per sub-category with YTD sales, a 3-month moving average and YoY growth.

    Each sub-category has a row for every month from the dataset's first order to its last. Months
    with no order lines are filled with 0.
    """
    grain = [*SUB_CATEGORY, "month_start"]
    monthly_sales_df = materialize(
        summarize(Star(spark, data_dir), grain, _AMOUNT_COLUMNS)
    )
    month_range = sequence(
        F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH")
    )
    date_spine_df = (
        monthly_sales_df.select(*SUB_CATEGORY)
        .distinct()
        .withColumn("span", monthly_sales_df.agg(month_range).scalar())
        .select(*SUB_CATEGORY, explode("span").alias("month_start"))
    )

    sales = col("total_gross_sales")
    month_window = Window.partitionBy(*SUB_CATEGORY).orderBy("month_start")
    rolling_3m_window = month_window.rowsBetween(-2, 0)
    ytd_window = Window.partitionBy(*SUB_CATEGORY, year("month_start")).orderBy(
        "month_start"
    )
    window_exprs = {
        "ytd_gross_sales": F.sum(sales).over(ytd_window),
        "quarter_sales": F.sum(sales).over(rolling_3m_window),
        "quarter_months": count("*").over(rolling_3m_window),
        "year_before": lag(sales, 12).over(month_window),
    }
    filled_df = merge_on(grain, [date_spine_df, monthly_sales_df]).fillna(
        0, _AMOUNT_COLUMNS
    )
    return filled_df.withColumns(window_exprs).select(
        *filled_df.columns,
        "ytd_gross_sales",
        ratio("quarter_sales", "quarter_months").alias("moving_avg_3m"),
        percent("total_gross_sales - year_before", "year_before").alias(
            "yoy_growth_pct"
        ),
    )


def profit_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate order line profit with sales, discount, quantity and days to ship per sub-category.

    Pearson coefficients are rounded to six decimals and are null if either variable is constant.
    """
    star = Star(spark, data_dir)
    order_lines_df = lookup(
        star.fact, star.products.select("product_key", *SUB_CATEGORY), "product_key"
    )
    feature_cols = ["gross_sales", "discount", "quantity", "days_to_ship"]
    return (
        order_lines_df.withColumn("days_to_ship", expr(DAYS_TO_SHIP))
        .withColumns(
            {name: col(name).cast("double") for name in ["profit", *feature_cols]}
        )
        .groupBy(*SUB_CATEGORY)
        .agg(
            count("*").alias("total_lines"),
            *(
                _safe_corr(col("profit"), col(name)).alias(f"corr_{name}")
                for name in feature_cols
            ),
        )
    )


def shipping_days_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of days to ship per country and year.

    Order lines that are unshipped or shipped before their order date are counted, but excluded
    from the percentiles.
    """
    star = Star(spark, data_dir)
    group_cols = ["country", "order_date_year"]
    days = col("days")
    histogram_df = (
        lookup(
            star.fact, star.customers.select("customer_key", "country"), "customer_key"
        )
        .withColumn("order_date_year", expr(PERIODS["order_date_year"]))
        .withColumn("days", expr(DAYS_TO_SHIP))
        .groupBy(*group_cols, "days")
        .count()
        .withColumn("plausible_days", when(days >= 0, days))
    )
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    count_conditions = {
        "total_lines": lit(True),
        "unshipped_lines": days.isNull(),
        "negative_lines": days < 0,
    }
    return compute_percentiles(
        histogram_df,
        group_cols,
        "plausible_days",
        percentiles,
        F.max("plausible_days").alias("max_days"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
    ).select(*group_cols, *count_conditions, *percentiles, "max_days")


def _safe_corr(target: Column, feature: Column) -> Column:
    """Return the Pearson correlation over rows where ``feature`` is not null.

    Constant inputs return null. They are detected by comparing min and max, because rounding error
    can make their variance nonzero and ``corr`` raises an error when it is exactly zero.
    """
    paired_target = when(feature.isNotNull(), target)
    has_variance = (F.min(feature) < F.max(feature)) & (
        F.min(paired_target) < F.max(paired_target)
    )
    stddev_product = stddev_pop(paired_target) * stddev_pop(feature)
    return when(
        has_variance,
        F.round(try_divide(covar_pop(paired_target, feature), stddev_product), 6),
    )
