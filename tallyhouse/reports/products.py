"""Product-level reports on customers, sales performance and profit trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.arithmetic import exact_quotient, rounded_percent
from tallyhouse.functions.measures import build_scaled_sums
from tallyhouse.operators.joins import lookup
from tallyhouse.reports.summary import PRODUCT, SUB_CATEGORY, summarize
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's customer counts, sales, margin and share of sub-category sales.

    Products that never sold are included with counts and totals of 0.
    """
    star = Star(spark, data_dir)
    count_cols = ["total_orders", "total_customers_ordered", "repeat_customers"]
    sum_cols = ["total_quantity", "total_gross_sales", "total_profit"]
    # A product appears at most once per order, so its row count equals its order count.
    sales_df = star.fact.groupBy("product_key").agg(
        F.max("order_date").alias("last_order_date"),
        count("*").alias("total_orders"),
        *build_scaled_sums(*sum_cols),
    )
    customer_counts_df = (
        star.fact.groupBy("product_key", "customer_key")
        .count()
        .groupBy("product_key")
        .agg(
            count("*").alias("total_customers_ordered"),
            count_if(col("count") > 1).alias("repeat_customers"),
        )
    )
    products_df = materialize(
        star.products.join(sales_df, "product_key", "left")
        .join(customer_counts_df, "product_key", "left")
        .fillna(0, count_cols + sum_cols)
    )
    subcategory_sales = F.sum("total_gross_sales").alias("of_all")
    subcategory_totals_df = materialize(
        products_df.groupBy(*SUB_CATEGORY).agg(subcategory_sales)
    )
    return lookup(products_df, subcategory_totals_df, SUB_CATEGORY).select(
        "product_key",
        "product_name",
        *SUB_CATEGORY,
        "last_order_date",
        *count_cols,
        *sum_cols,
        rounded_percent("total_profit", "total_gross_sales").alias("profit_margin_pct"),
        rounded_percent("total_gross_sales", "of_all").alias("subcategory_share_pct"),
    )


def product_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly profit trend, slope and most profitable year for each product name.

    Each series spans the first to the last year with order lines. Missing years are filled with 0.
    """
    year = col("order_date_year")
    profit = col("total_profit")
    products_df = (
        summarize(
            Star(spark, data_dir), [*PRODUCT, "order_date_year"], ["total_profit"]
        )
        .groupBy(*PRODUCT)
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            map_from_entries(collect_list(struct(year, profit))).alias("profit_in"),
            F.sum(profit).alias("profit"),
            F.sum(year * profit).alias("moment"),
        )
    )
    first_year = col("first_year")
    last_year = col("last_year")
    series = col("series")
    yearly_profits = transform(
        sequence(first_year, last_year),
        lambda y: coalesce(try_element_at("profit_in", y), lit(0)),
    )
    num_years = col("years")
    has_no_ties = size(array_distinct(series)) == num_years
    trend = (
        when(num_years == 1, "SINGLE_YEAR")
        .when(has_no_ties & (series == sort_array(series)), "INCREASING")
        .when(has_no_ties & (series == sort_array(series, asc=False)), "DECREASING")
        .otherwise("MIXED")
    )
    # Least-squares slope. For n consecutive years, the sum of squared deviations is (n^3 - n) / 12.
    slope = exact_quotient(
        "12 * moment - 6 * (first_year + last_year) * profit",
        "years * years * years - years",
    )
    best_year = first_year + array_position(series, array_max(series)).cast("int") - 1
    series_df = products_df.withColumns(
        {"series": yearly_profits, "years": (last_year - first_year + 1).cast("long")}
    )
    return series_df.select(
        *PRODUCT,
        first_year,
        last_year,
        trend.alias("trend"),
        slope.alias("profit_slope"),
        best_year.alias("best_year"),
    )
