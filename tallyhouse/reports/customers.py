"""Customer reports: performance, cohort retention and sales concentration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lit, months_between

from tallyhouse.functions.arithmetic import percent
from tallyhouse.functions.measures import (
    DISTINCT_COUNTS,
    measure,
    build_rollup_sums,
    build_scaled_sums,
    build_unscaled_sums,
)
from tallyhouse.operators.distinct import count_distinct_ids
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.reports.summary import summarize
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import write_scratch


def customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, sales, profit and recency per customer; totals are 0 if there are no orders.

    Recency is relative to the latest order date across all customers. The longest gap is the
    maximum number of days between a customer's consecutive order dates.
    """
    star = Star(spark, data_dir)
    distinct_counts = {
        name: DISTINCT_COUNTS[name]
        for name in ("total_orders", "total_products_ordered")
    }
    sum_measures = ["total_quantity", "total_net_sales", "total_profit"]
    activity = write_scratch(
        _aggregate_customer_activity(star.fact, sum_measures),
        latest=F.max("last_order_date"),
    )
    latest_order_date = lit(activity.metrics["latest"]).cast("date")
    return (
        star.customers.join(activity.rows, "customer_key", "left")
        .join(
            count_distinct_ids(star.fact, ["customer_key"], distinct_counts),
            "customer_key",
            "left",
        )
        .fillna(0, [*distinct_counts, *sum_measures])
        .select(
            "customer_key",
            "customer_id",
            "country",
            "first_order_date",
            "last_order_date",
            *map(measure, [*distinct_counts, *sum_measures, "avg_net_sales_per_order"]),
            datediff(latest_order_date, "last_order_date").alias("recency_days"),
            "longest_gap_days",
        )
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and net sales for customer cohorts defined by first order month."""
    monthly_sales = summarize(
        Star(spark, data_dir), ["customer_key", "month_start"], ["total_net_sales"]
    )
    # Both windows have one row per month in each partition, regardless of order line volume.
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_key"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_sales.withColumn("cohort_month", cohort_month)
        .withColumn(
            "months_since", months_between("month_start", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"),
            F.sum("total_net_sales").alias("net_sales"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            col("net_sales").alias("total_net_sales"),
        )
    )


def customer_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers with orders by gross sales and compute the cumulative share of sales."""
    star = Star(spark, data_dir)
    sales = col("total_gross_sales")
    ranked = add_running_totals(
        summarize(star, ["customer_key"], ["total_gross_sales"]),
        order_by=[sales.desc(), "customer_key"],
        totals={"rank_sales": lit(1), "cumulative_gross_sales": sales},
    )
    total_sales = star.fact.agg(*build_scaled_sums("total_gross_sales")).scalar()
    cumulative_pct = percent("cumulative_gross_sales", "all_sales").alias(
        "cumulative_pct"
    )
    return ranked.withColumn("all_sales", total_sales).select(
        *ranked.columns, cumulative_pct
    )


def _aggregate_customer_activity(
    fact: DataFrame, sum_measures: Sequence[str]
) -> DataFrame:
    """Return unscaled sums, first and last order dates and the longest order gap per customer.

    Pre-aggregating limits each window partition to one row per day, regardless of line volume.
    """
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")
    )
    return (
        fact.groupBy("customer_key", "order_date")
        .agg(*build_unscaled_sums(sum_measures))
        .withColumn("gap_days", datediff("order_date", previous_order_date))
        .groupBy("customer_key")
        .agg(
            *build_rollup_sums(sum_measures),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )
