"""Approximate aggregations that use bounded-size sketches to avoid shuffling every order line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from tallyhouse.functions.arithmetic import exact_quotient
from tallyhouse.functions.measures import cents, checked_sum
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
SKETCHED = {
    "customers": "customer_key",
    "products": "product_key",
    "orders": "order_id",
}

QUANTILE_LEVELS = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, products and orders per country by month, year and all time."""
    return estimate_distinct_by_period(
        materialize(build_monthly_sketches(Star(spark, data_dir)))
    )


def build_monthly_sketches(star: Star) -> DataFrame:
    """Return order line counts and HyperLogLog sketches of the ID columns per country and month."""
    return (
        lookup(
            star.fact, star.customers.select("customer_key", "country"), "customer_key"
        )
        .groupBy("country", trunc("order_date", "month").alias("month_start"))
        .agg(
            count("*").alias("total_lines"),
            *(
                hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in SKETCHED.items()
            ),
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches into distinct count estimates per month ('2024-03'), year ('2024') and 'ALL'.

    A month may have multiple rows, so sketches of late-arriving data can simply be appended.
    """
    month = date_format("month_start", "yyyy-MM")
    year = date_format("month_start", "yyyy")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in SKETCHED
    ]
    return (
        sketches.withColumn("period", explode(array(month, year, lit("ALL"))))
        .groupBy("country", "period")
        .agg(F.sum("total_lines").alias("total_lines"), *estimates)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of net order value per year, without interpolation.

    An order is assigned to the year of its earliest line.
    """
    # The sketch stores doubles, so use integer cents to avoid precision loss.
    orders = (
        Star(spark, data_dir)
        .fact.groupBy("order_id")
        .agg(
            F.year(F.min("order_date")).alias("order_date_year"),
            expr(checked_sum(cents("net_sales"))).alias("cents"),
        )
    )
    probabilities = [level / 100 for level in QUANTILE_LEVELS]
    quantiles = percentile_approx("cents", probabilities, QUANTILE_ACCURACY)
    yearly_quantiles = orders.groupBy("order_date_year").agg(
        count("*").alias("total_orders"),
        map_from_arrays(lit(list(QUANTILE_LEVELS)), quantiles).alias("quantiles"),
    )
    return yearly_quantiles.select(
        "*", explode("quantiles").alias("pct_level", "cents")
    ).select(
        "order_date_year",
        "pct_level",
        "total_orders",
        exact_quotient("cents", "100").alias("order_value"),
    )
