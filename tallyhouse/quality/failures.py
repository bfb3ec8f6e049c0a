"""Row-level detail of the failures counted in the delivery reports, for follow-up upstream."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.checks import RowCheck, get_failing_rows
from tallyhouse.quality.deliveries import PER_DELIVERY, read_cleansed
from tallyhouse.quality.rules import CHECKS
from tallyhouse.sources.scratch import materialize


def dq_customers_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleansed customer rows that fail per-delivery validation, with their failed checks."""
    customers_df = read_cleansed(spark, data_dir, "customers")
    return get_failing_rows(customers_df, CHECKS["customers"], PER_DELIVERY)


def dq_products_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleansed product rows that fail per-delivery validation, with their failed checks."""
    products_df = read_cleansed(spark, data_dir, "products")
    return get_failing_rows(products_df, CHECKS["products"], PER_DELIVERY)


def dq_orders_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleansed order rows that fail per-delivery validation, with their failed checks.

    Rows that fail type conversion skip the checks and are reported as UNREADABLE.
    """
    orders_df = materialize(read_cleansed(spark, data_dir, "orders"))
    failed_df = get_failing_rows(
        orders_df.filter("converted"), CHECKS["orders"], PER_DELIVERY
    )
    unreadable_df = get_failing_rows(
        orders_df, [RowCheck("UNREADABLE", "NOT converted", critical=True)]
    )
    return failed_df.unionByName(unreadable_df).drop("converted")
