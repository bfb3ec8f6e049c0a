"""Overall top-N product and customer reports. Each task emits only its local top rows.

Products are grouped by name, so products with the same name are combined. Customers are grouped by
key, which is not in the output, so customers with the same name can look like duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.ranking import (
    get_top_ranks,
    get_top_rows,
    get_top_rows_with_secondary_rank,
)
from tallyhouse.reports.ranking import (
    ORDERS,
    PROFIT,
    QUANTITY,
    RANK_COLUMNS,
    SALES,
    with_rank_gap,
)
from tallyhouse.reports.summary import summarize
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize

TOP_N = 10
NAME_COLUMNS = ("first_name", "last_name")


def top_products_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by profit, breaking ties by ascending name."""
    return _get_top_n(Star(spark, data_dir), "product_name", PROFIT)


def top_products_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by gross sales, breaking ties by ascending name."""
    return _get_top_n(Star(spark, data_dir), "product_name", SALES)


def top_products_sales_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by gross sales, with their profit rank among all products."""
    return with_rank_gap(
        _get_top_by_sales(Star(spark, data_dir), "product_name"), ["product_name"]
    )


def top_customers_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by profit, breaking ties by ascending key."""
    star = Star(spark, data_dir)
    return _replace_key_with_names(star, _get_top_n(star, "customer_key", PROFIT))


def top_customers_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by gross sales, breaking ties by ascending key."""
    star = Star(spark, data_dir)
    return _replace_key_with_names(star, _get_top_n(star, "customer_key", SALES))


def top_customers_sales_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by gross sales, with their profit rank among all customers."""
    star = Star(spark, data_dir)
    return with_rank_gap(
        _replace_key_with_names(star, _get_top_by_sales(star, "customer_key")),
        NAME_COLUMNS,
    )


def top_customers_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the top three dense ranks by order count, including ties."""
    return _get_top_ranked_customers(Star(spark, data_dir), ORDERS, 3)


def top_customers_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the top five dense ranks by quantity purchased, including ties."""
    return _get_top_ranked_customers(Star(spark, data_dir), QUANTITY, 5)


def _get_top_n(star: Star, group_col: str, measure: str) -> DataFrame:
    return get_top_rows(
        summarize(star, [group_col], [measure]),
        measure,
        group_col,
        RANK_COLUMNS[measure],
        TOP_N,
    )


def _get_top_by_sales(star: Star, group_col: str) -> DataFrame:
    totals_df = materialize(summarize(star, [group_col], [SALES, PROFIT]))
    return get_top_rows_with_secondary_rank(
        totals_df, {"rank_sales": SALES, "rank_profit": PROFIT}, group_col, TOP_N
    )


def _get_top_ranked_customers(star: Star, measure: str, max_rank: int) -> DataFrame:
    totals_df = summarize(star, ["customer_key"], [measure])
    return _replace_key_with_names(
        star, get_top_ranks(totals_df, measure, RANK_COLUMNS[measure], max_rank)
    )


def _replace_key_with_names(star: Star, ranked_df: DataFrame) -> DataFrame:
    """Replace the customer key with the customer's first and last name."""
    value_cols = [name for name in ranked_df.columns if name != "customer_key"]
    return ranked_df.join(star.customers, "customer_key", "left").select(
        *NAME_COLUMNS, *value_cols
    )
