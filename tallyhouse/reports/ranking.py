"""Rankings of countries and of each product hierarchy level within its parent level.

Ranks are dense and descending: equal values share a rank, no rank is skipped, and top-N filters
keep all ties. Only groups with fact rows are ranked; ``scorecards`` also covers those without.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import dense_rank, compute_dense_ranks
from tallyhouse.reports.summary import (
    CATEGORY,
    COUNTRY,
    PRODUCT,
    SUB_CATEGORY,
    summarize,
)
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize

ORDERS = "total_orders"
QUANTITY = "total_quantity"
BUYERS = "total_customers_ordered"
SALES = "total_gross_sales"
PROFIT = "total_profit"

# Rank column name for each measure.
RANK_COLUMNS = {
    "total_customers": "rank_count_customers",
    ORDERS: "rank_orders",
    QUANTITY: "rank_quantity",
    BUYERS: "rank_customer_ordered",
    SALES: "rank_sales",
    PROFIT: "rank_profit",
}
# Maximum rank included in each level's reports; None means no limit.
MAX_RANK_BY_LEVEL = {COUNTRY: 3, CATEGORY: None, SUB_CATEGORY: 3, PRODUCT: 1}

Level = tuple[str, ...]


def filter_top_ranked(
    df: DataFrame, level: Level, value_col: str, rank_col: str, *partition_cols: str
) -> DataFrame:
    """Rank rows within ``partition_cols`` and the parent level, then apply the level's rank limit."""
    ranked_df = df.withColumn(
        rank_col, dense_rank(value_col, [*partition_cols, *level[:-1]])
    )
    max_rank = MAX_RANK_BY_LEVEL[level]
    return (
        ranked_df if max_rank is None else ranked_df.filter(col(rank_col) <= max_rank)
    )


def rank_by_measure(star: Star, level: Level, measure: str) -> DataFrame:
    """Return the top-ranked groups of a level by a single measure."""
    return filter_top_ranked(
        summarize(star, level, [measure]), level, measure, RANK_COLUMNS[measure]
    )


def rank_by_each_measure(df: DataFrame, level: Level) -> DataFrame:
    """Return the top-ranked groups for each measure, with one row per group and measure."""
    measures = [col(name).cast(TOTAL) for name in df.columns if name not in level]
    unpivoted_df = df.select(*level, *measures).unpivot(
        level, None, "measure_name", "measure_value"
    )
    return filter_top_ranked(
        unpivoted_df, level, "measure_value", "measure_rank", "measure_name"
    )


def with_rank_gap(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Select the labels, sales, profit, both ranks and the absolute difference between the ranks."""
    rank_diff = F.abs(col("rank_sales") - col("rank_profit")).alias("rank_diff")
    return df.select(*label_cols, SALES, PROFIT, "rank_sales", "rank_profit", rank_diff)


def _rank_catalogue_level(star: Star, level: Level) -> DataFrame:
    return rank_by_each_measure(
        summarize(star, level, [ORDERS, QUANTITY, BUYERS, SALES, PROFIT]), level
    )


def _count_customers_by_country(star: Star) -> DataFrame:
    return star.customers.groupBy(*COUNTRY).agg(count("*").alias("total_customers"))


def rank_country_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by each of customers, orders, quantity, gross sales and profit."""
    star = Star(spark, data_dir)
    fact_ranks_df = rank_by_each_measure(
        summarize(star, COUNTRY, [ORDERS, QUANTITY, SALES, PROFIT]), COUNTRY
    )
    return rank_by_each_measure(_count_customers_by_country(star), COUNTRY).unionByName(
        fact_ranks_df
    )


def rank_category_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by each of orders, quantity, buyers, gross sales and profit."""
    return _rank_catalogue_level(Star(spark, data_dir), CATEGORY)


def rank_subcategory_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three sub-categories by orders, quantity, buyers, sales and profit."""
    return _rank_catalogue_level(Star(spark, data_dir), SUB_CATEGORY)


def rank_product_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's top product by orders, quantity, buyers, sales and profit."""
    return _rank_catalogue_level(Star(spark, data_dir), PRODUCT)


def rank_subcategory_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales and profit ranks of each category's three best-selling sub-categories."""
    summary_df = summarize(Star(spark, data_dir), SUB_CATEGORY, [SALES, PROFIT])
    ranked_df = summary_df.withColumn("rank_profit", dense_rank(PROFIT, CATEGORY))
    return with_rank_gap(
        filter_top_ranked(ranked_df, SUB_CATEGORY, SALES, "rank_sales"), SUB_CATEGORY
    )


def rank_product_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales and profit ranks of each sub-category's best-selling product.

    The profit rank covers all products in the sub-category, which may be too many for a single task.
    """
    products_df = materialize(
        summarize(Star(spark, data_dir), PRODUCT, [SALES, PROFIT])
    )
    best_sellers_df = filter_top_ranked(products_df, PRODUCT, SALES, "rank_sales")
    profit_ranks_df = compute_dense_ranks(
        products_df, PROFIT, "rank_profit", SUB_CATEGORY
    )
    ranked_df = lookup(
        best_sellers_df,
        profit_ranks_df,
        [*SUB_CATEGORY, PROFIT],
        nulls_match=True,
        keys_like=products_df,
    )
    return with_rank_gap(ranked_df, PRODUCT)


def rank_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by customer count, including customers with no orders."""
    countries_df = _count_customers_by_country(Star(spark, data_dir))
    return filter_top_ranked(
        countries_df, COUNTRY, "total_customers", RANK_COLUMNS["total_customers"]
    )


def rank_country_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by number of orders."""
    return rank_by_measure(Star(spark, data_dir), COUNTRY, ORDERS)


def rank_country_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by units sold."""
    return rank_by_measure(Star(spark, data_dir), COUNTRY, QUANTITY)


def rank_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by gross sales."""
    return rank_by_measure(Star(spark, data_dir), COUNTRY, SALES)


def rank_country_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by profit."""
    return rank_by_measure(Star(spark, data_dir), COUNTRY, PROFIT)


def rank_category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by number of orders."""
    return rank_by_measure(Star(spark, data_dir), CATEGORY, ORDERS)


def rank_category_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by units sold."""
    return rank_by_measure(Star(spark, data_dir), CATEGORY, QUANTITY)


def rank_category_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by number of buyers."""
    return rank_by_measure(Star(spark, data_dir), CATEGORY, BUYERS)


def rank_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by gross sales."""
    return rank_by_measure(Star(spark, data_dir), CATEGORY, SALES)


def rank_category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by profit."""
    return rank_by_measure(Star(spark, data_dir), CATEGORY, PROFIT)


def rank_subcategory_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three sub-categories by number of orders."""
    return rank_by_measure(Star(spark, data_dir), SUB_CATEGORY, ORDERS)


def rank_subcategory_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three sub-categories by units sold."""
    return rank_by_measure(Star(spark, data_dir), SUB_CATEGORY, QUANTITY)


def rank_subcategory_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three sub-categories by number of buyers."""
    return rank_by_measure(Star(spark, data_dir), SUB_CATEGORY, BUYERS)


def rank_subcategory_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three sub-categories by gross sales."""
    return rank_by_measure(Star(spark, data_dir), SUB_CATEGORY, SALES)


def rank_subcategory_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three sub-categories by profit."""
    return rank_by_measure(Star(spark, data_dir), SUB_CATEGORY, PROFIT)


def rank_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's top product by number of orders."""
    return rank_by_measure(Star(spark, data_dir), PRODUCT, ORDERS)


def rank_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's top product by units sold."""
    return rank_by_measure(Star(spark, data_dir), PRODUCT, QUANTITY)


def rank_product_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's top product by number of buyers."""
    return rank_by_measure(Star(spark, data_dir), PRODUCT, BUYERS)


def rank_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's top product by gross sales."""
    return rank_by_measure(Star(spark, data_dir), PRODUCT, SALES)


def rank_product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's top product by profit."""
    return rank_by_measure(Star(spark, data_dir), PRODUCT, PROFIT)
