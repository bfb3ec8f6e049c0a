"""Coverage and scorecard reports: dense ranks over all dimension groups, even those with no sales.

Fact rows with no matching dimension row are ignored. Ranks use plain window functions over one row
per country, category or sub-category, whose cardinality does not grow with data volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.functions.arithmetic import percent, rounded_percent
from tallyhouse.operators.columns import merge_on
from tallyhouse.operators.ranking import dense_rank
from tallyhouse.reports.ranking import (
    BUYERS,
    ORDERS,
    PROFIT,
    QUANTITY,
    SALES,
    Level,
    filter_top_ranked,
)
from tallyhouse.reports.summary import (
    CATEGORY,
    COUNTRY,
    SUB_CATEGORY,
    compute_coverage,
    summarize,
)
from tallyhouse.sources.datasets import Star

ACTIVE_SHARE = "percent_customers_ordered"
SOLD_SHARE = "percent_products_ordered"


def rank_country_active_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the unrounded percentage of their customers who have ordered."""
    return _compute_active_shares(Star(spark, data_dir)).select(
        *COUNTRY,
        ACTIVE_SHARE,
        dense_rank(ACTIVE_SHARE).alias("rank_percent_cust_ordered"),
    )


def rank_country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country on six measures.

    A country with no sales gets totals of 0, so it ranks above one with negative profit.
    """
    star = Star(spark, data_dir)
    measures = [BUYERS, ORDERS, QUANTITY, SALES, PROFIT]
    summary_df = summarize(star, COUNTRY, measures, unmatched=False)
    rank_to_measure = {
        "rank_count_customers": "members",
        "rank_percent_cust_ordered": ACTIVE_SHARE,
        "rank_orders": ORDERS,
        "rank_quantity": QUANTITY,
        "rank_sales": SALES,
        "rank_profit": PROFIT,
    }
    customer_counts_df = star.customers.groupBy(*COUNTRY).agg(
        count("*").alias("members")
    )
    countries_df = merge_on(COUNTRY, [customer_counts_df, summary_df]).fillna(
        0, measures
    )
    with_shares_df = countries_df.withColumn(ACTIVE_SHARE, percent(BUYERS, "members"))
    return _build_scorecard(with_shares_df, COUNTRY, rank_to_measure)


def rank_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by the rounded percentage of their products that have been ordered."""
    return _rank_by_coverage(Star(spark, data_dir), CATEGORY)


def rank_subcategory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three sub-categories by rounded percentage of products ordered."""
    return _rank_by_coverage(Star(spark, data_dir), SUB_CATEGORY)


def rank_category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category on six measures. Categories with no sales have null totals and rank last."""
    star = Star(spark, data_dir)
    summary_df = summarize(
        star, CATEGORY, [ORDERS, QUANTITY, BUYERS, SALES, PROFIT], unmatched=False
    )
    rank_to_measure = {
        "rank_orders": ORDERS,
        "rank_quantity": QUANTITY,
        "rank_customers_ordered": BUYERS,
        "rank_percent_products_ordered": SOLD_SHARE,
        "rank_sales": SALES,
        "rank_profit": PROFIT,
    }
    return _build_scorecard(
        merge_on(CATEGORY, [_compute_sold_shares(star, CATEGORY), summary_df]),
        CATEGORY,
        rank_to_measure,
    )


def _compute_active_shares(star: Star) -> DataFrame:
    share = percent("members_ordered", "members")
    return compute_coverage(star, COUNTRY).withColumn(ACTIVE_SHARE, share)


def _compute_sold_shares(star: Star, level: Level) -> DataFrame:
    return compute_coverage(star, level).select(
        *level,
        col("members").alias("total_products"),
        col("members_ordered").alias("total_products_ordered"),
        rounded_percent("members_ordered", "members").alias(SOLD_SHARE),
    )


def _rank_by_coverage(star: Star, level: Level) -> DataFrame:
    return filter_top_ranked(
        _compute_sold_shares(star, level), level, SOLD_SHARE, f"rank_{SOLD_SHARE}"
    )


def _build_scorecard(
    df: DataFrame, group_cols: Sequence[str], rank_to_measure: Mapping[str, str]
) -> DataFrame:
    return df.select(
        *group_cols,
        *(
            dense_rank(measure).alias(rank_col)
            for rank_col, measure in rank_to_measure.items()
        ),
    )
