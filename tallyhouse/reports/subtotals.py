"""Drill-down subtotals for every combination of geography level and product level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, posexplode

from tallyhouse.functions.measures import (
    measure,
    build_rollup_sums,
    build_unscaled_sums,
)
from tallyhouse.operators.columns import merge_on, stack
from tallyhouse.operators.distinct import count_distinct_ids
from tallyhouse.operators.joins import lookup
from tallyhouse.reports.summary import CITY, SUB_CATEGORY, assign_group_keys
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize

_AMOUNT_COLUMNS = ["total_gross_sales", "total_profit"]


def hierarchy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and distinct counts for all nine geography and product level combinations.

    Level 0 is the grand total, 1 is country or category, and 2 is city or sub-category. The level
    columns distinguish a subtotal from a group whose attribute is actually null.

    Each customer has one location, so customer counts and sums are additive from city to country.
    Only orders, whose lines may reference different customers, must be recounted per combination.
    """
    star = Star(spark, data_dir)
    geo_hierarchy = _Hierarchy("geo", star.customers, CITY)
    product_hierarchy = _Hierarchy("product", star.products, SUB_CATEGORY)
    grain = [*geo_hierarchy.grain, *product_hierarchy.grain]
    sum_exprs = build_rollup_sums(_AMOUNT_COLUMNS)
    lines_df = lookup(star.fact, product_hierarchy.members, "product_key")

    customer_totals_df = (
        lines_df.groupBy("customer_key", *product_hierarchy.group_keys)
        .agg(*build_unscaled_sums(_AMOUNT_COLUMNS))
        .transform(product_hierarchy.at_each_level)
        .groupBy("customer_key", *product_hierarchy.grain)
        .agg(*sum_exprs)
        .join(geo_hierarchy.members, "customer_key", "left")
        .transform(geo_hierarchy.at_each_level)
        .groupBy(*grain)
        .agg(count("*").alias("total_customers_ordered"), *sum_exprs)
    )
    order_counts_df = (
        lookup(lines_df, geo_hierarchy.members, "customer_key", keys_like=star.fact)
        .transform(product_hierarchy.at_each_level)
        .transform(geo_hierarchy.at_each_level)
        .transform(count_distinct_ids, grain, {"total_orders": "order_id"})
    )
    measures = map(
        measure, ["total_orders", "total_customers_ordered", *_AMOUNT_COLUMNS]
    )
    return (
        merge_on(grain, [order_counts_df, customer_totals_df])
        .join(geo_hierarchy.labels, geo_hierarchy.grain, "left")
        .join(product_hierarchy.labels, product_hierarchy.grain, "left")
        .select("geo_level", "product_level", *CITY, *SUB_CATEGORY, *measures)
    )


class _Hierarchy:
    """The rollup levels of a dimension, from the grand total down to the last of ``attributes``.

    ``members`` maps dimension keys to ``group_keys``; ``labels`` holds each group's attributes.
    """

    def __init__(self, name: str, dim_df: DataFrame, attributes: Sequence[str]):
        self.grain = [f"{name}_level", f"{name}_group"]
        self.group_keys = [f"{attribute}_key" for attribute in attributes]
        members_df, label_dfs = dim_df, []
        for level, key in enumerate(self.group_keys, start=1):
            level_cols = attributes[:level]
            groups_df = assign_group_keys(dim_df, level_cols).select(
                *level_cols, col("group_key").alias(key)
            )
            members_df = lookup(
                members_df, groups_df, level_cols, nulls_match=True, keys_like=dim_df
            )
            label_dfs.append(
                groups_df.select(lit(level), key, *level_cols).toDF(
                    *self.grain, *level_cols
                )
            )
        self.members = materialize(
            members_df.select(dim_df.columns[0], *self.group_keys)
        )
        self.labels = stack(label_dfs)

    def at_each_level(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per level, adding the level and group key as ``grain``."""
        level_keys = array(lit(None), *self.group_keys)
        return df.select("*", posexplode(level_keys).alias(*self.grain))
