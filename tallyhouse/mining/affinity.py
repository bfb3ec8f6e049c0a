"""Market basket analysis: frequent product pairs, affinity groups and product centrality.

All orders are included, regardless of size, quantities, date or customer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.distinct import count_distinct_ids
from tallyhouse.operators.pagerank import pagerank
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize

# Minimum support: pairs with fewer shared orders are treated as noise.
MIN_ORDERS_TOGETHER = 3
# Two products are linked if they share at least this percentage of each product's orders.
LINK_PERCENT = 5
SCORE_TOLERANCE = 0.001


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share at least three orders, with confidence and lift.

    Confidence is the fraction of one product's orders that contain the other. Lift is the ratio
    of observed co-occurrences to those expected if the products were independent.
    """
    fact_df = Star(spark, data_dir).fact
    orders_together = col("orders_together")
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    total_orders = count_distinct_ids(fact_df, [], {"orders": "order_id"}).scalar()
    return find_frequent_pairs(fact_df).withColumns(
        {
            "confidence_a_to_b": orders_together / orders_a,
            "confidence_b_to_a": orders_together / orders_b,
            "lift": orders_together.cast("double")
            * total_orders
            / (orders_a.cast("double") * orders_b),
        }
    )


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sold product to an affinity group: its connected component of linked products.

    A group is identified by its smallest product key. An unlinked product forms its own group.
    """
    baskets = Baskets(Star(spark, data_dir).fact)
    components_df = baskets.linked_groups(MIN_ORDERS_TOGETHER, LINK_PERCENT)
    return baskets.orders.join(
        components_df, col("product_key") == col("node"), "left"
    ).select(
        "product_key",
        coalesce("component", "product_key").alias("group_key"),
        coalesce("component_size", lit(1)).alias("group_size"),
    )


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, to within 0.1%.

    Edges are weighted by the number of shared orders. Scores average 1.
    """
    return compute_centrality(Baskets(Star(spark, data_dir).fact))


def compute_centrality(baskets: Baskets) -> DataFrame:
    """Return ``partners``, ``total_weight`` and ``score`` for every co-purchased product."""
    products_df = baskets.partner_counts()
    try:
        return pagerank(
            products_df, "product_key", baskets.partner_sums, SCORE_TOLERANCE
        )
    finally:
        baskets.release()


def find_frequent_pairs(lines_df: DataFrame) -> DataFrame:
    """Return frequent product pairs, lower key first, with shared and per-product order counts."""
    baskets = Baskets(lines_df)
    pairs_df = baskets.with_orders(
        materialize(baskets.frequent_pairs(MIN_ORDERS_TOGETHER))
    )
    return pairs_df.toDF(
        "product_key_a", "product_key_b", "orders_together", "orders_a", "orders_b"
    )
