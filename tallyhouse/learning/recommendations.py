"""Recommend ten products to each customer, excluding those they have already purchased.

A product's score is its recency-weighted share of all order lines, plus how often it co-occurs in
orders with the customer's purchased products. The full catalogue is not scored: a product that no
association rule suggests ranks on popularity alone, so it can only qualify as one of the ten most
popular products the customer has not purchased.

Pair counts are exact for orders of any size, and every rule that meets the thresholds is used.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    xxhash64,
)

from tallyhouse.learning.holdout import HALF_YEAR, get_latest_order_date
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.columns import merge_on, stack
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.sizing import estimate_task_count
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize, write_scratch

SLOTS = 10
POPULARITY_HALF_LIFE_DAYS = 365
# Minimum confidence for an association rule a -> b. Confidence is smoothed with extra orders of a
# without b, and a customer's affinity with extra order lines of unrelated products.
MIN_CONFIDENCE = 0.03
PRIOR_ORDERS = 20
PRIOR_LINES = 5
MIN_BASKETS_TOGETHER = 3
# Chunk size for generating candidates when a customer has purchased much of the catalogue.
RANKS_PER_RUN = 10_000
# A customer's candidates are salted for scoring, with one bucket per this many purchased products.
PRODUCTS_PER_SHARE = 1_000


def learn_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten recommendations per customer, holding out the last 180 days for evaluation."""
    fact = Star(spark, data_dir).fact
    return recommend(fact, get_latest_order_date(fact) - HALF_YEAR)


def recommend(fact: DataFrame, cutoff: date) -> DataFrame:
    """Return ``customer_key, slot, product_key``, ranked best first using data up to ``cutoff``."""
    lines = fact.filter(col("order_date") <= cutoff)
    decay = F.pow(0.5, datediff(lit(cutoff), "order_date") / POPULARITY_HALF_LIFE_DAYS)
    staged_purchases = write_scratch(
        lines.groupBy("customer_key", "product_key").agg(
            count("*").alias("orders"), F.sum(decay).alias("fresh_orders")
        ),
        fresh_lines=F.sum("fresh_orders"),
    )
    purchases = staged_purchases.rows
    staged_customers = write_scratch(
        purchases.groupBy("customer_key").agg(
            count("*").alias("products"), F.sum("orders").alias("lines")
        )
    )
    customers = staged_customers.rows
    popularity = try_divide(
        F.sum("fresh_orders"), lit(staged_purchases.metrics["fresh_lines"] or 0.0)
    )
    products = purchases.groupBy("product_key").agg(popularity.alias("popularity"))
    product_ranks = materialize(
        add_running_totals(
            products, [desc("popularity"), "product_key"], {"rank": lit(1)}
        )
    )

    # Join all scoring inputs before the fan-out, so the expanded rows are shuffled only once.
    consequents = product_ranks.select(
        col("product_key").alias("suggested"), "popularity"
    )
    rules = materialize(
        lookup(materialize(_mine_association_rules(lines)), consequents, "suggested")
    )
    history = lookup(purchases, customers, "customer_key")
    rule_candidates = lookup(
        history, rules, "product_key", "inner", keys_like=purchases
    ).select(
        *customers.columns,
        col("suggested").alias("product_key"),
        "popularity",
        (col("orders") * col("confidence")).alias("pull"),
    )
    purchased = history.select(
        *customers.columns, "product_key", lit(True).alias("bought")
    )

    spark = fact.sparkSession
    output_count = SLOTS * staged_customers.count
    num_tasks = estimate_task_count(
        spark,
        _count_suggestions(purchases, rules)
        + 2 * staged_purchases.count
        + output_count,
    )
    salt = pmod(xxhash64("product_key"), ceil(col("products") / PRODUCTS_PER_SHARE))
    affinity = coalesce(F.sum("pull"), lit(0.0)) / (F.max("lines") + PRIOR_LINES)
    candidates = (
        stack(
            [
                rule_candidates,
                _get_popular_candidates(customers, product_ranks),
                purchased,
            ]
        )
        .withColumn("share", salt)
        .repartition(num_tasks, "customer_key", "share")
        .groupBy("customer_key", "share", "product_key")
        .agg(
            (F.max("popularity") + affinity).alias("score"),
            F.max("bought").alias("bought"),
        )
        .filter(isnull("bought"))
    )
    return (
        _select_top_candidates(candidates, "customer_key", "share")
        .repartition(estimate_task_count(spark, output_count), "customer_key")
        .transform(_select_top_candidates, "customer_key")
        .select("customer_key", "slot", "product_key")
    )


def _select_top_candidates(candidates: DataFrame, *within: str) -> DataFrame:
    """Keep the top ``SLOTS`` candidates by ``score`` per ``within`` group, ranked in ``slot``."""
    score_window = Window.partitionBy(*within).orderBy(desc("score"), "product_key")
    ranked = candidates.withColumn("slot", row_number().over(score_window))
    return ranked.filter(col("slot") <= SLOTS)


def _count_suggestions(purchases: DataFrame, rules: DataFrame) -> int:
    """Compute the row count of joining purchases to rules, without running that join."""
    buyer_counts = purchases.groupBy("product_key").agg(count("*").alias("buyers"))
    rule_counts = rules.groupBy("product_key").agg(count("*").alias("targets"))
    counts = merge_on(["product_key"], [buyer_counts, rule_counts])
    return counts.agg(expr("ifnull(sum(buyers * targets), 0)")).first()[0]


def _mine_association_rules(lines: DataFrame) -> DataFrame:
    """Return ``product_key, suggested, confidence`` for rules with enough support and confidence."""
    baskets = Baskets(lines)
    smoothed_orders = col("orders") + PRIOR_ORDERS
    # Round down so floating-point error cannot exclude a pair exactly at the threshold.
    min_pair_count = floor(MIN_CONFIDENCE * smoothed_orders)
    pairs = materialize(baskets.frequent_pairs(MIN_BASKETS_TOGETHER, min_pair_count))
    directed_pairs = pairs.union(
        pairs.select("partner", "product_key", "orders_together")
    )
    confidence = col("orders_together") / smoothed_orders
    return (
        lookup(directed_pairs, baskets.orders, "product_key")
        .select(
            "product_key",
            col("partner").alias("suggested"),
            confidence.alias("confidence"),
        )
        .filter(col("confidence") >= MIN_CONFIDENCE)
    )


def _get_popular_candidates(
    customers: DataFrame, product_ranks: DataFrame
) -> DataFrame:
    """Return enough top-ranked products per customer to include ten they have not purchased."""
    max_rank = col("products") + SLOTS
    first_rank = col("first_rank")
    chunks = customers.withColumn(
        "first_rank", explode(sequence(lit(1), max_rank, lit(RANKS_PER_RUN)))
    ).repartition("customer_key", "first_rank")
    ranks = sequence(first_rank, least(first_rank + RANKS_PER_RUN - 1, max_rank))
    candidate_ranks = chunks.select(*customers.columns, explode(ranks).alias("rank"))
    return lookup(candidate_ranks, product_ranks, "rank", "inner").drop("rank")
