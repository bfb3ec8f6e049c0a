"""Exact product co-occurrence counts for orders of any size.

An ordinary order has a bounded number of lines, so enumerating its pairs has bounded fan-out. A
bulk order may contain much of the catalogue, so each operation has its own strategy to avoid
enumerating those pairs. Two costs remain if many bulk orders overlap irregularly: every frequent
pair must still be output, and counting partners takes a 64-bit word for each range of 64 keys that
a product co-occurs with in an order. This work is split into blocks and spread across the cluster.
"""

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.columns import stack
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.distinct import build_bitmap_words
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.sizing import get_shuffle_partitions, estimate_task_count
from tallyhouse.sources.scratch import materialize, write_scratch

MAX_ORDINARY_LINES = 256
# Products whose largest bulk orders, up to this many, are the same share a partner bitmap for them.
SHARED_ORDERS = 16
# Order batches are hash partitioned, so each task needs several to avoid skew.
BATCHES_PER_TASK = 16
# Tasks only stream edges, and more edges per task make map-side aggregation more effective.
EDGES_PER_TASK = 5_000_000

PAIR = ["product_key", "partner"]
LINE = ["order_id", "product_key"]
_WORD = ["_word", "_bits"]


class Baskets:
    """Market basket operations on order lines, which must be unique on ``order_id, product_key``."""

    def __init__(
        self, lines_df: DataFrame, max_ordinary_lines: int = MAX_ORDINARY_LINES
    ):
        self.lines = lines_df.select(*LINE)
        self._block_size = max_ordinary_lines
        order_sizes_df = self.lines.groupBy("order_id").agg(
            count("*").alias("order_size")
        )
        is_bulk = col("order_size") > max_ordinary_lines
        pair_count = when(~is_bulk, expr("order_size * (order_size - 1) div 2"))
        sizes_scratch = write_scratch(
            order_sizes_df, bulk=count_if(is_bulk), pairs=F.sum(pair_count)
        )
        self._ordinary_pairs: int = sizes_scratch.metrics["pairs"] or 0
        self._has_bulk = sizes_scratch.metrics["bulk"] > 0
        self._ordinary = self.lines
        if self._has_bulk:
            bulk_orders = write_scratch(sizes_scratch.rows.filter(is_bulk))
            self._ordinary = lookup(
                self.lines, bulk_orders.rows, "order_id", "left_anti"
            )
            largest_first = [desc("order_size"), "order_id"]
            ranked_orders_df = add_running_totals(
                bulk_orders.rows, largest_first, {"order_no": lit(1)}
            )
            bulk_lines_df = lookup(
                self.lines, materialize(ranked_orders_df), "order_id", "inner"
            )
            # ``place`` is the order's rank among the product's bulk orders, largest first.
            self._bulk = materialize(
                add_running_totals(
                    bulk_lines_df, ["order_no"], {"place": lit(1)}, ["product_key"]
                )
            )

    @cached_property
    def orders(self) -> DataFrame:
        """The number of ``orders`` per product."""
        return materialize(
            self.lines.groupBy("product_key").agg(count("*").alias("orders"))
        )

    def frequent_pairs(
        self, min_orders: int, min_support: Column | None = None
    ) -> DataFrame:
        """Return ``product_key < partner`` pairs with ``orders_together`` of at least ``min_orders``.

        ``min_support`` is an expression over a product's ``orders`` giving the number it must share
        with a partner. Pairs below that threshold for both products may be omitted.
        """
        pairs_df = self._ordinary_counts()
        if self._has_bulk:
            prefix_df = self._decisive_lines(lit(min_orders))
            probe_df = prefix_df
            if min_support is not None:
                probe_df = self._decisive_lines(greatest(lit(min_orders), min_support))
            pairs_df = self._with_bulk_counts(
                pairs_df, self._with_partners(probe_df, prefix_df)
            )
        return pairs_df.filter(col("orders_together") >= min_orders)

    def linked_groups(self, min_orders: int, min_percent: int) -> DataFrame:
        """Return the ``connected_components`` of products linked by shared orders.

        A link requires at least ``min_orders`` shared orders and ``min_percent`` of each product's
        orders. In a bulk order, each product is first tested against one pivot product. That
        connects most of them, so only those outside the order's largest group are tested against all.
        """

        def get_min_support(orders_sql: str) -> Column:
            return greatest(
                lit(min_orders), expr(f"({orders_sql} * {min_percent} + 99) div 100")
            )

        def build_links(counts_df: DataFrame) -> DataFrame:
            frequent_df = materialize(
                counts_df.filter(col("orders_together") >= min_orders)
            )
            min_support = greatest(
                get_min_support("orders"), get_min_support("partner_orders")
            )
            return (
                self.with_orders(frequent_df)
                .filter(col("orders_together") >= min_support)
                .select(PAIR)
            )

        if not self._has_bulk:
            return connected_components(build_links(self._ordinary_counts()))

        prefix_df = self._decisive_lines(get_min_support("orders"))
        # Pick the product most likely to link: lowest support threshold, then most orders.
        pivot = F.min(struct(get_min_support("orders"), -col("orders"), "product_key"))[
            "product_key"
        ]
        pivots_df = prefix_df.groupBy("order_id").agg(pivot.alias("partner"))
        ordinary_counts_df = self._ordinary_counts()
        first_pass_df = self._with_bulk_counts(
            ordinary_counts_df, lookup(prefix_df, pivots_df, "order_id")
        )
        components_df = materialize(
            connected_components(build_links(first_pass_df)).select("node", "component")
        )

        labelled_df = lookup(
            prefix_df, components_df.toDF("product_key", "group"), "product_key"
        )
        labelled_df = materialize(
            labelled_df.withColumn("group", coalesce("group", "product_key"))
        )
        group_sizes_df = labelled_df.groupBy("order_id", "group").count()
        largest_groups_df = group_sizes_df.groupBy("order_id").agg(
            F.max(struct("count", "group")).alias("largest")
        )
        remaining_df = lookup(labelled_df, largest_groups_df, "order_id").filter(
            "group != largest.group"
        )
        candidates_df = self._with_partners(
            remaining_df, labelled_df, "group", "orders"
        ).filter(
            (col("group") != col("partner_group"))
            & (
                least("orders", "partner_orders")
                >= get_min_support("greatest(orders, partner_orders)")
            )
        )
        # Pairs that also share an ordinary order were fully counted in the first pass.
        second_pass_df = self._with_bulk_counts(
            ordinary_counts_df.limit(0), candidates_df
        )
        return connected_components(build_links(second_pass_df).union(components_df))

    def with_orders(self, pairs: DataFrame) -> DataFrame:
        """Add both products' order counts to each pair, as ``orders`` and ``partner_orders``."""
        with_orders_df = lookup(pairs, self.orders, "product_key")
        partner_orders_df = self.orders.toDF("partner", "partner_orders")
        enriched_df = lookup(
            with_orders_df, partner_orders_df, "partner", keys_like=pairs
        )
        return enriched_df.select(*pairs.columns, "orders", "partner_orders")

    def partner_counts(self) -> DataFrame:
        """Return the number of ``partners`` and their ``total_weight`` per co-purchased product.

        A partner's weight is the number of shared orders. Partners in bulk orders are stored as
        bitmaps and merged with bitwise OR, once for all products with the same largest orders.
        """
        totals_df = self._edges.groupBy("product_key").agg(
            count("*").alias("partners"), F.sum("weight").alias("total_weight")
        )
        if not self._has_bulk:
            return totals_df

        def merge_bitmaps(bitmaps_df: DataFrame, key_col: str) -> DataFrame:
            return materialize(
                bitmaps_df.groupBy(key_col, "_word").agg(bit_or("_bits").alias("_bits"))
            )

        is_top_order = col("place") <= SHARED_ORDERS
        top_orders = self._bulk.filter(is_top_order).groupBy("product_key")
        top_orders = materialize(
            top_orders.agg(sort_array(collect_list("order_no")).alias("set"))
        )
        groups_df = materialize(
            top_orders.groupBy("set").agg(F.min("product_key").alias("kind"))
        )
        product_groups_df = materialize(
            lookup(top_orders, groups_df, "set").drop("set")
        )
        top_lines_df = self._bulk.filter(is_top_order).withColumnRenamed(
            "product_key", "kind"
        )

        order_bitmaps_df = materialize(
            build_bitmap_words(self._bulk, ["order_id"], "product_key")
        )
        group_bitmaps_df = merge_bitmaps(
            self._in_blocks(
                top_lines_df.join(groups_df, "kind", "left_semi"),
                order_bitmaps_df,
                _WORD,
            ),
            "kind",
        )
        other_bitmaps_df = self._in_blocks(
            self._bulk.filter(~is_top_order), order_bitmaps_df, _WORD
        )
        product_bitmaps_df = merge_bitmaps(
            stack(
                [
                    build_bitmap_words(self._edges, ["product_key"], "partner"),
                    other_bitmaps_df,
                ]
            ),
            PAIR[0],
        )
        joined_bitmaps_df = lookup(
            product_bitmaps_df, product_groups_df, "product_key"
        ).transform(
            lookup,
            group_bitmaps_df.withColumnRenamed("_bits", "known"),
            ["kind", "_word"],
        )
        group_counts_df = group_bitmaps_df.groupBy("kind").agg(
            expr("sum(bit_count(_bits)) - 1 AS partners")
        )
        partial_dfs = [
            lookup(product_groups_df, group_counts_df, "kind"),
            joined_bitmaps_df.withColumn(
                "partners", expr("bit_count(_bits & ~ifnull(known, 0))")
            ),
            totals_df.drop("partners"),
            self._bulk.withColumn("total_weight", col("order_size") - 1),
        ]
        sums = [F.sum(name).alias(name) for name in ("partners", "total_weight")]
        return stack(partial_dfs).groupBy("product_key").agg(*sums)

    def partner_sums(self, values_df: DataFrame) -> DataFrame:
        """Sum the ``value`` of each product's partners, weighted by the number of shared orders.

        A bulk order contributes its total value minus the product's own.

        Designed for iterative use. The edges stay persisted on executor disks until ``release`` is
        called, and the values are shuffled to them, because a broadcast would send the whole
        catalogue through the driver on every iteration.
        """
        partner_values_df = values_df.withColumnRenamed("product_key", "partner").hint(
            "shuffle_hash"
        )
        contributions_df = self._edges_by_partner.join(
            partner_values_df, "partner"
        ).select("product_key", (col("weight") * col("value")).alias("value"))
        if self._has_bulk:
            bulk_values_df = self._bulk.join(values_df.hint("merge"), "product_key")
            order_sums_df = bulk_values_df.groupBy("order_id").agg(
                F.sum("value").alias("order_sum")
            )
            bulk_contributions_df = lookup(
                bulk_values_df, order_sums_df, "order_id", keys_like=self._bulk
            ).select("product_key", (col("order_sum") - col("value")).alias("value"))
            contributions_df = contributions_df.unionByName(bulk_contributions_df)
        return contributions_df.groupBy("product_key").agg(
            F.sum("value").alias("value")
        )

    def release(self) -> None:
        """Unpersist the edges cached by ``partner_sums``."""
        if "_edges_by_partner" in vars(self):
            self._edges_by_partner.unpersist()
            del self._edges_by_partner

    @cached_property
    def _edges_by_partner(self) -> DataFrame:
        parallelism = self.lines.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, 2 * self._ordinary_pairs // EDGES_PER_TASK)
        edges_df = self._edges.repartition(num_partitions, "partner").persist(
            StorageLevel.DISK_ONLY
        )
        # Spark only uses a cache's partitioning once the cache is materialized.
        edges_df.count()
        return edges_df

    @cached_property
    def _edges(self) -> DataFrame:
        """Edges in both directions for pairs in ordinary orders, with the order count as ``weight``."""
        forward_edges_df = materialize(self._ordinary_counts().toDF(*PAIR, "weight"))
        return forward_edges_df.union(
            forward_edges_df.select("partner", "product_key", "weight")
        )

    def _ordinary_counts(self) -> DataFrame:
        """Count ``orders_together`` for each ``product_key < partner`` pair in ordinary orders.

        Most pairs occur once, so the partition count scales with the number of pairs. Each batch of
        orders is pre-aggregated within its partition, which reduces the shuffle for frequent pairs.
        """
        num_partitions = estimate_task_count(
            self.lines.sparkSession, self._ordinary_pairs
        )
        batch_id = pmod(xxhash64("order_id"), lit(BATCHES_PER_TASK * num_partitions))
        batched_df = self._ordinary.withColumn("batch", batch_id).repartition(
            num_partitions, "batch"
        )
        grouped_pairs = generate_basket_pairs(batched_df, "batch", "order_id").groupBy(
            "batch", *PAIR
        )
        return _sum_pair_counts(
            grouped_pairs.agg(count("*").alias("orders_together")), num_partitions
        )

    def _decisive_lines(self, min_support: Column) -> DataFrame:
        """Return the bulk lines needed to find all pairs sharing ``min_support`` bulk orders.

        Such a pair must share an order outside the ``min_support - 1`` largest of either product,
        so those lines are dropped, which also prunes products with too few orders. This is prefix
        filtering, as in Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
        Cleaning" (2006).
        """
        with_orders_df = lookup(self._bulk, self.orders, "product_key")
        return materialize(
            with_orders_df.filter(col("place") >= min_support).select(*LINE, "orders")
        )

    def _with_partners(
        self, probe_df: DataFrame, lines_df: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Join each row of ``probe_df`` to every ``partner`` in the same order in ``lines_df``."""
        renames = {"product_key": "partner"} | {
            name: f"partner_{name}" for name in extra_cols
        }
        return self._in_blocks(
            probe_df, lines_df.withColumnsRenamed(renames), list(renames.values())
        )

    def _in_blocks(
        self, probe_df: DataFrame, items_df: DataFrame, columns: list[str]
    ) -> DataFrame:
        """Join ``probe_df`` to the given ``columns`` of ``items_df`` on ``order_id``.

        Each order's items are hashed into blocks about the size of an ordinary order. Rows are
        repartitioned by block before the fan-out, so no task has to process a whole bulk order.
        """
        block_count = ceil(count("*") / self._block_size).alias("blocks")
        block_counts_df = materialize(items_df.groupBy("order_id").agg(block_count))
        blocks_df = (
            lookup(items_df, block_counts_df, "order_id")
            .groupBy("order_id", pmod(xxhash64(columns[0]), "blocks").alias("block"))
            .agg(collect_list(struct(*columns)).alias("items"))
        )
        return (
            lookup(probe_df, block_counts_df, "order_id", "inner")
            .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
            .repartition(
                get_shuffle_partitions(items_df.sparkSession), "order_id", "block"
            )
            .join(blocks_df, ["order_id", "block"])
            .select(*probe_df.columns, inline("items"))
        )

    def _with_bulk_counts(self, counts_df: DataFrame, suspects: DataFrame) -> DataFrame:
        """Add bulk order counts for the pairs in ``counts_df`` and the candidates in ``suspects``.

        Each product's bulk orders form a bitmap of 64-bit words; bitwise AND gives the shared ones.
        """
        candidates_df = suspects.filter("product_key != partner").select(
            least(*PAIR).alias(PAIR[0]), greatest(*PAIR).alias(PAIR[1])
        )
        num_partitions = estimate_task_count(
            counts_df.sparkSession, self._ordinary_pairs + candidates_df.count()
        )
        pairs_df = materialize(
            _sum_pair_counts(stack([counts_df, candidates_df]), num_partitions)
        )
        bitmaps_df = materialize(
            build_bitmap_words(self._bulk, ["product_key"], "order_no")
        )
        partner_bitmaps_df = bitmaps_df.toDF("partner", "_word", "partner_bits")
        bulk_counts_df = (
            lookup(pairs_df.select(*PAIR), bitmaps_df, "product_key", "inner")
            .transform(lookup, partner_bitmaps_df, ["partner", "_word"], "inner")
            .selectExpr(*PAIR, "bit_count(_bits & partner_bits) AS orders_together")
        )
        return _sum_pair_counts(stack([pairs_df, bulk_counts_df]), num_partitions)


def generate_basket_pairs(lines_df: DataFrame, *basket_cols: str) -> DataFrame:
    """Return one row per ``product_key < partner`` pair per basket. Basket size must be bounded."""
    later_products = F.slice("products", col("position") + 2, size("products"))
    return (
        lines_df.groupBy(*basket_cols)
        .agg(sort_array(collect_list("product_key")).alias("products"))
        .select(
            *basket_cols,
            "products",
            posexplode("products").alias("position", "product_key"),
        )
        .select(*basket_cols, "product_key", explode(later_products).alias("partner"))
    )


def _sum_pair_counts(counts: DataFrame, num_partitions: int) -> DataFrame:
    """Sum ``orders_together`` for each product pair."""
    orders_together = F.sum("orders_together").alias("orders_together")
    return counts.repartition(num_partitions, *PAIR).groupBy(*PAIR).agg(orders_together)
