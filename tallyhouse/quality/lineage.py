"""Trace source order lines through silver to the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from tallyhouse.operators.cleansing import cleanse_orders
from tallyhouse.operators.columns import stack
from tallyhouse.operators.joins import lookup, prefilter_by_ids
from tallyhouse.plans.gold import DIMENSIONS
from tallyhouse.plans.jobs import run_backlog
from tallyhouse.schemas import FACT_ORDERS, GOLD_AMOUNT, ORDER_VALUES
from tallyhouse.sources.datasets import read_backlog
from tallyhouse.sources.tables import Span
from tallyhouse.sources.warehouse import Warehouse

_LINE = ["order_id", "product_id"]
_CONTENT = ["customer_id", *ORDER_VALUES.names]


def source_to_star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and report which order lines are missing or stale in the fact table."""
    warehouse = Warehouse.temporary(spark)
    backlog = read_backlog(spark, data_dir)
    warehouse.clone_star(data_dir)
    deliveries = run_backlog(warehouse, backlog)
    span = Span.covering([delivery["orders"].span for delivery in deliveries.values()])
    return trace_order_lines(warehouse, backlog["orders"], span)


def trace_order_lines(
    warehouse: Warehouse, orders: DataFrame, span: Span | None = None
) -> DataFrame:
    """Return the load status of each (order, product) pair in the bronze ``orders``.

    Each line is compared with its latest valid source row, with ties within a delivery broken by
    the greatest values. A row is valid if it passes type conversion and has a customer id.
    ``status`` is UNREADABLE if there is no valid row, NOT_LOADED if the line is in neither silver
    nor the fact table, STUCK_IN_SILVER if it is only in silver, and otherwise DIFFERS or MATCHED,
    with amounts compared to the cent.

    The warehouse is not modified. Pass the order id range as ``span`` to save a scan of ``orders``.
    """
    span = span or Span(*orders.agg(*Span.of("order_id")).first())
    is_valid = col("converted") & isnotnull("customer_id")
    version = when(is_valid, struct("delivery_no", *_CONTENT)).alias("sent")
    source_df = cleanse_orders(orders.dropna(subset=_LINE)).select(
        *_LINE, "delivery_no", version
    )

    silver_df = warehouse.silver["orders"].read_range("order_id", orders, span)
    fact_df = warehouse.gold["fact_orders"].read_range("order_id", orders, span)
    # One late correction can widen the id range to many historical orders that are in no delivery.
    lines_df = prefilter_by_ids(fact_df, orders, "order_id")
    keys = [dimension.surrogate_key for dimension in DIMENSIONS]
    for dimension, key in zip(DIMENSIONS, keys):
        lines_df = lookup(
            lines_df,
            dimension.keys_in(warehouse),
            key,
            keys_like=fact_df,
            probe_with=keys,
        )
    target_df = lines_df.select(*_LINE, struct(*_CONTENT).alias("stored"))

    # One groupBy replaces two joins, and partial aggregation reduces hot keys before the shuffle.
    lineage_df = (
        stack(
            [
                source_df,
                silver_df.select(*_LINE, lit(True).alias("in_silver")),
                target_df,
            ]
        )
        .groupBy(*_LINE)
        .agg(
            count("delivery_no").alias("rows_sent"),
            count("in_silver").alias("silver_rows"),
            *(F.max(name).alias(name) for name in ("sent", "stored")),
        )
    )
    status = (
        when(isnull("sent"), "UNREADABLE")
        .when(isnull("stored") & (col("silver_rows") == 0), "NOT_LOADED")
        .when(isnull("stored"), "STUCK_IN_SILVER")
        .when(
            _build_comparison_struct("sent") != _build_comparison_struct("stored"),
            "DIFFERS",
        )
        .otherwise("MATCHED")
    )
    amount_cols = (
        col(struct_col)[amount].cast(GOLD_AMOUNT).alias(f"{prefix}_{amount}")
        for amount in ("net_sales", "profit")
        for prefix, struct_col in (("source", "sent"), ("fact", "stored"))
    )
    last_delivery = col("sent.delivery_no").alias("last_delivery")
    return lineage_df.filter("rows_sent > 0").select(
        *_LINE, last_delivery, status.alias("status"), "silver_rows", *amount_cols
    )


def _build_comparison_struct(row: str) -> Column:
    """Build a struct of a line's values in the fact table's types, for null-safe comparison."""
    values = (
        col(row)[n].cast(FACT_ORDERS[n].dataType).alias(n) for n in ORDER_VALUES.names
    )
    return struct(col(row)["customer_id"].alias("customer_id"), *values)
