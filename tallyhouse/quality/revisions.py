"""Classify changes to order lines that the source resends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, expr, lag, struct

from tallyhouse.operators.changes import greatest_per_key
from tallyhouse.quality.deliveries import read_cleansed
from tallyhouse.schemas import ORDER_IDS, ORDER_VALUES, TOTAL

_LINE_KEY = ["order_id", "product_id"]
_COMPARED_COLUMNS = ["customer_id", *ORDER_VALUES.names]


def order_line_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's new, unchanged and revised order lines against their previous version.

    The regular load ignores a corrected line (only dates or amounts differ). A reissued line
    (quantity or customer differs) is stored twice in silver. Neither updates the fact table, so
    ``profit_change`` shows the impact that merging the corrections would have.

    Rows that lack an id or fail type conversion are excluded. Lines are deduplicated within each
    delivery, keeping the row with the greatest values.
    """
    valid_df = (
        read_cleansed(spark, data_dir, "orders")
        .filter("converted")
        .dropna(subset=ORDER_IDS)
    )
    versions_df = greatest_per_key(
        valid_df, [*_LINE_KEY, "delivery_no"], _COMPARED_COLUMNS
    )
    # After deduplication, each window partition has at most one row per delivery.
    previous_version = lag("sent").over(
        Window.partitionBy(*_LINE_KEY).orderBy("delivery_no")
    )
    revision_expr = """CASE
        WHEN before IS NULL THEN 'new'
        WHEN before = sent THEN 'unchanged'
        WHEN before.customer_id = customer_id AND before.quantity <=> quantity THEN 'corrected'
        ELSE 'reissued' END"""
    return (
        versions_df.withColumn("sent", struct(*_COMPARED_COLUMNS))
        .withColumn("before", previous_version)
        .withColumn("revision", expr(revision_expr))
        .groupBy("delivery_no")
        .agg(
            count("*").alias("total_lines"),
            *(
                count_if(col("revision") == revision_type).alias(
                    f"{revision_type}_lines"
                )
                for revision_type in ("new", "unchanged", "corrected", "reissued")
            ),
            expr("ifnull(sum(profit - before.profit), 0)")
            .cast(TOTAL)
            .alias("profit_change"),
        )
    )
