"""Load valid order lines into the fact table and quarantine invalid ones.

The regular load rejects the whole batch if any line is invalid. Use this load when the valid lines
cannot wait for the source to be corrected.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.logic import any_null
from tallyhouse.operators.cleansing import cleanse_orders
from tallyhouse.operators.columns import conform
from tallyhouse.operators.joins import apply_join_hint, lookup
from tallyhouse.plans.audited import StepRun
from tallyhouse.plans.gold import CUSTOMERS, PRODUCTS, silver_version
from tallyhouse.plans.jobs import run_fact_load
from tallyhouse.quality.rules import REQUIRED_ORDER_COLUMNS
from tallyhouse.schemas import FACT_GRAIN, FACT_ORDERS, FACT_VALUES, ORDER_IDS, ORDERS
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.scratch import WriteResult, partition_of, write_scratch
from tallyhouse.sources.tables import VersionedTable
from tallyhouse.sources.warehouse import Warehouse


def fact_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending orders into a copy of the star schema and return each row's outcome."""
    warehouse = Warehouse.temporary(spark)
    warehouse.clone_star(data_dir)
    return load_with_quarantine(warehouse, read_table(spark, data_dir, "raw_orders"))


def load_with_quarantine(
    warehouse: Warehouse, orders: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and append new, valid lines to the fact table, and quarantine invalid rows.

    ``orders`` holds bronze rows with a ``delivery_no`` and defaults to the bronze table. Returns
    the ids and ``outcome`` of every row: its quarantine reason, ALREADY_LOADED, LOADED, or REPEAT
    for a duplicate of a loaded row.

    Quarantined rows keep their raw values. Reloading a delivery, for example after its missing
    customers have arrived, replaces only that delivery's quarantined rows. An unnumbered delivery
    (``delivery_no`` 0) is identified by a checksum of its content.
    """
    load = partial(
        _load_with_quarantine,
        warehouse,
        warehouse.read("raw_orders") if orders is None else orders,
    )
    return run_fact_load(warehouse, "salvage", load)


def _load_with_quarantine(
    warehouse: Warehouse, orders: DataFrame, run: StepRun
) -> DataFrame:
    validated = write_scratch(
        _validate_orders(warehouse, orders),
        deliveries=collect_set("delivery_no"),
        unnumbered=F.sum(when(col("delivery_no") == 0, col("checksum"))),
    )
    validated_df, run.counts.rows_in_source = validated.rows, validated.count
    _write_quarantine(validated, warehouse.quarantine)

    # Deduplicate on the fact grain, preferring the earliest delivery, then the lowest customer id.
    deduplicated_df = (
        validated_df.filter(isnull("reason") & isnull("is_stored"))
        .groupBy(*FACT_GRAIN)
        .agg(
            F.min(struct("delivery_no", "customer_id", *FACT_VALUES, "row_id")).alias(
                "first"
            )
        )
        .select(*FACT_GRAIN, "first.*")
    )
    with run.target.stage(conform(deduplicated_df, FACT_ORDERS, "row_id")) as staged:
        run.counts.rows_to_load = staged.count
        loaded_flags_df = staged.rows.select("row_id", lit(True).alias("is_loaded"))
        if staged.count:
            metadata = {"silver_version": silver_version(run.target)}
            run.publish(staged, replace_all=False, inserted=staged.count, **metadata)
        else:
            # The staging directory is about to be deleted; limit(0) stops Spark from reading it.
            loaded_flags_df = loaded_flags_df.limit(0)

    outcome = coalesce(
        "reason",
        when(col("is_stored"), "ALREADY_LOADED").when(col("is_loaded"), "LOADED"),
        lit("REPEAT"),
    )
    return validated_df.join(apply_join_hint(loaded_flags_df), "row_id", "left").select(
        "delivery_no", *ORDER_IDS, outcome.alias("outcome")
    )


def _write_quarantine(validated: WriteResult, quarantine: VersionedTable) -> None:
    """Overwrite each validated delivery's quarantine partition with its invalid rows."""
    unnumbered_partition = f"unnumbered_{validated.metrics['unnumbered']}"
    partition_names = {
        str(number) if number else unnumbered_partition
        for number in validated.metrics["deliveries"]
    }
    existing_paths = quarantine.current.paths
    stale_paths = [
        path for path in existing_paths if partition_of(path) in partition_names
    ]
    invalid_df = validated.rows.filter("reason IS NOT NULL").select(
        "sent.*", "delivery_no", "reason"
    )
    partition = expr(
        f"if(delivery_no = 0, '{unnumbered_partition}', string(delivery_no))"
    )
    with quarantine.stage(invalid_df, partition) as staged:
        if stale_paths:
            retained_paths = [
                path for path in existing_paths if path not in stale_paths
            ]
            row_count_delta = staged.count - quarantine.read(stale_paths).count()
            quarantine.replace_all_but(retained_paths, staged, row_count_delta)
        elif staged.count:
            quarantine.append(staged)


def _validate_orders(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Cleanse each row and add its surrogate keys and ``row_id, checksum, reason, is_stored``."""
    fact_df = warehouse.gold["fact_orders"].read_range("order_id", orders)
    existing_keys_df = fact_df.select(*FACT_GRAIN, lit(True).alias("is_stored"))
    keyed_df = (
        lookup(orders, PRODUCTS.keys_in(warehouse), "product_id")
        .transform(lookup, existing_keys_df, FACT_GRAIN)
        .transform(
            lookup, CUSTOMERS.keys_in(warehouse), "customer_id", keys_like=orders
        )
    )
    reason = (
        when(expr(any_null(ORDER_IDS)), "NULL_ID")
        .when(~col("converted"), "UNREADABLE")
        .when(expr(any_null(REQUIRED_ORDER_COLUMNS)), "NULL_VALUE")
        .when(isnull("customer_key"), "UNKNOWN_CUSTOMER")
        .when(isnull("product_key"), "UNKNOWN_PRODUCT")
    )
    return (
        cleanse_orders(keyed_df.withColumn("sent", struct(*ORDERS.names)))
        .withColumns(
            {"reason": reason, "checksum": xxhash64("sent").cast("decimal(20)")}
        )
        .withColumn("sent", when(col("reason").isNotNull(), col("sent")))
        .withColumn("row_id", monotonically_increasing_id())
    )
