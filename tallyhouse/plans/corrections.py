"""Upsert corrected order lines into the fact table.

The regular load is insert-only, so it ignores corrections to the profit, date or quantity of an
existing line. This load applies those corrections.
"""

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.changes import greatest_per_key
from tallyhouse.operators.cleansing import cleanse_orders
from tallyhouse.operators.columns import conform
from tallyhouse.operators.merging import merge_into
from tallyhouse.plans.audited import RowCounts, StepRun
from tallyhouse.plans.gold import silver_version, with_surrogate_keys
from tallyhouse.plans.jobs import run_fact_load
from tallyhouse.schemas import FACT_GRAIN, FACT_ORDERS, FACT_VALUES, required_columns
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.warehouse import Warehouse


def fact_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending orders into a copy of the fact table and return it with ``merge_action``."""
    warehouse = Warehouse.temporary(spark)
    warehouse.clone_star(data_dir)
    return merge_corrections(warehouse, read_table(spark, data_dir, "raw_orders"))


def merge_corrections(
    warehouse: Warehouse, orders: DataFrame | None = None
) -> DataFrame:
    """Atomically upsert the latest valid version of each line in ``orders`` into the fact table.

    ``orders`` holds bronze rows with a ``delivery_no`` and defaults to the bronze table. The merge
    is idempotent. Returns the merged fact table with ``merge_action`` INSERTED, UPDATED or KEPT.
    """
    load = partial(
        _merge_corrections,
        warehouse,
        warehouse.read("raw_orders") if orders is None else orders,
    )
    return run_fact_load(warehouse, "correct", load)


def get_latest_fact_rows(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return the most recently delivered valid fact row for each order and product.

    Ties within a delivery are broken by the greatest values, so row order does not matter.
    """
    keyed_df = cleanse_orders(with_surrogate_keys(orders, warehouse))
    valid_df = keyed_df.dropna(subset=required_columns(FACT_ORDERS))
    versions_df = conform(valid_df, FACT_ORDERS, "delivery_no")
    return greatest_per_key(
        versions_df, FACT_GRAIN, ["delivery_no", *FACT_VALUES]
    ).drop("delivery_no")


def _merge_corrections(
    warehouse: Warehouse, orders: DataFrame, run: StepRun
) -> DataFrame:
    latest_df = get_latest_fact_rows(warehouse, orders)
    metadata = {"silver_version": silver_version(run.target)}
    result = merge_into(
        run.target, latest_df, FACT_GRAIN, operator.ne, keys_like=orders, **metadata
    )
    run.counts = RowCounts(
        None, result.updated + result.inserted, result.updated, result.inserted
    )
    return result.rows
