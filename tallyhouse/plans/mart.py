"""A materialized summary of monthly sales by country and category, refreshed incrementally.

The summary records which versions of the three gold tables it reflects. A refresh subtracts the
changed lines' contributions at those versions and adds their current contributions. A line has
changed if it is new or rewritten, or if its customer's country or product's category has changed.
Each line carries its previous attributes, so one pass over the changed lines gives both amounts.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.measures import PERIODS, build_scaled_sums
from tallyhouse.operators.columns import conform, stack
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.jobs import run_backlog
from tallyhouse.schemas import GOLD, MONTHLY_SALES
from tallyhouse.sources.datasets import read_backlog
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, write_scratch
from tallyhouse.sources.warehouse import Warehouse

# The attribute of each dimension that the summary groups by.
_DIMENSION_ATTRIBUTES = {"dim_customers": "country", "dim_products": "category"}
_GRAIN = ["order_month", *_DIMENSION_ATTRIBUTES.values()]
_MEASURE_COLUMNS = [name for name in MONTHLY_SALES.names if name not in _GRAIN]
# The fact columns used to compute the summary.
_DIMENSION_KEYS = ["customer_key", "product_key"]
_AMOUNT_COLUMNS = ["gross_sales", "net_sales", "profit"]
# Values of ``change``: a line's effect on the fact row count since the last refresh.
_ADDED, _KEPT, _REMOVED = 1, 0, -1

# The data directories of each gold table at a point in time.
Snapshot = Mapping[str, list[str]]


def sales_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the monthly sales summary after each pending delivery is loaded."""
    warehouse = Warehouse.temporary(spark)
    warehouse.clone_star(data_dir)
    refresh_monthly_sales(warehouse)

    def read_summary(delivery_no: int) -> DataFrame:
        return warehouse.monthly_sales.read().select(
            lit(delivery_no).alias("delivery_no"), "*"
        )

    def refresh_and_snapshot(delivery_no: int) -> None:
        refresh_monthly_sales(warehouse)
        snapshot_dfs.append(read_summary(delivery_no))

    snapshot_dfs = [read_summary(0).limit(0)]
    run_backlog(
        warehouse, read_backlog(spark, data_dir), after_delivery=refresh_and_snapshot
    )
    return stack(snapshot_dfs)


def refresh_monthly_sales(warehouse: Warehouse) -> None:
    """Atomically refresh the summary from the star schema. No data is read if it is up to date.

    The summary is fully rebuilt on the first run, and whenever superseded directories needed for
    the incremental comparison have been deleted.
    """
    summary = warehouse.monthly_sales
    gold = warehouse.gold
    versions = {name: table.current.number for name, table in gold.items()}
    if summary.current.note == versions:
        return
    current = {name: table.current.paths for name, table in gold.items()}
    previous = {
        name: gold[name].version(number).paths
        for name, number in summary.current.note.items()
    }
    replaced_paths = [
        path
        for name, paths in previous.items()
        for path in set(paths) - set(current[name])
    ]

    if previous and all(
        Folder(warehouse.spark, path).exists() for path in replaced_paths
    ):
        aggregate_dfs = [
            summary.read(),
            _aggregate_deltas(
                warehouse, _get_changed_lines(warehouse, previous, current), current
            ),
        ]
    else:
        aggregate_dfs = [
            _aggregate_deltas(
                warehouse, _lines(warehouse, current["fact_orders"], _ADDED), current
            )
        ]
    totals_df = (
        stack(aggregate_dfs)
        .groupBy(*_GRAIN)
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
    )
    with summary.stage(
        conform(totals_df.filter("total_lines > 0"), summary.schema)
    ) as staged:
        summary.replace(staged, **versions)


def _get_changed_lines(
    warehouse: Warehouse, previous: Snapshot, current: Snapshot
) -> DataFrame:
    """Return each added, removed or reclassified line once."""
    previous_paths = set(previous["fact_orders"])
    current_paths = set(current["fact_orders"])
    retained_df = _lines(warehouse, previous_paths & current_paths, _KEPT)
    removed_df = _lines(warehouse, previous_paths - current_paths, _REMOVED)
    added_df = _lines(warehouse, current_paths - previous_paths, _ADDED)
    return stack(
        [
            _get_removed_or_reclassified_lines(
                warehouse, retained_df.union(removed_df), previous, current
            ),
            added_df,
        ]
    )


def _get_removed_or_reclassified_lines(
    warehouse: Warehouse, lines_df: DataFrame, previous: Snapshot, current: Snapshot
) -> DataFrame:
    """Return lines that were removed or changed country or category, with the previous values.

    Retained lines are not read if neither attribute changed for any dimension member.
    """
    flagged_df = lines_df
    is_changed = col("change") == _REMOVED
    for name, attribute in _DIMENSION_ATTRIBUTES.items():
        if previous[name] == current[name]:
            continue
        current_df = _read_dimension_attribute(warehouse, name, current)
        previous_df = _read_dimension_attribute(warehouse, name, previous)
        join_key = current_df.columns[0]
        previous_column = f"former_{attribute}"
        joined_df = current_df.join(
            previous_df.toDF(join_key, previous_column), join_key, "left"
        )
        changed = write_scratch(
            joined_df.filter(f"{attribute} IS DISTINCT FROM {previous_column}").select(
                join_key, previous_column
            )
        )
        if changed.count:
            flags_df = changed.rows.withColumn(f"new_{attribute}", lit(True))
            flagged_df = lookup(
                flagged_df,
                flags_df,
                join_key,
                keys_like=lines_df,
                probe_with=_DIMENSION_KEYS,
            )
            is_changed |= col(f"new_{attribute}")
    return (
        lines_df.filter(is_changed)
        if flagged_df is lines_df
        else materialize(flagged_df.filter(is_changed))
    )


def _aggregate_deltas(
    warehouse: Warehouse, lines_df: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Sum signed deltas that add lines to current groups and subtract them from previous ones."""
    enriched_df = lines_df.withColumn("order_month", expr(PERIODS["month_start"]))
    for name in _DIMENSION_ATTRIBUTES:
        dimension_df = _read_dimension_attribute(warehouse, name, snapshot)
        enriched_df = lookup(
            enriched_df,
            dimension_df,
            dimension_df.columns[0],
            keys_like=lines_df,
            probe_with=_DIMENSION_KEYS,
        )
    signs = expr(
        f"explode(if(change = {_KEPT}, array({_ADDED}, {_REMOVED}), array(change)))"
    )
    effective_attributes = {
        attribute: expr(
            f"if(sign < 0 AND new_{attribute}, former_{attribute}, {attribute})"
        )
        for attribute in _DIMENSION_ATTRIBUTES.values()
        if f"new_{attribute}" in lines_df.columns
    }
    totals = build_scaled_sums(
        *(f"total_{name}" for name in ("quantity", *_AMOUNT_COLUMNS))
    )
    return (
        enriched_df.withColumn("sign", signs)
        .withColumns(effective_attributes)
        .withColumn("quantity", expr("sign * bigint(quantity)"))
        .withColumns(
            {name: expr(f"if(sign < 0, -{name}, {name})") for name in _AMOUNT_COLUMNS}
        )
        .groupBy(*_GRAIN)
        .agg(F.sum("sign").alias("total_lines"), *totals)
    )


def _lines(warehouse: Warehouse, paths: Iterable[str], change: int) -> DataFrame:
    lines_df = warehouse.gold["fact_orders"].read(sorted(paths))
    return lines_df.select(
        *_DIMENSION_KEYS,
        "order_date",
        "quantity",
        *_AMOUNT_COLUMNS,
        lit(change).alias("change"),
    )


def _read_dimension_attribute(
    warehouse: Warehouse, dimension: str, snapshot: Snapshot
) -> DataFrame:
    dimension_df = warehouse.gold[dimension].read(snapshot[dimension])
    return dimension_df.select(
        GOLD[dimension].names[0], _DIMENSION_ATTRIBUTES[dimension]
    )
