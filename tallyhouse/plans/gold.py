"""Gold layer: a star schema of SCD Type 1 dimensions with stable keys and an append-only fact.

Parquet enforces no constraints, so every load validates its staged delta before publishing it.
Rejected rows are picked up again by the next run.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from tallyhouse import schemas
from tallyhouse.operators import changes
from tallyhouse.operators.checks import count_violations, row_check_metrics
from tallyhouse.operators.columns import conform
from tallyhouse.operators.joins import lookup, match_shared_ids
from tallyhouse.operators.ordered import assign_keys, cluster_by_keys
from tallyhouse.plans.audited import Step, StepRun
from tallyhouse.plans.errors import ErrorNumber, LoadRefused
from tallyhouse.quality import rules
from tallyhouse.schemas import CREATE_DATE, FACT_GRAIN, ROW_HASH
from tallyhouse.sources.tables import Span, VersionedTable
from tallyhouse.sources.warehouse import Warehouse

FIRST_KEY = 101
# Loads that span several files are clustered by order id. Later loads can then skip most of those
# files, and reports can read all lines of an order in one task.
MIN_LINES_TO_CLUSTER = 10_000_000


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's table, silver source, keys and the change types to apply."""

    table: str
    entity: str
    surrogate_key: str
    business_key: str
    applied: tuple[str, ...]

    @property
    def attributes(self) -> list[str]:
        return [
            name
            for name in schemas.BRONZE[self.entity].names
            if name != self.business_key
        ]

    def keys_in(self, warehouse: Warehouse) -> DataFrame:
        """Return the business key and surrogate key of each existing dimension member."""
        return (
            warehouse.gold[self.table]
            .read()
            .select(self.business_key, self.surrogate_key)
        )


CUSTOMERS = DimensionSpec(
    "dim_customers",
    "customers",
    "customer_key",
    "customer_id",
    applied=(changes.NEW, changes.CHANGED, changes.NULLS_CHANGED),
)
# All product attributes are required, so a change that only nulls attributes is not applied.
PRODUCTS = DimensionSpec(
    "dim_products",
    "products",
    "product_key",
    "product_id",
    applied=(changes.NEW, changes.CHANGED),
)
DIMENSIONS = (CUSTOMERS, PRODUCTS)


def build_dimension_steps(
    warehouse: Warehouse, tables: Collection[str] = schemas.GOLD
) -> list[Step]:
    """Build the load steps for the dimensions in ``tables``."""
    return [
        Step(
            "gold",
            dimension.table,
            warehouse.gold[dimension.table],
            f"silver.{dimension.entity}",
            partial(load_dimension, dimension, warehouse.silver[dimension.entity]),
        )
        for dimension in DIMENSIONS
        if dimension.table in tables
    ]


def build_fact_step(warehouse: Warehouse) -> Step:
    """Build the fact load step, which must run after both dimension loads."""
    fact = warehouse.gold["fact_orders"]
    return Step(
        "gold", "fact_orders", fact, "silver.orders", partial(load_fact, warehouse)
    )


def load_dimension(
    dimension: DimensionSpec, source: VersionedTable, run: StepRun
) -> None:
    """Upsert dimension members, assigning new ones the next surrogate keys in business key order.

    A load that applies every change records the silver version, so that it is not compared again.
    """
    target = run.target
    existing_df = run.target.read()
    key = dimension.surrogate_key
    source_version = source.current
    run.counts.rows_in_source = source_version.row_count
    if silver_version(target) == source_version.number:
        run.counts.rows_to_load = 0
        return

    changes_df = changes.compare_members(
        source.read(),
        existing_df,
        dimension.business_key,
        dimension.attributes,
        key,
        unique=True,
    ).filter(col("change") != changes.UNCHANGED)
    is_applied = f"change IN {dimension.applied}"
    is_new = col("change") == changes.NEW
    is_update = expr(is_applied) & ~is_new
    constraints = rules.CONSTRAINTS[dimension.entity]
    with target.stage(
        conform(changes_df, target.schema, "change"),
        inserted=count_if(is_new),
        updated=count_if(is_update),
        checks=row_check_metrics(constraints, is_applied),
    ) as delta:
        run.counts.rows_to_load = delta.count
        inserted = delta.metrics["inserted"]
        updated = delta.metrics["updated"]
        if not inserted and not updated:
            return
        _enforce_constraints(
            count_violations(
                delta.rows, constraints, delta.metrics["checks"], is_applied
            )
        )

        members_df = conform(delta.rows.filter(is_update), target.schema)
        if inserted:
            max_key = existing_df.selectExpr(
                f"ifnull(max({key}), {FIRST_KEY - 1})"
            ).scalar()
            inserts_df = assign_keys(
                delta.rows.filter(is_new), key, max_key, dimension.business_key
            )
            members_df = members_df.unionByName(conform(inserts_df, target.schema))
        if updated:
            members_df = changes.upsert(existing_df, members_df, [key])
        metadata = (
            {"silver_version": source_version.number}
            if inserted + updated == delta.count
            else {}
        )
        with target.stage(members_df) as staged:
            run.publish(
                staged,
                replace_all=updated > 0,
                inserted=inserted,
                updated=updated,
                **metadata,
            )


def load_fact(warehouse: Warehouse, run: StepRun) -> None:
    """Atomically insert the silver lines whose (order, product) key is not in the fact table.

    Silver orders are append-only, and a successful load leaves none missing from the fact table,
    so only the lines appended since the last successful load need to be read.
    """
    target = run.target
    source = warehouse.silver["orders"]
    source_version = source.current
    run.counts.rows_in_source = source_version.row_count

    loaded_paths = set(source.version(silver_version(target)).paths)
    if loaded_paths == set(source_version.paths):
        run.counts.rows_to_load = 0
        return

    def get_new_lines(lines_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        keyed_df = with_surrogate_keys(lines_df, warehouse, keys_like=pending_df)
        return changes.absent_from(keyed_df, existing_df, FACT_GRAIN)

    appended_paths = [path for path in source_version.paths if path not in loaded_paths]
    pending_df = source.read(appended_paths).drop(ROW_HASH, CREATE_DATE)
    order_id_range = _get_order_id_range_since(source, silver_version(target))
    existing_keys_df = target.read_range("order_id", pending_df, order_id_range).select(
        *FACT_GRAIN
    )
    new_lines_df = match_shared_ids(
        pending_df, existing_keys_df, "order_id", get_new_lines, mostly_new=True
    )
    inserts_df = conform(new_lines_df, target.schema, "customer_id", "product_id")
    constraints = [*rules.CONSTRAINTS["orders"], *rules.FOREIGN_KEYS]
    with target.stage(inserts_df, checks=row_check_metrics(constraints)) as delta:
        run.counts.rows_to_load = delta.count
        if not delta.count:
            return
        _enforce_constraints(
            count_violations(delta.rows, constraints, delta.metrics["checks"])
        )
        append = partial(
            run.publish, replace_all=False, silver_version=source_version.number
        )
        if delta.count < MIN_LINES_TO_CLUSTER:
            append(delta, inserted=delta.count)
            return
        with target.stage(
            cluster_by_keys(conform(delta.rows, target.schema), *FACT_GRAIN)
        ) as clustered:
            append(clustered, inserted=delta.count)


def with_surrogate_keys(
    lines_df: DataFrame, warehouse: Warehouse, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the customer and product surrogate keys to each line, or null for an unknown id."""
    lookup_options = {
        "keys_like": lines_df if keys_like is None else keys_like,
        "probe_with": [dimension.business_key for dimension in DIMENSIONS],
    }
    keyed_df = lookup(
        lines_df, PRODUCTS.keys_in(warehouse), "product_id", **lookup_options
    )
    return lookup(
        keyed_df, CUSTOMERS.keys_in(warehouse), "customer_id", **lookup_options
    )


def silver_version(target: VersionedTable) -> int:
    """Return the silver version known to be fully loaded into the gold table."""
    return target.current.note.get("silver_version", 0)


def _get_order_id_range_since(orders: VersionedTable, version: int) -> Span | None:
    """Return the order id range appended after ``version``, if every append recorded its range."""
    version_numbers = range(version + 1, orders.current.number + 1)
    id_ranges = [
        orders.version(number).note.get("order_ids") for number in version_numbers
    ]
    return (
        Span.covering([Span(*bounds) for bounds in id_ranges])
        if all(id_ranges)
        else None
    )


def _enforce_constraints(violation_counts: Mapping[str, int]) -> None:
    if violations := {name: count for name, count in violation_counts.items() if count}:
        error_number = (
            ErrorNumber.KEY_REPEATED
            if "UNIQUE" in violations
            else ErrorNumber.VALUE_REQUIRED
        )
        details = ", ".join(f"{name} by {count}" for name, count in violations.items())
        raise LoadRefused(
            error_number, f"Constraints would be broken: {details} of the rows."
        )
