"""Silver layer: cleansed rows. Each load stages, validates and applies the new or changed rows.

Customers and products are upserted without history (SCD Type 1). Order lines are append-only.
Checks run only on the delta, so a duplicate key passes if one copy is already stored; the reports
in ``tallyhouse.quality.deliveries`` check whole deliveries.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_if, expr, struct

from tallyhouse import schemas
from tallyhouse.functions.text import row_hash
from tallyhouse.operators.changes import hash_delta, upsert
from tallyhouse.operators.checks import count_violations, row_check_metrics
from tallyhouse.operators.cleansing import CLEANSERS, cleanse_orders
from tallyhouse.operators.columns import conform
from tallyhouse.operators.joins import lookup, match_shared_ids
from tallyhouse.plans.audited import Step, StepRun
from tallyhouse.plans.errors import BLOCKED_ERROR_NUMBERS, ErrorNumber, LoadRefused
from tallyhouse.quality.rules import CHECKS
from tallyhouse.schemas import CREATE_DATE, LINE_VERSION_KEY, ROW_HASH
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources.backlog import BronzeBatch
from tallyhouse.sources.scratch import WriteResult
from tallyhouse.sources.tables import Span
from tallyhouse.sources.warehouse import Warehouse


def get_bronze_batches(
    warehouse: Warehouse, entities: Iterable[str] = schemas.ENTITIES
) -> dict[str, BronzeBatch]:
    """Return the current version of each entity's bronze table as a batch."""
    tables = {entity: warehouse.bronze[entity] for entity in entities}
    return {
        entity: BronzeBatch(table.read(), table.current.row_count, table.current.number)
        for entity, table in tables.items()
    }


def steps(warehouse: Warehouse, batches: Mapping[str, BronzeBatch]) -> list[Step]:
    """Build a silver load step for each entity's bronze batch."""
    return [
        Step(
            "silver",
            entity,
            warehouse.silver[entity],
            f"bronze.{entity}",
            partial(
                append_order_lines if entity == "orders" else upsert_members, batch
            ),
        )
        for entity, batch in batches.items()
    ]


def upsert_members(sent: BronzeBatch, run: StepRun) -> None:
    """Upsert new and changed customers or products. Rows are never deleted."""
    entity = run.step.table
    target = run.target
    existing_df = run.target.read()
    key, *attributes = schemas.BRONZE[entity].names
    run.counts.rows_in_source = sent.count

    # A shuffle join with a large table already repartitions the rows before they are hashed.
    cleansed_df = CLEANSERS[entity](
        sent.spread() if fits_broadcast(existing_df) else sent.rows
    )
    hash_expr = row_hash([key, *attributes])
    changes_df = hash_delta(
        cleansed_df, existing_df, key, CREATE_DATE, hashed=hash_expr
    ).withColumn(CREATE_DATE, coalesce(CREATE_DATE, _get_load_timestamp(run)))
    metrics = {"new": count_if("is_new"), "checks": row_check_metrics(CHECKS[entity])}
    with target.stage(conform(changes_df, target.schema, "is_new"), **metrics) as delta:
        run.counts.rows_to_load = delta.count
        if not delta.count:
            return
        _enforce_quality_gate(run, delta)

        insert_count = delta.metrics["new"]
        update_count = delta.count - insert_count
        if not update_count:
            run.publish(delta, replace_all=False, inserted=insert_count)
            return
        with target.stage(upsert(existing_df, delta.rows, [key])) as merged:
            run.publish(
                merged, replace_all=True, inserted=insert_count, updated=update_count
            )


def append_order_lines(sent: BronzeBatch, run: StepRun) -> None:
    """Append new order line versions. Any type conversion failure rejects the whole delivery.

    Rows that fail conversion are also staged, even if their version is already stored, so each row
    is converted only once. A bronze version that was already appended has no new rows and is
    skipped. Each append records its order id range, which saves the fact load a scan.
    """
    target = run.target
    run.counts.rows_in_source = sent.count
    if sent.version and target.current.note.get("bronze_version") == sent.version:
        run.counts.rows_to_load = 0
        return

    def flag_existing(
        df: DataFrame, versions_df: DataFrame, even: bool = False
    ) -> DataFrame:
        return lookup(
            cleanse_orders(df),
            versions_df,
            LINE_VERSION_KEY,
            nulls_match=True,
            keys_like=sent.rows,
            even=even,
        )

    # Join on the four numeric key columns: they are equivalent to their hash at half the size.
    in_range_df = target.read_range("order_id", sent.rows, sent.span)
    existing_df = in_range_df.selectExpr(*LINE_VERSION_KEY, "true AS seen")
    flagged_df = match_shared_ids(
        sent.spread(),
        existing_df,
        "order_id",
        flag_existing,
        keys_like=sent.rows,
        match_even=partial(flag_existing, even=True),
    )
    changes_df = (
        flagged_df.filter("seen IS NULL OR NOT converted")
        .withColumns(
            {
                ROW_HASH: row_hash(LINE_VERSION_KEY),
                CREATE_DATE: _get_load_timestamp(run),
            }
        )
        .transform(conform, target.schema, "converted")
    )
    metrics = {
        "readable": count_if("converted"),
        "checks": row_check_metrics(CHECKS["orders"]),
        "order_ids": struct(*Span.of("order_id")),
    }
    with target.stage(changes_df, **metrics) as delta:
        if unreadable_count := delta.count - delta.metrics["readable"]:
            raise LoadRefused(
                ErrorNumber.VALUE_UNREADABLE,
                f"{unreadable_count} of {sent.count} rows hold an unreadable or oversized value.",
            )
        run.counts.rows_to_load = delta.count
        if not delta.count:
            return
        _enforce_quality_gate(run, delta)
        metadata = {
            "bronze_version": sent.version,
            "order_ids": list(delta.metrics["order_ids"]),
        }
        run.publish(delta, replace_all=False, inserted=delta.count, **metadata)


def _enforce_quality_gate(run: StepRun, delta: WriteResult) -> None:
    """Record the delta's check results and reject the load if a critical check failed."""
    entity = run.step.table
    violation_counts = count_violations(
        delta.rows, CHECKS[entity], delta.metrics["checks"]
    )
    run.record_checks(delta.count, violation_counts)
    critical_checks = [check.name for check in CHECKS[entity] if check.critical]
    if failed := [name for name in critical_checks if violation_counts[name]]:
        raise LoadRefused(
            BLOCKED_ERROR_NUMBERS[entity],
            f"Critical checks failed: {', '.join(failed)}.",
        )


def _get_load_timestamp(run: StepRun) -> Column:
    return expr(f"TIMESTAMP_NTZ '{run.start_time.isoformat()}'")
