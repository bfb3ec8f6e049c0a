"""Crash recovery simulation: interrupt a load between commit and audit logging, then restart."""

from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.jobs import run_end_to_end
from tallyhouse.plans.replay import restored_source, star_lines
from tallyhouse.schemas import CUSTOMERS, ORDER_VALUES, PRODUCTS, RUNNING
from tallyhouse.sources.audit_trail import AuditTrail
from tallyhouse.sources.landing import list_deliveries
from tallyhouse.sources.warehouse import Warehouse


def end_to_end_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema rows, identified by business keys, after a crash and restart.

    The archived files are loaded into an empty warehouse until the last delivery's silver orders
    are committed but not yet logged. The restart uses only the files and the warehouse directory,
    and must produce the same rows as an uninterrupted load.
    """
    root = Warehouse.temporary(spark).root
    with restored_source(spark, data_dir) as source_dir:
        if deliveries := list_deliveries(spark, source_dir):
            run_until_crash(
                spark, root, source_dir, deliveries[-1].number, "load_silver_orders"
            )
        warehouse = Warehouse(spark, root)
        run_end_to_end(warehouse, source_dir)
    return star_lines(warehouse).select(
        "order_id", *CUSTOMERS.names, *PRODUCTS.names, *ORDER_VALUES.names
    )


def run_until_crash(
    spark: SparkSession,
    root: str,
    source_dir: str,
    delivery_no: int | None,
    step_name: str,
) -> None:
    """Load the source directory, simulating a crash just before the given step logs completion."""
    warehouse = Warehouse(spark, root)
    warehouse.audit = _CrashingAuditTrail(warehouse.audit, delivery_no, step_name)
    with suppress(_SimulatedCrash):
        run_end_to_end(warehouse, source_dir)


class _SimulatedCrash(BaseException):
    """Simulates a killed process: bypasses all error handlers and leaves the job RUNNING."""


class _CrashingAuditTrail(AuditTrail):
    def __init__(self, audit: AuditTrail, delivery_no: int | None, step_name: str):
        super().__init__(audit.spark, audit.path)
        self._stop_at = (delivery_no, step_name)
        self._delivery_no = None

    def log(self, table: str, *rows: dict[str, Any]) -> None:
        row = rows[0]
        if table == "etl_job_run":
            self._delivery_no = row["delivery_no"]
        is_step_end = table == "etl_step_run" and row["step_status"] != RUNNING
        if is_step_end and (self._delivery_no, row["step_name"]) == self._stop_at:
            raise _SimulatedCrash
        super().log(table, *rows)
