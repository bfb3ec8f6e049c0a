"""Warehouse batch jobs. Each delivery runs as one audited job.

The three tables of a layer load concurrently, except that the fact table waits for its dimensions.
A numbered delivery is loaded once: rerunning a job skips completed deliveries and resumes an
interrupted one.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame

from tallyhouse.plans import bronze, gold, silver
from tallyhouse.plans.audited import Job, Step, StepRun
from tallyhouse.plans.history import LoadHistory
from tallyhouse.schemas import ENTITIES, GOLD
from tallyhouse.sources.backlog import BronzeBatch, split_backlog_by_delivery
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import Delivery, list_deliveries
from tallyhouse.sources.warehouse import Warehouse

T = TypeVar("T")


def run_end_to_end(
    warehouse: Warehouse, source_dir: str, stop_on_error: bool = False
) -> None:
    """Load each delivery in the source directory through bronze and silver into the star schema.

    With ``stop_on_error``, a step that rejects its data aborts the run with ``LoadRefused``,
    and the next run retries that step.
    """
    for job, delivery in _iter_pending_jobs(
        warehouse, "END_TO_END", source_dir, stop_on_error
    ):
        with job:
            job.run(bronze.steps(warehouse, delivery))
            job.run(silver.steps(warehouse, silver.get_bronze_batches(warehouse)))
            _load_star_schema(job, warehouse)


def run_bronze(
    warehouse: Warehouse, source_dir: str, entities: Sequence[str] = ENTITIES
) -> None:
    """Load the files of each delivery in the source directory into bronze."""
    for job, delivery in _iter_pending_jobs(warehouse, "BRONZE", source_dir):
        with job:
            job.run(bronze.steps(warehouse, delivery, entities))


def run_bronze_files(warehouse: Warehouse, paths: Mapping[str, str]) -> None:
    """Load each entity in ``paths`` into bronze from its file or directory.

    The files can have any location and name. Other entities are left unchanged.
    """
    locations = {
        entity: Folder(warehouse.spark, path) for entity, path in paths.items()
    }
    deliveries = {
        entity: Delivery(
            None, location.path, {entity: [location.path] if location.exists() else []}
        )
        for entity, location in locations.items()
    }
    with Job(warehouse.audit, "BRONZE") as job:
        job.run(
            bronze.steps(warehouse, delivery, [entity])[0]
            for entity, delivery in deliveries.items()
        )


def run_silver(warehouse: Warehouse, entities: Collection[str] = ENTITIES) -> None:
    """Load the given entities from bronze into silver."""
    with Job(warehouse.audit, "SILVER") as job:
        job.run(silver.steps(warehouse, silver.get_bronze_batches(warehouse, entities)))


def run_gold(warehouse: Warehouse, tables: Collection[str] = GOLD) -> None:
    """Incrementally load the given gold tables from silver."""
    with Job(warehouse.audit, "GOLD") as job:
        _load_star_schema(job, warehouse, tables)


def run_table(
    warehouse: Warehouse, layer: str, table: str, path: str | None = None
) -> None:
    """Load one table from its sources as a standalone job. Bronze tables require a ``path``."""
    if layer == "bronze" and table in ENTITIES and path:
        run_bronze_files(warehouse, {table: path})
    elif layer == "silver" and table in ENTITIES:
        run_silver(warehouse, [table])
    elif layer == "gold" and table in GOLD:
        run_gold(warehouse, [table])
    else:
        raise ValueError(
            f"{layer}.{table} is no table, or one of bronze without a path"
        )


def run_backlog(
    warehouse: Warehouse,
    backlog: Mapping[str, DataFrame],
    gold_tables: Collection[str] = GOLD,
    after_delivery: Callable[[int], None] | None = None,
) -> dict[int, dict[str, BronzeBatch]]:
    """Process pending deliveries, given per entity as bronze rows with a ``delivery_no``.

    For each delivery, run a silver job, then a gold job for any ``gold_tables``, and finally call
    ``after_delivery`` with the delivery number. Returns the deliveries keyed by number.
    """
    audit = warehouse.audit
    deliveries = dict(split_backlog_by_delivery(backlog))
    history = LoadHistory(audit, deliveries)
    for delivery_no, batches in deliveries.items():
        if not history.finished("SILVER", delivery_no):
            with Job(
                audit, "SILVER", delivery_no, history.attempts("SILVER", delivery_no)
            ) as job:
                job.run(silver.steps(warehouse, batches))
        if gold_tables and not history.finished("GOLD", delivery_no):
            with Job(
                audit, "GOLD", delivery_no, history.attempts("GOLD", delivery_no)
            ) as job:
                _load_star_schema(job, warehouse, gold_tables)
        if after_delivery:
            after_delivery(delivery_no)
    return deliveries


def run_fact_load(
    warehouse: Warehouse, operation: str, load: Callable[[StepRun], T]
) -> T:
    """Run a custom load of bronze orders into the fact table as a single-step gold job."""
    step = Step(
        "gold",
        "fact_orders",
        warehouse.gold["fact_orders"],
        "bronze.orders",
        load,
        operation,
    )
    with Job(warehouse.audit, "GOLD") as job:
        return job.run([step])[0]


def _load_star_schema(
    job: Job, warehouse: Warehouse, tables: Collection[str] = GOLD
) -> None:
    job.run(gold.build_dimension_steps(warehouse, tables))
    if "fact_orders" in tables:
        job.run([gold.build_fact_step(warehouse)])


def _iter_pending_jobs(
    warehouse: Warehouse, scope: str, source_dir: str, stop_on_error: bool = False
) -> Iterator[tuple[Job, Delivery]]:
    """Yield a job with each pending delivery. An unreadable source is logged as a failed job."""
    audit = warehouse.audit
    try:
        deliveries = list_deliveries(warehouse.spark, source_dir)
    except Exception:
        with Job(audit, scope):
            raise
    history = LoadHistory(audit, (delivery.number for delivery in deliveries))
    for delivery in deliveries:
        delivery_no = delivery.number
        if not history.finished(scope, delivery_no):
            attempts = history.attempts(scope, delivery_no)
            yield Job(audit, scope, delivery_no, attempts, stop_on_error), delivery
