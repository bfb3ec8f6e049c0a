"""Load a sales warehouse, keep tables current from streams, and report on them."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhouse.catalog import STREAM_JOBS, discover_queries, get_query_description
from tallyhouse.plans import jobs
from tallyhouse.plans.corrections import merge_corrections
from tallyhouse.plans.errors import LoadRefused
from tallyhouse.plans.mart import refresh_monthly_sales
from tallyhouse.plans.quarantine import load_with_quarantine
from tallyhouse.plans.replay import RECONCILIATION_COLUMNS, read_step_log
from tallyhouse.reports.pack import ReportPack
from tallyhouse.schemas import ENTITIES, FAILED, GOLD
from tallyhouse.session import build_session
from tallyhouse.sources.datasets import Star, read_backlog
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import BATCH_LIMIT_OPTIONS

# The exit status of a load in which a step refused its data. A fault exits with 1.
EXIT_REFUSED = 3

_DATA_DIR_HELP = "a warehouse, a source folder, or a folder of <table>.parquet tables"


def _run_backlog(warehouse: Warehouse, data_dir: str) -> None:
    jobs.run_backlog(warehouse, read_backlog(warehouse.spark, data_dir))


SOURCE_JOBS = {
    "all": jobs.run_end_to_end,
    "bronze": jobs.run_bronze,
    "backlog": _run_backlog,
}
WAREHOUSE_JOBS = {
    "silver": jobs.run_silver,
    "gold": jobs.run_gold,
    "corrections": merge_corrections,
    "quarantine": load_with_quarantine,
}
TABLES_BY_LAYER = {"silver": ENTITIES, "gold": tuple(GOLD)}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.run is _load and (mistake := _check_load_options(arguments)):
        parser.error(mistake)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return arguments.run(arguments) or 0


def _check_load_options(arguments: argparse.Namespace) -> str | None:
    """What is wrong with a load's combination of options, if anything."""
    job = arguments.job
    if arguments.file and (job != "bronze" or arguments.source):
        return "--file goes with loading bronze, in place of --source"
    if job in SOURCE_JOBS and not (arguments.source or arguments.file):
        return f"loading {job} needs --source"
    if arguments.stop_on_error and job != "all":
        return "--stop-on-error goes with loading all"
    if unknown := {entity for entity, _ in arguments.file} - set(ENTITIES):
        return f"there is no entity {min(unknown)}"
    if unknown := set(arguments.table) - set(TABLES_BY_LAYER.get(job, ())):
        return f"loading {job} cannot be limited to {min(unknown)}"
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=get_query_description(run)
        )
        added.set_defaults(run=run)
        return added

    load = command(_load)
    load.add_argument("job", choices=[*SOURCE_JOBS, *WAREHOUSE_JOBS])
    load.add_argument("warehouse", help="the warehouse's root folder")
    load.add_argument(
        "--source", help="where deliveries land, or where the raw_* tables lie"
    )
    load.add_argument(
        "--stop-on-error", action="store_true", help="go no further than a refusal"
    )
    several = {"action": "append", "default": []}
    load.add_argument(
        "--table", **several, help="load only this table of silver or gold"
    )
    load.add_argument(
        "--file",
        nargs=2,
        metavar=("ENTITY", "PATH"),
        **several,
        help="load this into bronze",
    )

    adopt = command(_adopt)
    adopt.add_argument(
        "data_dir", help="a folder with the star's three <table>.parquet tables"
    )
    adopt.add_argument("warehouse", help="the root folder of the new warehouse")

    stream = command(_stream)
    stream.add_argument("job", choices=list(STREAM_JOBS))
    stream.add_argument("inbox", help="the folder that files arrive in")
    stream.add_argument("path", help="the folder for the job's tables and checkpoint")
    stream.add_argument("--star", help="where the dimensions are, if not in the inbox")
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    batch = stream.add_mutually_exclusive_group()
    batch.add_argument("--batch-bytes", help="about how many bytes to take per batch")
    batch.add_argument("--batch-files", help="at most how many files to take per batch")

    publish = command(_publish)
    publish.add_argument("data_dir", help=_DATA_DIR_HELP)
    publish.add_argument("pack", help="the folder of the report pack")

    query = command(_query)
    query.add_argument(
        "name", choices=list(discover_queries()), metavar="name", help="see 'list'"
    )
    query.add_argument("data_dir", help=_DATA_DIR_HELP)

    sql = command(_sql)
    sql.add_argument(
        "statement", help="Spark SQL over fact_orders, silver_orders, etl_job_run ..."
    )
    sql.add_argument("warehouse", help="the warehouse's root folder")

    for asking in (query, sql):
        asking.add_argument(
            "--output", help="a new folder to save the whole result in, as Parquet"
        )
        asking.add_argument(
            "--rows", type=int, default=50, help="how many rows to show otherwise"
        )

    command(_list)
    for upkeep in (_refresh, _unused):
        command(upkeep).add_argument("warehouse", help="the warehouse's root folder")
    return parser


def _load(arguments: argparse.Namespace) -> int:
    """Run a load and show the steps that it logged."""
    warehouse = _open_warehouse(arguments)
    if arguments.stop_on_error:
        # The steps shown below tell of the refusal.
        with suppress(LoadRefused):
            jobs.run_end_to_end(warehouse, arguments.source, stop_on_error=True)
    elif arguments.file:
        jobs.run_bronze_files(warehouse, dict(arguments.file))
    elif arguments.table:
        WAREHOUSE_JOBS[arguments.job](warehouse, arguments.table)
    elif arguments.job in SOURCE_JOBS:
        SOURCE_JOBS[arguments.job](warehouse, arguments.source)
    else:
        WAREHOUSE_JOBS[arguments.job](warehouse)

    steps = _get_current_run_steps(warehouse)
    count, failed = steps.agg(
        F.count("*"), count_if(col("step_status") == FAILED)
    ).first()
    steps.show(count, truncate=False)
    return EXIT_REFUSED if failed else 0


def _adopt(arguments: argparse.Namespace) -> None:
    """Start a warehouse from an existing star, whose files it shares and never changes."""
    _open_warehouse(arguments).clone_star(arguments.data_dir)


def _refresh(arguments: argparse.Namespace) -> None:
    """Bring the warehouse's monthly sales summary up to date with its star."""
    refresh_monthly_sales(_open_warehouse(arguments))


def _stream(arguments: argparse.Namespace) -> None:
    """Let a streaming job catch up with its inbox, or keep it running."""
    spark = build_session(arguments.master)
    limits = dict(
        zip(BATCH_LIMIT_OPTIONS, (arguments.batch_files, arguments.batch_bytes))
    )
    options = {name: value for name, value in limits.items() if value}
    kind = STREAM_JOBS[arguments.job]
    job = kind(spark, arguments.inbox, arguments.path, arguments.star, **options)
    job.start(arguments.every).awaitTermination()
    for name, table in job.tables.items():
        print(f"{name}: {table.current.row_count} rows")


def _publish(arguments: argparse.Namespace) -> None:
    """Publish the key measures and the breakdowns as tables."""
    spark = build_session(arguments.master)
    pack = ReportPack(spark, arguments.pack)
    pack.publish(Star(spark, arguments.data_dir))
    pack.manifest.read().orderBy("report_name").show(truncate=False)


def _query(arguments: argparse.Namespace) -> None:
    """Show or save the result of a query."""
    query = discover_queries()[arguments.name]
    _output_result(
        query(build_session(arguments.master), arguments.data_dir), arguments
    )


def _sql(arguments: argparse.Namespace) -> None:
    """Show or save the result of your own SQL on a warehouse."""
    warehouse = _open_warehouse(arguments)
    warehouse.register_views()
    _output_result(warehouse.spark.sql(arguments.statement), arguments)


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:32} {get_query_description(query)}")


def _unused(arguments: argparse.Namespace) -> None:
    """List the data folders that no current table needs. Nothing is removed."""
    for table in _open_warehouse(arguments).tables():
        for folder in table.unused_folders():
            print(folder)


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(arguments.master), arguments.warehouse)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _get_current_run_steps(warehouse: Warehouse) -> DataFrame:
    errors = warehouse.audit.read("etl_step_run_error_log").select(
        "step_run_id", "err_message"
    )
    return (
        read_step_log(warehouse)
        .filter(col("job_run_id").isin(warehouse.audit.jobs_begun))
        .join(errors, "step_run_id", "left")
        .orderBy("step_run_id")
        .select("delivery_no", "step_name", *RECONCILIATION_COLUMNS, "err_message")
    )
