"""Replay the deliveries stored in a data directory to inspect the load results.

Each function runs the production jobs against a temporary warehouse and returns a loaded table or
the step log. The data directory is never modified. Source files are restored from its
``file_lines`` archive, pending bronze rows come from its ``raw_*`` tables, and its star schema
provides the initial gold state.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.joins import lookup
from tallyhouse.plans import gold, jobs
from tallyhouse.plans.errors import BLOCKED_ERROR_NUMBERS
from tallyhouse.schemas import CREATE_DATE, ENTITIES, GOLD, ORDER_VALUES
from tallyhouse.sources.datasets import read_backlog, read_table
from tallyhouse.sources.landing import list_deliveries, restore_files
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.warehouse import Warehouse

RECONCILIATION_COLUMNS = (
    "step_status",
    "rows_in_source",
    "rows_to_load",
    "rows_updated",
    "rows_inserted",
    "rows_loaded",
    "rows_diff",
)
# Orders load first, so the fact load is attempted both before and after its dimensions are loaded.
PER_ENTITY_LOAD_ORDER = (
    ("bronze", "orders"),
    ("silver", "orders"),
    ("gold", "fact_orders"),
    ("bronze", "customers"),
    ("silver", "customers"),
    ("gold", "dim_customers"),
    ("bronze", "products"),
    ("silver", "products"),
    ("gold", "dim_products"),
    ("gold", "fact_orders"),
)


def bronze_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze customers after a full replay: the rows of the last valid delivery."""
    return _load_bronze(spark, data_dir, ["customers"]).bronze["customers"].read()


def bronze_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze products after a full replay: the rows of the last valid delivery."""
    return _load_bronze(spark, data_dir, ["products"]).bronze["products"].read()


def bronze_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze orders after a full replay: the rows of the last valid delivery."""
    return _load_bronze(spark, data_dir, ["orders"]).bronze["orders"].read()


def bronze_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and resulting row counts per delivery and bronze table."""
    return read_step_log(_load_bronze(spark, data_dir)).select(
        "delivery_no", "ingest_table", "step_status", "rows_loaded", "rows_in_table"
    )


def silver_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers after a full replay: the latest accepted row and hash per id."""
    return _load_silver_table(spark, data_dir, "customers")


def silver_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver products after a full replay: the latest accepted row and hash per id."""
    return _load_silver_table(spark, data_dir, "products")


def silver_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders after a full replay: all accepted line versions, cast and cleansed."""
    return _load_silver_table(spark, data_dir, "orders")


def silver_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row reconciliation and any quality gate error per delivery and silver table."""
    warehouse = _load_backlog(spark, data_dir, ENTITIES)
    gate_errors_df = (
        warehouse.audit.read("etl_step_run_error_log")
        .filter(col("err_number").isin(*map(int, BLOCKED_ERROR_NUMBERS.values())))
        .select("step_run_id", col("err_number").alias("gate_error"))
    )
    steps_df = read_step_log(warehouse).join(gate_errors_df, "step_run_id", "left")
    return steps_df.select(
        "delivery_no", "ingest_table", *RECONCILIATION_COLUMNS, "gate_error"
    )


def gold_dim_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after loading it from silver for every delivery."""
    warehouse = _load_backlog(spark, data_dir, ["customers"], ["dim_customers"])
    return warehouse.gold["dim_customers"].read()


def gold_dim_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after loading it from silver for every delivery."""
    warehouse = _load_backlog(spark, data_dir, ["products"], ["dim_products"])
    return warehouse.gold["dim_products"].read()


def gold_fact_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a full replay, with both business and surrogate keys."""
    fact_df = star_lines(
        _load_backlog(spark, data_dir, ENTITIES, list(GOLD)), ids_only=True
    )
    return fact_df.select(
        "order_id",
        "customer_key",
        "product_key",
        "customer_id",
        "product_id",
        *ORDER_VALUES.names,
    )


def gold_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step status and row reconciliation per delivery and gold table."""
    steps_df = read_step_log(_load_backlog(spark, data_dir, ENTITIES, list(GOLD)))
    return steps_df.filter(col("ingest_layer") == "gold").select(
        "delivery_no", "ingest_table", *RECONCILIATION_COLUMNS
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on an empty warehouse and return each delivery's nine logged steps."""
    warehouse = Warehouse.temporary(spark)
    with restored_source(spark, data_dir) as source_dir:
        jobs.run_end_to_end(warehouse, source_dir)
    return read_step_log(warehouse).select(
        "delivery_no",
        "ingest_layer",
        "ingest_table",
        "load_type",
        *RECONCILIATION_COLUMNS,
    )


def single_table_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten single-table jobs per delivery; return table and warehouse row counts after each."""
    warehouse, runs = Warehouse.temporary(spark), []
    with restored_source(spark, data_dir) as source_dir:
        for delivery in list_deliveries(spark, source_dir):
            for job_no, (layer, table) in enumerate(PER_ENTITY_LOAD_ORDER, start=1):
                path = (
                    f"{delivery.folder}/entity={table}" if layer == "bronze" else None
                )
                jobs.run_table(warehouse, layer, table, path)
                total_rows = sum(t.current.row_count for t in warehouse.tables())
                runs.append(
                    (
                        warehouse.audit.jobs_begun[-1],
                        delivery.number,
                        job_no,
                        total_rows,
                    )
                )

    schema = "job_run_id long, delivery_no int, job_no int, rows_in_warehouse long"
    steps_df = warehouse.read("etl_step_run").join(
        spark.createDataFrame(runs, schema), "job_run_id"
    )
    count_cols = [
        "rows_to_load",
        "rows_updated",
        "rows_inserted",
        "rows_in_table",
        "rows_in_warehouse",
    ]
    id_cols = ["delivery_no", "job_no", "ingest_layer", "ingest_table"]
    return steps_df.select(*id_cols, "step_status", *count_cols)


def read_step_log(warehouse: Warehouse) -> DataFrame:
    """Return the step log with the delivery number of each step's job."""
    job_runs_df = warehouse.audit.read("etl_job_run").select(
        "job_run_id", "delivery_no"
    )
    return warehouse.audit.read("etl_step_run").join(job_runs_df, "job_run_id")


def star_lines(warehouse: Warehouse, *, ids_only: bool = False) -> DataFrame:
    """Join the fact table to the customer and product dimensions.

    With ``ids_only``, only the business keys are added. The join strategy depends on the size of
    the selected dimension columns, so this can avoid two shuffles.
    """
    joined_df = fact_df = warehouse.gold["fact_orders"].read()
    for dimension in gold.DIMENSIONS:
        table = warehouse.gold[dimension.table]
        dim_df = dimension.keys_in(warehouse) if ids_only else table.read()
        joined_df = lookup(
            joined_df, dim_df, dimension.surrogate_key, "inner", keys_like=fact_df
        )
    return joined_df


@contextmanager
def restored_source(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = ENTITIES
) -> Iterator[str]:
    """Restore the archived files to a temporary source directory that is removed on exit."""
    scratch = create_scratch_folder(spark, "restored")
    source_dir = f"{scratch.path}/deliveries"
    try:
        restore_files(read_table(spark, data_dir, "file_lines"), source_dir, entities)
        yield source_dir
    finally:
        scratch.discard()


def _load_bronze(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = ENTITIES
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    with restored_source(spark, data_dir, entities) as source_dir:
        jobs.run_bronze(warehouse, source_dir, entities)
    return warehouse


def _load_backlog(
    spark: SparkSession,
    data_dir: str,
    entities: Sequence[str],
    gold_tables: Sequence[str] = (),
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.clone_star(data_dir, gold_tables)
    jobs.run_backlog(warehouse, read_backlog(spark, data_dir, entities), gold_tables)
    return warehouse


def _load_silver_table(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return (
        _load_backlog(spark, data_dir, [entity]).silver[entity].read().drop(CREATE_DATE)
    )
