"""Validate integrity constraints that a database would enforce but file-based tables do not."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.operators.checks import RowCheck, check_foreign_key, one_of, run_checks
from tallyhouse.operators.columns import stack
from tallyhouse.sources.datasets import read_table

# Maps each primary key to its table. In any other table, the column is a foreign key.
PARENT_TABLES = {
    "customer_key": "dim_customers",
    "product_key": "dim_products",
    "job_run_id": "etl_job_run",
    "step_run_id": "etl_step_run",
}
ALLOWED_VALUES = {
    "etl_job_run": {"job_status": schemas.JOB_STATUSES},
    "etl_step_run": {
        "step_status": schemas.STEP_STATUSES,
        "ingest_layer": schemas.LAYERS,
    },
}


def warehouse_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations per checked column of the star schema and audit tables.

    The rules are FOREIGN_KEY, ALLOWED_VALUE and MAX_LENGTH. Nulls pass all three.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (*schemas.GOLD, *schemas.AUDIT)
    }
    return stack(
        counts_df.select(
            lit(table).alias("table_name"),
            col("dq_check_name").alias("column_name"),
            lit(rule).alias("rule_name"),
            "rows_checked",
            "rows_failed",
        )
        for table, rule, counts_df in _run_integrity_checks(tables)
    )


def _run_integrity_checks(
    tables: dict[str, DataFrame],
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield (table name, rule name, check counts). Each check is named after its column."""
    for key, parent in PARENT_TABLES.items():
        for name, df in tables.items():
            if name != parent and key in df.columns:
                counts_df = check_foreign_key(df, tables[parent], key)
                yield name, "FOREIGN_KEY", counts_df.withColumn(
                    "dq_check_name", lit(key)
                )

    for name, allowed in ALLOWED_VALUES.items():
        checks = [one_of(column, column, values) for column, values in allowed.items()]
        yield name, "ALLOWED_VALUE", run_checks(tables[name], checks)

    for name in ("dim_customers", "dim_products"):
        checks = [
            RowCheck(column, f"length({column}) > {schemas.max_length(column)}")
            for column in schemas.text_columns(schemas.GOLD[name])
        ]
        yield name, "MAX_LENGTH", run_checks(tables[name], checks)
