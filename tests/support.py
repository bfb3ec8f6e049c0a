"""Test helpers for building small tables and files and comparing results."""

import math
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas


class CollectedResult:
    """Collected rows and their executed plan, with DataFrame-like ``columns`` and ``collect``."""

    def __init__(self, df):
        self.columns = df.columns
        self._rows = df.collect()
        self.plan = _get_executed_plan(df)

    def collect(self):
        return self._rows


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(spark, rows, schema):
    """Build a small DataFrame. ``schema`` is a StructType or DDL string."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_delivery(source_dir, number, **lines_by_entity):
    """Write one CSV file per entity, containing a header and the given lines."""
    delivery_dir = Path(source_dir) / str(number)
    delivery_dir.mkdir(parents=True, exist_ok=True)
    for entity, lines in lines_by_entity.items():
        text = "".join(
            f"{line}\n" for line in [";".join(schemas.BRONZE[entity].names), *lines]
        )
        (delivery_dir / f"{entity}.csv").write_text(text, encoding="utf-8")


def customer(key, country="Italy", **columns):
    names = {"first_name": f"First{key}", "last_name": f"Last{key}"}
    return (
        {"customer_key": key, "customer_id": key, "country": country} | names | columns
    )


def product(key, category="Furniture", **columns):
    attributes = {
        "product_name": f"Product {key}",
        "category": category,
        "sub_category": "Desks",
    }
    return {"product_key": key, "product_id": key} | attributes | columns


def line(
    order_id, customer_key=1, product_key=1, *, on=date(2024, 1, 1), days=1, **columns
):
    """Build a fact row. Amounts may be numbers or strings."""
    defaults = {
        "gross_sales": 10,
        "net_sales": 10,
        "discount": 0,
        "profit": 1,
        "unit_price": 10,
    }
    return {
        "order_id": order_id,
        "customer_key": customer_key,
        "product_key": product_key,
        "order_date": on,
        "shipping_date": None if days is None else on + timedelta(days),
        "quantity": columns.get("quantity", 1),
    } | {
        name: Decimal(str(columns.get(name, default)))
        for name, default in defaults.items()
    }


def run_sql(data_dir, statement):
    """Run a DuckDB statement against ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result, data_dir, statement):
    columns, expected = run_sql(data_dir, statement)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, allowing a small tolerance for doubles only."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_final_plan(df):
    """Execute the query and return its final physical plan as a string."""
    return CollectedResult(df).plan


def record_write_plans(monkeypatch):
    """Return a list that captures the physical plan string of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def record_query_plans(monkeypatch, spark):
    """Like ``record_write_plans``, but also capture the plan of each ``collect`` call."""
    plans = record_write_plans(monkeypatch)
    df_class = type(spark.range(0))
    original_collect = df_class.collect

    def record_and_collect(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_and_collect)
    return plans


def count_scans(plans, path_fragment):
    """Count the file scans in ``plans`` whose path contains ``path_fragment``."""
    return sum(
        "FileScan" in node and path_fragment in node
        for plan in plans
        for node in plan.splitlines()
    )


def _get_executed_plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def _sort_key(row):
    return [(0, 0) if value is None else (1, value) for value in row]
