"""Data profiling reports for the star schema: tables, columns, hierarchies and date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit, year

from tallyhouse.operators.columns import stack
from tallyhouse.reports.summary import CITY, PRODUCT
from tallyhouse.sources.datasets import Star


def explore_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table in the star schema."""
    return stack(
        _with_table_identifier(name, df.agg(count("*").alias("row_count")))
        for name, df in Star(spark, data_dir).tables().items()
    ).orderBy("table_name")


def explore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal position and null count of each column, using one scan per table."""
    return stack(
        _with_table_identifier(name, _count_nulls(df))
        for name, df in Star(spark, data_dir).tables().items()
    ).orderBy("table_name", "ordinal_position")


def explore_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer locations, including those of customers with no orders."""
    return Star(spark, data_dir).customers.select(*CITY, "postal_code").distinct()


def explore_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted product hierarchy, from category to product name."""
    return Star(spark, data_dir).products.select(*PRODUCT).distinct().orderBy(*PRODUCT)


def explore_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order dates and the difference between their calendar years."""
    min_date = F.min("order_date")
    max_date = F.max("order_date")
    return Star(spark, data_dir).fact.agg(
        min_date.alias("first_order_date"),
        max_date.alias("last_order_date"),
        (year(max_date) - year(min_date)).alias("order_date_scope_yr"),
    )


def _count_nulls(df: DataFrame) -> DataFrame:
    profile_exprs = ", ".join(
        f"""struct('{name}' AS column_name, {position} AS ordinal_position,
                   count(*) - count({name}) AS null_count)"""
        for position, name in enumerate(df.columns, start=1)
    )
    return df.selectExpr(f"array({profile_exprs}) AS profiles").select(
        inline("profiles")
    )


def _with_table_identifier(table_name: str, df: DataFrame) -> DataFrame:
    schema_column = lit("gold").alias("table_schema")
    name_column = lit(table_name).alias("table_name")
    return df.select(schema_column, name_column, "*")
