"""Resolve tables by name in a data directory.

A query accepts any of three directory layouts, as long as it contains the required tables:

* standalone tables, each a Parquet file or directory named ``<table>.parquet``;
* a warehouse, with its star schema, audit trail, and bronze tables exposed as ``raw_*``;
* a landing directory, whose source files are exposed as the ``file_lines`` table.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import archive_lines, list_deliveries
from tallyhouse.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data directory using its declared schema."""
    folder = Folder(spark, data_dir)
    if folder.has(f"{name}.parquet"):
        return spark.read.schema(schemas.TABLES[name]).parquet(
            f"{folder.path}/{name}.parquet"
        )
    if name == "file_lines":
        path_groups = [
            paths
            for delivery in list_deliveries(spark, data_dir)
            for paths in delivery.paths.values()
        ]
        if any(path_groups):
            return archive_lines(
                spark, data_dir, [path for paths in path_groups for path in paths]
            )
    elif folder.has("audit") or folder.has("gold"):
        return Warehouse(spark, data_dir).read(name)
    raise FileNotFoundError(f"{data_dir} holds no table {name}")


def read_backlog(
    spark: SparkSession, data_dir: str, entities: Iterable[str] = schemas.ENTITIES
) -> dict[str, DataFrame]:
    """Read the pending bronze rows for each entity."""
    return {entity: read_table(spark, data_dir, f"raw_{entity}") for entity in entities}


@dataclass
class Star:
    """The gold tables in a data directory. Each is a snapshot taken on first access."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def fact(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "fact_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "dim_customers")

    @cached_property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "dim_products")

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, reading the fact first since its dimensions load before it."""
        return {
            "fact_orders": self.fact,
            "dim_customers": self.customers,
            "dim_products": self.products,
        }
