"""A warehouse: the bronze, silver and gold tables and their audit trail under one root folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.sources.audit_trail import AuditTrail
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import VersionedTable


class Warehouse:
    """The warehouse stored at ``root``. Each table is created on its first load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bronze = self._layer("bronze", schemas.BRONZE)
        self.silver = self._layer("silver", schemas.SILVER)
        self.gold = self._layer("gold", schemas.GOLD)
        self.quarantine = VersionedTable(
            spark, f"{self.root}/quarantine/orders", schemas.QUARANTINED_ORDERS
        )
        self.monthly_sales = VersionedTable(
            spark, f"{self.root}/marts/monthly_sales", schemas.MONTHLY_SALES
        )
        self.audit = AuditTrail(spark, f"{self.root}/audit")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space for trial loads."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def read(self, name: str) -> DataFrame:
        """Read a star schema or audit table by name, or a bronze table as ``raw_<entity>``.

        Bronze rows include their ``delivery_no``, which is 0 for an unnumbered delivery.
        """
        if name in schemas.GOLD:
            return self.gold[name].read()
        if name in schemas.AUDIT:
            return self.audit.read(name)
        bronze_table = self.bronze[name.removeprefix("raw_")]
        delivery_no = bronze_table.current.note.get("delivery_no") or 0
        return bronze_table.read().withColumn("delivery_no", lit(delivery_no))

    def tables(self) -> list[VersionedTable]:
        """Return all tables except the audit tables."""
        layer_tables = [
            *self.bronze.values(),
            *self.silver.values(),
            *self.gold.values(),
        ]
        return [*layer_tables, self.quarantine, self.monthly_sales]

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view for ``spark.sql``.

        Star schema and audit tables keep their names; others are named like ``silver_orders``.
        """
        for name in (*schemas.GOLD, *schemas.AUDIT):
            self.read(name).createOrReplaceTempView(name)
        for layer, tables in {"bronze": self.bronze, "silver": self.silver}.items():
            for entity, table in tables.items():
                table.read().createOrReplaceTempView(f"{layer}_{entity}")
        self.quarantine.read().createOrReplaceTempView("quarantine_orders")
        self.monthly_sales.read().createOrReplaceTempView("monthly_sales")

    def clone_star(
        self, data_dir: str, table_names: Iterable[str] = schemas.GOLD
    ) -> None:
        """Shallow-clone the ``<table>.parquet`` tables in ``data_dir`` into the gold layer."""
        for name in table_names:
            self.gold[name].clone_from(f"{data_dir}/{name}.parquet")

    def _layer(
        self, layer: str, table_schemas: dict[str, StructType]
    ) -> dict[str, VersionedTable]:
        return {
            name: VersionedTable(self.spark, f"{self.root}/{layer}/{name}", schema)
            for name, schema in table_schemas.items()
        }
