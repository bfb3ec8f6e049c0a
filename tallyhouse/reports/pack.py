"""Publish the report pack: the KPI report and all ten breakdowns as tables for reporting tools.

The tables are written to a new directory, reconciled, and then published atomically by replacing
the manifest that lists them. Readers see either the old pack or the new one, never a mix.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.measures import build_scaled_sums
from tallyhouse.operators.columns import stack
from tallyhouse.reports.kpis import LABELS, key_measures
from tallyhouse.reports.magnitude import BREAKDOWNS, Breakdown
from tallyhouse.reports.rollups import Rollups
from tallyhouse.schemas import LONG, TEXT, TOTAL, optional, required, schema_of
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.files import OwnedFolder
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import VersionedTable

CONTROL_TOTALS = ("total_gross_sales", "total_profit")
MANIFEST = schema_of(
    required("report_name", TEXT),
    required("row_count", LONG),
    *(optional(name, TOTAL) for name in CONTROL_TOTALS),
    required("path", TEXT),
)


class ReconciliationError(Exception):
    """A report's control totals do not match the fact table, so the pack was not published."""


class ReportPack:
    """A set of report tables and their manifest, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.manifest = VersionedTable(spark, f"{path}/manifest", MANIFEST)

    def publish(self, star: Star) -> None:
        """Write all reports from one snapshot of the star schema and replace the previous pack."""
        # Open the tables up front so all concurrently planned reports use the same snapshot.
        fact_df = star.tables()["fact_orders"]
        builders = _get_report_builders(star)
        output_dir = OwnedFolder(self.spark, self.path, "pack")

        def build_and_write(name: str) -> DataFrame:
            return _write_report(name, builders[name](), f"{output_dir.path}/{name}")

        with ExitStack() as cleanup_on_failure:
            cleanup_on_failure.callback(output_dir.discard)
            entries = run_concurrently(
                self.spark, [partial(build_and_write, name) for name in builders]
            )
            with self.manifest.stage(stack(entries)) as staged_manifest:
                _reconcile(staged_manifest.rows, fact_df)
                cleanup_on_failure.pop_all()
                self.manifest.replace(staged_manifest)

    def read(self, report_name: str) -> DataFrame:
        """Read a report from the published pack."""
        entry = self.manifest.read().filter(col("report_name") == report_name).first()
        if entry is None:
            raise KeyError(f"The pack at {self.path} has no report {report_name}")
        return self.spark.read.parquet(entry.path)


def report_pack_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a pack to scratch space and return its manifest of row counts and control totals."""
    pack = ReportPack(spark, create_scratch_folder(spark, "reports").path)
    pack.publish(Star(spark, data_dir))
    return pack.manifest.read().drop("path")


def _get_report_builders(star: Star) -> dict[str, Callable[[], DataFrame]]:
    """Map each report name to its builder. The breakdowns share their fact table scans."""
    rollups = Rollups(star)

    def build_breakdown(breakdown: Breakdown) -> DataFrame:
        return breakdown.in_order(rollups.summarize(breakdown.by, breakdown.measures))

    builders = {
        name: partial(build_breakdown, breakdown)
        for name, breakdown in BREAKDOWNS.items()
    }
    return {"kpi_report": partial(key_measures, star)} | builders


def _write_report(name: str, report_df: DataFrame, path: str) -> DataFrame:
    """Write a report and return its manifest entry, computed by reading the output back."""
    report_df.write.parquet(path)
    written_df = report_df.sparkSession.read.schema(report_df.schema).parquet(path)

    def get_measure_column(measure: str) -> Column:
        if measure in report_df.columns:
            return col(measure)
        return when(
            col("measure_name") == LABELS[measure], col("measure_value").cast(TOTAL)
        )

    return written_df.agg(
        lit(name).alias("report_name"),
        count("*").alias("row_count"),
        *(
            F.sum(get_measure_column(measure)).alias(measure)
            for measure in CONTROL_TOTALS
        ),
        lit(path).alias("path"),
    )


def _reconcile(manifest_df: DataFrame, fact_df: DataFrame) -> None:
    fact_totals = fact_df.agg(*build_scaled_sums(*CONTROL_TOTALS)).first()
    for entry in manifest_df.collect():
        for measure in CONTROL_TOTALS:
            actual = entry[measure]
            expected = fact_totals[measure]
            # KPI values are doubles, which lose cent precision at about 70 trillion.
            if entry.report_name == "kpi_report" and None not in (actual, expected):
                actual, expected = float(actual), float(expected)
            if actual != expected:
                raise ReconciliationError(
                    f"{entry.report_name} has {measure} {actual}, the fact {expected}"
                )
