"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates the lineage, survives executor loss, and gives the optimizer
accurate size statistics.
"""

import re
import tempfile
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyhouse.sources.files import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
PARTITION = "partition"
MARK_SUCCESSFUL_JOBS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class WriteResult:
    """Rows materialized as Parquet, so that counts, checks and loads all see the same data.

    ``count`` and the aggregates in ``metrics`` are observed during the write. The write is the
    job's final stage, where Spark counts each task once regardless of retries. ``paths`` lists the
    output folders: a single folder, or one per value of ``partition``. ``compression`` defaults to
    the session's codec.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: OwnedFolder,
        partition: Column | None = None,
        compression: str | None = None,
        **metrics: Column,
    ):
        observation = Observation()
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = rows.observe(observation, count("*").alias("count"), *aggregates)
        writer = observed_df.write
        if partition is not None:
            writer = observed_df.withColumn(PARTITION, partition).write.partitionBy(
                PARTITION
            )
        if compression:
            writer = writer.option("compression", compression)
        writer.mode("append").option(MARK_SUCCESSFUL_JOBS, False).parquet(folder.path)
        self.paths = [folder.path]
        if partition is not None:
            self.paths = list(
                filter(partition_of, (f"{folder.path}/{n}" for n in folder.names()))
            )
        self.folder = folder
        self.metrics = observation.get
        self.count: int = self.metrics.pop("count")
        self._reader = rows.sparkSession.read.schema(rows.schema)

    @cached_property
    def rows(self) -> DataFrame:
        return self._reader.parquet(*self.paths or [self.folder.path])


def partition_of(path: str) -> str | None:
    """Return a folder's partition value as a string, or None if it is not a partition folder."""
    match = re.search(rf"/{PARTITION}=([^/]*)\Z", path)
    return match and match[1]


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = OwnedFolder(spark, _get_scratch_root(spark), prefix)
    folder.discard_at_exit()
    return folder


def write_scratch(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Write ``rows`` to a scratch folder, collecting ``metrics`` during the write."""
    return WriteResult(
        rows, create_scratch_folder(rows.sparkSession, "table"), **metrics
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return write_scratch(rows).rows


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
