"""Common support for streaming jobs: storage, checkpointing and idempotent micro-batch writes.

Rows can arrive arbitrarily late, so no watermark could safely evict order lines or customers from
a state store. Such jobs keep their state in their own tables instead, where Parquet statistics let
each batch skip irrelevant data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.operators.columns import conform
from tallyhouse.operators.merging import merge_into
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import VersionedTable

# Spark file source options that limit batch size, and the default used when neither is set.
BATCH_LIMIT_OPTIONS = ("maxFilesPerTrigger", "maxBytesPerTrigger")
DEFAULT_BATCH_LIMIT = {"maxFilesPerTrigger": "10000"}


class MicroBatch:
    """A micro-batch with idempotent writes: those committed before a restart are skipped.

    Spark replays the last batch after an interruption. The batch id is committed with the rows, so
    replays can be detected per table. A batch may write to each table only once.
    """

    def __init__(self, rows: DataFrame, batch_id: int):
        self.rows = rows
        self.id = batch_id

    def append(self, table: VersionedTable, rows: DataFrame) -> None:
        self._write(table, rows, table.append, even_if_empty=False)

    def replace(self, table: VersionedTable, rows: DataFrame) -> None:
        self._write(table, rows, table.replace, even_if_empty=True)

    def merge(
        self,
        table: VersionedTable,
        rows: DataFrame,
        keys: Sequence[str],
        update_condition: Callable[[Column, Column], Column],
        keys_like: DataFrame,
    ) -> None:
        if not self.is_in(table):
            merge_into(
                table,
                rows,
                keys,
                update_condition,
                keys_like=keys_like,
                batch_id=self.id,
            )

    def _write(
        self,
        table: VersionedTable,
        rows: DataFrame,
        publish: Callable,
        even_if_empty: bool,
    ) -> None:
        if not self.is_in(table):
            with table.stage(conform(rows, table.schema)) as staged:
                if staged.count or even_if_empty:
                    publish(staged, batch_id=self.id)

    def is_in(self, table: VersionedTable) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return table.current.note.get("batch_id") == self.id


class StreamJob(ABC):
    """Base class for streaming jobs that process files arriving in ``inbox``.

    The job's ``tables`` and the checkpoint it resumes from are stored under ``path``. Dimensions
    are read from ``star_dir``, which defaults to ``inbox``. ``options``, such as
    ``maxBytesPerTrigger``, are passed to Spark's file source.
    """

    SCHEMAS: ClassVar[Mapping[str, StructType]]
    OUTPUT_MODE = "append"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str | None = None,
        star_dir: str | None = None,
        **options: str,
    ):
        self.spark = spark
        self.inbox = inbox
        self.path = path or create_scratch_folder(spark, "stream").path
        self.tables = {
            name: VersionedTable(spark, f"{self.path}/{name}", schema)
            for name, schema in self.SCHEMAS.items()
        }
        self._star_dir = star_dir or inbox
        self._options = (
            options
            if options.keys() & BATCH_LIMIT_OPTIONS
            else DEFAULT_BATCH_LIMIT | options
        )

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def store(self, batch: MicroBatch) -> None:
        """Apply one micro-batch of the stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), else availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.OUTPUT_MODE)
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all new data since the last checkpoint, then stop and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.options(**self._options)

    def _arrivals(self, table_name: str) -> DataFrame:
        """Read a table in ``inbox`` as a stream of its existing and newly added files."""
        # Using a glob allows the path to be either a single file or a folder.
        path_glob = f"{self.inbox}/{{{table_name}}}.parquet"
        return self._reader().schema(schemas.TABLES[table_name]).parquet(path_glob)

    def _current_star(self) -> Star:
        return Star(self.spark, self._star_dir)

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        self.store(MicroBatch(rows, batch_id))
