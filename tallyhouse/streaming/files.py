"""Exactly-once streaming ingestion of order files. Malformed lines do not block valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tallyhouse.schemas import FILE_LINES, ORDERS, TEXT, required, schema_of
from tallyhouse.sources.delimited import find_malformed_lines, parse_lines
from tallyhouse.sources.landing import archive_lines
from tallyhouse.streaming.job import MicroBatch, StreamJob

_LINEAGE_FIELDS = [FILE_LINES[name] for name in ("file_name", "line_no", "delivery_no")]
# The fixed schema of Spark's binaryFile source.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class ArchivedOrderIngest(StreamJob):
    """Appends the well-formed order lines from ``file_lines`` to ``bronze``.

    Malformed lines go to ``quarantine``. Both tables record each row's source file and line number.
    """

    SCHEMAS = {
        "bronze": schema_of(*_LINEAGE_FIELDS, *ORDERS),
        "quarantine": schema_of(*FILE_LINES, required("reason", TEXT)),
    }

    def stream(self) -> DataFrame:
        return self._arrivals("file_lines").filter(col("entity") == "orders")

    def store(self, batch: MicroBatch) -> None:
        lines_df = self._lines_of(batch)
        batch.append(
            self.tables["bronze"],
            parse_lines(lines_df, ORDERS).filter(isnull("reason")),
        )
        batch.append(self.tables["quarantine"], find_malformed_lines(lines_df, ORDERS))

    def result(self) -> DataFrame:
        return self.tables["bronze"].read()

    def _lines_of(self, batch: MicroBatch) -> DataFrame:
        return batch.rows


class LandedOrderIngest(ArchivedOrderIngest):
    """Ingests order lines from the text files in a source folder of numbered deliveries.

    A streaming query cannot assign line numbers, so it only discovers new files, which each
    micro-batch then reads.
    """

    def stream(self) -> DataFrame:
        reader = self._reader().format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        path_glob = f"{self.inbox}/*[0-9]/{{orders*,entity=orders}}"
        return reader.load(path_glob, recursiveFileLookup=True).select("path")

    def _lines_of(self, batch: MicroBatch) -> DataFrame:
        return archive_lines(
            self.spark, self.inbox, [row.path for row in batch.rows.collect()]
        )


def stream_order_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files as a stream and return the well-formed lines with lineage columns."""
    return ArchivedOrderIngest(spark, data_dir).catch_up()
