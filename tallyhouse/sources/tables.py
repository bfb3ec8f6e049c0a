"""Versioned Parquet tables with atomic commits, using the write-audit-publish pattern.

Rows are staged in a new folder, validated there, and published by adding a numbered manifest that
lists the table's data folders. Nothing is overwritten, so a failed load leaves existing data intact
and a running report keeps its snapshot. If two writers run concurrently, the later commit fails.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import StructType

from tallyhouse.schemas import ROW_HASH
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources.files import Folder, OwnedFolder
from tallyhouse.sources.scratch import WriteResult

MAX_VALUES_TO_BROADCAST = 250_000
# Row hashes dominate silver table size. Snappy cannot compress hex digits; Zstandard halves them.
HASH_COMPRESSION = "zstd"


class Span(NamedTuple):
    """Column statistics for a set of rows: minimum, maximum and row count."""

    lowest: int | None = None
    highest: int | None = None
    rows: int = 0

    @staticmethod
    def of(column: str) -> list[Column]:
        return [F.min(column), F.max(column), count("*")]

    @classmethod
    def covering(cls, spans: Sequence["Span"]) -> "Span":
        """Merge ``spans`` into their overall range and total row count."""
        bounds = [
            bound
            for span in spans
            for bound in (span.lowest, span.highest)
            if bound is not None
        ]
        row_count = sum(span.rows for span in spans)
        return cls(min(bounds, default=None), max(bounds, default=None), row_count)


@dataclass(frozen=True)
class TableVersion:
    """A published snapshot of a table.

    ``note`` holds commit metadata, published with the rows. Writers record their step or
    micro-batch id there so that they can tell after a crash whether the write was committed.
    """

    number: int = 0
    paths: list[str] = field(default_factory=list)
    row_count: int = 0
    note: dict[str, Any] = field(default_factory=dict)

    def uses(self, folder: str) -> bool:
        """Return whether this version references ``folder`` or one of its partitions."""
        return any(f"{path}/".startswith(f"{folder}/") for path in self.paths)


class VersionedTable:
    """An initially empty table with a declared schema, stored under ``path``.

    ``current`` caches the latest version on first access and advances with this instance's writes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = Folder(spark, path).path
        self.schema = schema
        self._versions = Folder(spark, f"{path}/versions")

    @cached_property
    def current(self) -> TableVersion:
        return self._latest()

    def version(self, number: int) -> TableVersion:
        """Load a version by number. Version 0 is the empty table before the first write."""
        if number == 0:
            return TableVersion()
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        paths = [
            self.path + path[1:] if path[0] == "." else path
            for path in manifest["paths"]
        ]
        return TableVersion(**manifest | {"paths": paths})

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """Read the current version, or only the given data ``paths``."""
        paths = self.current.paths if paths is None else paths
        if not paths:
            # limit(0) tells the optimizer that the table is empty, so it can eliminate joins to it.
            return self.spark.createDataFrame([], self.schema.toNullable()).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_range(
        self, column: str, like: DataFrame, span: Span | None = None
    ) -> DataFrame:
        """Read a superset of the rows that match ``like`` on ``column``.

        A large table is filtered to the min/max range of ``like``. Order ids increase over time and
        deliveries cover recent orders, so the scan skips most historical data. If ``like`` is
        small, such as a micro-batch, a broadcast semi join drops non-matches before any shuffle.
        Pass ``span`` to avoid an extra scan of ``like``.
        """
        df = self.read()
        if not self.current.paths or fits_broadcast(df):
            return df
        min_value, max_value, row_count = span or like.agg(*Span.of(column)).first()
        in_range_df = df.filter(col(column).between(lit(min_value), lit(max_value)))
        if row_count > MAX_VALUES_TO_BROADCAST:
            return in_range_df
        return in_range_df.join(broadcast(like.select(column)), column, "left_semi")

    @contextmanager
    def stage(
        self, rows: DataFrame, partition: Column | None = None, **metrics: Column
    ) -> Iterator[WriteResult]:
        """Stage ``rows`` in a new data folder, which is deleted on exit unless it was published.

        The rows may include helper columns; readers of the table see only the declared schema.
        """
        folder = OwnedFolder(self.spark, f"{self.path}/data", "rows")
        compression = HASH_COMPRESSION if ROW_HASH in self.schema.names else None
        try:
            yield WriteResult(rows, folder, partition, compression, **metrics)
        finally:
            if not (self.current.uses(folder.path) or self._latest().uses(folder.path)):
                folder.discard()

    def replace(self, staged: WriteResult, **note: Any) -> None:
        """Publish the staged rows, replacing all existing rows."""
        self._publish(staged.paths, staged.count, note)

    def append(self, staged: WriteResult, **note: Any) -> None:
        """Append the staged rows without rewriting existing data."""
        current = self.current
        self._publish(
            [*current.paths, *staged.paths], current.row_count + staged.count, note
        )

    def replace_all_but(
        self,
        retained_paths: list[str],
        staged: WriteResult,
        row_delta: int,
        **note: Any,
    ) -> None:
        """Replace all data outside ``retained_paths``. ``row_delta`` is the row count change."""
        self._publish(
            [*retained_paths, *staged.paths], self.current.row_count + row_delta, note
        )

    def clone_from(self, path: str) -> None:
        """Initialize this table as a shallow clone of the Parquet table at ``path``.

        The source files are never modified; later writes go to this table's own folder.
        """
        if self.current.number:
            raise ValueError(f"{self.path} has been written already")
        self._publish([Folder(self.spark, path).path], self.read([path]).count(), {})

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current version, including staged ones."""
        data_dir = Folder(self.spark, f"{self.path}/data")
        folders = (f"{data_dir.path}/{name}" for name in data_dir.names())
        return [folder for folder in folders if not self.current.uses(folder)]

    def _latest(self) -> TableVersion:
        return self.version(self._versions.last_number(_version_file_name))

    def _publish(self, paths: list[str], row_count: int, note: dict[str, Any]) -> None:
        version = TableVersion(self.current.number + 1, paths, row_count, note)
        # Store paths under the table root as relative paths, so the table can be moved or copied.
        prefix = f"{self.path}/"
        manifest_paths = [
            f"./{path.removeprefix(prefix)}" if path.startswith(prefix) else path
            for path in paths
        ]
        manifest_json = json.dumps(asdict(version) | {"paths": manifest_paths})
        self._versions.add_text(_version_file_name(version.number), manifest_json)
        self.current = version


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
