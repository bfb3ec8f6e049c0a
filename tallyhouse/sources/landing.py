"""List, archive and restore deliveries in the source folder (landing zone).

Each delivery is a numbered folder (``7`` or ``delivery_no=7``). Its files are matched to an entity
by file name prefix (``orders.csv``, ``orders_02.csv``) or by subfolder name (``orders`` or
``entity=orders``). A source folder that contains such files directly is treated as a single
unnumbered delivery.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
)

from tallyhouse.operators.columns import stack
from tallyhouse.schemas import ENTITIES, FILE_LINES
from tallyhouse.sources.delimited import read_lines
from tallyhouse.sources.files import Folder

LINES_PER_PART = 1_000_000

_DELIVERY_FOLDER = re.compile(r"(?:delivery_no=)?(-?[0-9]+)")


@dataclass(frozen=True)
class Delivery:
    """The source files for one run. ``paths`` maps each entity to its file paths, if any."""

    number: int | None
    folder: str
    paths: dict[str, list[str]]


def list_deliveries(spark: SparkSession, source_dir: str) -> list[Delivery]:
    """List the deliveries in a source folder, oldest first."""
    source = Folder(spark, source_dir)
    if not source.exists():
        raise FileNotFoundError(f"The source folder {source_dir} does not exist")
    matches = filter(None, map(_DELIVERY_FOLDER.fullmatch, source.names()))
    delivery_dirs = sorted(
        (int(match[1]), f"{source.path}/{match[0]}") for match in matches
    )
    if delivery_dirs:
        return [
            _build_delivery(number, Folder(spark, path))
            for number, path in delivery_dirs
        ]
    root_delivery = _build_delivery(None, source)
    return [root_delivery] if any(root_delivery.paths.values()) else []


def archive_lines(spark: SparkSession, source_dir: str, paths: list[str]) -> DataFrame:
    """Read the source files at or under ``paths`` as ``file_lines`` rows.

    File names are relative to ``source_dir``. An unnumbered delivery gets ``delivery_no`` 0.
    """
    root = Folder(spark, source_dir).path
    # File paths are URIs, where a plus sign is literal, so escape it before URL-decoding.
    relative_path_sql = (
        f"substr(url_decode(replace(file_name, '+', '%2B')), {len(root) + 2})"
    )
    path_pattern = (
        f"^(?:{_DELIVERY_FOLDER.pattern}/)?(?:entity=)?({'|'.join(ENTITIES)})"
    )
    delivery_no = regexp_extract("file_name", path_pattern, 1).try_cast("int")
    return (
        read_lines(spark, paths)
        .withColumn("file_name", expr(relative_path_sql))
        .withColumn("entity", regexp_extract("file_name", path_pattern, 2))
        .withColumn("delivery_no", coalesce(delivery_no, lit(0)))
        .select(*FILE_LINES.names)
    )


def restore_files(
    lines_df: DataFrame,
    source_dir: str,
    entities: Sequence[str] = ENTITIES,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Restore archived lines to a source folder so that they can be reloaded.

    Each file is written under a hash of its name. Large files are split into parts so that no task
    writes more than ``lines_per_part`` lines. Every part starts with a header line: the archived
    header if the part contains it, otherwise an empty line.
    """
    # Archived file names can be arbitrary text, so hash them to get valid storage paths.
    name_hash_sql = "hex(xxhash64(file_name)), hex(crc32(file_name))"
    partition_cols = ["delivery_no", "entity", "part"]
    parts_df = lines_df.filter(col("entity").isin(*entities)).withColumn(
        "part",
        expr(
            f"concat_ws('-', {name_hash_sql}, floor((line_no - 1) / {lines_per_part}))"
        ),
    )
    headerless_df = (
        parts_df.groupBy(*partition_cols)
        .agg(F.min("line_no").alias("first"))
        .filter("first != 1")
    )
    (
        stack(
            [
                parts_df,
                headerless_df.select(*partition_cols, lit("").alias("line_text")),
            ]
        )
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(source_dir)
    )
    # A delivery with no files for these entities still needs a folder so that its load is recorded.
    for (delivery_no,) in lines_df.select("delivery_no").distinct().collect():
        Folder(
            lines_df.sparkSession, f"{source_dir}/delivery_no={delivery_no}"
        ).create()


def _build_delivery(number: int | None, folder: Folder) -> Delivery:
    names = folder.names()
    paths = {
        entity: [
            f"{folder.path}/{name}"
            for name in names
            if name.startswith(entity) or name == f"entity={entity}"
        ]
        for entity in ENTITIES
    }
    return Delivery(number, folder.path, paths)
