"""Read and parse source files: a header line, then unquoted, positional, ';'-delimited fields.

Spark's CSV reader skips blank lines, accepts integers such as '+7' and reports no line numbers.
Loads must reject such lines and report their location, so files are read as text.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.types import StructType

from tallyhouse.functions.logic import any_of
from tallyhouse.functions.parsing import parse_integer
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.schemas import INT, LONG, TEXT, max_length, text_columns
from tallyhouse.sizing import estimate_max_splits

SEPARATOR = ";"
MAX_SPLITS_TO_BROADCAST = 50_000
# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
ROW_INDEX_MASK = (1 << 33) - 1


def read_data_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read all non-header lines as ``file_name, split, position, line_text`` in a single scan.

    ``split`` is the starting byte offset of the line's input split, and ``position`` is its
    zero-based index within that split. Both are 0 for a header line.
    """
    lines_df = _get_single_split_session(spark).read.text(
        paths, recursiveFileLookup=True
    )
    return lines_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        f"monotonically_increasing_id() & {ROW_INDEX_MASK} AS position",
        "value AS line_text",
    ).filter("split > 0 OR position > 0")


def get_line_number(
    spark: SparkSession, paths: list[str], file_name: str, split: int, position: int
) -> int:
    """Return the file line number of a row read by ``read_data_lines`` from the same paths."""
    if not split:
        return position + 1
    lines_df = _get_single_split_session(spark).read.text(
        paths, recursiveFileLookup=True
    )
    metadata = col("_metadata")
    preceding_df = lines_df.filter(
        (metadata["file_path"] == file_name) & (metadata["file_block_start"] < split)
    )
    return preceding_df.count() + position + 1


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively read the text files in ``paths`` as ``file_name, line_no, line_text``.

    Large files are read in parallel splits. The first scan counts the lines per split; the second
    offsets each position by the lines in preceding splits. This avoids shuffling the lines for
    inputs up to several terabytes. Use ``read_data_lines`` if line numbers are not needed.
    """
    scan_df = spark.read.text(paths, recursiveFileLookup=True)
    lines_df = scan_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    split_stats_df = lines_df.groupBy("file_name", "split").agg(
        F.min("position").alias("first_position"), count("*").alias("lines")
    )
    lines_before = "sum(lines) OVER (PARTITION BY file_name ORDER BY split) - lines"
    offsets_df = split_stats_df.selectExpr(
        "file_name", "split", f"{lines_before} - first_position AS shift"
    )
    if estimate_max_splits(scan_df) <= MAX_SPLITS_TO_BROADCAST:
        offsets_df = broadcast(offsets_df)
    return lines_df.join(offsets_df, ["file_name", "split"], "left").selectExpr(
        "file_name", "position + shift + 1 AS line_no", "line_text"
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema`` and a ``reason``, dropping headers (``line_no`` 1).

    Quotes and spaces are preserved and empty fields become null. ``reason`` is null for a valid
    line, otherwise the first failed check out of FIELD_COUNT, BAD_INTEGER and TOO_LONG.
    """
    raw_exprs = {
        name: f"nullif(get(fields, {index}), '')"
        for index, name in enumerate(schema.names)
    }
    integer_types = {
        field.name: field.dataType for field in schema if field.dataType != TEXT
    }
    typed_cols = {
        name: (
            parse_integer(raw_expr, integer_types[name])
            if name in integer_types
            else expr(raw_expr)
        )
        for name, raw_expr in raw_exprs.items()
    }
    bad_integer = any_of(
        f"{raw_exprs[name]} IS NOT NULL AND {name} IS NULL" for name in integer_types
    )
    too_long = any_of(
        f"length({name}) > {max_length(name)}" for name in text_columns(schema)
    )
    reason = f"""CASE WHEN size(fields) != {len(schema)} THEN 'FIELD_COUNT'
                      WHEN {bad_integer} THEN 'BAD_INTEGER'
                      WHEN {too_long} THEN 'TOO_LONG' END"""
    data_lines_df = (
        lines_df.filter("line_no != 1") if "line_no" in lines_df.columns else lines_df
    )
    return (
        data_lines_df.transform(
            with_columns_once, {"fields": F.split("line_text", SEPARATOR)}
        )
        .transform(with_columns_once, typed_cols)
        .withColumn("reason", expr(reason))
        .drop("fields")
    )


def find_malformed_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines that fail validation in ``parse_lines``, with their ``reason``.

    A regex prefilter skips parsing for clearly valid lines, which are the vast majority.
    """
    max_safe_digits = {INT: 9, LONG: 18}
    valid_pattern = SEPARATOR.join(
        (
            f"[^{SEPARATOR}]{{0,{max_length(field.name)}}}"
            if field.dataType == TEXT
            else f"[0-9]{{0,{max_safe_digits[field.dataType]}}}"
        )
        for field in schema
    )
    parsed_df = parse_lines(
        lines_df.filter(~col("line_text").rlike(rf"^{valid_pattern}\z")), schema
    )
    return parsed_df.filter("reason IS NOT NULL").select(*lines_df.columns, "reason")


def _get_single_split_session(spark: SparkSession) -> SparkSession:
    """Return a clone of the session that never packs multiple files into one partition."""
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return _clone_session_without_file_packing(spark, split_bytes)


@lru_cache(maxsize=4)
def _clone_session_without_file_packing(
    spark: SparkSession, split_bytes: str
) -> SparkSession:
    cloned_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        if cloned_session.conf.isModifiable(name) or not name.startswith("spark."):
            cloned_session.conf.set(name, value)
    # An open cost equal to the maximum partition size limits each partition to a single split.
    cloned_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    cloned_session.conf.unset("spark.sql.files.maxPartitionNum")
    return cloned_session
