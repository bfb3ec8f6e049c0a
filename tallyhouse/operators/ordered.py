"""Distributed sorting, row numbering and running totals for data too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.columns import alias_columns
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources.scratch import materialize


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort rows so that each output file covers a narrow, sorted key range."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum, including the current row, of each of ``totals`` per ``within`` group.

    ``order_by`` must have no ties and the values must be non-null. Summing ``lit(1)`` produces row
    numbers.

    A plain window would process each group in a single task. Instead, rows are range-partitioned,
    summed per partition and offset by the totals of preceding partitions. Spark samples the range
    boundaries, so the partitioned data is materialized to keep both reads of it consistent.

    Only groups that span a partition boundary need an offset. It is unioned in as a leading row of
    the next range, so there are fewer offset rows than ranges and no join is required.
    """
    partitioned_df = materialize(
        df.withColumns(dict(totals))
        .repartitionByRange(*within, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    segments_df = partitioned_df.withColumn("_piece", struct("_range", *within))
    offset_window = Window.partitionBy(*(f"_piece.{name}" for name in within)).orderBy(
        "_piece"
    )
    offset_exprs = {
        f"_before_{name}": F.sum(name).over(offset_window) - col(name)
        for name in totals
    }
    segment_totals_df = segments_df.groupBy("_piece").agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    offsets_df = segment_totals_df.select(
        "_piece",
        *alias_columns(offset_exprs),
        (F.row_number().over(offset_window) > 1).alias("_is_carry"),
    ).filter("_is_carry")
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(desc("_is_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_running_total(name: str) -> Column:
        offset = coalesce(first(f"_before_{name}").over(running_window), lit(0))
        return (F.sum(name).over(running_window) + offset).alias(name)

    combined_df = segments_df.withColumn("_is_carry", lit(False)).unionByName(
        offsets_df, allowMissingColumns=True
    )
    passthrough_cols = (name for name in df.columns if name not in totals)
    running_totals_df = combined_df.select(
        *passthrough_cols, *map(build_running_total, totals), "_is_carry"
    )
    return running_totals_df.filter("NOT _is_carry").drop("_is_carry")


def assign_keys(
    df: DataFrame, key: str, offset: Column | int, order_by: str
) -> DataFrame:
    """Assign consecutive surrogate keys in ``order_by`` order, starting at ``offset + 1``.

    A typical delivery has few new rows, so small inputs skip range partitioning.
    """
    if fits_broadcast(df):
        row_number = F.row_number().over(Window.orderBy(order_by)).cast("long")
        return df.withColumn(key, row_number + offset)
    numbered_df = add_running_totals(df, [order_by], {key: lit(1)})
    return numbered_df.withColumn(key, col(key) + offset)


def compute_percentiles(
    histogram_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with its exact percentiles and any additional ``aggregates``.

    ``histogram_df`` has one row per group and value, with its frequency in ``count``. Null values
    are ignored. A percentile is the smallest value with at least that percentage at or below it.
    Only distinct values are sorted, which suits low-cardinality columns such as days or seconds.
    """
    group_window = Window.partitionBy(*group_by)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("count")))
    cumulative_df = histogram_df.withColumns(
        {
            "_at_or_below": non_null_count.over(group_window.orderBy(value_col)),
            "_all": non_null_count.over(group_window),
        }
    )

    def build_percentile(percent: int) -> Column:
        return F.min(
            when(col("_at_or_below") * 100 >= col("_all") * percent, col(value_col))
        )

    percentile_exprs = [
        build_percentile(percent).alias(name) for name, percent in percentiles.items()
    ]
    return cumulative_df.groupBy(*group_by).agg(*percentile_exprs, *aggregates)
