"""Ranking of aggregated groups in descending order, with nulls last.

``dense_rank`` is a plain window function. The other operators rank high-cardinality groups, such as
customers and products, without moving them all to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    struct,
)

from tallyhouse.operators.ordered import add_running_totals


def dense_rank(value_col: str, partition_by: Sequence[str] = ()) -> Column:
    """Build a dense rank for small inputs, such as countries, or large ones filtered by rank.

    If the filter immediately follows, Spark drops rows beyond the rank limit before the shuffle.
    """
    window = Window.partitionBy(*partition_by).orderBy(desc_nulls_last(value_col))
    return F.dense_rank().over(window).cast("long")


def compute_dense_ranks(
    df: DataFrame, value_col: str, rank_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the dense rank of each distinct value per group, scaling to any cardinality."""
    distinct_values_df = df.select(*partition_by, value_col).distinct()
    return add_running_totals(
        distinct_values_df,
        [desc_nulls_last(value_col)],
        {rank_col: lit(1)},
        partition_by,
    )


def get_top_ranks(
    df: DataFrame, value_col: str, rank_col: str, top_n: int
) -> DataFrame:
    """Return all rows with one of the ``top_n`` highest distinct values, with their dense rank."""
    top_values_df = (
        df.select(value_col).distinct().orderBy(desc(value_col)).limit(top_n)
    )
    return df.join(
        broadcast(top_values_df.withColumn(rank_col, dense_rank(value_col))), value_col
    )


def get_top_rows(
    df: DataFrame, value_col: str, tiebreak_col: str, rank_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows by value, numbered, breaking ties by ascending ``tiebreak_col``."""
    sort_order = [desc(value_col), asc(tiebreak_col)]
    top_df = df.orderBy(*sort_order).limit(top_n)
    return top_df.withColumn(
        rank_col, row_number().over(Window.orderBy(*sort_order)).cast("long")
    )


def get_top_rows_with_secondary_rank(
    df: DataFrame, rank_cols: dict[str, str], tiebreak_col: str, top_n: int
) -> DataFrame:
    """Return the top rows by a primary value, with their overall rank by a secondary value.

    ``rank_cols`` maps the two rank columns to their value columns, primary first. The secondary
    rank counts the rows ordered at or before each top row, which takes one pass and no global sort.
    """
    (rank_col, value_col), (secondary_rank_col, secondary_value_col) = rank_cols.items()
    top_df = get_top_rows(df, value_col, tiebreak_col, rank_col, top_n)
    top_rows_array = top_df.agg(collect_list(struct(*top_df.columns))).scalar()

    def build_sort_key(prefix: str = "") -> Column:
        return struct(
            (-col(prefix + secondary_value_col)).alias("value"),
            col(prefix + tiebreak_col).alias("tie"),
        )

    return (
        df.withColumn("leaders", top_rows_array)
        .withColumn("leader", explode("leaders"))
        .filter(build_sort_key() <= build_sort_key("leader."))
        .groupBy(*(col(f"leader.{name}").alias(name) for name in top_df.columns))
        .agg(count("*").alias(secondary_rank_col))
    )
