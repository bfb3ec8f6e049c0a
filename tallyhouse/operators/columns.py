"""Helpers for projecting, casting and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def conform(rows: DataFrame, schema: StructType, *keep: str) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, followed by the ``keep`` columns."""
    cast_exprs = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in schema
    ]
    return rows.selectExpr(*cast_exprs, *keep)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on(keys: Sequence[str], dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of all DataFrames into one row per key. Keys must be unique per input.

    Equivalent to a null-safe full outer join, but requires only one shuffle.
    """
    combined_df = stack(dfs)
    if len(dfs) == 1:
        return combined_df
    agg_exprs = [
        expr(f"max(`{name}`) AS `{name}`")
        for name in combined_df.columns
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*agg_exprs)


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in filters.

    Predicate pushdown inlines a column's expression at every reference, which could parse the same
    line dozens of times. Spark does not inline generator output, so wrapping the expressions in a
    generator prevents this while still allowing pushdown on the other columns.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_cols, inline(array(struct(*alias_columns(columns))))
    )
