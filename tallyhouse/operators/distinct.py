"""Exact distinct counts and membership tests on integer IDs, using bitmaps to reduce shuffle.

``distinct`` shuffles one row per ID. Here each ID is one bit in a word covering 64 consecutive IDs,
so only one row per word is shuffled. Keys and order IDs are assigned sequentially, which makes the
bitmaps of large groups dense. Sparse IDs need at worst one word each.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright


def count_distinct_ids(
    rows: DataFrame, by: Sequence[str], counts: Mapping[str, str]
) -> DataFrame:
    """Count distinct IDs per ``by`` group. ``counts`` maps output names to SQL ID expressions."""
    return count_bitmap_ids(build_id_bitmaps(rows, by, counts), by, counts)


def build_id_bitmaps(
    rows: DataFrame, by: Sequence[str], counts: Mapping[str, str]
) -> DataFrame:
    """Build ID bitmaps per ``by`` group, which can be counted or rolled up to a coarser grain."""
    ids_df = rows.selectExpr(
        *by, f"posexplode(array({', '.join(counts.values())})) AS (_count, _id)"
    )
    return build_bitmap_words(ids_df, [*by, "_count"], "_id")


def merge_bitmaps(bitmaps_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up the output of ``build_id_bitmaps`` to a coarser grain."""
    return bitmaps_df.groupBy(*by, "_count", "_word").agg(
        bit_or("_bits").alias("_bits")
    )


def count_bitmap_ids(
    bitmaps_df: DataFrame, by: Sequence[str], counts: Iterable[str]
) -> DataFrame:
    """Count distinct IDs per group. ``counts`` must match what ``build_id_bitmaps`` was given."""
    count_exprs = [
        expr(
            f"ifnull(sum(bit_count(_bits)) FILTER (WHERE _count = {index}), 0) AS {name}"
        )
        for index, name in enumerate(counts)
    ]
    return bitmaps_df.groupBy(*by).agg(*count_exprs)


def mark_present(
    members_df: DataFrame, rows: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether each member's unique ``key`` appears in ``rows``."""
    is_present = expr(f"ifnull(bit_get(_bits, int({key} & 63)) = 1, false)")
    return (
        members_df.withColumn("_word", shiftright(key, 6))
        .join(build_bitmap_words(rows, [], key), "_word", "left")
        .select(*members_df.columns, is_present.alias(flag_col))
    )


def build_bitmap_words(
    rows: DataFrame, by: Sequence[str], id_col: str, *aggregates: Column
) -> DataFrame:
    """Pack each ``by`` group's IDs into 64-bit words, with index ``_word`` and mask ``_bits``."""
    bitmask = expr(f"bit_or(shiftleft(1L, int({id_col} & 63))) AS _bits")
    return rows.groupBy(*by, shiftright(id_col, 6).alias("_word")).agg(
        bitmask, *aggregates
    )
