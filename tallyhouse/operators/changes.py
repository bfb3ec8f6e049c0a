"""Change detection between source and stored rows, and upserts to apply the changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, struct, unhex

from tallyhouse.functions.logic import all_of, any_null, any_of
from tallyhouse.operators.joins import apply_join_hint, join_null_safe, lookup
from tallyhouse.schemas import ROW_HASH, TEXT
from tallyhouse.sizing import fits_broadcast

NEW = "NEW"
CHANGED = "CHANGED"
NULLS_CHANGED = "NULLS_CHANGED"
UNCHANGED = "UNCHANGED"


def hash_delta(
    source: DataFrame,
    stored: DataFrame,
    key: str,
    *carry: str,
    hashed: Column | None = None,
) -> DataFrame:
    """Return source rows, including duplicates, that match no stored row on key and row hash.

    ``is_new`` flags keys that are not stored yet, and ``carry`` lists stored columns to include.
    Null keys never match, so those rows are passed on to the quality checks.

    A hex hash is larger than most rows, so stored hashes are converted to binary before the join.
    The source may also omit its hash column, in which case ``hashed`` computes it after the join.
    """
    stored_hashes_df = stored.select(key, unhex(ROW_HASH).alias("_stored_hash"), *carry)
    return (
        lookup(source, stored_hashes_df, key)
        .withColumn(ROW_HASH, col(ROW_HASH) if hashed is None else hashed)
        .filter(
            f"_stored_hash IS NULL OR unhex({ROW_HASH}) IS DISTINCT FROM _stored_hash"
        )
        .withColumn("is_new", isnull("_stored_hash"))
        .drop("_stored_hash")
    )


def compare_members(
    source: DataFrame,
    stored: DataFrame,
    key: str,
    attributes: Sequence[str],
    *carry: str,
    unique: bool = False,
) -> DataFrame:
    """Compare each source row with its stored dimension member and add a ``change`` column.

    The change type is NEW, UNCHANGED, CHANGED, or NULLS_CHANGED if every difference involves a
    null. Comparison is case-insensitive. Null strings equal '' and null numbers equal -1, because
    sources use all of these for missing values. ``carry`` lists stored columns to include. Set
    ``unique`` to skip skew detection when the source keys are unique.
    """

    def build_diff_condition(name: str, fill_nulls: bool) -> str:
        is_text = source.schema[name].dataType == TEXT
        operands = [name, f"_stored.{name}"]
        if is_text:
            operands = [f"upper({operand})" for operand in operands]
        if fill_nulls:
            null_default = "''" if is_text else "-1"
            operands = [f"ifnull({operand}, {null_default})" for operand in operands]
        return " != ".join(operands)

    # Check exact equality first: it is much cheaper and covers most rows.
    change_sql = f"""CASE
        WHEN _stored IS NULL THEN '{NEW}'
        WHEN {all_of(f"{name} <=> _stored.{name}" for name in attributes)} THEN '{UNCHANGED}'
        WHEN {any_of(build_diff_condition(name, fill_nulls=False) for name in attributes)} THEN '{CHANGED}'
        WHEN {any_of(build_diff_condition(name, fill_nulls=True) for name in attributes)} THEN '{NULLS_CHANGED}'
        ELSE '{UNCHANGED}' END"""
    members_df = stored.select(key, struct(*attributes).alias("_stored"), *carry)
    joined_df = lookup(source, members_df, key, even=unique)
    return joined_df.withColumn("change", expr(change_sql)).drop("_stored")


def absent_from(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Anti-join ``rows`` against ``stored`` on ``keys``. Use ``lookup`` if keys may be skewed.

    Unless ``nulls_match`` is set, a row with a null key column never matches, whichever partition
    it is in. Many such rows can share a key, so they are salted by row hash to avoid skew.
    """
    stored_keys_df = stored.select(*keys)
    if nulls_match:
        return join_null_safe(rows, apply_join_hint(stored_keys_df), keys, "left_anti")
    if fits_broadcast(stored_keys_df):
        return rows.join(broadcast(stored_keys_df), list(keys), "left_anti")
    salted_df = rows.withColumn("_spread", expr(f"if({any_null(keys)}, hash(*), 0)"))
    stored_keys_df = apply_join_hint(
        stored_keys_df.withColumn("_spread", expr(f"int({any_null(keys)})"))
    )
    return salted_df.join(stored_keys_df, [*keys, "_spread"], "left_anti").drop(
        "_spread"
    )


def upsert(stored: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``delta`` into ``stored``. Nulls overwrite stored values, and no rows are deleted.

    Keys must be unique and non-null on both sides. A small delta preserves the stored row order.
    A large delta is merged using range partitioning: hash partitioning would scatter each key range
    across all files, forcing later range queries to scan every file.
    """
    delta_keys_df = delta.select(*keys)
    updates_df = delta.select(*stored.columns)
    if fits_broadcast(delta_keys_df):
        return updates_df.unionByName(
            stored.join(broadcast(delta_keys_df), list(keys), "left_anti")
        )
    combined_df = updates_df.withColumn("_age", lit(0)).unionByName(
        stored.withColumn("_age", lit(1))
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
    ranked_df = combined_df.repartitionByRange(*keys).withColumn("_place", row_number)
    return ranked_df.filter("_place = 1").select(*stored.columns)


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum ``order_by`` tuple per key, compared in column order with nulls lowest.

    Unlike a window function, partial aggregation reduces hot keys before the shuffle.
    """
    max_struct = F.max(struct(*order_by)).alias("_greatest")
    return rows.groupBy(*keys).agg(max_struct).select(*keys, "_greatest.*")
