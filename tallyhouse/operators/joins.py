"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.logic import all_of
from tallyhouse.operators.distinct import build_bitmap_words
from tallyhouse.sizing import fingerprint_plan, fits_broadcast, get_shuffle_partitions
from tallyhouse.sources.scratch import WriteResult, materialize, write_scratch

# Upper bound on both the number of hot keys and the number of tasks each is salted across.
MAX_SPREAD = 1000
# Fraction of rows sampled to detect hot keys. Affects only the query plan, never the result.
PROBE_FRACTION = 0.01
MIN_SIGHTINGS = 3
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_SHARE = 4


def lookup(
    rows: DataFrame,
    members: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
    probe_with: Sequence[str] = (),
    even: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``members``, a lookup table with few rows per key, such as a dimension.

    If ``members`` is under the session's broadcast threshold, it is broadcast and ``rows`` is not
    shuffled. Otherwise both sides are shuffled, and each hot key is salted across multiple tasks,
    with its lookup rows replicated for every salt.

    ``how`` is "left", "inner", "left_semi" or "left_anti". If ``rows`` is expensive to compute,
    pass a DataFrame with the same keys as ``keys_like`` to sample for hot keys instead. Skew
    detection is cached across joins and covers the ``probe_with`` columns in the same pass. Set
    ``even`` to skip it when the keys are known to be evenly distributed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join_fn = join_null_safe if nulls_match else type(rows).join
    if fits_broadcast(members):
        return join_fn(rows, broadcast(members), keys, how)

    key_sets = sorted({tuple(keys), *((name,) for name in probe_with)})
    key_hashes_df = (rows if keys_like is None else keys_like).select(
        *(xxhash64(*key) for key in key_sets)
    )
    hot_keys = (
        {}
        if even
        else _find_hot_keys(key_hashes_df, _spread(rows))[key_sets.index(tuple(keys))]
    )
    if not hot_keys:
        return join_fn(rows, apply_join_hint(members), keys, how)

    key_hash = xxhash64(*keys)
    salt_count_map = expr(
        f"map({', '.join(f'{key}L, {num_salts}' for key, num_salts in hot_keys.items())})"
    )
    salt_count = when(
        key_hash.isin(list(hot_keys)), salt_count_map[key_hash]
    ).otherwise(1)
    salts = sequence(lit(0), salt_count - 1)
    # Salt by input partition ID: it distributes even identical rows, and a task retried after
    # executor loss sends each row to the same shuffle partition as before.
    salted_df = rows.withColumn("_salt", spark_partition_id() % salt_count)
    salted_members_df = apply_join_hint(members.withColumn("_salt", explode(salts)))
    return join_fn(salted_df, salted_members_df, [*keys, "_salt"], how).drop("_salt")


def match_shared_ids(
    rows: DataFrame,
    stored: DataFrame,
    id_col: str,
    match: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    keys_like: DataFrame | None = None,
    mostly_new: bool = False,
    match_even: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``match(rows, stored)``, which compares each row to stored rows with the same ID.

    If ``stored`` is too large to broadcast, a bitmap of the IDs on both sides is built first. Only
    rows with those IDs are shuffled; the rest are matched against an empty DataFrame in place.
    If ``rows`` is expensive to compute, pass a DataFrame with the same IDs as ``keys_like``.

    If the IDs are ``mostly_new``, the few matching stored rows are materialized so that ``stored``
    is scanned only once. ``match_even`` is used instead of ``match`` if the bitmap statistics show
    that none of the shared IDs is a hot key in ``rows``.
    """
    if fits_broadcast(stored):
        return match(rows, stored)
    bitmap_df = _build_id_bitmap(rows if keys_like is None else keys_like, id_col)
    if mostly_new:
        bitmap_df = materialize(bitmap_df)
        if fits_broadcast(bitmap_df):
            stored = materialize(
                _join_id_bitmap(stored, bitmap_df, id_col, "left_semi")
            )
        if fits_broadcast(stored):
            return match(rows, stored)

    shared_ids = _find_shared_ids(bitmap_df, stored, id_col)
    if not fits_broadcast(shared_ids.rows):
        return match(rows, stored)
    if (
        match_even
        and shared_ids.metrics["fullest"] * _spread(rows) <= shared_ids.metrics["total"]
    ):
        match = match_even
    matched_df = match(
        *(
            _join_id_bitmap(df, shared_ids.rows, id_col, "left_semi")
            for df in (rows, stored)
        )
    )
    return matched_df.unionByName(
        match(
            _join_id_bitmap(rows, shared_ids.rows, id_col, "left_anti"), stored.limit(0)
        )
    )


def prefilter_by_ids(stored: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    """Prefilter ``stored`` to the IDs present in ``rows``, without shuffling the stored rows.

    Filtering is skipped if ``stored`` is small or the ID bitmap is too large to broadcast. The
    bitmap of ``rows`` is intersected with the stored IDs only if it cannot be broadcast as is.
    """
    if fits_broadcast(stored):
        return stored
    bitmap_df = materialize(_build_id_bitmap(rows, id_col))
    if not fits_broadcast(bitmap_df):
        bitmap_df = _find_shared_ids(bitmap_df, stored, id_col).rows
    return (
        _join_id_bitmap(stored, bitmap_df, id_col, "left_semi")
        if fits_broadcast(bitmap_df)
        else stored
    )


def apply_join_hint(members: DataFrame) -> DataFrame:
    """Add a size-based join strategy hint to a lookup table with few rows per key.

    Use a broadcast join if it is small, shuffle hash if each partition is small, else sort-merge.
    """
    if fits_broadcast(members):
        return broadcast(members)
    if fits_broadcast(members, shares=get_shuffle_partitions(members.sparkSession)):
        return members.hint("shuffle_hash")
    return members


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(all_of(f"`{key}` <=> `{right_aliases[key]}`" for key in keys))
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _build_id_bitmap(rows: DataFrame, id_col: str) -> DataFrame:
    """Build an ID bitmap with a ``_rows`` count per word. Nulls map to 0 so that they can match."""
    ids_df = rows.selectExpr(f"ifnull({id_col}, 0) AS id")
    return build_bitmap_words(ids_df, [], "id", F.count("*").alias("_rows"))


def _find_shared_ids(ids: DataFrame, stored: DataFrame, id_col: str) -> WriteResult:
    """Intersect the ``ids`` bitmap with the stored IDs, recording the max and sum of ``_rows``."""
    grouped_words = ids.union(
        _build_id_bitmap(stored, id_col).withColumn("_rows", lit(0))
    ).groupBy("_word")
    shared_bits = expr("if(count(*) = 2, bit_and(_bits), 0) AS _bits")
    return write_scratch(
        grouped_words.agg(shared_bits, F.sum("_rows").alias("_rows")).filter(
            "_bits != 0"
        ),
        fullest=expr("ifnull(max(_rows), 0)"),
        total=expr("ifnull(sum(_rows), 0)"),
    )


def _join_id_bitmap(
    rows: DataFrame, bitmap_df: DataFrame, id_col: str, how: str
) -> DataFrame:
    id_expr = f"ifnull({id_col}, 0)"
    is_set = (
        f"shiftright({id_expr}, 6) = _word AND bit_get(_bits, int({id_expr} & 63)) = 1"
    )
    return rows.join(broadcast(bitmap_df), expr(is_set), how)


def _spread(rows: DataFrame) -> int:
    return min(4 * get_shuffle_partitions(rows.sparkSession), MAX_SPREAD)


@dataclass
class _SkewAnalysis:
    lock: Lock = field(default_factory=Lock)
    hot_keys: list[dict[int, int]] | None = None


@lru_cache(maxsize=256)
def _get_skew_analysis(keys: tuple[int, int], spread: int) -> _SkewAnalysis:
    return _SkewAnalysis()


def _find_hot_keys(keys: DataFrame, spread: int) -> list[dict[int, int]]:
    """For each column, map values in at least ``1 / spread`` of the sample to their salt counts.

    Salt counts are proportional to key frequency, which limits total replication of lookup rows.
    """
    analysis = _get_skew_analysis(fingerprint_plan(keys), spread)
    with analysis.lock:
        if analysis.hot_keys is None:
            sample_df = keys.sample(PROBE_FRACTION, seed=0)
            num_cols = len(keys.columns)
            exploded_df = sample_df.selectExpr("posexplode(array(*)) AS (place, key)")
            key_counts_df = exploded_df.rollup("place", "key").count()
            frequent_keys_df = key_counts_df.filter(
                col("count") >= MIN_SIGHTINGS
            ).orderBy(desc("count"), "key")
            top_counts = frequent_keys_df.filter("place IS NOT NULL").take(
                num_cols * (spread + 1)
            )
            sample_size = next(
                (count for _, key, count in top_counts if key is None), 0
            )
            hot_keys = [{} for _ in range(num_cols)]
            for col_index, key, count in top_counts:
                if key is not None and count * spread >= sample_size:
                    hot_keys[col_index][key] = min(
                        SALTS_PER_SHARE * spread * count // sample_size, spread
                    )
            analysis.hot_keys = hot_keys
    return analysis.hot_keys
