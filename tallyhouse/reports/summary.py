"""Aggregate the star schema to the grain of a report."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tallyhouse.functions.measures import (
    DISTINCT_COUNTS,
    PERIODS,
    SUMS,
    get_base_measures,
    measure,
    build_rollup_sums,
    build_unscaled_sums,
)
from tallyhouse.operators.columns import merge_on
from tallyhouse.operators.distinct import count_distinct_ids, mark_present
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import DIM_CUSTOMERS
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize

COUNTRY = ("country",)
CITY = ("country", "city")
CATEGORY = ("category",)
SUB_CATEGORY = ("category", "sub_category")
PRODUCT = ("category", "sub_category", "product_name")


@dataclass(frozen=True)
class _AggregationSpec:
    """The sums and distinct counts to compute. Each count maps to the ID expression it counts."""

    sums: Sequence[str]
    counts: Mapping[str, str]


def summarize(
    star: Star,
    group_cols: Sequence[str],
    measures: Sequence[str],
    unmatched: bool = True,
) -> DataFrame:
    """Compute the requested measures, returning one row per group that has fact rows.

    ``group_cols`` may include fact columns, calendar periods and attributes of one dimension. Fact
    rows with no dimension match get null attributes, or are dropped if ``unmatched`` is false.
    """
    base_measures = get_base_measures(measures)
    spec = _AggregationSpec(
        sums=[name for name in base_measures if name in SUMS],
        counts={
            name: DISTINCT_COUNTS[name] for name in base_measures if name not in SUMS
        },
    )
    lines_df = star.fact.withColumns(
        {name: expr(PERIODS[name]) for name in group_cols if name in PERIODS}
    )
    fact_cols = [name for name in group_cols if name in lines_df.columns]
    if attributes := [name for name in group_cols if name not in fact_cols]:
        dim_df = _select_dimension(star, attributes)
        how = "left" if unmatched else "inner"
        use_group_keys = (
            len(attributes) > 1 and spec.counts and not fits_broadcast(star.fact)
        )
        aggregate = (
            _aggregate_by_group_keys if use_group_keys else _aggregate_by_attributes
        )
        aggregated_df = aggregate(lines_df, fact_cols, dim_df, how, spec)
    else:
        aggregated_df = _aggregate_by_columns(lines_df, fact_cols, spec)
    return aggregated_df.select(*group_cols, *map(measure, measures))


def compute_coverage(star: Star, group_cols: Sequence[str]) -> DataFrame:
    """Count ``members`` and ``members_ordered`` per dimension group, even if it has no sales."""
    dim_df = _select_dimension(star, group_cols)
    return (
        mark_present(dim_df, star.fact, dim_df.columns[0], "has_ordered")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("members"),
            count_if("has_ordered").alias("members_ordered"),
        )
    )


def assign_group_keys(dim_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each dimension group with a ``group_key`` and a single-member flag, ``is_alone``.

    String attributes would dominate the rows that a distinct count hashes and shuffles, so the
    group's minimum key is used as a surrogate. The all-null group is excluded: without a key, it
    is aggregated together with the unmatched fact rows.
    """
    return (
        dim_df.dropna("all", subset=list(attributes))
        .groupBy(*attributes)
        .agg(
            F.min(dim_df.columns[0]).alias("group_key"),
            expr("count(*) = 1 AS is_alone"),
        )
    )


def _select_dimension(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Select the key and ``attributes`` from the dimension that contains them."""
    dim_df = star.customers if attributes[0] in DIM_CUSTOMERS.names else star.products
    return dim_df.select(dim_df.columns[0], *attributes)


def _aggregate_by_columns(
    lines: DataFrame, group_cols: Sequence[str], wanted: _AggregationSpec
) -> DataFrame:
    """Compute sums and distinct counts separately, since counting on the IDs alone is faster."""
    agg_dfs = []
    if wanted.sums:
        agg_dfs.append(
            lines.groupBy(*group_cols).agg(*build_unscaled_sums(wanted.sums))
        )
    if wanted.counts:
        agg_dfs.append(count_distinct_ids(lines, group_cols, wanted.counts))
    return merge_on(group_cols, agg_dfs)


def _aggregate_by_attributes(
    lines: DataFrame,
    own: Sequence[str],
    members: DataFrame,
    how: str,
    wanted: _AggregationSpec,
) -> DataFrame:
    """Aggregate by the fact columns in ``own`` and the dimension attributes in ``members``.

    If the join needs a shuffle or adds long product names, sums are pre-aggregated by join key. A
    skewed customer or product is then joined as one row, and the row count is the member count.
    """
    join_key, *attributes = members.columns
    group_cols = [*attributes, *own]
    sums = wanted.sums
    counts = wanted.counts
    if fits_broadcast(members) and "product_name" not in attributes:
        return _aggregate_by_columns(
            lookup(lines, members, join_key, how), group_cols, wanted
        )

    agg_exprs = build_rollup_sums(sums)
    agg_exprs += [
        expr(f"count(*) AS {name}")
        for name, id_expr in counts.items()
        if id_expr == join_key
    ]
    agg_dfs = []
    if agg_exprs:
        per_member_df = lines.groupBy(join_key, *own).agg(
            *build_unscaled_sums(sums or ["total_lines"])
        )
        agg_dfs.append(
            per_member_df.join(members, join_key, how)
            .groupBy(*group_cols)
            .agg(*agg_exprs)
        )
    if fact_counts := {
        name: id_expr for name, id_expr in counts.items() if id_expr != join_key
    }:
        agg_dfs.append(
            count_distinct_ids(
                lookup(lines, members, join_key, how), group_cols, fact_counts
            )
        )
    return merge_on(group_cols, agg_dfs)


def _aggregate_by_group_keys(
    lines: DataFrame,
    own: Sequence[str],
    members: DataFrame,
    how: str,
    wanted: _AggregationSpec,
) -> DataFrame:
    """Run ``_aggregate_by_attributes`` on surrogate group keys, then join the attributes back."""
    join_key, *attributes = members.columns
    labels_df = materialize(assign_group_keys(members, attributes))
    keyed_df = materialize(
        lookup(members, labels_df, attributes, nulls_match=True).drop(*attributes)
    )
    if join_key == "product_key" and "total_orders" in wanted.counts:
        # Products are unique within an order, so a single-product group has one order per line.
        optimized_spec = _AggregationSpec(
            sums=get_base_measures([*wanted.sums, "total_lines"]),
            counts={**wanted.counts, "total_orders": "if(is_alone, NULL, order_id)"},
        )
        aggregated_df = _aggregate_by_attributes(
            lines, own, keyed_df, how, optimized_spec
        ).withColumn("total_orders", expr("if(is_alone, total_lines, total_orders)"))
    else:
        aggregated_df = _aggregate_by_attributes(lines, own, keyed_df, how, wanted)
    return aggregated_df.join(labels_df, "group_key", "left")
