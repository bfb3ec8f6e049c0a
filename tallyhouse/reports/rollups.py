"""Pre-aggregations that let many breakdowns share a few fact table scans.

Sums are additive, and the bitmaps from ``tallyhouse.operators.distinct`` merge with bitwise OR.
Both are materialized once at the finest location, time and product grains, then rolled up for
each breakdown.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, grouping

from tallyhouse.functions.measures import (
    DISTINCT_COUNTS,
    PERIODS,
    SUMS,
    measure,
    build_rollup_sums,
    build_unscaled_sums,
)
from tallyhouse.operators.columns import merge_on
from tallyhouse.operators.distinct import (
    count_bitmap_ids,
    build_id_bitmaps,
    merge_bitmaps,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.reports.summary import CITY, PRODUCT, SUB_CATEGORY, assign_group_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize

YEAR = ("order_date_year",)
MONTH = (*YEAR, "month_name")
# Product grain, with ``group_key`` as a surrogate key for the long product name.
KEYED_PRODUCT = (*SUB_CATEGORY, "group_key")
_DIMENSION_KEYS = ("customer_key", "product_key")


class Rollups:
    """Star schema aggregates by city, by month, and by product and year, built in five scans."""

    def __init__(self, star: Star):
        fact_df = star.fact.withColumns({name: expr(PERIODS[name]) for name in MONTH})
        locations_df = star.customers.select("customer_key", *CITY)
        products_df = star.products.select("product_key", *PRODUCT)
        group_keys_df = assign_group_keys(products_df, PRODUCT).drop("is_alone")
        products_df = materialize(
            lookup(products_df, group_keys_df, PRODUCT, nulls_match=True)
        )

        customer_sums_df = fact_df.groupBy("customer_key").agg(
            *build_unscaled_sums(SUMS)
        )
        # Grouping by both product and month would barely reduce the row count, and no report needs it.
        product_or_month_sums_df = fact_df.groupingSets(
            [["product_key", *YEAR], MONTH], "product_key", *MONTH
        ).agg(
            *build_unscaled_sums(SUMS), (grouping("product_key") == 1).alias("is_month")
        )

        def aggregate_sums(
            sums_df: DataFrame, dim_df: DataFrame, *period_cols: str
        ) -> DataFrame:
            join_key, *attribute_cols = dim_df.columns
            return (
                sums_df.join(dim_df, join_key, "left")
                .groupBy(*attribute_cols, *period_cols)
                .agg(*build_rollup_sums(SUMS))
            )

        def build_bitmaps(dim_df: DataFrame | None, *group_cols: str) -> DataFrame:
            enriched_df = fact_df
            if dim_df is not None:
                enriched_df = lookup(
                    fact_df, dim_df, dim_df.columns[0], probe_with=_DIMENSION_KEYS
                )
            return build_id_bitmaps(enriched_df, group_cols, DISTINCT_COUNTS)

        builders = [
            partial(aggregate_sums, customer_sums_df, locations_df),
            partial(
                aggregate_sums,
                product_or_month_sums_df,
                products_df,
                *MONTH,
                "is_month"
            ),
            partial(build_bitmaps, locations_df, *CITY),
            partial(build_bitmaps, None, *MONTH),
            partial(
                build_bitmaps, products_df.drop("product_name"), *KEYED_PRODUCT, *YEAR
            ),
        ]
        aggregates = run_concurrently(
            star.spark,
            [partial(_build_and_materialize, builder) for builder in builders],
        )
        city_sums_df, period_sums_df, *self._words = aggregates
        month_sums_df = period_sums_df.filter("is_month").select(*MONTH, *SUMS)
        self._sums = [
            city_sums_df,
            month_sums_df,
            period_sums_df.filter("NOT is_month").drop("month_name"),
        ]
        self._words.insert(
            -1, materialize(merge_bitmaps(self._words[-1], [*SUB_CATEGORY, *YEAR]))
        )

    def summarize(
        self, group_cols: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Return the same result as ``tallyhouse.reports.summary.summarize`` for a supported grain."""
        grain = ["group_key" if name == "product_name" else name for name in group_cols]
        sums_df, bitmaps_df = (
            next(table for table in tables if set(grain) <= set(table.columns))
            for tables in (self._sums, self._words)
        )
        totals_df = sums_df.groupBy(*dict.fromkeys([*grain, *group_cols])).agg(
            *build_rollup_sums(SUMS)
        )
        counts_df = count_bitmap_ids(
            _merge_bitmaps_to_grain(bitmaps_df, grain), grain, DISTINCT_COUNTS
        )
        return merge_on(grain, [totals_df, counts_df]).select(
            *group_cols, *map(measure, measures)
        )


def _merge_bitmaps_to_grain(bitmaps_df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Roll bitmaps up to ``grain``, skipping the merge if they are already at that grain."""
    source_grain = {name for name in bitmaps_df.columns if not name.startswith("_")}
    return (
        bitmaps_df if source_grain == set(grain) else merge_bitmaps(bitmaps_df, grain)
    )


def _build_and_materialize(table: partial[DataFrame]) -> DataFrame:
    return materialize(table())
