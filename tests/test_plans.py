"""Tests for the physical plan properties that queries need in order to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators import joins
from tallyhouse.operators.cleansing import cleanse_orders
from tallyhouse.quality.deliveries import gold_constraint_precheck
from tallyhouse.reports import (
    audit,
    customers,
    kpis,
    magnitude,
    pack,
    ranking,
    scorecards,
    top,
)
from tallyhouse.reports.rollups import Rollups
from tallyhouse.reports.subtotals import hierarchy_subtotals
from tallyhouse.sources.backlog import BronzeBatch, split_backlog_by_delivery
from tallyhouse.sources.datasets import Star, read_table
from tests.support import (
    assert_same_rows,
    customer,
    get_final_plan,
    line,
    product,
    collect_sorted_rows,
    count_scans,
    write_tables,
)


@pytest.fixture
def data_dir(sample_dir):
    return sample_dir("0.01")


def get_scanned_columns(plan):
    """Return one list of column names per scan in the plan, with the lists in sorted order."""
    return sorted(
        re.findall(r"(\w+):", scan) for scan in re.findall("ReadSchema: (.*)", plan)
    )


def test_kpi_scans_only_required_columns(spark, data_dir):
    plan = get_final_plan(kpis.kpi_profit_ratio(spark, data_dir))
    assert get_scanned_columns(plan) == [["gross_sales", "profit"]]


def test_ranking_by_single_sum_scans_fact_table_once(spark, data_dir):
    plan = get_final_plan(ranking.rank_country_profit(spark, data_dir))
    assert get_scanned_columns(plan) == [
        ["customer_key", "country"],
        ["customer_key", "profit"],
    ]


def test_dimension_is_broadcast_only_below_threshold(spark, data_dir, settings):
    assert "BroadcastExchange" in get_final_plan(
        magnitude.magnitude_country(spark, data_dir)
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        plan = get_final_plan(magnitude.magnitude_country(spark, data_dir))
    assert "BroadcastExchange" not in plan
    assert "_salt" in plan


@pytest.mark.parametrize(
    ("report", "table", "most_scans"),
    [
        (customers.customer_performance, "fact_orders", 2),
        (kpis.kpi_report, "fact_orders", 2),
        (scorecards.rank_country_scorecard, "fact_orders", 2),
        (magnitude.magnitude_product_year, "fact_orders", 2),
        (hierarchy_subtotals, "fact_orders", 2),
        (pack.report_pack_publish, "fact_orders", 8),
        (gold_constraint_precheck, "raw_orders", 1),
    ],
)
def test_large_table_scans_are_bounded_and_skew_is_probed_once_per_key(
    spark, data_dir, as_if_large, settings, monkeypatch, report, table, most_scans
):
    write_plans, probed_columns = [], []
    original_parquet = DataFrameWriter.parquet
    original_rollup = type(spark.range(0)).rollup

    def spy_parquet(writer, path):
        write_plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, path)

    def spy_rollup(df, *args):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        probed_columns.extend(
            map(tuple, get_scanned_columns(plan)) if f"{table}.parquet" in plan else []
        )
        return original_rollup(df, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(type(spark.range(0)), "rollup", spy_rollup)
    joins._get_skew_analysis.cache_clear()
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plans = [get_final_plan(report(spark, data_dir)), *write_plans]
    assert 0 < sum(plan.count(f"{table}.parquet") for plan in plans) <= most_scans
    assert len(probed_columns) == len(set(probed_columns))


def test_report_pack_rollups_match_direct_aggregation(spark, awkward_dir, tmp_path):
    star = Star(spark, awkward_dir)
    report_pack = pack.ReportPack(spark, str(tmp_path))
    report_pack.publish(star)
    for name, breakdown in magnitude.BREAKDOWNS.items():
        expected_df = breakdown.of(star)
        assert report_pack.read(name).dtypes == expected_df.dtypes
        assert_same_rows(report_pack.read(name).collect(), expected_df.collect())


def test_rollups_use_coarsest_grain_and_do_not_reshuffle_bitmaps(
    spark, tmp_path, as_if_large, plans
):
    monthly_lines = [line(month, on=date(2024, month, 1)) for month in range(1, 13)]
    lines = [row | {"product_key": key} for row in monthly_lines for key in range(5)]
    tables_dir = write_tables(
        tmp_path, dim_products=map(product, range(5)), fact_orders=lines
    )
    rollups = Rollups(Star(spark, tables_dir))
    assert count_scans(plans, "fact_orders.parquet") == 6
    assert [table.count() for table in rollups._sums] == [1, 12, 5]
    yearly = magnitude.BREAKDOWNS["magnitude_product_year"]
    plan = get_final_plan(rollups.summarize(yearly.by, yearly.measures))
    assert not re.search("Exchange hashpartitioning.*_word", plan)


def test_rollups_count_null_keys_null_dates_and_duplicate_lines_once_each(
    spark, tmp_path
):
    lines = [line(1), line(1), line(2, None, None), line(3, 9, 9, on=None, days=None)]
    dimensions = {"dim_customers": [customer(1)], "dim_products": [product(1)]}
    rollups = Rollups(
        Star(spark, write_tables(tmp_path, fact_orders=lines, **dimensions))
    )

    def summarize_by(*columns):
        return collect_sorted_rows(
            rollups.summarize(columns, ["total_lines", "total_orders"])
        )

    assert summarize_by("order_date_year", "month_name") == [
        (None, None, 1, 1),
        (2024, "January", 3, 2),
    ]
    assert summarize_by("category", "order_date_year") == [
        (None, None, 1, 1),
        (None, 2024, 1, 1),
        ("Furniture", 2024, 2, 1),
    ]


def test_product_leaders_apply_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_final_plan(ranking.rank_product_leaders(spark, data_dir))
    assert re.search("WindowGroupLimit .*, 1, Partial", plan)


def test_top_customers_use_per_partition_top_n(spark, data_dir):
    plan = get_final_plan(top.top_customers_profit(spark, data_dir))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "SinglePartition" not in plan


def test_top_ranks_share_one_fact_table_scan(spark, data_dir, as_if_large):
    scans = get_scanned_columns(
        get_final_plan(top.top_customers_orders(spark, data_dir))
    )
    assert scans == [
        ["customer_key", "first_name", "last_name"],
        ["order_id", "customer_key"],
    ]


@pytest.mark.parametrize(
    "report", [customers.customer_sales_concentration, audit.audit_failure_streaks]
)
def test_running_totals_are_computed_per_range_partition(
    spark, data_dir, as_if_large, report
):
    windows = re.findall(r"Window \[.*", get_final_plan(report(spark, data_dir)))
    assert windows
    assert all(
        re.search(r"windowspecdefinition\(.*_piece", window) for window in windows
    )


def test_filter_on_cleansed_orders_does_not_repeat_parsing(spark, data_dir):
    lines_df = cleanse_orders(read_table(spark, data_dir, "raw_orders"))
    plan = get_final_plan(
        lines_df.filter("converted AND net_sales > profit AND delivery_no = 2")
    )
    assert plan.count("RLIKE") == 6
    assert "EqualTo(delivery_no,2)" in plan


def test_delivery_filter_is_pushed_down_to_scan(spark, data_dir):
    delivery_no, delivery = next(
        split_backlog_by_delivery({"orders": read_table(spark, data_dir, "raw_orders")})
    )
    assert f"EqualTo(delivery_no,{delivery_no})" in get_final_plan(
        delivery["orders"].rows
    )


def test_only_medium_deliveries_are_split_into_more_partitions(spark):
    df = spark.range(0, 1000, 1, 1)

    def count_partitions(row_count):
        return (
            BronzeBatch(df, row_count)
            .spread()
            .select(spark_partition_id())
            .distinct()
            .count()
        )

    cores = spark.sparkContext.defaultParallelism
    assert [count_partitions(row_count) for row_count in (1000, 60_000, 10**12)] == [
        1,
        min(2, cores),
        1,
    ]
