"""Tests for shuffle volume and storage size of loads and their reports on large tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse import schemas
from tallyhouse.operators import changes, joins
from tallyhouse.plans import silver
from tallyhouse.plans.jobs import run_backlog, run_gold
from tallyhouse.quality import deliveries, lineage
from tallyhouse.sources.backlog import BronzeBatch, split_backlog_by_delivery
from tallyhouse.sources.datasets import read_backlog
from tallyhouse.sources.tables import Span
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    customer,
    get_final_plan,
    line,
    product,
    collect_sorted_rows,
    count_scans,
    write_tables,
)


def make_raw_order_line(order_id, product_id, delivery_no):
    date_str = "01/01/2024"
    return (
        order_id,
        1,
        product_id,
        date_str,
        date_str,
        "10",
        1,
        "0",
        "1",
        "10",
        delivery_no,
    )


def write_star_and_backlog(directory, *backlog_lines):
    """Write a star schema with product 1 in even order IDs below 1,000, plus the given backlog."""
    columns = [*schemas.ORDERS.names, "delivery_no"]
    return write_tables(
        directory,
        dim_customers=[customer(1)],
        dim_products=[product(1), product(2)],
        fact_orders=[line(order_id) for order_id in range(0, 1_000, 2)],
        raw_orders=[
            dict(zip(columns, make_raw_order_line(*values))) for values in backlog_lines
        ],
    )


def load_warehouse(spark, data_dir):
    warehouse = Warehouse.temporary(spark)
    warehouse.clone_star(data_dir)
    run_backlog(warehouse, read_backlog(spark, data_dir, ["orders"]))
    return warehouse


def record_calls(monkeypatch, module, name, summarize_args):
    """Spy on a function and return a list that collects ``summarize_args(*args)`` for each call."""
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(summarize_args(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


def side_counts(rows, stored, *_):
    return rows.count(), stored.count()


@pytest.fixture
def many_lines(monkeypatch):
    """Treat every order line table as too large to broadcast."""
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda rows, **_: "order_id" not in rows.columns
    )


def test_fact_load_joins_only_order_ids_present_on_both_sides(
    spark, tmp_path, monkeypatch, many_lines
):
    data_dir = write_star_and_backlog(
        tmp_path, (1, 1, 1), (2, 1, 1), (2, 2, 1), (999, 1, 1)
    )
    join_counts = record_calls(monkeypatch, changes, "absent_from", side_counts)
    fact_df = load_warehouse(spark, data_dir).gold["fact_orders"].read()
    existing_keys = [(order_id, 1) for order_id in range(0, 1_000, 2)]
    assert collect_sorted_rows(fact_df, *schemas.FACT_GRAIN) == sorted(
        [*existing_keys, (1, 1), (2, 2), (999, 1)]
    )
    assert join_counts == [(2, 1), (2, 0)]


@pytest.mark.parametrize("mostly_new", [False, True])
def test_match_shared_ids_handles_null_negative_and_duplicate_ids(
    spark, many_lines, mostly_new
):
    def make_ids_df(*values):
        return spark.createDataFrame([(value,) for value in values], "order_id long")

    def anti_join(rows, stored):
        return changes.absent_from(rows, stored, ["order_id"], nulls_match=True)

    rows = make_ids_df(None, 0, -1, -65, 63, 63, 2**62)
    stored = make_ids_df(None, -1, -1, 127, 2**62)
    result = joins.match_shared_ids(
        rows, stored, "order_id", anti_join, mostly_new=mostly_new
    )
    assert collect_sorted_rows(result) == [(-65,), (0,), (63,), (63,)]


def test_fact_load_scans_recorded_id_range_once(
    spark, tmp_path, as_if_large, many_lines, plans
):
    data_dir = write_star_and_backlog(tmp_path, (2, 2, 1), (7, 1, 2))
    warehouse = Warehouse.temporary(spark)
    warehouse.clone_star(data_dir)
    run_backlog(warehouse, read_backlog(spark, data_dir), gold_tables=())
    plans.clear()
    run_gold(warehouse)
    assert warehouse.gold["fact_orders"].current.row_count == 502
    assert count_scans(plans, "fact_orders.parquet") == 1
    assert any("LessThanOrEqual(order_id,7)" in plan for plan in plans)
    assert not any("min(order_id" in plan for plan in plans)


def test_fact_load_skips_existing_lines_without_recorded_id_range(
    spark, tmp_path, as_if_large
):
    data_dir = write_star_and_backlog(tmp_path, (2, 1, 1), (7, 1, 1))
    warehouse = Warehouse.temporary(spark)
    warehouse.clone_star(data_dir)
    with warehouse.silver["orders"].stage(
        load_warehouse(spark, data_dir).silver["orders"].read()
    ) as staged:
        warehouse.silver["orders"].append(staged)
    run_gold(warehouse)
    assert warehouse.gold["fact_orders"].current.row_count == 501


def test_spans_without_ids_or_rows_do_not_widen_covering_range():
    assert Span.covering([Span(3, 9, 2), Span(), Span(rows=4), Span(-1, 0, 2)]) == (
        -1,
        9,
        8,
    )
    assert Span.covering([]) == Span()


@pytest.mark.parametrize(
    ("order_id", "expected"),
    [
        ("id", "even"),
        ("if(id % 5 = 0, 5, id)", "hot"),
        ("if(id % 5 = 0, NULL, id)", "hot"),
    ],
)
def test_match_shared_ids_detects_hot_keys(spark, many_lines, order_id, expected):
    def make_matcher(label):
        return lambda rows, _: rows.withColumn("verdict", lit(label))

    df = spark.range(20_000).selectExpr(f"{order_id} AS order_id")
    result = joins.match_shared_ids(
        df, df, "order_id", make_matcher("hot"), match_even=make_matcher("even")
    )
    assert collect_sorted_rows(result.groupBy("verdict").count()) == [
        (expected, 20_000)
    ]


def test_lineage_scans_large_backlog_and_fact_table_twice(
    spark, tmp_path, monkeypatch, as_if_large, plans
):
    data_dir = write_star_and_backlog(
        tmp_path, (2, 1, 1), (None, 1, 2), (3, 1, 3), (3, 1, 3)
    )
    warehouse = load_warehouse(spark, data_dir)
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda rows, **_: "_bits" in rows.columns
    )
    monkeypatch.setattr("tallyhouse.sources.tables.MAX_VALUES_TO_BROADCAST", 0)
    plans.clear()
    lineage_df = lineage.trace_order_lines(
        warehouse, read_backlog(spark, data_dir)["orders"], Span(2, 3, 4)
    )
    assert collect_sorted_rows(lineage_df, "order_id", "status") == [
        (2, "DIFFERS"),
        (3, "NOT_LOADED"),
    ]
    assert [
        count_scans(plans, f"{name}_orders.parquet") for name in ("raw", "fact")
    ] == [2, 2]


def test_lineage_excludes_orders_not_in_any_delivery(
    spark, tmp_path, monkeypatch, many_lines
):
    data_dir = write_star_and_backlog(tmp_path, (2, 1, 1), (999, 1, 1))
    warehouse = load_warehouse(spark, data_dir)
    row_counts = record_calls(
        monkeypatch, lineage, "stack", lambda dfs: dfs[-1].count()
    )
    lineage_df = lineage.trace_order_lines(
        warehouse, read_backlog(spark, data_dir)["orders"]
    )
    assert collect_sorted_rows(lineage_df, "order_id", "status") == [
        (2, "DIFFERS"),
        (999, "MATCHED"),
    ]
    assert row_counts == [2]


def test_precheck_looks_up_each_foreign_key_once_per_delivery(
    spark, tmp_path, monkeypatch
):
    data_dir = write_star_and_backlog(
        tmp_path, *((n, 1 if n % 5 else 7, 1) for n in range(50))
    )
    lookup_counts = record_calls(
        monkeypatch, deliveries, "_mark_early", lambda *args: args[3].count()
    )
    result = deliveries.gold_constraint_precheck(spark, data_dir)
    failed = collect_sorted_rows(
        result.filter("rows_failed > 0"), "rule_name", "rows_checked", "rows_failed"
    )
    assert failed == [("PRODUCT_FK", 50, 10)]
    assert lookup_counts == [1, 2]


def test_row_hash_compresses_to_under_40_bytes_per_row(spark, tmp_path):
    data_dir = write_star_and_backlog(tmp_path, *((n, 1, 1) for n in range(2_000)))
    files = load_warehouse(spark, data_dir).silver["orders"].read().inputFiles()
    hash_index = schemas.SILVER["orders"].names.index(schemas.ROW_HASH)
    row_groups = [
        pq.read_metadata(path.removeprefix("file:")).row_group(0) for path in files
    ]
    assert sum(group.num_rows for group in row_groups) == 2_000
    assert (
        sum(group.column(hash_index).total_compressed_size for group in row_groups)
        < 40 * 2_000
    )


def test_silver_load_joins_only_redelivered_orders(
    spark, tmp_path, monkeypatch, many_lines
):
    data_dir = write_star_and_backlog(
        tmp_path, (1, 1, 1), (3, 1, 1), (1, 1, 2), (1, 2, 2), (5, 1, 2)
    )
    join_counts = record_calls(monkeypatch, silver, "lookup", side_counts)
    lines_df = load_warehouse(spark, data_dir).silver["orders"].read()
    assert collect_sorted_rows(lines_df, "order_id", "product_id") == [
        (1, 1),
        (1, 2),
        (3, 1),
        (5, 1),
    ]
    assert [counts for counts in join_counts if all(counts)] == [(2, 1)]


def test_large_delivery_uses_all_cores_without_shuffle(spark, tmp_path):
    ids_df = spark.range(0, 1_000, 1, 1).selectExpr("nullif(id % 500, 0) AS id")
    ids_df.write.parquet(f"{tmp_path}/one_file")
    df = spark.read.parquet(f"{tmp_path}/one_file")
    result = BronzeBatch(df, 4_000_000).spread()
    assert "Exchange" not in get_final_plan(result)
    assert collect_sorted_rows(result) == collect_sorted_rows(df)
    assert (
        len(set(collect_sorted_rows(result, spark_partition_id())))
        == result.rdd.getNumPartitions()
    )
    assert result.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_delivery_records_its_span_and_input_split_count(spark):
    df = spark.range(0, 400, 1, 4).selectExpr(
        "id AS order_id", "int(id >= 90) AS delivery_no"
    )
    batches = [
        delivery["orders"] for _, delivery in split_backlog_by_delivery({"orders": df})
    ]
    assert [(batch.span, batch.splits) for batch in batches] == [
        ((0, 89, 90), 1),
        ((90, 399, 310), 3),
    ]
