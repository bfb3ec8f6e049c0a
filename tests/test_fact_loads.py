"""Tests for the corrections merge and the quarantine load of the fact table."""

import pytest

from tallyhouse.plans import jobs
from tallyhouse.plans.corrections import merge_corrections
from tallyhouse.plans.mart import refresh_monthly_sales
from tallyhouse.plans.quarantine import load_with_quarantine
from tallyhouse.schemas import BACKLOG
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    customer,
    make_df,
    line,
    product,
    collect_sorted_rows,
    count_scans,
    write_delivery,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with customers 1 and 2, product 1, and single-line orders 1 and 2."""
    data_dir = write_tables(
        tmp_path / "star",
        dim_customers=[customer(1), customer(2)],
        dim_products=[product(1)],
        fact_orders=[line(1), line(2)],
    )
    cloned = Warehouse(spark, tmp_path / "warehouse")
    cloned.clone_star(data_dir)
    return cloned


def sent(
    order_id, delivery_no=1, customer_id=1, product_id=1, shipped="2/1/2024", profit="1"
):
    """Build a raw order row whose default values match the existing fact rows."""
    ids = (order_id, customer_id, product_id)
    return (*ids, "1/1/2024", shipped, "10", 1, "0", profit, "10", delivery_no)


def get_logged_steps(warehouse):
    steps_df = warehouse.read("etl_step_run").orderBy("step_run_id")
    return steps_df.select("step_status", "rows_updated", "rows_inserted").collect()


def test_merge_upserts_latest_valid_version_and_is_idempotent(spark, warehouse):
    rows = [
        sent(1, 1, profit="9"),
        sent(1, 2),
        sent(2, 2, shipped=None),
        sent(2, 3, profit="n/a"),
        sent(3, 1, profit="4"),
        sent(3, 1, profit="5"),
        sent(4, 1, customer_id=9),
    ]
    orders_df = make_df(spark, rows, BACKLOG["raw_orders"])
    merged_df = merge_corrections(warehouse, orders_df)
    actions_df = merged_df.selectExpr(
        "order_id", "isnull(shipping_date)", "profit", "merge_action"
    )
    assert collect_sorted_rows(actions_df) == [
        (1, False, 1, "KEPT"),
        (2, True, 1, "UPDATED"),
        (3, False, 5, "INSERTED"),
    ]

    fact = warehouse.gold["fact_orders"]
    version = fact.current
    assert collect_sorted_rows(fact.read()) == collect_sorted_rows(
        merged_df.drop("merge_action")
    )
    assert (
        collect_sorted_rows(merge_corrections(warehouse, orders_df), "merge_action")
        == [("KEPT",)] * 3
    )
    assert fact.current == version
    assert get_logged_steps(warehouse) == [("SUCCESSFUL", 1, 1), ("NO_OPERATION", 0, 0)]


def test_loads_valid_rows_once_and_quarantines_invalid_rows_unchanged(spark, warehouse):
    reject_reasons = {
        sent(None, profit="n/a"): "NULL_ID",
        sent(5, profit=" n/a "): "UNREADABLE",
        sent(6, profit=None, customer_id=9): "NULL_VALUE",
        sent(7, customer_id=9, product_id=9): "UNKNOWN_CUSTOMER",
        sent(8, product_id=9): "UNKNOWN_PRODUCT",
    }
    valid_rows = [
        sent(1),
        sent(3, 2),
        sent(3, 1, customer_id=2),
        sent(3, 1, customer_id=2),
    ]
    orders_df = make_df(spark, [*reject_reasons, *valid_rows], BACKLOG["raw_orders"])

    outcomes_df = load_with_quarantine(warehouse, orders_df).filter("order_id < 5")
    assert collect_sorted_rows(outcomes_df, "delivery_no", "order_id", "outcome") == [
        (1, 1, "ALREADY_LOADED"),
        (1, 3, "LOADED"),
        (1, 3, "REPEAT"),
        (2, 3, "REPEAT"),
    ]
    version = warehouse.gold["fact_orders"].current
    rerun_df = load_with_quarantine(warehouse, orders_df).filter("order_id < 5")
    assert warehouse.gold["fact_orders"].current == version
    assert collect_sorted_rows(rerun_df, "outcome") == [("ALREADY_LOADED",)] * 4

    fact_df = warehouse.gold["fact_orders"].read()
    assert collect_sorted_rows(fact_df, "order_id", "customer_key") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert collect_sorted_rows(warehouse.quarantine.read()) == [
        (*row, reason) for row, reason in reject_reasons.items()
    ]
    assert get_logged_steps(warehouse) == [("SUCCESSFUL", 0, 1), ("NO_OPERATION", 0, 0)]


def make_order_line(order_id, product_id, profit=1):
    return f"{order_id};1;{product_id};1/1/2024;;10;1;0;{profit};10"


def test_each_unnumbered_delivery_has_its_own_quarantine_partition(warehouse, tmp_path):
    for day, order_id in [("mon", 5), ("tue", 6), ("mon", 5)]:
        write_delivery(tmp_path, day, orders=[make_order_line(order_id, product_id=9)])
        jobs.run_bronze(warehouse, f"{tmp_path}/{day}", ["orders"])
        load_with_quarantine(warehouse)

    quarantine = warehouse.quarantine
    assert collect_sorted_rows(quarantine.read(), "order_id") == [(5,), (6,)]
    assert quarantine.current.row_count == 2
    assert quarantine.version(2).paths[-1] in quarantine.current.paths


def test_fact_loads_preserve_silver_version_metadata(spark, tmp_path):
    # Synthetic customer.
    dimension_rows = {
        "customers": ["1;Ada;Stone;;;;"],
        "products": ["1;Lamp;Furniture;Lights"],
    }
    write_delivery(tmp_path, 1, orders=[make_order_line(1, 1)], **dimension_rows)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    jobs.run_end_to_end(warehouse, str(tmp_path))

    load_with_quarantine(warehouse, make_df(spark, [sent(2)], BACKLOG["raw_orders"]))
    merge_corrections(
        warehouse, make_df(spark, [sent(1, profit="7")], BACKLOG["raw_orders"])
    )
    fact = warehouse.gold["fact_orders"]
    assert [fact.version(number).note["silver_version"] for number in (1, 2, 3)] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("replaced_folders_remain", [True, False])
def test_monthly_sales_reflects_country_change_and_fact_correction(
    spark, warehouse, monkeypatch, replaced_folders_remain
):
    refresh_monthly_sales(warehouse)
    updates = [(1, "First1", "Last1", None, None, "France", None, 1)]
    jobs.run_backlog(
        warehouse, {"customers": make_df(spark, updates, BACKLOG["raw_customers"])}
    )
    merge_corrections(
        warehouse, make_df(spark, [sent(1, profit="7")], BACKLOG["raw_orders"])
    )

    monkeypatch.setattr(Folder, "exists", lambda _: replaced_folders_remain)
    refresh_monthly_sales(warehouse)
    summary = warehouse.monthly_sales
    assert collect_sorted_rows(
        summary.read(), "country", "total_lines", "total_profit"
    ) == [("France", 2, 8)]
    refresh_monthly_sales(warehouse)
    assert summary.current.number == 2


def test_incremental_refresh_scans_each_table_once(
    spark, warehouse, as_if_large, plans
):
    refresh_monthly_sales(warehouse)
    assert count_scans(plans, "fact_orders.parquet") == 2
    updates = [(1, "First1", "Last1", None, None, "France", None, 1)]
    jobs.run_backlog(
        warehouse, {"customers": make_df(spark, updates, BACKLOG["raw_customers"])}
    )
    plans.clear()
    refresh_monthly_sales(warehouse)
    assert [count_scans(plans, f"{name}.parquet") for name in warehouse.gold] == [
        1,
        1,
        1,
    ]


def test_monthly_sales_handles_nulls_duplicates_and_orphan_rows(
    spark, tmp_path, as_if_large
):
    warehouse = Warehouse(spark, tmp_path)

    def overwrite_and_refresh(**tables):
        for name, rows in tables.items():
            table = warehouse.gold[name]
            with table.stage(make_df(spark, rows, table.schema)) as staged:
                table.replace(staged)
        refresh_monthly_sales(warehouse)
        return collect_sorted_rows(
            warehouse.monthly_sales.read(), "country", "category", "total_lines"
        )

    assert overwrite_and_refresh(
        dim_customers=[customer(1), customer(2, None)],
        dim_products=[product(1)],
        fact_orders=[line(1), line(1), line(2, 2), line(3, 3), line(4, None, None)],
    ) == [(None, None, 1), (None, "Furniture", 2), ("Italy", "Furniture", 2)]
    assert overwrite_and_refresh(
        dim_customers=[customer(1, None), customer(2, "France"), customer(3, "France")],
        dim_products=[product(1, "Technology")],
    ) == [(None, None, 1), (None, "Technology", 2), ("France", "Technology", 2)]
    assert overwrite_and_refresh(fact_orders=[line(2, 2)]) == [
        ("France", "Technology", 1)
    ]
    assert overwrite_and_refresh(dim_products=[product(1)], fact_orders=[]) == []
