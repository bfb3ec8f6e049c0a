"""Tests that compare reports on a small synthetic dataset with hand-calculated results."""

from datetime import date, datetime

import pytest

from tallyhouse.quality import deliveries, failures, revisions
from tallyhouse.reports import (
    audit,
    customers,
    products,
    ranking,
    sales,
    scorecards,
    subtotals,
)
from tests.support import customer, line, product, collect_sorted_rows, write_tables

DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)


def at(hour):
    return datetime(2024, 1, 1, hour)


def make_sale(
    order_id, customer_key, product_key, order_date, gross_sales, profit, **overrides
):
    amounts = {"gross_sales": gross_sales, "net_sales": gross_sales, "profit": profit}
    return line(
        order_id, customer_key, product_key, on=order_date, **amounts, **overrides
    )


def step(step_run_id, status, start_hour, end_hour=None, table="orders", **overrides):
    times = {"start_time": at(start_hour), "end_time": end_hour and at(end_hour)}
    ids = {"step_run_id": step_run_id, "job_run_id": 1, "ingest_layer": "silver"}
    return (
        ids
        | times
        | {"ingest_table": table, "step_status": status, "rows_loaded": 1}
        | overrides
    )


def make_dq_check(month, rows_checked, rows_failed):
    names = {
        "dq_layer_name": "silver",
        "dq_table_name": "orders",
        "dq_check_name": "PK_NULL",
    }
    counts = {"rows_checked": rows_checked, "rows_failed": rows_failed}
    timestamp = {"dq_timestamp": datetime(2024, month, 9)}
    return (
        names
        | counts
        | timestamp
        | {"dq_status": "FAILED" if rows_failed else "PASSED"}
    )


def order(delivery_no, order_id, customer_id=1, product_id=1, quantity=1, profit="1"):
    ids = (order_id, customer_id, product_id)
    return (*ids, "1/1/2025", None, None, quantity, "0", profit, "10", delivery_no)


# Customer 9 and product 9 have no dimension row. Customer 4 and product 4 have no orders.
TABLES = {
    "dim_customers": [
        customer(1, "Italy", city="Rome"),
        customer(2, "France"),
        customer(3, None),
        customer(4, "Spain"),
    ],
    "dim_products": [
        product(1, "A", sub_category="x", product_name="p"),
        product(2, "A", sub_category="x", product_name="q"),
        product(3, "A", sub_category="y", product_name="r"),
        product(4, "B", sub_category="z", product_name="s"),
    ],
    "fact_orders": [
        make_sale(1, 1, 1, DEC, 10, 1, days=1),
        make_sale(1, 1, 2, DEC, 30, 3, days=5, quantity=3),
        make_sale(2, 1, 1, FEB, 20, 2, days=None, quantity=2),
        make_sale(3, 2, 3, JAN, 0, -4, days=-2),
        make_sale(4, 9, 9, FEB, 60, 6, days=2),
    ],
    "etl_step_run": [
        step(1, "FAILED", 1, 4),
        step(2, "RUNNING", 2),
        step(3, "FAILED", 3, 4),
        step(4, "SUCCESSFUL", 4, 5, step_duration_seconds=10, rows_diff=2),
        step(5, "SUCCESSFUL", 6, 7, step_duration_seconds=30, rows_diff=0),
        step(6, "FAILED", 6, 8),
        step(7, "NO_OPERATION", 2, 3, table="products"),
    ],
    "etl_data_quality_check": [
        make_dq_check(1, 10, 0),
        make_dq_check(1, 30, 10),
        make_dq_check(3, 0, 0),
        make_dq_check(4, 5, 5),
    ],
    "raw_customers": [
        (1, " FIRST1", "Last1", -1, "Rome", "Italy", None, 1),
        (2, "First2", "Last2", None, "Lyon", "France", 1, 1),
        (None, "No", "Id", None, None, "Peru", 1, 1),
        (7, "New", None, None, None, None, 1, 2),
        (7, "New", "Comer", None, None, " usa", 1, 2),
    ],
    "raw_products": [(1, "P", "a", "x", 1), (5, None, "Furniture", "x", 1)],
    "raw_orders": [
        order(1, 1),
        order(1, 1),
        order(1, 2, customer_id=7),
        order(1, 3),
        order(1, 4, product_id=None),
        order(2, 1),
        order(2, 2, customer_id=7, profit="12"),
        order(2, 3, quantity=2),
        order(2, 5, product_id=8, profit="n/a"),
    ],
}

EXPECTED = {
    customers.customer_performance: [
        (1, 1, "Italy", DEC, FEB, 2, 2, 6, 60, 6, 30.0, 0, 62),
        (2, 2, "France", JAN, JAN, 1, 1, 1, 0, -4, 0.0, 31, None),
        (3, 3, None, None, None, 0, 0, 0, 0, 0, None, None, None),
        (4, 4, "Spain", None, None, 0, 0, 0, 0, 0, None, None, None),
    ],
    customers.customer_cohort_retention: [
        (DEC, 0, 1, 1, 100.0, 40),
        (DEC, 2, 1, 1, 100.0, 20),
        (JAN, 0, 1, 1, 100.0, 0),
        (FEB, 0, 1, 1, 100.0, 60),
    ],
    customers.customer_sales_concentration: [
        (1, 60, 1, 60, 50.0),
        (2, 0, 3, 120, 100.0),
        (9, 60, 2, 120, 100.0),
    ],
    products.product_performance: [
        (1, "p", "A", "x", FEB, 2, 1, 1, 3, 30, 3, 10.0, 50.0),
        (2, "q", "A", "x", DEC, 1, 1, 0, 3, 30, 3, 10.0, 50.0),
        (3, "r", "A", "y", JAN, 1, 1, 0, 1, 0, -4, None, None),
        (4, "s", "B", "z", None, 0, 0, 0, 0, 0, 0, None, None),
    ],
    sales.monthly_sales_trend: [
        (None, None, DEC, 0, 0, 0, 0.0, None),
        (None, None, JAN, 0, 0, 0, 0.0, None),
        (None, None, FEB, 60, 6, 60, 20.0, None),
        ("A", "x", DEC, 40, 4, 40, 40.0, None),
        ("A", "x", JAN, 0, 0, 0, 20.0, None),
        ("A", "x", FEB, 20, 2, 20, 20.0, None),
        ("A", "y", DEC, 0, 0, 0, 0.0, None),
        ("A", "y", JAN, 0, -4, 0, 0.0, None),
        ("A", "y", FEB, 0, 0, 0, 0.0, None),
    ],
    sales.profit_correlations: [
        (None, None, 1, None, None, None, None),
        ("A", "x", 3, 1.0, None, 1.0, 1.0),
        ("A", "y", 1, None, None, None, None),
    ],
    sales.shipping_days_percentiles: [
        (None, 2024, 1, 0, 0, 2, 2, 2, 2),
        ("France", 2024, 1, 0, 1, None, None, None, None),
        ("Italy", 2023, 2, 0, 0, 1, 5, 5, 5),
        ("Italy", 2024, 1, 1, 0, None, None, None, None),
    ],
    ranking.rank_subcategory_gap: [
        (None, None, 60, 6, 1, 1, 0),
        ("A", "x", 60, 6, 1, 1, 0),
        ("A", "y", 0, -4, 2, 2, 0),
    ],
    ranking.rank_product_gap: [
        (None, None, None, 60, 6, 1, 1, 0),
        ("A", "x", "p", 30, 3, 1, 1, 0),
        ("A", "x", "q", 30, 3, 1, 1, 0),
        ("A", "y", "r", 0, -4, 1, 1, 0),
    ],
    ranking.rank_country_customers: [
        (name, 1, 1) for name in (None, "France", "Italy", "Spain")
    ],
    ranking.rank_country_orders: [(None, 1, 2), ("France", 1, 2), ("Italy", 2, 1)],
    ranking.rank_country_profit: [(None, 6, 1), ("France", -4, 2), ("Italy", 6, 1)],
    ranking.rank_category_sales: [(None, 60, 1), ("A", 60, 1)],
    ranking.rank_category_customers: [(None, 1, 2), ("A", 2, 1)],
    ranking.rank_subcategory_quantity: [
        (None, None, 1, 1),
        ("A", "x", 6, 1),
        ("A", "y", 1, 2),
    ],
    ranking.rank_product_orders: [
        (None, None, None, 1, 1),
        ("A", "x", "p", 2, 1),
        ("A", "y", "r", 1, 1),
    ],
    scorecards.rank_country_scorecard: [
        (None, 1, 2, 3, 3, 2, 2),
        ("France", 1, 1, 2, 2, 2, 3),
        ("Italy", 1, 1, 1, 1, 1, 1),
        ("Spain", 1, 2, 3, 3, 2, 2),
    ],
    scorecards.rank_category_scorecard: [
        ("A", 1, 1, 1, 1, 1, 1),
        ("B", 2, 2, 2, 2, 2, 2),
    ],
    scorecards.rank_subcategory_coverage: [
        ("A", "x", 2, 2, 100.0, 1),
        ("A", "y", 1, 1, 100.0, 1),
        ("B", "z", 1, 0, 0.0, 1),
    ],
    audit.audit_dq_history: [
        ("silver", "orders", "PK_NULL", JAN, 2, 1, 40, 10, 25.0, None),
        ("silver", "orders", "PK_NULL", date(2024, 3, 1), 1, 0, 0, 0, None, 25.0),
        ("silver", "orders", "PK_NULL", date(2024, 4, 1), 1, 1, 5, 5, 100.0, None),
    ],
    audit.audit_step_statistics: [
        ("silver", "orders", 6, 3, 1, 6, 10, 30, at(7), "FAILED"),
        ("silver", "products", 1, 0, 0, 1, None, None, at(3), "NO_OPERATION"),
    ],
    audit.audit_failure_streaks: [
        ("silver", "orders", 1, at(1), 2, 4, at(4)),
        ("silver", "orders", 6, at(6), 1, None, None),
    ],
    deliveries.dimension_reconciliation: [
        ("customers", 1, 3, 1, 0, 1, 1, 2),
        ("customers", 2, 2, 0, 2, 0, 0, 4),
        ("products", 1, 2, 0, 1, 0, 1, 3),
    ],
    deliveries.gold_constraint_precheck: [
        ("customers", 1, "NOT_NULL", 3, 1),
        ("customers", 1, "UNIQUE", 3, 0),
        ("customers", 2, "NOT_NULL", 2, 1),
        ("customers", 2, "UNIQUE", 2, 1),
        ("orders", 1, "CUSTOMER_FK", 5, 1),
        ("orders", 1, "NOT_NULL", 5, 1),
        ("orders", 1, "PRODUCT_FK", 5, 0),
        ("orders", 1, "UNIQUE", 5, 1),
        ("orders", 2, "CUSTOMER_FK", 4, 0),
        ("orders", 2, "NOT_NULL", 4, 1),
        ("orders", 2, "PRODUCT_FK", 4, 1),
        ("orders", 2, "UNIQUE", 4, 0),
        ("products", 1, "NOT_NULL", 2, 1),
        ("products", 1, "UNIQUE", 2, 0),
    ],
    revisions.order_line_revisions: [(1, 3, 3, 0, 0, 0, 0), (2, 3, 0, 1, 1, 1, 11)],
}

FAILURE = ("failed_checks", "critical")
EXPECTED_COLUMN_SUBSETS = {
    audit.audit_overlapping_loads: (
        ("step_run_id", "loads_under_way"),
        [(2, 1), (3, 1), (6, 1)],
    ),
    failures.dq_customers_failures: (
        ("customer_id", *FAILURE),
        [
            (None, "INVALID_COUNTRY,PK_NULL", True),
            (1, "INVALID_SCORE", False),
            *[(7, "PK_DUPLICATE", True)] * 2,
        ],
    ),
    failures.dq_products_failures: (
        ("product_id", *FAILURE),
        [(1, "INVALID_CATEGORY", False)],
    ),
    failures.dq_orders_failures: (
        ("order_id", *FAILURE),
        [
            *[(1, "UNQ_ORDER_ID_PRODUCT_ID", True)] * 2,
            (2, "INVALID_PROFIT", False),
            (4, "PRODUCT_ID_NULL", True),
            (5, "UNREADABLE", True),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_full_result_matches_expected(result_of, data_dir, query):
    assert collect_sorted_rows(result_of(query, data_dir)) == EXPECTED[query]


@pytest.mark.parametrize("query", EXPECTED_COLUMN_SUBSETS)
def test_selected_columns_match_expected(spark, data_dir, query):
    columns, expected = EXPECTED_COLUMN_SUBSETS[query]
    assert collect_sorted_rows(query(spark, data_dir), *columns) == expected


def test_subtotals_distinguish_null_groups_from_totals(spark, data_dir):
    actual = collect_sorted_rows(subtotals.hierarchy_subtotals(spark, data_dir))
    assert [row for row in actual if row[:2] in [(0, 0), (0, 1), (2, 2)]] == [
        (0, 0, None, None, None, None, 4, 3, 120, 8),
        (0, 1, None, None, None, None, 1, 1, 60, 6),
        (0, 1, None, None, "A", None, 3, 2, 60, 2),
        (2, 2, None, None, None, None, 1, 1, 60, 6),
        (2, 2, "France", None, "A", "y", 1, 1, 0, -4),
        (2, 2, "Italy", "Rome", "A", "x", 2, 1, 60, 6),
    ]


def test_yoy_growth_is_null_without_prior_year_sales(spark, tmp_path):
    dates = [date(2023, 1, 9), date(2024, 1, 9), date(2024, 2, 9)]
    lines = [
        make_sale(n, 1, 1, day, gross, 0)
        for n, (day, gross) in enumerate(zip(dates, (8, 10, 5)))
    ]
    trend_df = sales.monthly_sales_trend(
        spark, write_tables(tmp_path, fact_orders=lines)
    )
    yoy_growth = collect_sorted_rows(trend_df, "month_start", "yoy_growth_pct")
    assert yoy_growth[-3:] == [(DEC, None), (JAN, 25), (FEB, None)]
