"""Tests that streaming results are independent of arrival order, batch size and restarts."""

from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.sources.tables import VersionedTable
from tallyhouse.streaming import customers_sql, files_sql, orders_sql, summaries_sql
from tallyhouse.streaming.customers import LatestCustomers
from tallyhouse.streaming.files import ArchivedOrderIngest, LandedOrderIngest
from tallyhouse.streaming.orders import OrderLineVersions, OrdersAwaitingCustomers
from tallyhouse.streaming.summaries import DailyCountrySales, StepFailureWindows
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    read_rows,
    collect_sorted_rows,
    run_sql,
    write_delivery,
    write_tables,
)

# Maps each job class to its input tables and the reference SQL for its expected result.
JOBS = {
    ArchivedOrderIngest: (["file_lines"], files_sql.STREAM_ORDER_FILES_INGEST),
    OrderLineVersions: (["raw_orders"], orders_sql.STREAM_ORDER_LINES_APPEND),
    LatestCustomers: (["raw_customers"], customers_sql.STREAM_CUSTOMERS_UPSERT),
    DailyCountrySales: (["fact_orders"], summaries_sql.STREAM_DAILY_COUNTRY_SALES),
    StepFailureWindows: (["etl_step_run"], summaries_sql.STREAM_STEP_FAILURE_WINDOWS),
    OrdersAwaitingCustomers: (
        ["raw_orders", "raw_customers"],
        orders_sql.STREAM_ORDERS_AWAIT_CUSTOMER,
    ),
}
QUARANTINE_SQL = {
    ArchivedOrderIngest: f"""file_lines ANTI JOIN ({files_sql.STREAM_ORDER_FILES_INGEST})
                             USING (file_name, line_no) WHERE entity = 'orders' AND line_no > 1""",
    OrderLineVersions: "raw_orders WHERE order_id + customer_id + product_id IS NULL",
    LatestCustomers: "raw_customers WHERE customer_id IS NULL",
}


def write_inbox_file(inbox, table_name, rows):
    """Write rows to a new Parquet file in the table's inbox directory."""
    table_dir = Path(inbox, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, schemas.TABLES[table_name]),
        table_dir / f"{index}.parquet",
    )


@pytest.fixture
def crash_after_each_write(monkeypatch):
    """Fail the second micro-batch immediately after each table commit, once per table."""
    original_publish = VersionedTable._publish
    crashed_paths = []

    def publish_and_crash(table, paths, row_count, note):
        original_publish(table, paths, row_count, note)
        if note["batch_id"] == 1 and table.path not in crashed_paths:
            crashed_paths.append(table.path)
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(VersionedTable, "_publish", publish_and_crash)
    return crashed_paths


@pytest.mark.parametrize("kind", JOBS)
def test_handles_out_of_order_data_and_crashes(
    spark, awkward_dir, tmp_path, crash_after_each_write, kind
):
    table_names, reference_sql = JOBS[kind]
    inbox = f"{tmp_path}/inbox"
    make_job = partial(kind, spark, inbox, f"{tmp_path}/job", star_dir=awkward_dir)

    def run_with_restarts():
        try:
            make_job().catch_up()
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
            run_with_restarts()

    tables = {name: read_rows(awkward_dir, name) for name in table_names}
    for rows in tables.values():
        Random(5).shuffle(rows)
    for batch_index in range(3):
        for name, rows in tables.items():
            write_inbox_file(inbox, name, rows[batch_index::3])
        run_with_restarts()

    job = make_job()
    assert crash_after_each_write
    assert_matches_sql(job.result(), awkward_dir, reference_sql)
    if kind in QUARANTINE_SQL:
        _, [(expected,)] = run_sql(
            awkward_dir, f"SELECT count(*) FROM {QUARANTINE_SQL[kind]}"
        )
        assert job.tables["quarantine"].read().count() == expected > 0


def test_order_line_is_buffered_until_customer_arrives(spark, tmp_path):
    inbox = f"{tmp_path}/inbox"
    job = OrdersAwaitingCustomers(
        spark, inbox, star_dir=write_tables(tmp_path / "star")
    )
    lines = [
        {"order_id": n, "customer_id": n, "product_id": 1, "delivery_no": 2}
        for n in (1, 2)
    ]
    write_inbox_file(inbox, "raw_orders", lines)
    write_inbox_file(inbox, "raw_customers", [{"customer_id": 1, "delivery_no": 1}])

    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.tables["released"].read(), "order_id") == [(1,)]
        assert collect_sorted_rows(job.tables["held"].read(), "order_id") == [(2,)]

        write_inbox_file(inbox, "raw_customers", [{"customer_id": 2, "delivery_no": 4}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.tables["held"].read().isEmpty()
    assert collect_sorted_rows(
        job.result(), "order_id", "status", "released_delivery"
    ) == [
        (1, "READY", 2),
        (2, "WAITED", 4),
    ]


def test_landed_files_are_ingested_once_with_source_metadata(spark, tmp_path):
    source_dir = tmp_path / "landing zone"
    job_dir = f"{tmp_path}/job"
    # Synthetic order lines; the short one is malformed.
    write_delivery(
        source_dir, 1, orders=["1;1;1;;;;;;;", "cut;short"], products=["1;a;b;c"]
    )
    LandedOrderIngest(spark, str(source_dir), job_dir).catch_up()
    write_delivery(
        source_dir / "delivery_no=12" / "orders",
        "a+b 100%",
        orders=["2;1;1;;;;;;;"] * 2,
    )

    job = LandedOrderIngest(spark, str(source_dir), job_dir)
    assert collect_sorted_rows(
        job.catch_up(), "delivery_no", "file_name", "line_no", "order_id"
    ) == [
        (1, "1/orders.csv", 2, 1),
        (12, "delivery_no=12/orders/a+b 100%/orders.csv", 2, 2),
        (12, "delivery_no=12/orders/a+b 100%/orders.csv", 3, 2),
    ]
    assert collect_sorted_rows(job.tables["quarantine"].read()) == [
        ("1/orders.csv", 3, "orders", 1, "cut;short", "FIELD_COUNT")
    ]


def test_previously_buffered_line_is_not_looked_up_or_rewritten(
    spark, tmp_path, monkeypatch
):
    inbox, lookup_keys = f"{tmp_path}/inbox", []
    job = OrdersAwaitingCustomers(
        spark, inbox, star_dir=write_tables(tmp_path / "star")
    )
    write_inbox_file(
        inbox, "raw_orders", [(1, 9, 1, *[None] * 7, 1), (2, 1, 1, *[None] * 7, 1)]
    )
    write_inbox_file(inbox, "raw_customers", [{"customer_id": 1, "delivery_no": 1}])
    job.catch_up()
    held_version = job.tables["held"].current
    original_read_range = VersionedTable.read_range

    def spy_read_range(table, column, like):
        if column == "order_id":
            lookup_keys.extend(collect_sorted_rows(like, column))
        return original_read_range(table, column, like)

    monkeypatch.setattr(VersionedTable, "read_range", spy_read_range)
    write_inbox_file(inbox, "raw_orders", [(500, 1, 1, *[None] * 7, 2)])
    statuses = collect_sorted_rows(job.catch_up(), "order_id", "status")
    assert statuses == [(1, "HELD"), (2, "READY"), (500, "READY")]
    assert lookup_keys == [(500,)]
    assert job.tables["held"].current == held_version
