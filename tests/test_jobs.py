"""End-to-end tests from delivery files to the star schema. All records and errors are synthetic."""

from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import gold, jobs
from tallyhouse.plans.errors import LoadRefused
from tallyhouse.plans.recovery import run_until_crash
from tallyhouse.plans.replay import star_lines, read_step_log
from tallyhouse.quality.integrity import warehouse_integrity_check
from tallyhouse.reports.audit import audit_errors, audit_job_runs
from tallyhouse.reports.magnitude import magnitude_country
from tallyhouse.schemas import CREATE_DATE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, write_delivery

ADA = "1;Ada;Stone;01234;Rome;Italy;"
BEN = "2; Ben ;Reed;;Austin; usa ;-5"
LAMP = "10;Lamp;Furniture;Lights"
DESK = "20;Desk;Furniture;Desks"


def order(order_id, product_id=10, customer_id=1, quantity=2, price="10", sales="20"):
    return f"{order_id};{customer_id};{product_id};3/2/2025;;{sales};{quantity};0,1;3;{price}"


FIRST_ORDERS = [order(1), order(2, 20, 2, quantity=11, price="", sales="11,05")]

DELIVERIES = {
    "first load": {
        "customers": [BEN, ADA],
        "products": [LAMP, DESK],
        "orders": FIRST_ORDERS,
    },
    "nothing that counts has changed": {
        "customers": [ADA.upper()],
        "products": [LAMP, "20; desk ;Furniture;Desks"],
        "orders": [order(1, price="99")],
    },
    "changes that stop at silver": {
        "customers": [f"{ADA}-1"],
        "products": ["10;Lamp;;Lights"],
        "orders": [order(1, quantity=5)],
    },
    "a move, a newcomer and an unknown product": {
        "customers": ["1;Ada;Stone;;Milan;Italy;-1", "0;Cy;Lake;;;;"],
        "orders": [order(3), order(4, 30)],
    },
    "flaws in every file": {
        "customers": ["7;Dee;One;;;;", "7;Dee;Two;;;;"],
        "products": [LAMP, "", "30;Rug;Furniture;Rugs"],
        "orders": [order(5), order(6, price="1.234,56")],
    },
    "the unknown product arrives": {
        "customers": ["8;;Nameless;;;;"],
        "products": ["30;Rug;Toys;Rugs"],
        "orders": [order(7), order(7)],
    },
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load all DELIVERIES and return the warehouse and its source directory."""
    source = tmp_path_factory.mktemp("source")
    for delivery_no, files in enumerate(DELIVERIES.values(), start=7):
        write_delivery(source, delivery_no, **files)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    jobs.run_end_to_end(warehouse, str(source))
    return warehouse, str(source)


@pytest.fixture(scope="module")
def warehouse(loaded):
    return loaded[0]


@pytest.fixture(scope="module")
def steps_of(warehouse):
    """Return (status, rows to load, updated, inserted, error number) by delivery and step."""
    errors_df = warehouse.audit.read("etl_step_run_error_log").select(
        "step_run_id", "err_number"
    )
    step_log = read_step_log(warehouse).join(errors_df, "step_run_id", "left").collect()
    columns = [
        "step_status",
        "rows_to_load",
        "rows_updated",
        "rows_inserted",
        "err_number",
    ]
    return {
        scenario: {
            step.step_name.removeprefix("load_"): tuple(step[name] for name in columns)
            for step in step_log
            if step.delivery_no == delivery_no
        }
        for delivery_no, scenario in enumerate(DELIVERIES, start=7)
    }


NO_OP_STEP = ("NO_OPERATION", 0, 0, 0, None)


def test_initial_load_runs_nine_steps_and_fifteen_checks(warehouse, steps_of):
    assert [step[0::3] for step in steps_of["first load"].values()] == [
        ("SUCCESSFUL", 2)
    ] * 9
    checks_df = warehouse.audit.read("etl_data_quality_check")
    assert checks_df.filter("job_run_id = 1001").count() == 15
    assert checks_df.filter("job_run_id = 1002").isEmpty()


def test_change_detection_ignores_case_whitespace_missing_rows_and_price(steps_of):
    steps = steps_of["nothing that counts has changed"]
    assert [step for name, step in steps.items() if "bronze" not in name] == [
        NO_OP_STEP
    ] * 6


def test_silver_only_changes_do_not_propagate_to_gold(steps_of):
    steps = steps_of["changes that stop at silver"]
    assert (
        steps["silver_customers"]
        == steps["silver_products"]
        == ("SUCCESSFUL", 1, 1, 0, None)
    )
    assert steps["silver_orders"] == ("SUCCESSFUL", 1, 0, 1, None)
    assert steps["gold_dim_customers"] == steps["gold_fact_orders"] == NO_OP_STEP
    assert steps["gold_dim_products"] == ("SUCCESSFUL", 1, 0, 0, None)


def test_late_arriving_product_blocks_all_new_fact_rows_until_loaded(steps_of):
    rejected_step = ("FAILED", 2, 0, 0, 7301)
    assert (
        steps_of["a move, a newcomer and an unknown product"]["gold_fact_orders"]
        == rejected_step
    )
    assert steps_of["flaws in every file"]["gold_fact_orders"] == rejected_step
    recovered_step = steps_of["the unknown product arrives"]["gold_fact_orders"]
    assert recovered_step == ("SUCCESSFUL", 2, 0, 2, None)


def test_each_data_error_fails_the_corresponding_step(steps_of):
    missing_file_step = steps_of["a move, a newcomer and an unknown product"][
        "bronze_products"
    ]
    bad_data_steps = steps_of["flaws in every file"]
    last_steps = steps_of["the unknown product arrives"]
    assert missing_file_step == ("FAILED", None, 0, 0, 7101)
    assert bad_data_steps["bronze_products"] == ("FAILED", None, 0, 0, 7102)
    assert bad_data_steps["silver_products"] == NO_OP_STEP
    assert bad_data_steps["silver_customers"] == ("FAILED", 2, 0, 0, 50001)
    assert bad_data_steps["silver_orders"] == ("FAILED", None, 0, 0, 7201)
    assert last_steps["silver_orders"] == ("FAILED", 2, 0, 0, 50002)
    assert last_steps["gold_dim_customers"] == ("FAILED", 1, 0, 0, 7301)


def test_dimension_rows_keep_surrogate_keys_and_are_never_deleted(warehouse):
    assert collect_sorted_rows(warehouse.gold["dim_customers"].read()) == [
        (101, 1, "Ada", "Stone", None, "Milan", "Italy", -1),
        (102, 2, "Ben", "Reed", None, "Austin", "United States", -5),
        (103, 0, "Cy", "Lake", None, None, None, None),
    ]
    assert collect_sorted_rows(
        warehouse.gold["dim_products"].read(), "product_key", "category"
    ) == [
        (101, "Furniture"),
        (102, "Furniture"),
        (103, "Toys"),
    ]


def test_fact_table_keeps_first_version_of_each_order_line(warehouse):
    assert collect_sorted_rows(
        star_lines(warehouse), "order_id", "product_id", "quantity", "unit_price"
    ) == [
        (1, 10, 2, 10),
        (2, 20, 11, Decimal("1.01")),
        (3, 10, 2, 10),
        (4, 30, 2, 10),
    ]


def test_update_preserves_create_date(warehouse):
    created_at = dict(
        collect_sorted_rows(
            warehouse.silver["customers"].read(), "customer_id", CREATE_DATE
        )
    )
    assert created_at[1] == created_at[2] < created_at[0] < created_at[8]


def test_reports_run_on_versioned_warehouse_tables(spark, warehouse):
    countries_df = magnitude_country(spark, warehouse.root).select(
        "country", "total_orders"
    )
    assert countries_df.collect() == [("Italy", 3), ("United States", 1)]
    assert (
        warehouse_integrity_check(spark, warehouse.root)
        .filter("rows_failed > 0")
        .isEmpty()
    )
    job_runs = collect_sorted_rows(
        audit_job_runs(spark, warehouse.root), "job_run_id", "hidden_failure"
    )
    assert job_runs == [(1001 + n, n >= 3) for n in range(6)]


def test_audit_errors_report_cause_and_location(spark, warehouse):
    errors = {
        row.err_number: row for row in audit_errors(spark, warehouse.root).collect()
    }
    assert "line 3 of" in errors[7102].err_message
    assert errors[7102].err_message.endswith("products.csv: FIELD_COUNT.")
    assert errors[50001].failed_checks == "INVALID_SCORE,PK_DUPLICATE"


def test_completed_deliveries_are_not_reloaded(spark, loaded):
    warehouse = Warehouse(spark, loaded[0].root)
    jobs.run_end_to_end(warehouse, loaded[1])
    assert warehouse.audit.read("etl_job_run").count() == len(DELIVERIES)


def test_layers_can_run_as_separate_jobs(spark, tmp_path):
    write_delivery(tmp_path, "flat", **DELIVERIES["first load"])
    root = f"{tmp_path}/warehouse"
    jobs.run_bronze(Warehouse(spark, root), f"{tmp_path}/flat")
    jobs.run_silver(Warehouse(spark, root))
    jobs.run_gold(Warehouse(spark, root))

    assert collect_sorted_rows(
        audit_job_runs(spark, root), "job_run_id", "job_scope", "rows_loaded"
    ) == [
        (1001, "BRONZE", 6),
        (1002, "SILVER", 6),
        (1003, "GOLD", 6),
    ]


def test_large_fact_load_is_clustered_by_order_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(gold, "MIN_LINES_TO_CLUSTER", 5)
    orders = [order(order_id) for order_id in (5, 3, 9, 1, 7)]
    write_delivery(tmp_path, 1, customers=[ADA], products=[LAMP], orders=orders)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    jobs.run_end_to_end(warehouse, str(tmp_path))
    assert [row.order_id for row in warehouse.read("fact_orders").collect()] == [
        1,
        3,
        5,
        7,
        9,
    ]


def test_missing_source_directory_fails_job(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        jobs.run_end_to_end(warehouse, f"{tmp_path}/nowhere")
    assert collect_sorted_rows(
        audit_errors(spark, warehouse.root), "error_level", "job_status"
    ) == [("JOB", "FAILED")]


@pytest.fixture
def rival_rows(tmp_path):
    """Return a source directory whose second delivery has two conflicting rows for Ada.

    Loading that delivery twice would revert her city update.
    """
    write_delivery(tmp_path / "source", 1, **DELIVERIES["first load"])
    customer_rows = [ADA, ADA.replace("Rome", "Milan"), "3;Cy;Lake;;;;"]
    write_delivery(
        tmp_path / "source",
        2,
        customers=customer_rows,
        orders=[order(3, customer_id=3)],
    )
    return f"{tmp_path}/source"


def assert_loaded_once(warehouse):
    lines = collect_sorted_rows(
        star_lines(warehouse), "order_id", "customer_key", "city"
    )
    assert lines == [(1, 101, "Milan"), (2, 102, "Austin"), (3, 103, None)]
    assert warehouse.silver["orders"].read().count() == 3
    steps_df = read_step_log(warehouse).filter("delivery_no = 2")
    assert steps_df.agg(F.sum("rows_updated"), F.sum("rows_inserted")).first() == (2, 8)


def test_load_recovers_from_crash_in_every_layer(spark, tmp_path, rival_rows):
    root = f"{tmp_path}/warehouse"
    crash_steps = [
        "bronze_orders",
        "silver_customers",
        "gold_dim_customers",
        "gold_fact_orders",
    ]
    for step in crash_steps:
        run_until_crash(spark, root, rival_rows, 2, f"load_{step}")
    warehouse = Warehouse(spark, root)
    jobs.run_end_to_end(warehouse, rival_rows)

    assert_loaded_once(warehouse)
    running_df = (
        read_step_log(warehouse)
        .filter("step_status = 'RUNNING'")
        .orderBy("step_run_id")
    )
    assert [row.step_name for row in running_df.collect()] == [
        f"load_{step}" for step in crash_steps
    ]
    statuses = collect_sorted_rows(
        warehouse.audit.read("etl_job_run"), "job_run_id", "job_status"
    )
    assert [status for _, status in statuses] == [
        "SUCCESSFUL",
        *["RUNNING"] * 4,
        "SUCCESSFUL",
    ]


def test_unexpected_error_fails_job_and_next_run_resumes(
    spark, tmp_path, rival_rows, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is out of reach")

    root = f"{tmp_path}/warehouse"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(gold, "assign_keys", raise_storage_error)
        jobs.run_end_to_end(Warehouse(spark, root), rival_rows)
    assert collect_sorted_rows(
        audit_errors(spark, root), "error_level", "err_number", "job_status"
    ) == [
        ("JOB", None, "FAILED"),
        *[("STEP", 7900, "FAILED")] * 2,
    ]

    warehouse = Warehouse(spark, root)
    jobs.run_end_to_end(warehouse, rival_rows)
    assert_loaded_once(warehouse)


def test_stop_on_error_aborts_and_resumes_after_file_is_fixed(
    spark, tmp_path, rival_rows
):
    root = f"{tmp_path}/warehouse"
    write_delivery(rival_rows, 1, orders=["cut;short"])
    with pytest.raises(LoadRefused, match="FIELD_COUNT"):
        jobs.run_end_to_end(Warehouse(spark, root), rival_rows, stop_on_error=True)
    assert collect_sorted_rows(
        audit_job_runs(spark, root), "job_status", "total_steps"
    ) == [("FAILED", 3)]

    write_delivery(rival_rows, 1, orders=FIRST_ORDERS)
    write_delivery(rival_rows, 2, products=[])
    warehouse = Warehouse(spark, root)
    jobs.run_end_to_end(warehouse, rival_rows, stop_on_error=True)
    assert_loaded_once(warehouse)


def test_concurrent_jobs_all_appear_in_audit_trail(spark, tmp_path):
    warehouse_a = Warehouse(spark, tmp_path)
    warehouse_b = Warehouse(spark, tmp_path)
    for warehouse in (warehouse_a, warehouse_b, warehouse_a):
        jobs.run_gold(warehouse)
    run_concurrently(
        spark,
        [
            partial(jobs.run_gold, warehouse)
            for warehouse in (warehouse_a, warehouse_b) * 3
        ],
    )

    assert collect_sorted_rows(warehouse_a.read("etl_job_run"), "job_run_id") == [
        (n,) for n in range(1001, 1010)
    ]
    assert (
        collect_sorted_rows(audit_job_runs(spark, warehouse_a.root), "total_steps")
        == [(3,)] * 9
    )


def test_job_ids_continue_from_audit_trail_without_id_reservations(spark, tmp_path):
    audit = Warehouse(spark, tmp_path).audit
    audit.log("etl_job_run", {"job_run_id": 1004})
    assert [audit.next_job_id(), Warehouse(spark, tmp_path).audit.next_job_id()] == [
        1005,
        1006,
    ]
