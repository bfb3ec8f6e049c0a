import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.cli import EXIT_REFUSED, main
from tallyhouse.sources.tables import VersionedTable
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    customer,
    line,
    product,
    collect_sorted_rows,
    write_delivery,
    write_tables,
)


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(discover_queries())
    assert all(description.endswith(".") for _, description in entries)


@pytest.mark.parametrize(
    "options",
    [
        "all",
        "silver --table fact_orders",
        "gold --file orders a",
        "bronze --file invoices a",
    ],
)
def test_load_rejects_invalid_option_combinations(tmp_path, options):
    with pytest.raises(SystemExit):
        main(["load", *options.split(), str(tmp_path)])


def test_loads_individual_tables_from_arbitrary_paths(spark, tmp_path):
    root = f"{tmp_path}/warehouse"
    crm_path = tmp_path / "crm.txt"
    erp_path = tmp_path / "erp"
    # Synthetic test rows.
    crm_path.write_text("header\n1;Ada;Stone;;Rome;Italy;5\n")
    write_delivery(erp_path, "export", products=["10;Lamp;Furniture;Lights"])

    file_args = [
        "--file",
        "customers",
        str(crm_path),
        "--file",
        "products",
        str(erp_path),
    ]
    assert main(["load", "bronze", root, *file_args]) == 0
    assert (
        main(["load", "bronze", root, "--file", "orders", f"{tmp_path}/none"])
        == EXIT_REFUSED
    )
    assert main(["load", "silver", root, "--table", "customers"]) == 0
    assert main(["load", "gold", root, "--table", "dim_customers"]) == 0

    warehouse = Warehouse(spark, root)
    written = [
        table.path.split("/")[-2:]
        for table in warehouse.tables()
        if table.current.number
    ]
    assert list(map("_".join, written)) == [
        "bronze_customers",
        "bronze_products",
        "silver_customers",
        "gold_dim_customers",
    ]
    assert warehouse.read("etl_step_run").count() == 5


def test_load_and_query(spark, tmp_path, capsys):
    source = f"{tmp_path}/source"
    warehouse = f"{tmp_path}/warehouse"
    # Synthetic customer. The delivery has no orders file.
    write_delivery(source, 1, customers=["1;Ada;Stone;;Rome;Italy;5"], products=[])

    assert main(["load", "all", warehouse, "--source", source]) == EXIT_REFUSED
    assert "The delivery has no orders file." in capsys.readouterr().out
    assert main(["load", "gold", warehouse]) == 0
    assert capsys.readouterr().out.count("NO_OPERATION") == 3

    assert (
        main(
            ["query", "explore_geography", warehouse, "--output", f"{tmp_path}/places"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/places").collect() == [
        ("Italy", "Rome", None)
    ]

    statement = "SELECT upper(s.city) FROM silver_customers AS s JOIN dim_customers USING (score)"
    assert main(["sql", statement, warehouse]) == 0
    assert "ROME" in capsys.readouterr().out


def test_adopted_star_loads_valid_lines_and_corrections_from_bronze(
    spark, tmp_path, capsys
):
    source = f"{tmp_path}/source"
    root = f"{tmp_path}/warehouse"
    star = {
        "dim_customers": [customer(1)],
        "dim_products": [product(1)],
        "fact_orders": [line(1)],
    }
    # Synthetic order lines: a correction, a new line and a line with an unknown product.
    raw_orders = [f"{ids};1/1/2024;;10;1;0;4;10" for ids in ("1;1;1", "2;1;1", "3;1;9")]
    write_delivery(source, 6, customers=[], products=[], orders=raw_orders)

    assert main(["adopt", write_tables(tmp_path / "star", **star), root]) == 0
    assert main(["load", "bronze", root, "--source", source]) == 0
    assert main(["query", "late_member_report", root]) == 0
    assert "MISSING" in capsys.readouterr().out
    for job in ("quarantine", "corrections", "quarantine"):
        assert main(["load", job, root]) == 0

    warehouse = Warehouse(spark, root)
    assert collect_sorted_rows(warehouse.read("fact_orders"), "order_id", "profit") == [
        (1, 4),
        (2, 4),
    ]
    assert collect_sorted_rows(
        warehouse.quarantine.read(), "order_id", "delivery_no"
    ) == [(3, 6)]
    capsys.readouterr()
    assert main(["unused", root]) == 0
    stale_fact_path, stale_quarantine_path = capsys.readouterr().out.splitlines()
    assert stale_fact_path == warehouse.gold["fact_orders"].version(2).paths[-1]
    assert warehouse.quarantine.version(1).paths == [
        f"{stale_quarantine_path}/partition=6"
    ]


def test_stream_processes_available_input(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path, raw_customers=[{"customer_id": 1, "delivery_no": 1}] * 2
    )
    assert main(["stream", "latest-customers", input_dir, f"{tmp_path}/job"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "customers: 1 rows",
        "quarantine: 0 rows",
    ]


def test_stream_micro_batch_size_is_configurable(spark, tmp_path):
    df = spark.range(0, 3, 1, 3).selectExpr("id AS customer_id", "1 AS delivery_no")
    df.write.parquet(f"{tmp_path}/raw_customers.parquet")
    command = ["stream", "latest-customers", str(tmp_path), f"{tmp_path}/job"]
    assert main([*command, "--batch-bytes", "1"]) == 0
    version = VersionedTable(spark, f"{tmp_path}/job/customers", df.schema).current
    assert (version.row_count, version.note) == (3, {"batch_id": 2})
