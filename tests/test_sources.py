import gzip
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from tallyhouse.schemas import FILE_LINES, LONG, PRODUCTS, optional, schema_of
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.delimited import (
    get_line_number,
    find_malformed_lines,
    parse_lines,
    read_data_lines,
    read_lines,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import list_deliveries, restore_files
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import VersionedTable
from tests.support import get_final_plan, make_df, collect_sorted_rows, write_delivery

ID_SCHEMA = schema_of(optional("id", LONG))


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, f"{tmp_path}/table", ID_SCHEMA)
    with versioned_table.stage(spark.range(3)) as staged:
        versioned_table.replace(staged)
    return versioned_table


def collect_ids(df):
    return [row[0] for row in collect_sorted_rows(df)]


def test_staged_rows_are_invisible_until_published(spark, table):
    snapshot_df = table.read()
    with table.stage(spark.range(3, 5).withColumn("working", lit(1))) as staged:
        assert collect_ids(table.read()) == [0, 1, 2]
        table.append(staged, batch_id=7)

    reopened = VersionedTable(spark, table.path, ID_SCHEMA)
    assert collect_sorted_rows(reopened.read()) == [(0,), (1,), (2,), (3,), (4,)]
    assert (reopened.current.row_count, reopened.current.note) == (5, {"batch_id": 7})
    assert collect_ids(snapshot_df) == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 8, 1, 4).filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(PySparkException), table.stage(failing_df) as staged:
        table.replace(staged)
    assert collect_ids(table.read()) == [0, 1, 2]
    assert table.current.number == 1


def test_task_retries_do_not_duplicate_rows_or_metrics(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    flaky_df = spark.range(3, 40, 1, 2).mapInArrow(fail_first_attempt, ID_SCHEMA)
    with table.stage(flaky_df, total=F.sum("id")) as staged:
        table.append(staged)
    assert (table.current.row_count, staged.metrics) == (
        40,
        {"total": sum(range(3, 40))},
    )
    assert collect_ids(table.read()) == list(range(40))


def test_unpublished_staged_data_is_deleted(spark, table, tmp_path):
    with table.stage(spark.range(9)):
        pass
    assert [
        f"file:{path}" for path in (tmp_path / "table/data").iterdir()
    ] == table.current.paths


def test_conflicting_write_fails_and_leaves_table_unchanged(spark, table):
    concurrent_writer = VersionedTable(spark, table.path, ID_SCHEMA)
    with concurrent_writer.stage(spark.range(3, 4)) as staged:
        concurrent_writer.append(staged)
    with pytest.raises(FileExistsError), table.stage(spark.range(9)) as staged:
        table.replace(staged)

    reopened = VersionedTable(spark, table.path, ID_SCHEMA)
    assert collect_ids(reopened.read()) == [0, 1, 2, 3]
    assert reopened.unused_folders() == []


def test_replaced_data_is_retained_and_listed_as_unused(spark, table):
    [old_path] = table.current.paths
    with table.stage(spark.range(1)) as staged:
        table.replace(staged)

    reopened = VersionedTable(spark, table.path, ID_SCHEMA)
    assert reopened.unused_folders() == [old_path]
    assert collect_ids(reopened.read([old_path])) == [0, 1, 2]


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    copy_df = VersionedTable(
        spark, shutil.copytree(tmp_path / "table", tmp_path / "copy"), ID_SCHEMA
    ).read()
    assert collect_ids(copy_df) == [0, 1, 2]
    assert all("/copy/" in file for file in copy_df.inputFiles())


def test_reopened_table_loads_latest_version(spark, table):
    with table.stage(spark.range(1)) as staged:
        for version in range(2, 20):
            table.replace(staged, number=version)
            assert VersionedTable(spark, table.path, ID_SCHEMA).current.note == {
                "number": version
            }


def test_read_range_pushes_down_key_range_on_large_table(spark, table, as_if_large):
    range_df = table.read_range("id", like=spark.range(1, 10**6)).select("id")
    assert collect_ids(range_df) == [1, 2]
    assert "GreaterThanOrEqual(id,1)" in get_final_plan(range_df)
    assert "Broadcast" not in get_final_plan(range_df)
    assert table.read_range("id", like=spark.range(0)).isEmpty()
    assert collect_ids(table.read_range("id", like=spark.range(0, 9, 2))) == [0, 2]


def test_clone_does_not_modify_source(spark, tmp_path):
    source_dir = tmp_path / "origin"
    spark.range(2).write.parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    clone = VersionedTable(spark, f"{tmp_path}/clone", ID_SCHEMA)
    clone.clone_from(str(source_dir))
    with clone.stage(clone.read().union(spark.range(2, 3))) as staged:
        clone.replace(staged)

    assert collect_ids(clone.read()) == [0, 1, 2]
    assert sorted(source_dir.iterdir()) == source_files
    with pytest.raises(ValueError, match="written already"):
        clone.clone_from(str(source_dir))


def test_add_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.add_text("note", "zwölf")
    with pytest.raises(FileExistsError):
        folder.add_text("note", "other")
    assert folder.read_text("note") == "zwölf"


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    folder = Folder(spark, tmp_path / "a folder")
    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(folder.claim, ["7"] * 16)) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "table"
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_orders"):
        read_table(spark, str(tmp_path), "fact_orders")


def test_reads_source_folder_as_file_lines_table(spark, tmp_path):
    write_delivery(tmp_path, 4, products=["one"], orders=["two"])
    lines_df = read_table(spark, str(tmp_path), "file_lines").filter("line_no > 1")
    assert collect_sorted_rows(lines_df) == [
        ("4/orders.csv", 2, "orders", 4, "two"),
        ("4/products.csv", 2, "products", 4, "one"),
    ]
    unnumbered_df = read_table(spark, f"{tmp_path}/4", "file_lines").filter(
        "line_text = 'one'"
    )
    assert collect_sorted_rows(unnumbered_df) == [
        ("products.csv", 2, "products", 0, "one")
    ]


@pytest.mark.parametrize("split_bytes", ["97", "1000000"])
def test_line_numbers_are_independent_of_partitioning_and_compression(
    spark, settings, tmp_path, split_bytes
):
    files = {
        "long.csv": ["" if n % 7 == 0 else f"line {n}" for n in range(150)],
        "windows.csv": ["head", "", "é"],
        "packed.csv.gz": ["head", "zipped"],
        "one line.csv": ["head"],
    }
    for name, lines in files.items():
        content = ("\r\n" if name == "windows.csv" else "\n").join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )

    partition_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(partition_conf):
        paths = [str(tmp_path)]
        all_lines = collect_sorted_rows(read_lines(spark, paths))
        data_lines = collect_sorted_rows(read_data_lines(spark, paths))
        sample = data_lines[::25]
        numbered = [
            (row[0], get_line_number(spark, paths, *row[:3]), row[3]) for row in sample
        ]
        plan = get_final_plan(parse_lines(read_data_lines(spark, paths), PRODUCTS))
    assert (plan.count("FileScan text"), plan.count("Exchange")) == (1, 0)
    without_headers = [row for row in all_lines if row[1] > 1]
    assert [row[::3] for row in data_lines] == [row[::2] for row in without_headers]
    assert numbered == without_headers[::25]
    assert [
        (Path(name).name.replace("%20", " "), n, text) for name, n, text in all_lines
    ] == [
        (name, n, text)
        for name in sorted(files)
        for n, text in enumerate(files[name], start=1)
    ]


def test_malformed_lines_report_first_failed_rule(spark):
    # Synthetic lines mapped to their rejection reason, or None if valid.
    expected_reasons = {
        '007;"Lamp; a ;': None,
        f"1;{'é' * 200};;": None,
        "": "FIELD_COUNT",
        "x;a;b;c;": "FIELD_COUNT",
        f"+1;a;{'x' * 51};c": "BAD_INTEGER",
        f"1;a;{'x' * 51};c": "TOO_LONG",
        f"{2**63 - 1};;;": None,
        f"{2**63};;;": "BAD_INTEGER",
    }
    numbered_lines = enumerate(["1;a;sound;header", *expected_reasons], start=1)
    lines_df = make_df(spark, numbered_lines, "line_no long, line_text string")
    malformed = dict(
        collect_sorted_rows(
            find_malformed_lines(lines_df, PRODUCTS), "line_text", "reason"
        )
    )
    assert malformed == {
        text: reason for text, reason in expected_reasons.items() if reason
    }
    parsed_df = parse_lines(lines_df, PRODUCTS)
    assert (
        dict(collect_sorted_rows(parsed_df, "line_text", "reason")) == expected_reasons
    )
    assert collect_sorted_rows(parsed_df.filter("line_no = 2"), *PRODUCTS.names) == [
        (7, '"Lamp', " a ", None)
    ]


def test_restored_files_contain_each_data_line_exactly_once(spark, tmp_path):
    archive = [("big.csv", n, "orders", 2, f"line {n}") for n in range(25, 0, -1)]
    archive += [
        ("headless/ordérs" * 30, 3, "orders", 2, "kept"),
        ("empty.csv", 1, "products", 2, "header"),
        ("other.txt", 1, "notes", 10, "hello"),
    ]
    source_dir = f"{tmp_path}/source"
    restore_files(make_df(spark, archive, FILE_LINES), source_dir, lines_per_part=10)

    delivery_2, delivery_10 = list_deliveries(spark, source_dir)
    lines_df = read_lines(spark, delivery_2.paths["orders"])
    assert len(lines_df.inputFiles()) == 4
    assert collect_ids(lines_df.filter("line_no > 1").select("line_text")) == sorted(
        ["kept", *(f"line {n}" for n in range(2, 26))]
    )
    assert collect_sorted_rows(
        read_lines(spark, delivery_2.paths["products"]), "line_text"
    ) == [("header",)]
    assert (delivery_2.number, delivery_2.paths["customers"]) == (2, [])
    assert (delivery_10.number, any(delivery_10.paths.values())) == (10, False)
