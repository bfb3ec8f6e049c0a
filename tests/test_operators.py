import operator
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from tallyhouse.operators.changes import absent_from, compare_members, upsert
from tallyhouse.operators.distinct import count_distinct_ids, mark_present
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merging import merge_into
from tallyhouse.operators.ordered import (
    assign_keys,
    compute_percentiles,
    add_running_totals,
)
from tallyhouse.operators.ranking import compute_dense_ranks
from tallyhouse.schemas import LONG, optional, schema_of
from tallyhouse.sources.scratch import partition_of
from tallyhouse.sources.tables import VersionedTable
from tests.support import get_final_plan, make_df, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows: a third are duplicates with key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id"))
    return spark.range(0, 60_000, 1, 32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, skewed, how):
    dim_df = spark.range(0, 60_000, 2).select(
        col("id").alias("key"), col("id").alias("value")
    )
    salted_df = lookup(skewed, dim_df, "key", how)
    unsalted_df = skewed.join(dim_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_anti_join_keeps_null_key_rows_without_partition_skew(spark, as_if_large):
    df = spark.range(4_000).selectExpr(
        "1L AS order_id", "if(id < 2, id, NULL) AS key", "id"
    )
    existing_df = make_df(spark, [(1, 0), (1, None)], "order_id long, key long")
    unmatched_df = absent_from(df, existing_df, ["order_id", "key"]).select(
        "id", spark_partition_id()
    )
    ids, partition_ids = zip(*collect_sorted_rows(unmatched_df))
    assert ids == tuple(range(1, 4_000))
    assert max(Counter(partition_ids).values()) < 1_000


def test_large_lookup_distributes_hot_keys_across_partitions(
    spark, as_if_large, skewed
):
    dim_df = spark.range(60_000).withColumnRenamed("id", "key")

    def get_max_partition_size(df):
        return max(Counter(df.select(spark_partition_id()).collect()).values())

    assert get_max_partition_size(skewed.join(dim_df, "key", "left")) > 20_000
    assert get_max_partition_size(lookup(skewed, dim_df, "key")) < 12_000


def test_single_skew_probe_detects_hot_keys_in_multiple_columns(
    spark, as_if_large, plans
):
    columns = {
        "first": "if(id % 3 = 0, 7, id)",
        "second": "if(id % 3 = 1, NULL, id)",
        "flat": "id",
    }
    df = spark.range(0, 60_000, 1, 32).selectExpr(*columns.values()).toDF(*columns)
    results = {
        key: lookup(df, spark.range(60_000).toDF(key), key, probe_with=list(columns))
        for key in columns
    }
    assert len(plans) == 1
    assert ["_salt" in get_final_plan(result) for result in results.values()] == [
        True,
        True,
        False,
    ]
    for result in results.values():
        assert (
            max(Counter(result.select(spark_partition_id()).collect()).values())
            < 15_000
        )


def test_small_lookup_uses_broadcast_join_without_shuffle(spark, skewed):
    plan = get_final_plan(
        lookup(skewed, spark.range(9).withColumnRenamed("id", "key"), "key")
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_medium_lookup_uses_shuffled_hash_join(spark, settings, skewed):
    dim_df = spark.range(0, 60_000, 2).withColumnRenamed("id", "key")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "100kb"}):
        result = lookup(skewed, dim_df, "key", "left_anti")
        assert "ShuffledHashJoin" in get_final_plan(result)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        skewed.join(dim_df, "key", "left_anti")
    )


def test_lookup_is_null_safe_only_when_requested(spark, as_if_large):
    df = make_df(spark, [(None,), (1,)], "key long")
    dim_df = make_df(spark, [(None, "none")], "key long, name string")
    assert collect_sorted_rows(lookup(df, dim_df, "key")) == [(None, None), (1, None)]
    assert collect_sorted_rows(lookup(df, dim_df, "key", nulls_match=True)) == [
        (None, "none"),
        (1, None),
    ]


def test_distinct_id_counts_are_exact_across_64_bit_range(spark):
    rng = Random(8)
    ids = [None, -(2**63), 2**63 - 1, 2**32, 2**38, *range(-70, 140)]
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(ids), rng.choice(ids))
        for _ in range(2000)
    ]
    df = make_df(spark, [*rows, ("nulls", None, None)], "team string, x long, y long")

    count_cols = {"xs": "x", "ys": "y"}
    builtin_aggs = [count_distinct("x"), count_distinct("y")]
    for group_cols in (["team"], []):
        result = count_distinct_ids(df.repartition(3), group_cols, count_cols)
        assert collect_sorted_rows(result) == collect_sorted_rows(
            df.groupBy(*group_cols).agg(*builtin_aggs)
        )


def test_mark_present_has_no_bitmap_collisions(spark):
    keys = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    dim_df = make_df(spark, [(key,) for key in {*keys, *range(-130, 130)}], "key long")
    df = make_df(spark, [(key,) for key in [*keys, *keys, 999, None]], "key long")
    flags = dict(collect_sorted_rows(mark_present(dim_df, df, "key", "seen")))
    assert flags == {key: key in keys for (key,) in collect_sorted_rows(dim_df)}


def test_running_totals_of_skewed_group_carry_across_partitions(spark, as_if_large):
    rng = Random(3)
    rows = [
        (rng.choice(["hot", "hot", "b", None]), key, rng.randint(-2, 2))
        for key in range(400)
    ]
    totals = {"place": lit(1), "so_far": col("value")}
    result = add_running_totals(
        make_df(spark, rows, "team string, key long, value long"),
        [desc("value"), "key"],
        totals,
        within=["team"],
    )
    expected = set()
    for team in ("hot", "b", None):
        ordered = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[2], row[1])
        )
        sums = accumulate(row[2] for row in ordered)
        expected |= {
            (*row, n, total)
            for n, (row, total) in enumerate(zip(ordered, sums), start=1)
        }
    assert Counter(collect_sorted_rows(result)) == Counter(expected)


@pytest.mark.parametrize(
    "size", [1, 7, 600], ids=["no group is cut", "some are", "one group"]
)
def test_running_totals_do_not_use_joins(spark, as_if_large, size):
    df = (
        spark.range(600)
        .selectExpr("id", f"id DIV {size} AS team")
        .orderBy(F.hash("id"))
    )
    result = add_running_totals(df, [desc("id")], {"place": lit(1)}, ["team"])
    assert collect_sorted_rows(result) == [
        (n, n // size, min((n // size + 1) * size, 600) - n) for n in range(600)
    ]
    assert "Join" not in get_final_plan(result)


def test_surrogate_keys_are_consecutive_and_ordered(spark, as_if_large):
    ids_df = spark.range(0, 3000, 3, 5).orderBy(F.hash("id"))
    assert collect_sorted_rows(assign_keys(ids_df, "key", 100, "id")) == [
        (3 * n, 101 + n) for n in range(1000)
    ]


def test_dense_ranks_have_no_gaps_and_put_nulls_last(spark, as_if_large):
    df = make_df(spark, [(9,), (9,), (-7,), (None,), (5,)], "value long")
    assert collect_sorted_rows(compute_dense_ranks(df, "value", "rank")) == [
        (None, 4),
        (-7, 3),
        (5, 2),
        (9, 1),
    ]


def test_percentiles_use_nearest_rank_method(spark):
    counts = [("a", 1, 5), ("a", 2, 4), ("a", 7, 1), ("a", None, 99), ("b", None, 3)]
    histogram_df = make_df(spark, counts, "team string, value int, count long")
    percentiles = {"p50": 50, "p51": 51, "p90": 90, "p91": 91}
    result = compute_percentiles(histogram_df, ["team"], "value", percentiles)
    assert collect_sorted_rows(result) == [
        ("a", 1, 2, 2, 7),
        ("b", None, None, None, None),
    ]


def test_compare_members_ignores_case_and_treats_placeholders_as_null(spark):
    schema = "id long, city string, score int"
    existing_df = make_df(
        spark, [(1, "Rome", -1), (2, None, 5), (3, "Rome", 5), (4, "Rome", 5)], schema
    )
    incoming = [
        (1, "ROME", None),
        (2, "", 5),
        (3, None, 5),
        (4, None, 6),
        (5, "", 0),
        (None, "", 0),
    ]
    result = compare_members(
        make_df(spark, incoming, schema), existing_df, "id", ["city", "score"]
    )
    assert dict(collect_sorted_rows(result, "id", "change")) == {
        1: "UNCHANGED",
        2: "UNCHANGED",
        3: "NULLS_CHANGED",
        4: "CHANGED",
        5: "NEW",
        None: "NEW",
    }


def test_upsert_writes_nulls_and_keeps_unmatched_rows(spark):
    existing_df = make_df(spark, [(1, "a"), (2, "b")], "id long, name string")
    updates_df = make_df(spark, [(2, None), (3, "c")], "id long, name string")
    assert collect_sorted_rows(upsert(existing_df, updates_df, ["id"])) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


def test_large_upsert_is_range_partitioned_by_key(spark, as_if_large):
    existing_df = spark.range(0, 900, 2).withColumn("name", lit("old"))
    updates_df = spark.range(0, 900, 3).withColumn("name", lit(None).cast("string"))
    rows = collect_sorted_rows(
        upsert(existing_df, updates_df, ["id"]), "id", "name", spark_partition_id()
    )

    expected = dict.fromkeys(range(0, 900, 2), "old") | dict.fromkeys(range(0, 900, 3))
    assert [row[:2] for row in rows] == sorted(expected.items())
    partition_ids = [row[2] for row in rows]
    assert partition_ids == sorted(partition_ids)
    assert len(set(partition_ids)) == 8


def test_merge_rewrites_only_changed_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.merging.IDS_PER_PARTITION", 10)
    schema = schema_of(optional("id", LONG), optional("value", LONG))
    table = VersionedTable(spark, f"{tmp_path}/a table", schema)
    existing_df = spark.range(0, 40, 1, 20).selectExpr("id", "nullif(id, 0) AS value")
    with table.stage(existing_df) as staged:
        table.append(staged)
    merge_into(table, make_df(spark, [(0, 0)], schema), ["id"], operator.ne)
    paths_before = set(table.current.paths)
    assert len(paths_before) == 4

    updates_df = make_df(spark, [(3, None), (15, 15), (99, 1)], schema)
    merged_df = merge_into(table, updates_df, ["id"], operator.ne).rows

    changed_df = merged_df.filter("merge_action <> 'KEPT'")
    assert collect_sorted_rows(changed_df) == [
        (3, None, "UPDATED"),
        (99, 1, "INSERTED"),
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        merged_df, "id", "value"
    )
    assert table.current.row_count == merged_df.count() == 41
    assert len(paths_before & set(table.current.paths)) == 3
    assert sorted(map(partition_of, table.current.paths)) == ["0", "1", "2", "3", "9"]

    version = table.current
    rerun_df = merge_into(table, updates_df, ["id"], operator.ne).rows
    assert collect_sorted_rows(rerun_df, "merge_action") == [("KEPT",)] * 41
    assert table.current == version
