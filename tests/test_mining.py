"""Check basket analysis, connected components, PageRank and deduplication against brute force."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tallyhouse import sizing
from tallyhouse.mining.affinity import compute_centrality, product_affinity_rank
from tallyhouse.mining.duplicates import customer_duplicate_matching, find_duplicates
from tallyhouse.operators import baskets
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.components import connected_components
from tallyhouse.schemas import BACKLOG
from tests.support import make_df, read_rows, record_write_plans, collect_sorted_rows

ORDER_LINE_SCHEMA = "order_id long, product_key long"


def generate_mixed_orders():
    """Generate lines for many small orders, six overlapping large orders and a chain of pairs."""
    rng = Random(11)
    orders = [rng.sample(range(30), rng.randint(1, 4)) for _ in range(150)]
    orders += [rng.sample(range(10, 50), size) for size in (9, 12, 12, 20, 30, 35)]
    orders += [[key, key + 1] for key in range(100, 120)]
    return [(order_id, key) for order_id, keys in enumerate(orders) for key in keys]


def count_pairs(lines):
    orders = defaultdict(list)
    for order_id, key in lines:
        orders[order_id].append(key)
    return Counter(
        pair for keys in orders.values() for pair in combinations(sorted(keys), 2)
    )


def assert_matches_reference_pagerank(result, lines):
    pair_counts = count_pairs(lines)
    keys = sorted({key for pair in pair_counts for key in pair})
    weights = np.array(
        [[pair_counts[min(a, b), max(a, b)] for b in keys] for a in keys]
    )
    coefficients = np.eye(len(keys)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(keys), 0.15))

    actual = collect_sorted_rows(result)
    assert [row[:3] for row in actual] == list(
        zip(keys, (weights > 0).sum(0), weights.sum(0))
    )
    assert [row[3] for row in actual] == pytest.approx(scores, rel=0.001)
    assert np.mean([row[3] for row in actual]) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("min_orders", [1, 3])
def test_frequent_pairs_are_exact_across_bulk_orders(spark, as_if_large, min_orders):
    lines = generate_mixed_orders()
    result = Baskets(
        make_df(spark, lines, ORDER_LINE_SCHEMA), max_ordinary_lines=4
    ).frequent_pairs(min_orders)
    expected = [
        (*pair, count)
        for pair, count in count_pairs(lines).items()
        if count >= min_orders
    ]
    assert collect_sorted_rows(result) == sorted(expected)


@pytest.mark.parametrize("max_ordinary_lines", [10, 256], ids=["bulk", "ordinary"])
def test_pairs_per_partition_are_bounded(spark, monkeypatch, max_ordinary_lines):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200, raising=False)
    lines = [(key // 20, key) for key in range(600)]
    pairs_df = Baskets(
        make_df(spark, lines, ORDER_LINE_SCHEMA), max_ordinary_lines
    ).frequent_pairs(1)
    actual = collect_sorted_rows(
        pairs_df, "product_key", "partner", spark_partition_id()
    )
    assert [row[:2] for row in actual] == sorted(count_pairs(lines))
    assert max(Counter(row[2] for row in actual).values()) < 300


def test_centrality_is_exact_across_bulk_orders(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SHARED_ORDERS", 2)
    lines = generate_mixed_orders()
    orders = Baskets(make_df(spark, lines, ORDER_LINE_SCHEMA), max_ordinary_lines=4)
    assert_matches_reference_pagerank(compute_centrality(orders), lines)


def test_centrality_does_not_broadcast_scores_or_leak_cached_rdds(spark, monkeypatch):
    lines = [(1, 1), (1, 2), (2, 2), (2, 3), (2, 4)]
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    plans = record_write_plans(monkeypatch)
    cached_before = set(get_cached_rdds())
    assert_matches_reference_pagerank(
        compute_centrality(Baskets(make_df(spark, lines, ORDER_LINE_SCHEMA), 2)), lines
    )
    iteration_plans = [plan for plan in plans if " AS image" in plan]
    assert iteration_plans
    for key in ("product_key", "partner"):
        assert not any(f"BroadcastHashJoin [{key}" in plan for plan in iteration_plans)
    assert set(get_cached_rdds()) <= cached_before


def test_centrality_matches_reference_on_sample_tables(spark, sample_dir):
    data_dir = sample_dir("0.01")
    lines = [
        (row["order_id"], row["product_key"])
        for row in read_rows(data_dir, "fact_orders")
    ]
    assert_matches_reference_pagerank(product_affinity_rank(spark, data_dir), lines)


def test_full_catalogue_orders_avoid_quadratic_pair_expansion(spark):
    """Two 100,000-line orders contain ten billion pairs. Only one pair appears in a third order."""
    size = 100_000
    bulk_df = spark.range(2 * size).select(
        (col("id") % 2).alias("order_id"), expr("id div 2")
    )
    orders = Baskets(
        make_df(spark, [(5, 7), (5, 8), (5, -1)], ORDER_LINE_SCHEMA).union(bulk_df)
    )

    assert collect_sorted_rows(orders.frequent_pairs(3)) == [(7, 8, 3)]
    assert collect_sorted_rows(
        orders.partner_counts().groupBy("partners", "total_weight").count()
    ) == [
        (2, 2, 1),
        (size - 1, 2 * size - 2, size - 2),
        (size, 2 * size, 2),
    ]


def brute_force_groups(lines, min_orders, min_percent):
    order_counts = Counter(key for _, key in lines)
    groups = {key: {key} for key in order_counts}
    for (left, right), count in count_pairs(lines).items():
        max_count = max(order_counts[left], order_counts[right])
        meets_thresholds = (
            count >= min_orders and 100 * count >= min_percent * max_count
        )
        if meets_thresholds and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (key, min(group), len(group)) for key, group in groups.items() if len(group) > 1
    )


@pytest.mark.parametrize("min_percent", [25, 70])
def test_groups_are_exact_across_bulk_orders(spark, min_percent):
    lines = generate_mixed_orders()
    result = Baskets(
        make_df(spark, lines, ORDER_LINE_SCHEMA), max_ordinary_lines=4
    ).linked_groups(2, min_percent)
    assert collect_sorted_rows(result) == brute_force_groups(lines, 2, min_percent)


def test_half_overlapping_bulk_orders_generate_far_fewer_rows_than_self_join(
    spark, monkeypatch
):
    rng = Random(3)
    row_counts = []
    original_in_blocks = Baskets._in_blocks
    lines = [
        (order_id, key)
        for order_id in range(16)
        for key in rng.sample(range(1_000), 500)
    ]
    self_join_size = 16 * 500**2

    def spy_in_blocks(*args):
        df = original_in_blocks(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(Baskets, "_in_blocks", spy_in_blocks)
    orders = Baskets(make_df(spark, lines, ORDER_LINE_SCHEMA))
    expected = Counter(key for pair in count_pairs(lines) for key in pair)
    assert (
        dict(collect_sorted_rows(orders.partner_counts(), "product_key", "partners"))
        == expected
    )
    assert sum(row_counts) < self_join_size / 30

    row_counts.clear()
    assert collect_sorted_rows(orders.linked_groups(3, 5)) == brute_force_groups(
        lines, 3, 5
    )
    assert sum(row_counts) < self_join_size / 30


def test_connected_components_of_chains_stars_and_loops(spark):
    chain = Random(2).sample(range(1000, 2000), 120)
    edges = [*zip(chain, chain[1:]), *((90, leaf) for leaf in range(50, 90))]
    edges += [(1, 2), (2, 1), (7, 7)]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, range(50, 91), [1, 2])
        for node in nodes
    ]
    assert collect_sorted_rows(
        connected_components(make_df(spark, edges, "a long, b long"))
    ) == sorted(expected)


def test_finds_duplicates_despite_typos_and_address_changes(spark):
    # Synthetic customers. The filler rows make "Ann Miller" a common name and the others rare.
    customers = [
        (1, "Maria", "Lindqvist", 111, "Rome", 1),
        (1, "Maria", "Lindqvist", 999, "Turin", 2),
        (2, " MARIA", "Lind-qvist", 111, None, 1),
        (3, "Maria", "Lindqvst", None, "turin", 2),
        (4, "Jonas", "Berger", 222, "Bonn", 1),
        (5, "Jnoas", "Berger", 222, "Bonn", 1),
        (6, "Jonas", "Burger", 222, "Bonn", 1),
        (7, "Xanthe", "Quill", 333, "Lyon", 1),
        (8, "Xanthe", "Quill", 444, "Nice", 1),
        (9, "Ella", "Voss", 777, "Ulm", 1),
        (10, "Ela", "Voss", 777, "Ulm", 1),
        (20, "Jonas", "Borgor", 222, "Bonn", 1),
        (21, "Jonas", "Bergen", 555, "Kiel", 1),
        (22, "Ann", "Miller", -1, "", 1),
        (23, "Ann", "Miller", -1, "", 1),
        (24, "Al", "Ng", 666, "Pisa", 1),
        (25, "El", "Ng", 666, "Pisa", 1),
        (26, None, "Ng", 666, "Pisa", 1),
        (None, "Al", "Ng", 666, "Pisa", 1),
    ]
    customers += [
        (1000 + n, "Ann", f"Other{n:03}" * 2, n + 1000, None, 1) for n in range(400)
    ]
    customers += [
        (2000 + n, f"Other{n:03}" * 2, "Miller", n + 2000, None, 1) for n in range(400)
    ]
    records = [(*customer[:5], None, None, customer[5]) for customer in customers]

    result = find_duplicates(make_df(spark, records, BACKLOG["raw_customers"]))
    columns = ["customer_id", "master_customer_id", "group_size", "match_rule", "city"]
    assert collect_sorted_rows(result.filter("status = 'CONFIDENT'"), *columns) == [
        (1, 1, 3, "SAME_NAME", "Turin"),
        (2, 1, 3, "SAME_NAME", None),
        (3, 1, 3, "MISSPELT_NAME", "turin"),
        (4, 4, 3, "MISSPELT_NAME", "Bonn"),
        (5, 4, 3, "MISSPELT_NAME", "Bonn"),
        (6, 4, 3, "MISSPELT_NAME", "Bonn"),
        (7, 7, 2, "SAME_NAME", "Lyon"),
        (8, 7, 2, "SAME_NAME", "Nice"),
        (9, 9, 2, "MISSPELT_NAME", "Ulm"),
        (10, 9, 2, "MISSPELT_NAME", "Ulm"),
    ]
    candidates_df = result.filter("status = 'CANDIDATE'")
    assert collect_sorted_rows(
        candidates_df, "customer_id", "group_size", "matched_customer_id"
    ) == [
        (21, 1, 4),
        (22, 1, 23),
        (23, 1, 22),
        (24, 1, 25),
        (25, 1, 24),
    ]


def test_common_name_match_is_confident_only_in_same_small_town_and_country(spark):
    # Synthetic customers. Half of those in Bigtown are named Ann and the other half Miller.
    locations = (
        [("Bigtown", "Italy")] * 2 + [("Hamlet", "Italy")] * 2 + [("Hamlet", "France")]
    )
    customers = [
        (n, "Ann", "Miller", None, *location)
        for n, location in enumerate(locations, start=1)
    ]
    customers += [
        (1000 + n, "Ann", f"Other{n:03}" * 2, None, *locations[0]) for n in range(50)
    ]
    customers += [
        (2000 + n, f"Other{n:03}" * 2, "Miller", None, *locations[0]) for n in range(50)
    ]
    result = find_duplicates(make_df(spark, customers, BACKLOG["raw_customers"]))
    assert collect_sorted_rows(
        result, "customer_id", "master_customer_id", "status"
    ) == [
        (1, 1, "CANDIDATE"),
        (2, 2, "CANDIDATE"),
        (3, 3, "CONFIDENT"),
        (4, 3, "CONFIDENT"),
        (5, 5, "CANDIDATE"),
    ]


@pytest.mark.parametrize("size", [3_000, 30_000])
def test_injected_duplicates_are_all_linked_at_any_size(spark, size):
    # Synthetic customers. Each duplicate's ID is the original ID plus ``size``.
    rng = Random(size)
    names = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(1_200)
    ]

    def generate_address():
        postal_code = rng.randrange(2_000)
        return postal_code, f"Town {postal_code // 10}", "Italy", rng.randrange(1_000)

    first_names, last_names = names[:200], names[200:]
    customers = [
        (n, rng.choice(first_names), rng.choice(last_names), *generate_address())
        for n in range(size)
    ]
    changes = ["moved", "misspelt", "moved and misspelt"]
    injected = {n: rng.choice(changes) for n in range(size // 10)}
    for n, change in injected.items():
        _, first_name, last_name, *address = customers[n]
        last_name += "e" * ("misspelt" in change)
        address = generate_address() if "moved" in change else address
        customers.append((n + size, first_name, last_name, *address))

    actual = find_duplicates(
        make_df(spark, customers, BACKLOG["raw_customers"])
    ).collect()
    linked_ids = {
        row.customer_id: {row.customer_id, *row.linked_customer_ids} for row in actual
    }
    assert all(linked_ids[n] & linked_ids[n + size] for n in injected)

    merged = [row for row in actual if row.master_customer_id != row.customer_id]
    true_positives = {
        row.master_customer_id for row in merged if row.customer_id - size == row[1]
    }
    assert len(true_positives) > 0.9 * len(merged)
    assert (
        np.mean(
            [
                n in true_positives
                for n, change in injected.items()
                if change == "misspelt"
            ]
        )
        > 0.95
    )


def test_existing_customers_with_same_name_and_postal_code_share_a_group(
    spark, sample_dir
):
    data_dir = sample_dir("0.01")
    customers = read_rows(data_dir, "dim_customers")
    result = customer_duplicate_matching(spark, data_dir)
    confident_df = result.filter("status = 'CONFIDENT'")
    master_ids = dict(
        collect_sorted_rows(confident_df, "customer_id", "master_customer_id")
    )

    ids_by_key = defaultdict(list)
    for row in customers:
        ids_by_key[row["first_name"], row["last_name"], row["postal_code"]].append(
            row["customer_id"]
        )
    duplicate_groups = [
        ids
        for (_, _, postal_code), ids in ids_by_key.items()
        if postal_code and len(ids) > 1
    ]
    assert duplicate_groups
    assert all(
        len({master_ids[customer_id] for customer_id in ids}) == 1
        for ids in duplicate_groups
    )
    assert len(master_ids) < len(customers) / 10
