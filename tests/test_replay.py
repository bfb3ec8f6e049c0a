"""Check that replaying full delivery sequences matches the row-by-row reference model."""

from functools import cache

import pytest

from tallyhouse.plans import mart, recovery, replay
from tallyhouse.quality import lineage
from tallyhouse.schemas import ENTITIES, GOLD
from tests.load_model import ReferenceWarehouse
from tests.support import assert_same_rows, read_rows


@cache
def after_backlog(data_dir):
    model = ReferenceWarehouse(**{name: read_rows(data_dir, name) for name in GOLD})
    return model.load_backlog(
        {entity: read_rows(data_dir, f"raw_{entity}") for entity in ENTITIES}
    )


@cache
def after_files(data_dir):
    return ReferenceWarehouse().load_files(read_rows(data_dir, "file_lines"))


@cache
def after_single_tables(data_dir):
    return ReferenceWarehouse().load_files_table_by_table(
        read_rows(data_dir, "file_lines")
    )


def make_layer_steps_getter(layer):
    return lambda model: [step for step in model.steps if step["ingest_layer"] == layer]


EXPECTED = {
    replay.silver_customers_load: (
        after_backlog,
        lambda m: m.silver["customers"].values(),
    ),
    replay.silver_products_load: (
        after_backlog,
        lambda m: m.silver["products"].values(),
    ),
    replay.silver_orders_load: (after_backlog, lambda m: m.silver["orders"].values()),
    replay.silver_layer_job: (after_backlog, make_layer_steps_getter("silver")),
    replay.gold_dim_customers_load: (
        after_backlog,
        lambda m: m.dimensions["customers"].values(),
    ),
    replay.gold_dim_products_load: (
        after_backlog,
        lambda m: m.dimensions["products"].values(),
    ),
    replay.gold_fact_orders_load: (after_backlog, ReferenceWarehouse.star_lines),
    replay.gold_layer_job: (after_backlog, make_layer_steps_getter("gold")),
    replay.end_to_end_job: (after_files, lambda m: m.steps),
    recovery.end_to_end_restart: (after_files, ReferenceWarehouse.star_lines),
    replay.single_table_jobs: (after_single_tables, lambda m: m.steps),
    mart.sales_mart_refresh: (after_backlog, lambda m: m.monthly_sales),
    lineage.source_to_star_reconciliation: (
        after_backlog,
        ReferenceWarehouse.traced_lines,
    ),
}
EDGE_CASE_QUERIES = [
    replay.gold_layer_job,
    replay.end_to_end_job,
    replay.single_table_jobs,
    mart.sales_mart_refresh,
    lineage.source_to_star_reconciliation,
]


def assert_matches_model(result_of, data_dir, query):
    load_model, get_expected_rows = EXPECTED[query]
    result = result_of(query, data_dir)
    expected = [
        [row[name] for name in result.columns]
        for row in get_expected_rows(load_model(data_dir))
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("query", EXPECTED)
def test_matches_model_on_sample_tables(result_of, sample_dir, query):
    assert_matches_model(result_of, sample_dir("0.001"), query)


@pytest.mark.parametrize("query", EDGE_CASE_QUERIES)
def test_large_table_plans_match_model_on_edge_cases(
    result_of, awkward_dir, as_if_large, query
):
    assert_matches_model(result_of, awkward_dir, query)


@pytest.mark.parametrize("query", EXPECTED)
def test_matches_model_on_empty_tables(result_of, empty_dir, query):
    assert_matches_model(result_of, empty_dir, query)
