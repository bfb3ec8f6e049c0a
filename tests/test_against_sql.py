"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import re
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.catalog import PACKAGES
from tallyhouse.reports import magnitude
from tests.support import assert_matches_sql


def discover_sql_queries():
    """Pair each ``*_sql`` module constant with the same-named query in its sibling module."""
    for package in PACKAGES:
        for path in sorted(Path(tallyhouse.__path__[0], package).glob("*_sql.py")):
            module = f"tallyhouse.{package}.{path.stem}"
            statements = vars(importlib.import_module(module))
            queries = vars(importlib.import_module(module.removesuffix("_sql")))
            for name, statement in statements.items():
                if name.isupper() and callable(queries.get(name.lower())):
                    yield queries[name.lower()], statement


SQL_BY_QUERY = dict(discover_sql_queries())
parametrize_queries = pytest.mark.parametrize("query", SQL_BY_QUERY)


@parametrize_queries
def test_matches_sql_on_sample_tables(result_of, sample_dir, query):
    data_dir = sample_dir("0.01")
    assert_matches_sql(result_of(query, data_dir), data_dir, SQL_BY_QUERY[query])


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_table_plan(
    result_of, awkward_dir, as_if_large, query
):
    result = result_of(query, awkward_dir)
    assert_matches_sql(result, awkward_dir, SQL_BY_QUERY[query])
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", result.plan)


@pytest.mark.parametrize(
    "query", [getattr(magnitude, name) for name in magnitude.BREAKDOWNS]
)
def test_breakdowns_match_sql_with_large_fact_and_small_dimensions(
    result_of, sample_dir, settings, query
):
    data_dir = sample_dir("0.01")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "100kb"}):
        assert_matches_sql(result_of(query, data_dir), data_dir, SQL_BY_QUERY[query])


@parametrize_queries
def test_matches_sql_on_empty_tables(result_of, empty_dir, query):
    assert_matches_sql(result_of(query, empty_dir), empty_dir, SQL_BY_QUERY[query])
