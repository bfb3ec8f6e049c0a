import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tallyhouse.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import CollectedResult, record_query_plans, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor, such as "0.01", to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing to get large-table plans."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(large_table_conf):
        yield


@pytest.fixture
def plans(spark, settings, monkeypatch):
    """Yield a list that records the query plan of each write and fetch, with untruncated paths."""
    with settings({"spark.sql.maxMetadataStringLength": "10000"}):
        yield record_query_plans(monkeypatch, spark)


@pytest.fixture(scope="session")
def results_ahead():
    return {}


@pytest.fixture
def result_of(request, spark, results_ahead):
    """Return a function that runs the test's ``query`` on a data directory.

    A single query on small tables underutilizes Spark, so a test's first case runs the batch
    queries of all its selected cases concurrently. Each case then gets its own cached result or
    exception.
    """
    cases = [
        item for item in request.session.items if item.function is request.function
    ]
    queries = [case.callspec.params["query"] for case in cases]
    batch_queries = [
        query for query in queries if ".streaming." not in query.__module__
    ]

    def run_query(query, data_dir):
        return CollectedResult(query(spark, data_dir))

    def get_result(query, data_dir):
        if query not in batch_queries:
            return run_query(query, data_dir)
        if request.function not in results_ahead:
            with ThreadPoolExecutor(max_workers=5) as pool:
                futures = {
                    q: pool.submit(run_query, q, data_dir) for q in batch_queries
                }
            results_ahead[request.function] = futures
        return results_ahead[request.function][query].result()

    return get_result
