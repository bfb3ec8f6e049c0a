"""Registry of streaming jobs and queries. A query is a function of ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.streaming import customers, files, orders, summaries

STREAM_JOBS = {
    "landed-orders": files.LandedOrderIngest,
    "archived-orders": files.ArchivedOrderIngest,
    "line-versions": orders.OrderLineVersions,
    "await-customers": orders.OrdersAwaitingCustomers,
    "latest-customers": customers.LatestCustomers,
    "daily-sales": summaries.DailyCountrySales,
    "step-failures": summaries.StepFailureWindows,
}

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "reports", "streaming", "mining", "learning")


def discover_queries() -> dict[str, Query]:
    """Return all queries by name, ordered by package and then by definition order."""
    return {
        name: function
        for module in _iter_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _iter_modules():
    for name in PACKAGES:
        package = importlib.import_module(f"tallyhouse.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)
