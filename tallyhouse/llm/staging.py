"""Materialize the intermediate results of a long job and clean up their shuffle files."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame

from tallyhouse.sources.scratch import WriteResult, write_scratch

SETTINGS = {
    # Shuffle files would otherwise remain until the next garbage collection, and a job's total
    # shuffle volume is several times its input size.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The executor and its Python worker each hold a few off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
StageFunction = Callable[..., WriteResult]


def stage(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Write ``rows`` to the shared checkpoint directory and delete the upstream shuffle files.

    Downstream steps read the staged table, which survives executor loss.
    """
    conf = rows.sparkSession.conf
    original_settings = {name: conf.get(name) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            conf.set(name, value)
        return write_scratch(rows, **metrics)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


@contextmanager
def interim_tables() -> Iterator[StageFunction]:
    """Yield a wrapper around ``stage`` whose tables are deleted when the context exits."""
    with ExitStack() as cleanup_stack:

        def stage_temporary(rows: DataFrame, **metrics: Column) -> WriteResult:
            result = stage(rows, **metrics)
            cleanup_stack.callback(result.folder.discard)
            return result

        yield stage_temporary
