"""Size estimates for choosing between query plans. The choice never affects results.

PySpark does not expose the optimizer's statistics, so this module reads them from the JVM.
"""

from pyspark.sql import DataFrame, SparkSession

# A task needs a few tens of megabytes to aggregate or sort this many narrow rows.
ROWS_PER_TASK = 500_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the input file size scaled to the selected columns.

    Filters and aggregations do not reduce the estimate, and joins inflate it too much to be useful.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fingerprint_plan(rows: DataFrame) -> tuple[int, int]:
    """Return a fingerprint shared by equivalent plans over the same files. Collisions are rare."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return plan.semanticHash(), int(plan.stats().sizeInBytes())


def fits_broadcast(rows: DataFrame, shares: int = 1) -> bool:
    """Check whether each of ``shares`` equal chunks of ``rows`` fits the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold * shares


def estimate_max_splits(scan_df: DataFrame) -> int:
    """Return an upper bound on the number of input splits in a file scan."""
    conf = scan_df.sparkSession._jsparkSession.sessionState().conf()
    full_splits = estimated_bytes(scan_df) // conf.filesMaxPartitionBytes()
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return len(scan_df._jdf.inputFiles()) + max(full_splits, num_cores)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores and bounds the number of rows per task.

    Spark sizes a shuffle by its input bytes, capped at the session's shuffle partitions. That gives
    too few tasks when rows are exploded afterwards, or when aggregation barely reduces them.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
