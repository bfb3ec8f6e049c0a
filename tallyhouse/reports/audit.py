"""Audit reports on job runs, load failures and source data quality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lit,
    sort_array,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.arithmetic import percent
from tallyhouse.operators.columns import merge_on, stack
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import compute_percentiles, add_running_totals
from tallyhouse.schemas import FAILED, NO_OPERATION, RUNNING, SUCCESSFUL
from tallyhouse.sources.datasets import read_table

JOB = ("job_run_id", "job_scope", "job_status")
STEP = ("step_run_id", "job_run_id")
TARGET_TABLE_COLUMNS = ("ingest_layer", "ingest_table")


def audit_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job run with counts of its steps, failed checks and errors.

    A job continues after a rejected load and is marked successful; ``hidden_failure`` flags these.
    """
    steps, checks, step_errors, job_errors = (
        read_table(spark, data_dir, name)
        for name in (
            "etl_step_run",
            "etl_data_quality_check",
            "etl_step_run_error_log",
            "etl_job_run_error_log",
        )
    )
    step_metrics = steps.groupBy("job_run_id").agg(
        count("*").alias("total_steps"),
        *(
            count_if(col("step_status") == status).alias(f"{status.lower()}_steps")
            for status in (SUCCESSFUL, NO_OPERATION, FAILED, RUNNING)
        ),
        F.sum("rows_loaded").alias("rows_loaded"),
    )
    failed_checks = checks.filter(col("dq_status") == FAILED)
    errors = stack(log.select("job_run_id") for log in (step_errors, job_errors))
    job_metrics = merge_on(
        ["job_run_id"],
        [
            step_metrics,
            failed_checks.groupBy("job_run_id").agg(count("*").alias("failed_checks")),
            errors.groupBy("job_run_id").agg(count("*").alias("total_errors")),
        ],
    )
    has_hidden_failure = (col("job_status") == SUCCESSFUL) & (col("failed_steps") > 0)
    return (
        read_table(spark, data_dir, "etl_job_run")
        .select(*JOB, "job_duration_seconds")
        .join(job_metrics, "job_run_id", "left")
        .fillna(0, job_metrics.columns)
        .withColumn("hidden_failure", has_hidden_failure)
    )


def audit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union step and job errors, enriched with their job, target table and failed checks."""
    steps = read_table(spark, data_dir, "etl_step_run").select(
        "step_run_id", *TARGET_TABLE_COLUMNS
    )
    failed_checks = (
        read_table(spark, data_dir, "etl_data_quality_check")
        .filter(col("dq_status") == FAILED)
        .groupBy("step_run_id")
        .agg(
            array_join(sort_array(collect_set("dq_check_name")), ",").alias(
                "failed_checks"
            )
        )
    )
    step_log = read_table(spark, data_dir, "etl_step_run_error_log")
    step_errors = (
        lookup(step_log, steps, "step_run_id")
        .transform(lookup, failed_checks, "step_run_id", keys_like=step_log)
        .withColumns(
            {"error_level": lit("STEP"), "error_time": col("error_time_stamp")}
        )
    )
    job_log = read_table(spark, data_dir, "etl_job_run_error_log")
    job_errors = job_log.withColumnsRenamed(
        {"job_error_id": "error_id", "error_timestamp": "error_time"}
    ).withColumn("error_level", lit("JOB"))

    jobs = read_table(spark, data_dir, "etl_job_run").select(*JOB)
    errors = stack([step_errors, job_errors.drop("job_status")])
    return lookup(
        errors, jobs, "job_run_id", keys_like=stack([step_log, job_log])
    ).select(
        "error_level",
        "error_id",
        "error_time",
        *jobs.columns,
        *steps.columns,
        "err_procedure",
        "err_number",
        "err_message",
        "failed_checks",
    )


def audit_dq_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly results per quality check, with its failure rate in the last month it ran."""
    check_columns = ["dq_layer_name", "dq_table_name", "dq_check_name"]
    check_window = Window.partitionBy(*check_columns).orderBy("month_start")
    return (
        read_table(spark, data_dir, "etl_data_quality_check")
        .groupBy(
            *check_columns,
            trunc(col("dq_timestamp").cast("date"), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("check_runs"),
            count_if(col("dq_status") == FAILED).alias("failed_runs"),
            F.sum("rows_checked").alias("rows_checked"),
            F.sum("rows_failed").alias("rows_failed"),
        )
        .withColumn("failed_pct", percent("rows_failed", "rows_checked"))
        .withColumn("previous_failed_pct", lag("failed_pct").over(check_window))
    )


def audit_step_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load reliability, duration and freshness metrics for each table.

    The percentiles are exact and cover successful loads only.
    """
    status = col("step_status")
    agg_exprs = {
        "step_runs": count("*"),
        "failed_runs": count_if(status == FAILED),
        "unreconciled_runs": count_if((status == SUCCESSFUL) & (col("rows_diff") != 0)),
        "rows_loaded": F.sum("rows_loaded"),
    }
    duration_seconds = when(status == SUCCESSFUL, col("step_duration_seconds")).alias(
        "seconds"
    )
    success_end_time = when(status.isin(SUCCESSFUL, NO_OPERATION), col("end_time"))
    histogram = (
        read_table(spark, data_dir, "etl_step_run")
        .groupBy(*TARGET_TABLE_COLUMNS, duration_seconds)
        .agg(
            *(expr.alias(name) for name, expr in agg_exprs.items()),
            F.max(success_end_time).alias("good_end"),
            F.max(struct("start_time", "step_run_id", "step_status")).alias("latest"),
        )
        .withColumn("count", col("step_runs"))
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95}
    return compute_percentiles(
        histogram,
        TARGET_TABLE_COLUMNS,
        "seconds",
        percentiles,
        *(F.sum(name).alias(name) for name in agg_exprs),
        F.max("good_end").alias("last_good_end"),
        F.max("latest")["step_status"].alias("last_status"),
    ).select(
        *TARGET_TABLE_COLUMNS, *agg_exprs, *percentiles, "last_good_end", "last_status"
    )


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive failed loads per table, with its recovery load, if any.

    Unfinished steps neither extend nor end a streak.
    """
    is_failed = col("step_status") == FAILED
    finished_steps = (
        read_table(spark, data_dir, "etl_step_run")
        .filter(col("step_status").isin(FAILED, SUCCESSFUL, NO_OPERATION))
        .select(*TARGET_TABLE_COLUMNS, "start_time", "step_run_id", "step_status")
    )
    success_flag = (~is_failed).cast("long")
    running_counts = add_running_totals(
        finished_steps,
        ["start_time", "step_run_id"],
        {"good_so_far": success_flag},
        within=TARGET_TABLE_COLUMNS,
    )
    # Gaps and islands: a streak and its recovery load share the same count of prior successes.
    step = struct("start_time", "step_run_id")
    return (
        running_counts.groupBy(*TARGET_TABLE_COLUMNS, col("good_so_far") - success_flag)
        .agg(
            count_if(is_failed).alias("failed_runs"),
            F.min(step).alias("first"),
            F.min(when(~is_failed, step)).alias("recovery"),
        )
        .filter(col("failed_runs") > 0)
        .select(
            *TARGET_TABLE_COLUMNS,
            col("first.step_run_id").alias("first_step_run_id"),
            col("first.start_time").alias("failing_since"),
            "failed_runs",
            col("recovery.step_run_id").alias("recovered_step_run_id"),
            col("recovery.start_time").alias("recovered_at"),
        )
    )


def audit_overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that started during other loads of the same table, with the overlap count.

    A table should have one writer at a time. A step with no end time is assumed to have crashed and
    does not count as running.
    """
    steps = read_table(spark, data_dir, "etl_step_run")
    has_duration = coalesce(col("end_time") > col("start_time"), lit(False))

    def build_events(df: DataFrame, time_column: str, delta: Column) -> DataFrame:
        columns = [
            col(time_column).alias("time"),
            lit(time_column == "start_time").alias("is_start"),
        ]
        return df.select(*TARGET_TABLE_COLUMNS, *STEP, *columns, delta.alias("change"))

    # Count concurrent loads as a running sum of starts (+1) and ends (-1). Ends sort first on ties.
    start_events = build_events(steps, "start_time", has_duration.cast("int"))
    end_events = build_events(steps.filter(has_duration), "end_time", lit(-1))
    running_counts = add_running_totals(
        start_events.unionByName(end_events),
        order_by=["time", "is_start", "step_run_id"],
        totals={"running": col("change")},
        within=TARGET_TABLE_COLUMNS,
    )
    return running_counts.filter("is_start AND running > change").selectExpr(
        *TARGET_TABLE_COLUMNS,
        *STEP,
        "time AS start_time",
        "running - change AS loads_under_way",
    )
