"""DuckDB reference queries for the audit reports."""


def _build_job_subquery(agg_expr: str, table: str, condition: str = "true") -> str:
    return f"(SELECT {agg_expr} FROM {table} WHERE job_run_id = job.job_run_id AND {condition})"


def _steps(status: str) -> str:
    return _build_job_subquery("count(*)", "etl_step_run", f"step_status = '{status}'")


AUDIT_JOB_RUNS = f"""
SELECT *, job_status = 'SUCCESSFUL' AND failed_steps > 0 AS hidden_failure
FROM (
    SELECT job_run_id, job_scope, job_status, job_duration_seconds,
           {_build_job_subquery("count(*)", "etl_step_run")} AS total_steps,
           {_steps("SUCCESSFUL")} AS successful_steps,
           {_steps("NO_OPERATION")} AS no_operation_steps,
           {_steps("FAILED")} AS failed_steps,
           {_steps("RUNNING")} AS running_steps,
           {_build_job_subquery("coalesce(sum(rows_loaded), 0)::BIGINT", "etl_step_run")} AS rows_loaded,
           {_build_job_subquery("count(*)", "etl_data_quality_check", "dq_status = 'FAILED'")} AS failed_checks,
           {_build_job_subquery("count(*)", "etl_step_run_error_log")}
               + {_build_job_subquery("count(*)", "etl_job_run_error_log")} AS total_errors
    FROM etl_job_run AS job
)"""

AUDIT_ERRORS = """
WITH errors AS (
    SELECT 'STEP' AS error_level, error_id, error_time_stamp AS error_time, job_run_id, step_run_id,
           err_procedure, err_number, err_message
    FROM etl_step_run_error_log
    UNION ALL
    SELECT 'JOB', job_error_id, error_timestamp, job_run_id, NULL, err_procedure, NULL, err_message
    FROM etl_job_run_error_log
)
SELECT error_level, error_id, error_time, errors.job_run_id, job_scope, job_status,
       errors.step_run_id, ingest_layer, ingest_table, err_procedure, err_number, err_message,
       (SELECT string_agg(DISTINCT dq_check_name, ',' ORDER BY dq_check_name)
        FROM etl_data_quality_check
        WHERE step_run_id = errors.step_run_id AND dq_status = 'FAILED') AS failed_checks
FROM errors LEFT JOIN etl_job_run USING (job_run_id) LEFT JOIN etl_step_run USING (step_run_id)"""

AUDIT_DQ_HISTORY = """
SELECT *, lag(failed_pct) OVER (PARTITION BY dq_layer_name, dq_table_name, dq_check_name
                                ORDER BY month_start) AS previous_failed_pct
FROM (
    SELECT dq_layer_name, dq_table_name, dq_check_name,
           date_trunc('month', dq_timestamp)::DATE AS month_start, count(*) AS check_runs,
           count(*) FILTER (dq_status = 'FAILED') AS failed_runs,
           sum(rows_checked)::BIGINT AS rows_checked, sum(rows_failed)::BIGINT AS rows_failed,
           100 * sum(rows_failed) / nullif(sum(rows_checked), 0) AS failed_pct
    FROM etl_data_quality_check GROUP BY ALL
)"""

AUDIT_STEP_STATISTICS = """
SELECT ingest_layer, ingest_table, step_runs, failed_runs, unreconciled_runs, rows_loaded,
       seconds[(50 * len(seconds) + 99) // 100] AS p50_seconds,
       seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds, last_good_end, last_status
FROM (
    SELECT ingest_layer, ingest_table, count(*) AS step_runs,
           count(*) FILTER (step_status = 'FAILED') AS failed_runs,
           count(*) FILTER (step_status = 'SUCCESSFUL' AND rows_diff <> 0) AS unreconciled_runs,
           sum(rows_loaded)::BIGINT AS rows_loaded,
           list(step_duration_seconds ORDER BY step_duration_seconds)
               FILTER (step_status = 'SUCCESSFUL' AND step_duration_seconds IS NOT NULL) AS seconds,
           max(end_time) FILTER (step_status IN ('SUCCESSFUL', 'NO_OPERATION')) AS last_good_end,
           last(step_status ORDER BY start_time, step_run_id) AS last_status
    FROM etl_step_run GROUP BY ingest_layer, ingest_table
)"""

AUDIT_FAILURE_STREAKS = """
WITH finished AS (
    SELECT *, row_number() OVER (PARTITION BY ingest_layer, ingest_table
                                 ORDER BY start_time, step_run_id) AS place
    FROM etl_step_run WHERE step_status IN ('FAILED', 'SUCCESSFUL', 'NO_OPERATION')
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY ingest_layer, ingest_table ORDER BY place)
                  AS streak
    FROM finished WHERE step_status = 'FAILED'
), streaks AS (
    SELECT ingest_layer, ingest_table, arg_min(step_run_id, place) AS first_step_run_id,
           min(start_time) AS failing_since, count(*) AS failed_runs, max(place) + 1 AS place
    FROM failures GROUP BY ingest_layer, ingest_table, streak
)
SELECT ingest_layer, ingest_table, first_step_run_id, failing_since, failed_runs,
       step_run_id AS recovered_step_run_id, start_time AS recovered_at
FROM streaks LEFT JOIN finished USING (ingest_layer, ingest_table, place)"""

AUDIT_OVERLAPPING_LOADS = """
SELECT later.ingest_layer, later.ingest_table, later.step_run_id, later.job_run_id,
       later.start_time, count(*) AS loads_under_way
FROM etl_step_run AS later JOIN etl_step_run AS earlier USING (ingest_layer, ingest_table)
WHERE (earlier.start_time, earlier.step_run_id) < (later.start_time, later.step_run_id)
  AND earlier.end_time > later.start_time
GROUP BY ALL"""
