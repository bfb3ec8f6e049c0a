"""DuckDB SQL for the expected final results of the streaming summaries."""

from tallyhouse.reports.summary_sql import build_aggregate_query

STREAM_DAILY_COUNTRY_SALES = build_aggregate_query(
    "order_date, country",
    "total_lines total_orders total_quantity total_gross_sales total_net_sales total_profit",
)

STREAM_STEP_FAILURE_WINDOWS = """
SELECT start_time::DATE - days_in::INTEGER AS window_start, ingest_layer, ingest_table,
       count(*) AS step_runs, count(*) FILTER (step_status = 'FAILED') AS failed_runs,
       sum(rows_loaded)::BIGINT AS rows_loaded, 100 * failed_runs / step_runs AS failed_pct
FROM (SELECT *, unnest(range(7)) AS days_in FROM etl_step_run)
GROUP BY window_start, ingest_layer, ingest_table"""
