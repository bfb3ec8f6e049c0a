"""DuckDB SQL for the sales reports."""

from tallyhouse.reports.summary_sql import LINES

MONTHLY_SALES_TREND = f"""
WITH lines AS {LINES}, padded AS (
    SELECT category, sub_category, month_start, gross_sales, profit FROM lines
    UNION ALL
    SELECT category, sub_category,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                   FROM lines))::DATE, 0, 0
    FROM (SELECT DISTINCT category, sub_category FROM lines)
), months AS (
    SELECT category, sub_category, month_start,
           sum(gross_sales) AS total_gross_sales, sum(profit) AS total_profit
    FROM padded GROUP BY ALL
)
SELECT *,
       sum(total_gross_sales) OVER (PARTITION BY category, sub_category, year(month_start)
                                    ORDER BY month_start) AS ytd_gross_sales,
       avg(total_gross_sales) OVER (by_month ROWS 2 PRECEDING) AS moving_avg_3m,
       100 * (total_gross_sales - lag(total_gross_sales, 12) OVER by_month)::DOUBLE
           / nullif(lag(total_gross_sales, 12) OVER by_month, 0) AS yoy_growth_pct
FROM months
WINDOW by_month AS (PARTITION BY category, sub_category ORDER BY month_start)"""


def _build_correlation_expr(feature_col: str) -> str:
    return f"""CASE WHEN count(DISTINCT {feature_col}) > 1
                     AND count(DISTINCT profit) FILTER ({feature_col} IS NOT NULL) > 1
               THEN round(corr(profit, {feature_col}), 6) END"""


PROFIT_CORRELATIONS = f"""
SELECT category, sub_category, count(*) AS total_lines,
       {_build_correlation_expr("gross_sales")} AS corr_gross_sales,
       {_build_correlation_expr("discount")} AS corr_discount,
       {_build_correlation_expr("quantity")} AS corr_quantity,
       {_build_correlation_expr("days")} AS corr_days_to_ship
FROM {LINES} GROUP BY category, sub_category"""

SHIPPING_DAYS_PERCENTILES = f"""
SELECT * EXCLUDE (waits),
       waits[(50 * len(waits) + 99) // 100] AS p50_days,
       waits[(90 * len(waits) + 99) // 100] AS p90_days,
       waits[(99 * len(waits) + 99) // 100] AS p99_days,
       waits[-1] AS max_days
FROM (
    SELECT country, order_date_year, count(*) AS total_lines,
           count(*) FILTER (shipping_date IS NULL) AS unshipped_lines,
           count(*) FILTER (days < 0) AS negative_lines,
           list(days ORDER BY days) FILTER (days >= 0) AS waits
    FROM {LINES} GROUP BY country, order_date_year
)"""
