"""DuckDB reference queries for the customer reports."""

from tallyhouse.reports.summary_sql import LINES, MEASURES

CUSTOMER_PERFORMANCE = f"""
WITH lines AS (
    SELECT *, max(order_date) OVER () AS latest,
           order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM fact_orders
)
SELECT customer_key, customer_id, country,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT product_key) AS total_products_ordered,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(net_sales), 0) AS total_net_sales, coalesce(sum(profit), 0) AS total_profit,
       {MEASURES["avg_net_sales_per_order"]} AS avg_net_sales_per_order,
       min(latest - order_date)::INTEGER AS recency_days,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM dim_customers LEFT JOIN lines USING (customer_key)
GROUP BY customer_key, customer_id, country"""

CUSTOMER_COHORT_RETENTION = f"""
WITH members AS (
    SELECT customer_key, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM {LINES} GROUP BY customer_key
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_key) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct, sum(net_sales) AS total_net_sales
FROM {LINES} JOIN members USING (customer_key)
GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_SALES_CONCENTRATION = """
SELECT customer_key, total_gross_sales, row_number() OVER best_first AS rank_sales,
       sum(total_gross_sales) OVER best_first AS cumulative_gross_sales,
       100 * cumulative_gross_sales::DOUBLE / nullif(sum(total_gross_sales) OVER (), 0)
           AS cumulative_pct
FROM (SELECT customer_key, sum(gross_sales) AS total_gross_sales FROM fact_orders GROUP BY ALL)
WINDOW best_first AS (ORDER BY total_gross_sales DESC, customer_key)"""
