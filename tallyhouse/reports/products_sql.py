"""DuckDB SQL for the product reports."""

from tallyhouse.reports.summary_sql import LINES, divide_to_hundredths, rounded

PRODUCT_PERFORMANCE = f"""
WITH lines AS (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY product_key, customer_key) AS times
    FROM fact_orders
), products AS (
    SELECT product_key, product_name, category, sub_category, max(order_date) AS last_order_date,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_key) AS total_customers_ordered,
           count(DISTINCT customer_key) FILTER (times >= 2) AS repeat_customers,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(gross_sales), 0) AS total_gross_sales,
           coalesce(sum(profit), 0) AS total_profit,
           sum(sum(gross_sales)) OVER (PARTITION BY category, sub_category) AS of_all
    FROM dim_products LEFT JOIN lines USING (product_key)
    GROUP BY product_key, product_name, category, sub_category
)
SELECT * EXCLUDE (of_all),
       {rounded("100 * total_profit", "total_gross_sales")} AS profit_margin_pct,
       {rounded("100 * total_gross_sales", "of_all")} AS subcategory_share_pct
FROM products"""

_SLOPE = divide_to_hundredths(
    "count(*) * sum(x * y) - sum(x)::BIGINT * sum(y)",
    "count(*) * sum(x * x) - sum(x) * sum(x)",
)

PRODUCT_PROFIT_TREND = f"""
WITH padded AS (
    SELECT category, sub_category, product_name, order_date_year AS x, profit FROM {LINES}
    UNION ALL
    SELECT category, sub_category, product_name,
           unnest(generate_series(min(order_date_year), max(order_date_year)))::INTEGER, 0
    FROM {LINES} GROUP BY category, sub_category, product_name
), series AS (
    SELECT category, sub_category, product_name, x, sum(profit) AS y,
           y - lag(y) OVER (PARTITION BY category, sub_category, product_name ORDER BY x) AS rise
    FROM padded GROUP BY category, sub_category, product_name, x
)
SELECT category, sub_category, product_name, min(x) AS first_year, max(x) AS last_year,
       CASE WHEN count(*) = 1 THEN 'SINGLE_YEAR' WHEN min(rise) > 0 THEN 'INCREASING'
            WHEN max(rise) < 0 THEN 'DECREASING' ELSE 'MIXED' END AS trend,
       ({_SLOPE}::BIGINT * 0.01)::DECIMAL(38, 2) AS profit_slope,
       first(x ORDER BY y DESC, x) AS best_year
FROM series GROUP BY category, sub_category, product_name"""
