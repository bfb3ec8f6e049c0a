"""DuckDB SQL for the hierarchy subtotals report."""

from tallyhouse.reports.summary_sql import LINES

HIERARCHY_SUBTOTALS = f"""
SELECT (2 - grouping(country) - grouping(city))::INTEGER AS geo_level,
       (2 - grouping(category) - grouping(sub_category))::INTEGER AS product_level,
       country, city, category, sub_category, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_key) AS total_customers_ordered,
       sum(gross_sales) AS total_gross_sales, sum(profit) AS total_profit
FROM {LINES}
GROUP BY ROLLUP (country, city), ROLLUP (category, sub_category)
HAVING count(*) > 0"""
