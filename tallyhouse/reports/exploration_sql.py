"""DuckDB reference queries for the exploration reports."""

_TABLES = ("dim_customers", "dim_products", "fact_orders")

EXPLORE_TABLES = " UNION ALL ".join(
    f"SELECT 'gold' AS table_schema, '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in _TABLES
)

EXPLORE_COLUMNS = " UNION ALL ".join(f"""
    SELECT 'gold' AS table_schema, table_name, column_name,
           ordinal_position::INTEGER AS ordinal_position, null_count
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})
         UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
    JOIN information_schema.columns USING (column_name)
    WHERE table_name = '{table}'""" for table in _TABLES)

EXPLORE_GEOGRAPHY = "SELECT country, city, postal_code FROM dim_customers GROUP BY ALL"

EXPLORE_PRODUCT_HIERARCHY = """
SELECT category, sub_category, product_name FROM dim_products GROUP BY ALL ORDER BY ALL"""

EXPLORE_DATE_RANGE = """
SELECT *, (year(last_order_date) - year(first_order_date))::INTEGER AS order_date_scope_yr
FROM (SELECT min(order_date), max(order_date) FROM fact_orders)
     AS span(first_order_date, last_order_date)"""
