"""DuckDB SQL for the coverage and scorecard reports."""

from tallyhouse.reports.summary_sql import rounded

_COUNTRY_MEASURES = """(
    SELECT country, count(DISTINCT customer_key) AS customers,
           100 * count(DISTINCT customer_key) FILTER (order_id IS NOT NULL) / customers AS active,
           count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0) AS units,
           coalesce(sum(gross_sales), 0) AS sales, coalesce(sum(profit), 0) AS earned
    FROM fact_orders RIGHT JOIN dim_customers USING (customer_key)
    GROUP BY country
)"""


def _build_catalogue_query(group_cols: str) -> str:
    return f"""(
    SELECT *,
           {rounded("100 * total_products_ordered", "total_products")} AS percent_products_ordered
    FROM (
        SELECT {group_cols}, count(DISTINCT product_key) AS total_products,
               count(DISTINCT product_key) FILTER (order_id IS NOT NULL) AS total_products_ordered,
               count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS buyers,
               sum(quantity) AS units, sum(gross_sales) AS sales, sum(profit) AS earned
        FROM fact_orders RIGHT JOIN dim_products USING (product_key)
        GROUP BY {group_cols}
    ))"""


def _build_rank_exprs(partition_clause: str = "", **rank_to_measure: str) -> str:
    return ", ".join(
        f"dense_rank() OVER ({partition_clause} ORDER BY {measure} DESC NULLS LAST) AS {rank_col}"
        for rank_col, measure in rank_to_measure.items()
    )


RANK_COUNTRY_ACTIVE_SHARE = f"""
SELECT country, active AS percent_customers_ordered, {_build_rank_exprs(rank_percent_cust_ordered="active")}
FROM {_COUNTRY_MEASURES}"""

RANK_COUNTRY_SCORECARD = f"""
SELECT country, {_build_rank_exprs(rank_count_customers="customers", rank_percent_cust_ordered="active")},
       {_build_rank_exprs(rank_orders="orders", rank_quantity="units")},
       {_build_rank_exprs(rank_sales="sales", rank_profit="earned")}
FROM {_COUNTRY_MEASURES}"""

RANK_CATEGORY_COVERAGE = f"""
SELECT category, total_products, total_products_ordered, percent_products_ordered,
       {_build_rank_exprs(rank_percent_products_ordered="percent_products_ordered")}
FROM {_build_catalogue_query("category")}"""

RANK_SUBCATEGORY_COVERAGE = f"""
SELECT category, sub_category, total_products, total_products_ordered, percent_products_ordered,
       {_build_rank_exprs("PARTITION BY category", rank_percent_products_ordered="percent_products_ordered")}
FROM {_build_catalogue_query("category, sub_category")}
QUALIFY rank_percent_products_ordered <= 3"""

RANK_CATEGORY_SCORECARD = f"""
SELECT category,
       {_build_rank_exprs(rank_orders="orders", rank_quantity="units", rank_customers_ordered="buyers")},
       {_build_rank_exprs(rank_percent_products_ordered="percent_products_ordered")},
       {_build_rank_exprs(rank_sales="sales", rank_profit="earned")}
FROM {_build_catalogue_query("category")}"""
