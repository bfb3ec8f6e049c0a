"""Reusable DuckDB SQL fragments for the joined star schema and the business measures."""

LINES = """(
    SELECT *, year(order_date)::INTEGER AS order_date_year, monthname(order_date) AS month_name,
           date_trunc('month', order_date)::DATE AS month_start,
           (shipping_date - order_date)::INTEGER AS days
    FROM fact_orders
    LEFT JOIN dim_customers USING (customer_key)
    LEFT JOIN dim_products USING (product_key)
)"""


def divide_to_hundredths(dividend: str, divisor: str) -> str:
    """Build SQL for the quotient times 100, rounded half away from zero in integer arithmetic."""
    n, d = (f"(({term}) * 10000)::HUGEINT" for term in (dividend, divisor))
    return f"(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)))"


def rounded(dividend: str, divisor: str) -> str:
    """Build SQL for the quotient as a double, rounded to two decimal places."""
    return f"({divide_to_hundredths(dividend, divisor)}::DOUBLE / 100)"


MEASURES = {
    "total_customers_ordered": "count(DISTINCT customer_key)",
    "total_products_ordered": "count(DISTINCT product_key)",
    "total_orders": "count(DISTINCT order_id)",
    "total_lines": "count(*)",
    "total_quantity": "sum(quantity)::BIGINT",
    "total_gross_sales": "sum(gross_sales)",
    "total_net_sales": "sum(net_sales)",
    "total_profit": "sum(profit)",
    "avg_quantity_per_order": "(sum(quantity) // count(DISTINCT order_id))::BIGINT",
    "avg_net_sales_per_order": rounded("sum(net_sales)", "count(DISTINCT order_id)"),
    "weighted_avg_price": rounded("sum(gross_sales)", "sum(quantity)"),
    "avg_profit_per_quantity": rounded("sum(profit)", "sum(quantity)"),
    "profit_margin_pct": rounded("100 * sum(profit)", "sum(gross_sales)"),
    "weighted_discount_pct": rounded(
        "100 * sum(gross_sales * discount)", "sum(gross_sales)"
    ),
    "avg_days_to_ship": "(sum(days) // nullif(count(days), 0))::BIGINT",
}


def build_aggregate_query(group_cols: str, measures: str) -> str:
    """Build a query that aggregates the space-separated ``measures`` by ``group_cols``."""
    select_list = ", ".join(f"{MEASURES[name]} AS {name}" for name in measures.split())
    return f"SELECT {group_cols}, {select_list} FROM {LINES} GROUP BY {group_cols}"
