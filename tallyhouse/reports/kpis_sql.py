"""DuckDB reference queries for the KPI reports."""

from tallyhouse.reports.summary_sql import LINES, MEASURES, rounded


def _build_kpi_query(name: str, agg_expr: str | None = None) -> str:
    return f"SELECT {agg_expr or MEASURES[name]} AS {name} FROM {LINES}"


KPI_TOTAL_GROSS_SALES = _build_kpi_query("total_gross_sales")
KPI_TOTAL_NET_SALES = _build_kpi_query("total_net_sales")
KPI_TOTAL_QUANTITY = _build_kpi_query("total_quantity")
KPI_TOTAL_ORDERS = _build_kpi_query("total_orders")
KPI_TOTAL_PROFIT = _build_kpi_query("total_profit")
KPI_PROFIT_RATIO = _build_kpi_query("profit_ratio", MEASURES["profit_margin_pct"])
KPI_WEIGHTED_AVG_PRICE = _build_kpi_query("weighted_avg_price")
KPI_HIGHEST_SELLING_PRICE = _build_kpi_query("highest_selling_price", "max(unit_price)")
KPI_LOWEST_SELLING_PRICE = _build_kpi_query("lowest_selling_price", "min(unit_price)")
KPI_PERCENT_WEIGHTED_DISCOUNT = _build_kpi_query(
    "percent_weighted_discount", MEASURES["weighted_discount_pct"]
)
KPI_HIGHEST_DISCOUNT = _build_kpi_query("highest_discount", "max(discount)")
KPI_LOWEST_DISCOUNT = _build_kpi_query("lowest_discount", "min(discount)")
KPI_AVG_DAYS_TO_SHIP = _build_kpi_query("avg_days_to_ship")
KPI_HIGHEST_DAYS_TO_SHIP = _build_kpi_query("highest_days_to_ship", "max(days)")
KPI_LOWEST_DAYS_TO_SHIP = _build_kpi_query("lowest_days_to_ship", "min(days)")
KPI_TOTAL_CUSTOMERS = "SELECT count(*) AS total_customers FROM dim_customers"
KPI_TOTAL_CUSTOMERS_ORDERED = _build_kpi_query("total_customers_ordered")
KPI_TOTAL_PRODUCTS = "SELECT count(*) AS total_products FROM dim_products"
KPI_TOTAL_PRODUCTS_ORDERED = _build_kpi_query("total_products_ordered")
KPI_PERCENT_PRODUCT_NOT_ORDERED = f"""
SELECT {rounded("100 * count(*) FILTER (unsold)", "count(*)")} AS percent_product_not_ordered
FROM (SELECT product_key NOT IN (SELECT product_key FROM fact_orders) AS unsold FROM dim_products)
"""

_QUERIES_BY_LABEL = {
    "Total Gross Sales": KPI_TOTAL_GROSS_SALES,
    "Total Net Sales": KPI_TOTAL_NET_SALES,
    "Total Quantity": KPI_TOTAL_QUANTITY,
    "Total Orders": KPI_TOTAL_ORDERS,
    "Total Profit": KPI_TOTAL_PROFIT,
    "Profit Ratio (%)": KPI_PROFIT_RATIO,
    "Weighted Average Price": KPI_WEIGHTED_AVG_PRICE,
    "Highest Selling Price": KPI_HIGHEST_SELLING_PRICE,
    "Lowest Selling Price": KPI_LOWEST_SELLING_PRICE,
    "Weighted Discount (%)": KPI_PERCENT_WEIGHTED_DISCOUNT,
    "Highest Discount (%)": KPI_HIGHEST_DISCOUNT,
    "Lowest Discount (%)": KPI_LOWEST_DISCOUNT,
    "Avg Days to Ship": KPI_AVG_DAYS_TO_SHIP,
    "Highest Shipping Days": KPI_HIGHEST_DAYS_TO_SHIP,
    "Lowest Shipping Days": KPI_LOWEST_DAYS_TO_SHIP,
    "Total Customers": KPI_TOTAL_CUSTOMERS,
    "Total Customers Ordered": KPI_TOTAL_CUSTOMERS_ORDERED,
    "Total Products": KPI_TOTAL_PRODUCTS,
    "Total Products Ordered": KPI_TOTAL_PRODUCTS_ORDERED,
    "Products Not Ordered (%)": KPI_PERCENT_PRODUCT_NOT_ORDERED,
}
KPI_REPORT = " UNION ALL ".join(
    f"SELECT '{label}' AS measure_name, ({query})::DOUBLE AS measure_value"
    for label, query in _QUERIES_BY_LABEL.items()
)
