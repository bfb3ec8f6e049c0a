"""DuckDB SQL for the breakdown reports, without ORDER BY clauses."""

from tallyhouse.reports.summary_sql import build_aggregate_query

_VOLUME = "total_orders total_quantity total_gross_sales total_net_sales total_profit"
_TERMS = "profit_margin_pct weighted_discount_pct avg_days_to_ship"
_MARKET = f"total_customers_ordered total_products_ordered {_VOLUME} weighted_avg_price {_TERMS}"
_RANGE = f"""total_customers_ordered {_VOLUME} avg_quantity_per_order avg_net_sales_per_order
             weighted_avg_price avg_profit_per_quantity {_TERMS}"""
_YEARLY = f"total_customers_ordered {_VOLUME} weighted_avg_price {_TERMS}"

MAGNITUDE_COUNTRY = build_aggregate_query("country", _MARKET)
MAGNITUDE_CITY = build_aggregate_query("country, city", _MARKET)
MAGNITUDE_CATEGORY = build_aggregate_query("category", _RANGE)
MAGNITUDE_SUBCATEGORY = build_aggregate_query("category, sub_category", _RANGE)
MAGNITUDE_PRODUCT = build_aggregate_query(
    "category, sub_category, product_name", _RANGE
)
MAGNITUDE_YEAR = build_aggregate_query("order_date_year", _MARKET)
MAGNITUDE_MONTH = build_aggregate_query("order_date_year, month_name", _MARKET)
MAGNITUDE_CATEGORY_YEAR = build_aggregate_query("category, order_date_year", _YEARLY)
MAGNITUDE_SUBCATEGORY_YEAR = build_aggregate_query(
    "category, sub_category, order_date_year", _YEARLY
)
MAGNITUDE_PRODUCT_YEAR = build_aggregate_query(
    "category, sub_category, product_name, order_date_year", _YEARLY
)
