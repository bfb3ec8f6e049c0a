"""DuckDB SQL for the top-N product and customer reports."""

from tallyhouse.reports.summary_sql import build_aggregate_query

# (grouping columns, output columns). The first grouping column is the tiebreaker.
_PRODUCTS = ("product_name", "product_name")
_CUSTOMERS = ("customer_key, first_name, last_name", "first_name, last_name")

_RANK_GAP_COLUMNS = """total_gross_sales, total_profit, rank_sales, rank_profit,
          abs(rank_sales - rank_profit) AS rank_diff"""


def _build_top_n_query(
    dimension_cols: tuple[str, str], value_cols: str, predicate: str
) -> str:
    group_cols, label_cols = dimension_cols
    tiebreaker = f"{group_cols.split(',')[0]} NULLS FIRST"
    return f"""
    SELECT {label_cols}, {value_cols}
    FROM (
        SELECT *, row_number() OVER (ORDER BY total_gross_sales DESC, {tiebreaker}) AS rank_sales,
               row_number() OVER (ORDER BY total_profit DESC, {tiebreaker}) AS rank_profit,
               dense_rank() OVER (ORDER BY total_orders DESC) AS rank_orders,
               dense_rank() OVER (ORDER BY total_quantity DESC) AS rank_quantity
        FROM ({build_aggregate_query(group_cols, "total_gross_sales total_profit total_orders total_quantity")})
    )
    WHERE {predicate}"""


TOP_PRODUCTS_PROFIT = _build_top_n_query(
    _PRODUCTS, "total_profit, rank_profit", "rank_profit <= 10"
)
TOP_PRODUCTS_SALES = _build_top_n_query(
    _PRODUCTS, "total_gross_sales, rank_sales", "rank_sales <= 10"
)
TOP_PRODUCTS_SALES_GAP = _build_top_n_query(
    _PRODUCTS, _RANK_GAP_COLUMNS, "rank_sales <= 10"
)
TOP_CUSTOMERS_PROFIT = _build_top_n_query(
    _CUSTOMERS, "total_profit, rank_profit", "rank_profit <= 10"
)
TOP_CUSTOMERS_SALES = _build_top_n_query(
    _CUSTOMERS, "total_gross_sales, rank_sales", "rank_sales <= 10"
)
TOP_CUSTOMERS_SALES_GAP = _build_top_n_query(
    _CUSTOMERS, _RANK_GAP_COLUMNS, "rank_sales <= 10"
)
TOP_CUSTOMERS_ORDERS = _build_top_n_query(
    _CUSTOMERS, "total_orders, rank_orders", "rank_orders <= 3"
)
TOP_CUSTOMERS_QUANTITY = _build_top_n_query(
    _CUSTOMERS, "total_quantity, rank_quantity", "rank_quantity <= 5"
)
