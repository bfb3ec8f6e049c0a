"""DuckDB SQL for the country and product hierarchy rankings."""

from tallyhouse.reports.summary_sql import build_aggregate_query

# Each level is a tuple of (grouping columns, window partition clause, rank filter).
_COUNTRY = ("country", "", "<= 3")
_CATEGORY = ("category", "", "> 0")
_SUB_CATEGORY = ("category, sub_category", "PARTITION BY category", "<= 3")
_PRODUCT = (
    "category, sub_category, product_name",
    "PARTITION BY category, sub_category",
    "= 1",
)

_ORDERS = ("total_orders", "rank_orders")
_QUANTITY = ("total_quantity", "rank_quantity")
_BUYERS = ("total_customers_ordered", "rank_customer_ordered")
_SALES = ("total_gross_sales", "rank_sales")
_PROFIT = ("total_profit", "rank_profit")


def _build_rank_query(level: tuple[str, str, str], measure: tuple[str, str]) -> str:
    (group_cols, partition_clause, rank_filter), (value_col, rank_col) = level, measure
    return f"""
    SELECT *, dense_rank() OVER ({partition_clause} ORDER BY {value_col} DESC) AS {rank_col}
    FROM ({build_aggregate_query(group_cols, value_col)})
    QUALIFY {rank_col} {rank_filter}"""


def _union_rankings(group_cols: str, queries_by_measure: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT {group_cols}, '{name}' AS measure_name, amount::DECIMAL(38, 2) AS measure_value, measure_rank
        FROM ({query}) AS ranked({group_cols}, amount, measure_rank)"""
        for name, query in queries_by_measure.items()
    )


def _build_leaders_query(level: tuple[str, str, str]) -> str:
    measures = (_ORDERS, _QUANTITY, _BUYERS, _SALES, _PROFIT)
    return _union_rankings(
        level[0],
        {measure[0]: _build_rank_query(level, measure) for measure in measures},
    )


def _build_rank_gap_query(level: tuple[str, str, str]) -> str:
    group_cols, partition_clause, rank_filter = level
    return f"""
    SELECT *, abs(rank_sales - rank_profit) AS rank_diff
    FROM (
        SELECT *, dense_rank() OVER ({partition_clause} ORDER BY total_gross_sales DESC) AS rank_sales,
               dense_rank() OVER ({partition_clause} ORDER BY total_profit DESC) AS rank_profit
        FROM ({build_aggregate_query(group_cols, "total_gross_sales total_profit")})
    )
    WHERE rank_sales {rank_filter}"""


RANK_COUNTRY_CUSTOMERS = """
SELECT country, count(*) AS total_customers,
       dense_rank() OVER (ORDER BY count(*) DESC) AS rank_count_customers
FROM dim_customers GROUP BY country QUALIFY rank_count_customers <= 3"""
RANK_COUNTRY_ORDERS = _build_rank_query(_COUNTRY, _ORDERS)
RANK_COUNTRY_QUANTITY = _build_rank_query(_COUNTRY, _QUANTITY)
RANK_COUNTRY_SALES = _build_rank_query(_COUNTRY, _SALES)
RANK_COUNTRY_PROFIT = _build_rank_query(_COUNTRY, _PROFIT)
RANK_COUNTRY_LEADERS = _union_rankings(
    "country",
    {
        "total_customers": RANK_COUNTRY_CUSTOMERS,
        "total_orders": RANK_COUNTRY_ORDERS,
        "total_quantity": RANK_COUNTRY_QUANTITY,
        "total_gross_sales": RANK_COUNTRY_SALES,
        "total_profit": RANK_COUNTRY_PROFIT,
    },
)

RANK_CATEGORY_ORDERS = _build_rank_query(_CATEGORY, _ORDERS)
RANK_CATEGORY_QUANTITY = _build_rank_query(_CATEGORY, _QUANTITY)
RANK_CATEGORY_CUSTOMERS = _build_rank_query(_CATEGORY, _BUYERS)
RANK_CATEGORY_SALES = _build_rank_query(_CATEGORY, _SALES)
RANK_CATEGORY_PROFIT = _build_rank_query(_CATEGORY, _PROFIT)
RANK_CATEGORY_MEASURES = _build_leaders_query(_CATEGORY)

RANK_SUBCATEGORY_ORDERS = _build_rank_query(_SUB_CATEGORY, _ORDERS)
RANK_SUBCATEGORY_QUANTITY = _build_rank_query(_SUB_CATEGORY, _QUANTITY)
RANK_SUBCATEGORY_CUSTOMERS = _build_rank_query(_SUB_CATEGORY, _BUYERS)
RANK_SUBCATEGORY_SALES = _build_rank_query(_SUB_CATEGORY, _SALES)
RANK_SUBCATEGORY_PROFIT = _build_rank_query(_SUB_CATEGORY, _PROFIT)
RANK_SUBCATEGORY_LEADERS = _build_leaders_query(_SUB_CATEGORY)
RANK_SUBCATEGORY_GAP = _build_rank_gap_query(_SUB_CATEGORY)

RANK_PRODUCT_ORDERS = _build_rank_query(_PRODUCT, _ORDERS)
RANK_PRODUCT_QUANTITY = _build_rank_query(_PRODUCT, _QUANTITY)
RANK_PRODUCT_CUSTOMERS = _build_rank_query(_PRODUCT, _BUYERS)
RANK_PRODUCT_SALES = _build_rank_query(_PRODUCT, _SALES)
RANK_PRODUCT_PROFIT = _build_rank_query(_PRODUCT, _PROFIT)
RANK_PRODUCT_LEADERS = _build_leaders_query(_PRODUCT)
RANK_PRODUCT_GAP = _build_rank_gap_query(_PRODUCT)
