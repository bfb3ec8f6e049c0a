"""Row-level delivery check failures in DuckDB SQL."""

from tallyhouse.operators.cleansing_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    CLEAN_PRODUCTS,
)


def _build_failures_query(relation: str, **conditions: str) -> str:
    """Build a query for rows that fail any check. Only INVALID* checks are non-critical."""
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"""
    SELECT * EXCLUDE (failed), array_to_string(list_sort(failed), ',') AS failed_checks,
           list_bool_or([name NOT LIKE 'INVALID%' FOR name IN failed]) AS critical
    FROM (SELECT *, list_distinct([{check_exprs}]) AS failed FROM {relation})
    WHERE len(failed) > 0"""


def _build_duplicate_condition(key: str) -> str:
    return f"count({key}) OVER (PARTITION BY delivery_no, {key}) > 1"


DQ_CUSTOMERS_FAILURES = _build_failures_query(
    CLEAN_CUSTOMERS,
    PK_NULL="customer_id IS NULL",
    PK_DUPLICATE=_build_duplicate_condition("customer_id"),
    INVALID_COUNTRY="lower(country) NOT IN ('united states', 'germany', 'italy', 'france')",
    INVALID_SCORE="coalesce(score, -1) < 0",
)

DQ_PRODUCTS_FAILURES = _build_failures_query(
    CLEAN_PRODUCTS,
    PK_NULL="product_id IS NULL",
    PK_DUPLICATE=_build_duplicate_condition("product_id"),
    INVALID_CATEGORY="lower(category) NOT IN ('office supplies', 'furniture', 'technology')",
)

_SALES_MISMATCH_CONDITION = "gross_sales <> quantity * unit_price::DECIMAL(24, 3)"
_ORDER_CHECK_FAILURES = _build_failures_query(
    f"(SELECT * EXCLUDE (converted) FROM {CLEAN_ORDERS} WHERE converted)",
    UNQ_ORDER_ID_PRODUCT_ID=_build_duplicate_condition(
        "concat_ws(' ', order_id, product_id)"
    ),
    ORDER_ID_NULL="order_id IS NULL",
    CUSTOMER_ID_NULL="customer_id IS NULL",
    PRODUCT_ID_NULL="product_id IS NULL",
    INVALID_GROSS_SALES=f"coalesce(gross_sales, 0) <= 0 OR {_SALES_MISMATCH_CONDITION}",
    INVALID_QUANTITY=f"coalesce(quantity, 0) <= 0 OR {_SALES_MISMATCH_CONDITION} AND unit_price <> 0",
    INVALID_UNIT_PRICE=f"coalesce(unit_price, 0) <= 0 OR {_SALES_MISMATCH_CONDITION} AND quantity <> 0",
    INVALID_PROFIT="net_sales <= profit",
)
DQ_ORDERS_FAILURES = f"""{_ORDER_CHECK_FAILURES}
UNION ALL
SELECT * EXCLUDE (converted), 'UNREADABLE', true FROM {CLEAN_ORDERS} WHERE NOT converted"""
