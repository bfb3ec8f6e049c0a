"""Pre-load data quality reports for pending deliveries in DuckDB SQL."""

from tallyhouse.operators.cleansing_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    CLEAN_PRODUCTS,
    HAS_MISSING_ID,
    HAS_MISSING_VALUE,
)
from tallyhouse.sources.delimited_sql import VALIDATED_LINES


def _build_report_query(counts_query: str) -> str:
    """Unpivot per-delivery counts to one row per check. Only INVALID* checks are non-critical."""
    return f"""
    SELECT delivery_no, dq_check_name, dq_check_name NOT LIKE 'INVALID%' AS critical, rows_checked,
           rows_failed, if(rows_failed > 0, 'FAILED', 'PASSED') AS dq_status
    FROM ({counts_query})
    UNPIVOT (rows_failed FOR dq_check_name IN (COLUMNS(* EXCLUDE (delivery_no, rows_checked))))"""


DQ_CUSTOMERS_REPORT = _build_report_query(f"""
    SELECT delivery_no, count(*) AS rows_checked, count(*) - count(customer_id) AS PK_NULL,
           count(customer_id) - count(DISTINCT customer_id) AS PK_DUPLICATE,
           count(*) FILTER (lower(country) NOT IN ('united states', 'germany', 'italy', 'france'))
               AS INVALID_COUNTRY,
           count(*) - count(*) FILTER (score >= 0) AS INVALID_SCORE
    FROM {CLEAN_CUSTOMERS} GROUP BY delivery_no""")

DQ_PRODUCTS_REPORT = _build_report_query(f"""
    SELECT delivery_no, count(*) AS rows_checked, count(*) - count(product_id) AS PK_NULL,
           count(product_id) - count(DISTINCT product_id) AS PK_DUPLICATE,
           count(*) FILTER (lower(category) NOT IN ('office supplies', 'furniture', 'technology'))
               AS INVALID_CATEGORY
    FROM {CLEAN_PRODUCTS} GROUP BY delivery_no""")

DQ_ORDERS_REPORT = _build_report_query(f"""
    SELECT delivery_no, count(*) FILTER (converted) AS rows_checked,
           rows_checked - count(DISTINCT [id FOR id IN [order_id, product_id] IF id IS NOT NULL])
               FILTER (converted) AS UNQ_ORDER_ID_PRODUCT_ID,
           rows_checked - count(order_id) FILTER (converted) AS ORDER_ID_NULL,
           rows_checked - count(customer_id) FILTER (converted) AS CUSTOMER_ID_NULL,
           rows_checked - count(product_id) FILTER (converted) AS PRODUCT_ID_NULL,
           rows_checked - count(*) FILTER (gross_sales > 0 AND agrees) AS INVALID_GROSS_SALES,
           rows_checked - count(*) FILTER (converted AND quantity > 0
                                           AND (agrees OR unit_price = 0))
               AS INVALID_QUANTITY,
           rows_checked - count(*) FILTER (unit_price > 0 AND (agrees OR quantity = 0))
               AS INVALID_UNIT_PRICE,
           count(*) FILTER (net_sales <= profit) AS INVALID_PROFIT
    FROM (
        SELECT *, coalesce(gross_sales = quantity * unit_price::DECIMAL(24, 3), true) AS agrees
        FROM {CLEAN_ORDERS}
    )
    GROUP BY delivery_no""")

ORDERS_CLEANSE = f"SELECT * FROM {CLEAN_ORDERS}"

FILE_REJECT_REPORT = (
    f"SELECT * EXCLUDE (fields) FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"
)


def _build_rule_check(
    entity: str, rule: str, relation: str, failed_count_expr: str
) -> str:
    return f"""
    SELECT '{entity}' AS entity, delivery_no, '{rule}' AS rule_name, count(*) AS rows_checked,
           {failed_count_expr} AS rows_failed
    FROM {relation} GROUP BY delivery_no"""


def _build_not_null_check(entity: str, relation: str, violation_expr: str) -> str:
    return _build_rule_check(
        entity, "NOT_NULL", relation, f"count(*) FILTER ({violation_expr})"
    )


def _build_unique_check(entity: str, key: str) -> str:
    return _build_rule_check(
        entity, "UNIQUE", f"raw_{entity}", f"count({key}) - count(DISTINCT {key})"
    )


def _build_early_orders_query(member: str) -> str:
    key = f"{member}_id"
    return f"""(
    SELECT *, {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM dim_{member}s)
              AND coalesce(delivery_no < listed, true) AS early
    FROM raw_orders
    LEFT JOIN (SELECT {key}, min(delivery_no) AS listed FROM raw_{member}s GROUP BY ALL)
         USING ({key}))"""


GOLD_CONSTRAINT_PRECHECK = " UNION ALL ".join(
    [
        _build_not_null_check(
            "customers",
            "raw_customers",
            "(customer_id || first_name || last_name) IS NULL",
        ),
        _build_not_null_check(
            "products",
            "raw_products",
            "(product_id || product_name || category || sub_category) IS NULL",
        ),
        _build_not_null_check(
            "orders", CLEAN_ORDERS, f"{HAS_MISSING_ID} OR {HAS_MISSING_VALUE}"
        ),
        _build_unique_check("customers", "customer_id"),
        _build_unique_check("products", "product_id"),
        _build_unique_check("orders", "order_id || '/' || product_id"),
        _build_rule_check(
            "orders",
            "CUSTOMER_FK",
            _build_early_orders_query("customer"),
            "count(*) FILTER (early)",
        ),
        _build_rule_check(
            "orders",
            "PRODUCT_FK",
            _build_early_orders_query("product"),
            "count(*) FILTER (early)",
        ),
    ]
)


def _build_reconciliation_query(
    member: str, relation: str, text_cols: str, numeric_cols: str = ""
) -> str:
    key = f"{member}_id"
    unchanged_expr = " AND ".join(
        [
            f"upper(coalesce(s.{c}, '')) = upper(coalesce(d.{c}, ''))"
            for c in text_cols.split()
        ]
        + [f"coalesce(s.{c}, -1) = coalesce(d.{c}, -1)" for c in numeric_cols.split()]
    )
    return f"""
    SELECT '{member}s' AS entity, delivery_no, count(*) AS rows_in_source,
           count(*) - count(s.{key}) AS rows_without_id,
           count(s.{key}) - count(d.{key}) AS rows_new,
           count(d.{key}) FILTER (NOT ({unchanged_expr})) AS rows_changed,
           count(d.{key}) FILTER ({unchanged_expr}) AS rows_unchanged,
           (SELECT count(*) FROM dim_{member}s) - count(DISTINCT d.{key}) AS members_missing
    FROM {relation} AS s LEFT JOIN dim_{member}s AS d ON s.{key} = d.{key}
    GROUP BY delivery_no"""


DIMENSION_RECONCILIATION = f"""
{_build_reconciliation_query("customer", CLEAN_CUSTOMERS, "first_name last_name city country", "postal_code score")}
UNION ALL
{_build_reconciliation_query("product", CLEAN_PRODUCTS, "product_name category sub_category")}"""

LATE_MEMBER_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{member}' AS member_type, {member}_id AS member_id,
           min(delivery_no) AS first_ordered_delivery, listed AS first_listed_delivery,
           if(listed IS NULL, 'MISSING', 'LATE') AS status, count(*) AS early_rows,
           count(DISTINCT order_id) AS early_orders
    FROM {_build_early_orders_query(member)} WHERE early GROUP BY {member}_id, listed"""
    for member in ("customer", "product")
)
