"""The order line revision report in DuckDB SQL."""

from tallyhouse.operators.cleansing_sql import CLEAN_ORDERS, HAS_MISSING_ID

_COMPARED_COLUMNS = (
    "customer_id order_date shipping_date gross_sales net_sales quantity discount profit unit_price"
).split()

ORDER_LINE_REVISIONS = f"""
WITH sendings AS (
    SELECT DISTINCT ON (order_id, product_id, delivery_no) *
    FROM {CLEAN_ORDERS} WHERE converted AND NOT {HAS_MISSING_ID}
    ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in _COMPARED_COLUMNS)}
), compared AS (
    SELECT sent.delivery_no, earlier.order_id IS NOT NULL AS resent,
           sent.profit - earlier.profit AS gain,
           {" AND ".join(f"sent.{name} IS NOT DISTINCT FROM earlier.{name}" for name in _COMPARED_COLUMNS)}
               AS same_content,
           sent.customer_id = earlier.customer_id
               AND sent.quantity IS NOT DISTINCT FROM earlier.quantity AS same_version
    FROM sendings AS sent
    ASOF LEFT JOIN sendings AS earlier
        ON sent.order_id = earlier.order_id AND sent.product_id = earlier.product_id
        AND sent.delivery_no > earlier.delivery_no
)
SELECT delivery_no, count(*) AS total_lines, count(*) FILTER (NOT resent) AS new_lines,
       count(*) FILTER (same_content) AS unchanged_lines,
       count(*) FILTER (same_version AND NOT same_content) AS corrected_lines,
       count(*) FILTER (resent AND NOT same_version) AS reissued_lines,
       coalesce(sum(gain), 0)::DECIMAL(38, 2) AS profit_change
FROM compared GROUP BY delivery_no"""
