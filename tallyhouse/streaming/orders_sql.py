"""DuckDB SQL for the expected final results of the order streams."""

from tallyhouse.operators.cleansing_sql import HAS_MISSING_ID

STREAM_ORDER_LINES_APPEND = f"""
SELECT DISTINCT order_id, customer_id, product_id, quantity,
       sha256(concat(order_id, '|', customer_id, '|', product_id, '|', quantity)) AS dwh_row_hash
FROM raw_orders WHERE NOT {HAS_MISSING_ID}"""

STREAM_ORDERS_AWAIT_CUSTOMER = f"""
WITH lines AS (
    SELECT order_id, customer_id, product_id, min(delivery_no) AS first_delivery
    FROM raw_orders WHERE NOT {HAS_MISSING_ID} GROUP BY ALL
), listings AS (SELECT customer_id, min(delivery_no) AS listed FROM raw_customers GROUP BY ALL)
SELECT lines.*,
       CASE WHEN customer_key IS NOT NULL OR listed <= first_delivery THEN 'READY'
            WHEN listed IS NULL THEN 'HELD' ELSE 'WAITED' END AS status,
       if(status = 'READY', first_delivery, listed) AS released_delivery
FROM lines LEFT JOIN listings USING (customer_id) LEFT JOIN dim_customers USING (customer_id)"""
