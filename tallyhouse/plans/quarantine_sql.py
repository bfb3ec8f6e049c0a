"""DuckDB SQL that computes the quarantine load outcome of each order row."""

from tallyhouse.operators.cleansing_sql import (
    CLEAN_ORDERS,
    HAS_MISSING_ID,
    HAS_MISSING_VALUE,
)

FACT_QUARANTINE_LOAD = f"""
WITH stored AS (
    SELECT order_id, product_id, true AS is_stored
    FROM fact_orders JOIN dim_products USING (product_key)
), judged AS (
    SELECT delivery_no, order_id, customer_id, product_id,
           CASE WHEN {HAS_MISSING_ID} THEN 'NULL_ID'
                WHEN NOT converted THEN 'UNREADABLE'
                WHEN {HAS_MISSING_VALUE} THEN 'NULL_VALUE'
                WHEN customer_id NOT IN (SELECT customer_id FROM dim_customers)
                    THEN 'UNKNOWN_CUSTOMER'
                WHEN product_id NOT IN (SELECT product_id FROM dim_products) THEN 'UNKNOWN_PRODUCT'
                WHEN is_stored THEN 'ALREADY_LOADED' END AS obstacle
    FROM {CLEAN_ORDERS} LEFT JOIN stored USING (order_id, product_id)
)
SELECT delivery_no, order_id, customer_id, product_id,
       coalesce(obstacle, if(row_number() OVER rivals = 1, 'LOADED', 'REPEAT')) AS outcome
FROM judged
WINDOW rivals AS (PARTITION BY order_id, product_id, obstacle ORDER BY delivery_no, customer_id)"""
