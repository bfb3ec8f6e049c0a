"""DuckDB SQL equivalent of the fact corrections merge."""

from tallyhouse.operators.cleansing_sql import (
    CLEAN_ORDERS,
    HAS_MISSING_ID,
    HAS_MISSING_VALUE,
)

FACT_CORRECTIONS_MERGE = f"""
WITH candidates AS (
    SELECT order_id, customer_key, product_key, order_date, shipping_date,
           gross_sales::DECIMAL(10, 2) AS gross_sales, net_sales::DECIMAL(10, 2) AS net_sales,
           quantity, discount::DECIMAL(10, 2) AS discount, profit::DECIMAL(10, 2) AS profit,
           round(unit_price, 2)::DECIMAL(10, 2) AS unit_price, delivery_no
    FROM {CLEAN_ORDERS} JOIN dim_customers USING (customer_id) JOIN dim_products USING (product_id)
    WHERE NOT {HAS_MISSING_ID} AND NOT {HAS_MISSING_VALUE}
), winners AS (
    SELECT * EXCLUDE (delivery_no) FROM candidates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, product_key
        ORDER BY delivery_no DESC, customer_key DESC, order_date DESC,
                 shipping_date DESC NULLS LAST, gross_sales DESC, net_sales DESC, quantity DESC,
                 discount DESC, profit DESC, unit_price DESC)
), changed AS (FROM winners EXCEPT FROM fact_orders)
SELECT *, 'KEPT' AS merge_action FROM fact_orders ANTI JOIN changed USING (order_id, product_key)
UNION ALL
SELECT *, 'UPDATED' FROM changed SEMI JOIN fact_orders USING (order_id, product_key)
UNION ALL
SELECT *, 'INSERTED' FROM changed ANTI JOIN fact_orders USING (order_id, product_key)"""
