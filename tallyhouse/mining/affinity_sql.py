"""Brute-force DuckDB SQL for product pairs and affinity groups. Suitable for small tables only."""

BASKET_PRODUCT_PAIRS = """
WITH lines AS (
    SELECT order_id, product_key, count(*) OVER (PARTITION BY product_key) AS orders
    FROM fact_orders
)
SELECT a.product_key AS product_key_a, b.product_key AS product_key_b,
       count(*) AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM lines) / (a.orders * b.orders) AS lift
FROM lines AS a JOIN lines AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING count(*) >= 3"""

PRODUCT_AFFINITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([product_key_a, product_key_b]) AS product_key,
           unnest([product_key_b, product_key_a]) AS partner
    FROM ({BASKET_PRODUCT_PAIRS})
    WHERE 20 * orders_together >= orders_a AND 20 * orders_together >= orders_b
), reached(product_key, origin) AS (
    SELECT product_key, product_key FROM fact_orders
    UNION
    SELECT partner, origin FROM reached JOIN links USING (product_key) WHERE origin < partner
)
SELECT product_key, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_key"""
