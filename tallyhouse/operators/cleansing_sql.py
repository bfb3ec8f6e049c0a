"""DuckDB SQL subqueries that cleanse pending deliveries, for use in other statements."""

CLEAN_CUSTOMERS = """(
    SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
           postal_code, trim(city, ' ') AS city,
           if(trim(country, ' ') ILIKE 'usa', 'United States', trim(country, ' ')) AS country,
           score, delivery_no
    FROM raw_customers
)"""

CLEAN_PRODUCTS = """(
    SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
           trim(sub_category, ' ') AS sub_category, delivery_no
    FROM raw_products
)"""


def _parse_date_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, ' *[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} *')
                     AND {column} NOT LIKE '%/0000%'
               THEN try_strptime(trim({column}, ' '), '%d/%m/%Y')::DATE END"""


def _parse_amount_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, ' *-?[0-9]+([,.][0-9]+)? *')
               THEN try_cast(replace(trim({column}, ' '), ',', '.') AS DECIMAL(9, 2))::DECIMAL(22, 2)
               END"""


CLEAN_ORDERS = f"""(
    WITH parsed AS (
        SELECT *, {_parse_date_sql("order_date")} AS ordered, {_parse_date_sql("shipping_date")} AS shipped,
               {_parse_amount_sql("sales")} AS s, {_parse_amount_sql("discount")} AS d,
               {_parse_amount_sql("profit")} AS earned, {_parse_amount_sql("unit_price")} AS p
        FROM raw_orders
    ), repaired AS (
        SELECT *,
               CASE WHEN coalesce(p, 0) = 0 THEN s
                    WHEN s > 0 AND coalesce(s = quantity * p, true) THEN s
                    ELSE abs(quantity * p) END AS gross,
               abs(quantity::BIGINT) AS units,
               CASE WHEN coalesce(p, 0) <> 0 THEN abs(p)
                    ELSE ((abs(s * 2000)::BIGINT + units) // nullif(2 * units, 0)) * 0.001
                    END AS price,
               round((1 - d) * gross, 2) AS net,
               list_count([order_date, shipping_date, sales, discount, profit, unit_price])
                   = list_count([ordered, shipped]) + list_count([s, d, earned, p])
                   AND coalesce(greatest(abs(gross), abs(net)), 0) < 10000000 AS converted
        FROM parsed
    )
    SELECT order_id, customer_id, product_id,
           if(converted, ordered, NULL) AS order_date,
           if(converted, shipped, NULL) AS shipping_date,
           if(converted, gross, NULL)::DECIMAL(10, 3) AS gross_sales,
           if(converted, net, NULL)::DECIMAL(10, 3) AS net_sales,
           quantity,
           if(converted, d, NULL)::DECIMAL(10, 3) AS discount,
           if(converted, earned, NULL)::DECIMAL(10, 3) AS profit,
           if(converted, price, NULL)::DECIMAL(10, 3) AS unit_price,
           delivery_no, converted
    FROM repaired
)"""

# True if a cleansed order row is missing a value required by the fact table.
HAS_MISSING_VALUE = """(order_date IS NULL OR gross_sales IS NULL OR net_sales IS NULL OR quantity IS NULL
                  OR discount IS NULL OR profit IS NULL OR unit_price IS NULL)"""
HAS_MISSING_ID = "(order_id IS NULL OR customer_id IS NULL OR product_id IS NULL)"
