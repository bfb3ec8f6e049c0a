"""Expected results of the bronze loads in DuckDB SQL.

Silver and gold depend on the outcome of every earlier delivery, so the tests replay those layers
row by row instead.
"""

from tallyhouse.sources.delimited_sql import (
    CUSTOMER_FIELDS,
    VALIDATED_LINES,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
)

_ACCEPTED_DELIVERIES_CTE = f"""
WITH judged AS {VALIDATED_LINES}, accepted AS (
    SELECT entity, delivery_no, count(*) FILTER (line_no <> 1) AS lines
    FROM file_lines ANTI JOIN (FROM judged WHERE reason IS NOT NULL) USING (entity, delivery_no)
    GROUP BY entity, delivery_no
)"""


def _build_last_accepted_query(entity: str, fields: str) -> str:
    return f"""{_ACCEPTED_DELIVERIES_CTE}
    SELECT {fields} FROM judged
    WHERE entity = '{entity}'
      AND delivery_no = (SELECT max(delivery_no) FROM accepted WHERE entity = '{entity}')"""


BRONZE_CUSTOMERS_LOAD = _build_last_accepted_query("customers", CUSTOMER_FIELDS)
BRONZE_PRODUCTS_LOAD = _build_last_accepted_query("products", PRODUCT_FIELDS)
BRONZE_ORDERS_LOAD = _build_last_accepted_query("orders", ORDER_FIELDS)

BRONZE_LAYER_JOB = f"""{_ACCEPTED_DELIVERIES_CTE}, steps AS (
    SELECT DISTINCT delivery_no, unnest(['customers', 'products', 'orders']) AS entity
    FROM file_lines
)
SELECT delivery_no, entity AS ingest_table,
       if(lines IS NULL, 'FAILED', 'SUCCESSFUL') AS step_status, coalesce(lines, 0) AS rows_loaded,
       coalesce(last_value(lines IGNORE NULLS) OVER (PARTITION BY entity ORDER BY delivery_no), 0)
           AS rows_in_table
FROM steps LEFT JOIN accepted USING (entity, delivery_no)"""
