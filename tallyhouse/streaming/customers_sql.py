"""DuckDB SQL for the expected final result of the customer stream."""

from tallyhouse.operators.cleansing_sql import CLEAN_CUSTOMERS

STREAM_CUSTOMERS_UPSERT = f"""
SELECT * FROM {CLEAN_CUSTOMERS}
WHERE customer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY delivery_no DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
             postal_code DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
             score DESC NULLS LAST)"""
