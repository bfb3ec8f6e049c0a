"""Reusable DuckDB SQL fragments for parsing and validating archived file lines."""

# The integer type or maximum string length of each field, by entity.
_ENTITY_FIELD_TYPES = """(VALUES
    ('customers', ['bigint', '50', '50', 'int', '50', '50', 'int']),
    ('products', ['bigint', '200', '50', '50']),
    ('orders', ['bigint', 'bigint', 'bigint', '50', '50', '50', 'int', '50', '50', '50'])
) AS layouts(entity, layout)"""

VALIDATED_LINES = f"""(
    WITH split AS (
        SELECT *, [nullif(field, '') FOR field IN string_split(line_text, ';')] AS fields
        FROM file_lines JOIN {_ENTITY_FIELD_TYPES} USING (entity)
        WHERE line_no <> 1
    )
    SELECT file_name, line_no, entity, delivery_no, line_text, fields,
           CASE WHEN len(fields) <> len(layout) THEN 'FIELD_COUNT'
                WHEN bool_or(kind LIKE '%int' AND NOT regexp_full_match(field, '-?[0-9]+')
                             OR field IS NOT NULL AND
                                (kind = 'int' AND try_cast(field AS INTEGER) IS NULL
                                 OR kind = 'bigint' AND try_cast(field AS BIGINT) IS NULL))
                     THEN 'BAD_INTEGER'
                WHEN bool_or(length(field) > try_cast(kind AS INTEGER)) THEN 'TOO_LONG'
           END AS reason
    FROM (SELECT *, unnest(fields) AS field, unnest(layout) AS kind FROM split)
    GROUP BY file_name, line_no, entity, delivery_no, line_text, fields, layout
)"""

CUSTOMER_FIELDS = """
    fields[1]::BIGINT AS customer_id, fields[2] AS first_name, fields[3] AS last_name,
    fields[4]::INTEGER AS postal_code, fields[5] AS city, fields[6] AS country,
    fields[7]::INTEGER AS score"""

PRODUCT_FIELDS = """
    fields[1]::BIGINT AS product_id, fields[2] AS product_name, fields[3] AS category,
    fields[4] AS sub_category"""

ORDER_FIELDS = """
    fields[1]::BIGINT AS order_id, fields[2]::BIGINT AS customer_id,
    fields[3]::BIGINT AS product_id, fields[4] AS order_date, fields[5] AS shipping_date,
    fields[6] AS sales, fields[7]::INTEGER AS quantity, fields[8] AS discount,
    fields[9] AS profit, fields[10] AS unit_price"""
