"""DuckDB SQL for the expected final result of the order file stream."""

from tallyhouse.sources.delimited_sql import VALIDATED_LINES, ORDER_FIELDS

STREAM_ORDER_FILES_INGEST = f"""
SELECT file_name, line_no, delivery_no, {ORDER_FIELDS}
FROM {VALIDATED_LINES} WHERE entity = 'orders' AND reason IS NULL"""
