"""Explicit schemas for every table. The warehouse never relies on schema inference.

Parquet does not enforce ``nullable=False``; the loads validate those columns before writing.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
SILVER_AMOUNT = DecimalType(10, 3)
GOLD_AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(38, 2)

ROW_HASH = "dwh_row_hash"
CREATE_DATE = "dwh_create_date"


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


def schema_of(*fields: StructField) -> StructType:
    return StructType(list(fields))


def required_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]


def text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TEXT]


def max_length(column: str) -> int:
    """Return the maximum length, in characters, of a source or dimension string column."""
    return 200 if column == "product_name" else 50


# Bronze: source file columns, in file order. Dates and amounts are still unparsed strings.

CUSTOMERS = schema_of(
    optional("customer_id", LONG),
    optional("first_name", TEXT),
    optional("last_name", TEXT),
    optional("postal_code", INT),
    optional("city", TEXT),
    optional("country", TEXT),
    optional("score", INT),
)
PRODUCTS = schema_of(
    optional("product_id", LONG),
    optional("product_name", TEXT),
    optional("category", TEXT),
    optional("sub_category", TEXT),
)
ORDERS = schema_of(
    optional("order_id", LONG),
    optional("customer_id", LONG),
    optional("product_id", LONG),
    optional("order_date", TEXT),
    optional("shipping_date", TEXT),
    optional("sales", TEXT),
    optional("quantity", INT),
    optional("discount", TEXT),
    optional("profit", TEXT),
    optional("unit_price", TEXT),
)
BRONZE = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS}
ENTITIES = tuple(BRONZE)

# Silver: cleaned rows with their change-detection hash and the time they were first loaded.

ORDER_IDS = ("order_id", "customer_id", "product_id")
# Change-detection key for order lines. Resends that differ only in dates or amounts are ignored.
LINE_VERSION_KEY = (*ORDER_IDS, "quantity")
ORDER_VALUES = schema_of(
    optional("order_date", DATE),
    optional("shipping_date", DATE),
    optional("gross_sales", SILVER_AMOUNT),
    optional("net_sales", SILVER_AMOUNT),
    optional("quantity", INT),
    optional("discount", SILVER_AMOUNT),
    optional("profit", SILVER_AMOUNT),
    optional("unit_price", SILVER_AMOUNT),
)
_LINEAGE_FIELDS = (required(ROW_HASH, TEXT), required(CREATE_DATE, TIME))
SILVER = {
    "customers": schema_of(*CUSTOMERS, *_LINEAGE_FIELDS),
    "products": schema_of(*PRODUCTS, *_LINEAGE_FIELDS),
    "orders": schema_of(
        *(ORDERS[name] for name in ORDER_IDS), *ORDER_VALUES, *_LINEAGE_FIELDS
    ),
}

# Gold: the star schema.

DIM_CUSTOMERS = schema_of(
    required("customer_key", LONG),
    required("customer_id", LONG),
    required("first_name", TEXT),
    required("last_name", TEXT),
    optional("postal_code", INT),
    optional("city", TEXT),
    optional("country", TEXT),
    optional("score", INT),
)
DIM_PRODUCTS = schema_of(
    required("product_key", LONG),
    required("product_id", LONG),
    required("product_name", TEXT),
    required("category", TEXT),
    required("sub_category", TEXT),
)
FACT_ORDERS = schema_of(
    required("order_id", LONG),
    required("customer_key", LONG),
    required("product_key", LONG),
    required("order_date", DATE),
    optional("shipping_date", DATE),
    required("gross_sales", GOLD_AMOUNT),
    required("net_sales", GOLD_AMOUNT),
    required("quantity", INT),
    required("discount", GOLD_AMOUNT),
    required("profit", GOLD_AMOUNT),
    required("unit_price", GOLD_AMOUNT),
)
FACT_GRAIN = ("order_id", "product_key")
FACT_VALUES = tuple(name for name in FACT_ORDERS.names if name not in FACT_GRAIN)
GOLD = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_orders": FACT_ORDERS,
}

MONTHLY_SALES = schema_of(
    required("order_month", DATE),
    optional("country", TEXT),
    optional("category", TEXT),
    *(required(name, LONG) for name in ("total_lines", "total_quantity")),
    *(
        required(name, TOTAL)
        for name in ("total_gross_sales", "total_net_sales", "total_profit")
    ),
)

# Audit tables. The first column of each table is its primary key.

AUDIT = {
    "etl_job_run": schema_of(
        required("job_run_id", LONG),
        required("job_name", TEXT),
        required("job_scope", TEXT),
        required("start_time", TIME),
        optional("end_time", TIME),
        optional("job_duration_seconds", INT),
        required("job_status", TEXT),
        optional("delivery_no", INT),
    ),
    "etl_step_run": schema_of(
        required("step_run_id", LONG),
        required("job_run_id", LONG),
        required("step_name", TEXT),
        required("load_type", TEXT),
        required("ingest_layer", TEXT),
        required("ingest_table", TEXT),
        required("start_time", TIME),
        optional("end_time", TIME),
        optional("step_duration_seconds", INT),
        required("step_status", TEXT),
        required("source_path", TEXT),
        optional("rows_in_source", LONG),
        optional("rows_to_load", LONG),
        required("rows_updated", LONG),
        required("rows_inserted", LONG),
        required("rows_loaded", LONG),
        optional("rows_diff", LONG),
        optional("rows_in_table", LONG),
    ),
    "etl_data_quality_check": schema_of(
        required("dq_run_id", LONG),
        required("job_run_id", LONG),
        required("step_run_id", LONG),
        required("dq_timestamp", TIME),
        required("dq_layer_name", TEXT),
        required("dq_table_name", TEXT),
        required("dq_check_name", TEXT),
        required("rows_checked", LONG),
        required("rows_failed", LONG),
        required("dq_status", TEXT),
    ),
    "etl_step_run_error_log": schema_of(
        required("error_id", LONG),
        required("job_run_id", LONG),
        required("step_run_id", LONG),
        optional("error_time_stamp", TIME),
        required("step_status", TEXT),
        required("err_procedure", TEXT),
        required("err_number", INT),
        required("err_message", TEXT),
        required("err_line", INT),
    ),
    "etl_job_run_error_log": schema_of(
        required("job_error_id", LONG),
        required("job_run_id", LONG),
        required("error_timestamp", TIME),
        required("job_status", TEXT),
        required("err_procedure", TEXT),
        required("err_message", TEXT),
    ),
}

RUNNING = "RUNNING"
SUCCESSFUL = "SUCCESSFUL"
NO_OPERATION = "NO_OPERATION"
FAILED = "FAILED"
PASSED = "PASSED"
TEST_RUN = "TEST_RUN"
JOB_STATUSES = (RUNNING, SUCCESSFUL, FAILED, TEST_RUN)
STEP_STATUSES = (RUNNING, NO_OPERATION, SUCCESSFUL, FAILED)
LAYERS = ("bronze", "silver", "gold")

# Deliveries stored as tables: a backlog of bronze rows and a line-by-line archive of the files.

DELIVERY_NO = required("delivery_no", INT)
BACKLOG = {
    f"raw_{entity}": schema_of(*schema, DELIVERY_NO)
    for entity, schema in BRONZE.items()
}
FILE_LINES = schema_of(
    required("file_name", TEXT),
    required("line_no", LONG),
    required("entity", TEXT),
    DELIVERY_NO,
    required("line_text", TEXT),
)
QUARANTINED_ORDERS = schema_of(*BACKLOG["raw_orders"], required("reason", TEXT))

TABLES = {**GOLD, **AUDIT, **BACKLOG, "file_lines": FILE_LINES}
