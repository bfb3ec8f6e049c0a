"""The warehouse integrity check in DuckDB SQL."""


def _build_rule_check(table: str, column: str, rule: str, violation_expr: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
           count(*) AS rows_checked, count(*) FILTER (offends) AS rows_failed
    FROM (SELECT {violation_expr} AS offends FROM {table})"""


def _build_foreign_key_check(table: str, key: str, parent: str) -> str:
    return _build_rule_check(
        table, key, "FOREIGN_KEY", f"{key} NOT IN (SELECT {key} FROM {parent})"
    )


def _build_allowed_values_check(table: str, column: str, *values: str) -> str:
    return _build_rule_check(
        table, column, "ALLOWED_VALUE", f"{column} NOT IN {values}"
    )


def _build_max_length_check(table: str, column: str, max_length: int = 50) -> str:
    return _build_rule_check(
        table, column, "MAX_LENGTH", f"length({column}) > {max_length}"
    )


WAREHOUSE_INTEGRITY_CHECK = " UNION ALL ".join(
    [
        _build_foreign_key_check("fact_orders", "customer_key", "dim_customers"),
        _build_foreign_key_check("fact_orders", "product_key", "dim_products"),
        _build_foreign_key_check("etl_step_run", "job_run_id", "etl_job_run"),
        _build_foreign_key_check("etl_data_quality_check", "job_run_id", "etl_job_run"),
        _build_foreign_key_check("etl_step_run_error_log", "job_run_id", "etl_job_run"),
        _build_foreign_key_check("etl_job_run_error_log", "job_run_id", "etl_job_run"),
        _build_foreign_key_check(
            "etl_data_quality_check", "step_run_id", "etl_step_run"
        ),
        _build_foreign_key_check(
            "etl_step_run_error_log", "step_run_id", "etl_step_run"
        ),
        _build_allowed_values_check(
            "etl_job_run", "job_status", "RUNNING", "SUCCESSFUL", "FAILED", "TEST_RUN"
        ),
        _build_allowed_values_check(
            "etl_step_run",
            "step_status",
            "RUNNING",
            "NO_OPERATION",
            "SUCCESSFUL",
            "FAILED",
        ),
        _build_allowed_values_check(
            "etl_step_run", "ingest_layer", "bronze", "silver", "gold"
        ),
        _build_max_length_check("dim_customers", "first_name"),
        _build_max_length_check("dim_customers", "last_name"),
        _build_max_length_check("dim_customers", "city"),
        _build_max_length_check("dim_customers", "country"),
        _build_max_length_check("dim_products", "product_name", 200),
        _build_max_length_check("dim_products", "category"),
        _build_max_length_check("dim_products", "sub_category"),
    ]
)
