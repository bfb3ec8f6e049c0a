"""DuckDB SQL for the report pack manifest. Every report's control totals match the fact table."""

from tallyhouse.reports import kpis_sql, magnitude_sql

_REPORTS = {
    "kpi_report": kpis_sql.KPI_REPORT,
    "magnitude_country": magnitude_sql.MAGNITUDE_COUNTRY,
    "magnitude_city": magnitude_sql.MAGNITUDE_CITY,
    "magnitude_category": magnitude_sql.MAGNITUDE_CATEGORY,
    "magnitude_subcategory": magnitude_sql.MAGNITUDE_SUBCATEGORY,
    "magnitude_product": magnitude_sql.MAGNITUDE_PRODUCT,
    "magnitude_year": magnitude_sql.MAGNITUDE_YEAR,
    "magnitude_month": magnitude_sql.MAGNITUDE_MONTH,
    "magnitude_category_year": magnitude_sql.MAGNITUDE_CATEGORY_YEAR,
    "magnitude_subcategory_year": magnitude_sql.MAGNITUDE_SUBCATEGORY_YEAR,
    "magnitude_product_year": magnitude_sql.MAGNITUDE_PRODUCT_YEAR,
}

REPORT_PACK_PUBLISH = " UNION ALL ".join(f"""
    SELECT '{name}' AS report_name, (SELECT count(*) FROM ({query})) AS row_count,
           sum(gross_sales) AS total_gross_sales, sum(profit) AS total_profit
    FROM fact_orders""" for name, query in _REPORTS.items())
