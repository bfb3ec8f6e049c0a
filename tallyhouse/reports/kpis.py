"""The twenty business KPIs, available individually or as a combined report."""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from tallyhouse.functions.arithmetic import rounded_percent
from tallyhouse.functions.measures import (
    DAYS_TO_SHIP,
    DISTINCT_COUNTS,
    get_base_measures,
    measure,
    build_unscaled_sums,
)
from tallyhouse.operators.columns import stack
from tallyhouse.operators.distinct import count_distinct_ids
from tallyhouse.sources.datasets import Star

# Display label for each KPI, in report order. The highest and lowest discounts are fractions.
LABELS = {
    "total_gross_sales": "Total Gross Sales",
    "total_net_sales": "Total Net Sales",
    "total_quantity": "Total Quantity",
    "total_orders": "Total Orders",
    "total_profit": "Total Profit",
    "profit_ratio": "Profit Ratio (%)",
    "weighted_avg_price": "Weighted Average Price",
    "highest_selling_price": "Highest Selling Price",
    "lowest_selling_price": "Lowest Selling Price",
    "percent_weighted_discount": "Weighted Discount (%)",
    "highest_discount": "Highest Discount (%)",
    "lowest_discount": "Lowest Discount (%)",
    "avg_days_to_ship": "Avg Days to Ship",
    "highest_days_to_ship": "Highest Shipping Days",
    "lowest_days_to_ship": "Lowest Shipping Days",
    "total_customers": "Total Customers",
    "total_customers_ordered": "Total Customers Ordered",
    "total_products": "Total Products",
    "total_products_ordered": "Total Products Ordered",
    "percent_product_not_ordered": "Products Not Ordered (%)",
}
# KPIs derived from sums, mapped to their measure names in the breakdown reports.
_ADDITIVE_KPI_EXPRS = {
    "total_gross_sales": "total_gross_sales",
    "total_net_sales": "total_net_sales",
    "total_quantity": "total_quantity",
    "total_profit": "total_profit",
    "profit_ratio": "profit_margin_pct",
    "weighted_avg_price": "weighted_avg_price",
    "percent_weighted_discount": "weighted_discount_pct",
    "avg_days_to_ship": "avg_days_to_ship",
}
_MIN_MAX_KPI_EXPRS = {
    f"{prefix}_{name}": f"{agg_func}({expr})"
    for prefix, agg_func in [("highest", "max"), ("lowest", "min")]
    for name, expr in [
        ("selling_price", "unit_price"),
        ("discount", "discount"),
        ("days_to_ship", DAYS_TO_SHIP),
    ]
}


def key_measures(star: Star) -> DataFrame:
    """Return all KPIs as rows of ``measure_name`` and ``measure_value``, in report order."""
    kpis = stack(
        df.selectExpr(
            *(f"double({name}) AS `{LABELS[name]}`" for name in df.columns)
        ).unpivot([], None, "measure_name", "measure_value")
        for df in _compute_kpi_groups(star, LABELS)
    )
    return kpis.orderBy(array_position(lit(list(LABELS.values())), col("measure_name")))


def compute_kpi(star: Star, name: str) -> DataFrame:
    """Compute a single KPI in its native data type, reading only the required columns."""
    return next(_compute_kpi_groups(star, [name])).select(name)


def _compute_kpi_groups(star: Star, names: Collection[str]) -> Iterator[DataFrame]:
    """Yield the requested KPIs as single-row DataFrames, one per table scan."""
    sum_based_kpis = {
        name: _ADDITIVE_KPI_EXPRS[name] for name in names if name in _ADDITIVE_KPI_EXPRS
    }
    min_max_kpis = [name for name in names if name in _MIN_MAX_KPI_EXPRS]
    if sum_based_kpis or min_max_kpis:
        totals = star.fact.agg(
            *build_unscaled_sums(get_base_measures(sum_based_kpis.values())),
            *(F.expr(f"{_MIN_MAX_KPI_EXPRS[name]} AS {name}") for name in min_max_kpis),
        )
        yield totals.select(
            *(
                measure(measure_name).alias(name)
                for name, measure_name in sum_based_kpis.items()
            ),
            *min_max_kpis,
        )

    distinct_counts = {
        name: column for name, column in DISTINCT_COUNTS.items() if name in names
    }
    if "percent_product_not_ordered" in names:
        yield _compute_counts_with_unsold_share(star, distinct_counts)
    elif distinct_counts:
        yield count_distinct_ids(star.fact, [], distinct_counts)

    if "total_customers" in names:
        yield star.customers.agg(count("*").alias("total_customers"))
    if "total_products" in names:
        yield star.products.agg(count("*").alias("total_products"))


def _compute_counts_with_unsold_share(
    star: Star, distinct_counts: Mapping[str, str]
) -> DataFrame:
    """Compute the given distinct counts and the percentage of unsold products in one pass.

    The unsold count is the distinct products in the dimension or fact, minus those in the fact.
    """
    order_lines = star.fact.withColumn("any_product", col("product_key"))
    dim_product_keys = star.products.selectExpr("product_key AS any_product")
    product_counts = {
        "total_products_ordered": "product_key",
        "listed_or_ordered": "any_product",
    }
    unsold_pct = rounded_percent("listed_or_ordered - total_products_ordered", "listed")
    return (
        count_distinct_ids(
            stack([order_lines, dim_product_keys]),
            [],
            {**distinct_counts, **product_counts},
        )
        .withColumn("listed", star.products.agg(count("*")).scalar())
        .select(*distinct_counts, unsold_pct.alias("percent_product_not_ordered"))
    )


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all twenty KPIs as name-value rows."""
    return key_measures(Star(spark, data_dir))


def kpi_total_gross_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales before discounts."""
    return compute_kpi(Star(spark, data_dir), "total_gross_sales")


def kpi_total_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales after discounts."""
    return compute_kpi(Star(spark, data_dir), "total_net_sales")


def kpi_total_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, less those on lines with a negative quantity."""
    return compute_kpi(Star(spark, data_dir), "total_quantity")


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct orders."""
    return compute_kpi(Star(spark, data_dir), "total_orders")


def kpi_total_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit, net of losses."""
    return compute_kpi(Star(spark, data_dir), "total_profit")


def kpi_profit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit as a percentage of gross sales."""
    return compute_kpi(Star(spark, data_dir), "profit_ratio")


def kpi_weighted_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales per unit sold."""
    return compute_kpi(Star(spark, data_dir), "weighted_avg_price")


def kpi_highest_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum unit price across order lines."""
    return compute_kpi(Star(spark, data_dir), "highest_selling_price")


def kpi_lowest_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum unit price across order lines."""
    return compute_kpi(Star(spark, data_dir), "lowest_selling_price")


def kpi_percent_weighted_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total discount as a percentage of gross sales."""
    return compute_kpi(Star(spark, data_dir), "percent_weighted_discount")


def kpi_highest_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum discount across order lines, as a fraction."""
    return compute_kpi(Star(spark, data_dir), "highest_discount")


def kpi_lowest_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum discount across order lines, as a fraction."""
    return compute_kpi(Star(spark, data_dir), "lowest_discount")


def kpi_avg_days_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days to ship across shipped order lines, truncated to whole days."""
    return compute_kpi(Star(spark, data_dir), "avg_days_to_ship")


def kpi_highest_days_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum days to ship across order lines."""
    return compute_kpi(Star(spark, data_dir), "highest_days_to_ship")


def kpi_lowest_days_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum days to ship; negative if a line's ship date precedes its order date."""
    return compute_kpi(Star(spark, data_dir), "lowest_days_to_ship")


def kpi_total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers, including those with no orders."""
    return compute_kpi(Star(spark, data_dir), "total_customers")


def kpi_total_customers_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers with at least one order."""
    return compute_kpi(Star(spark, data_dir), "total_customers_ordered")


def kpi_total_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of products in the product dimension."""
    return compute_kpi(Star(spark, data_dir), "total_products")


def kpi_total_products_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct products ordered."""
    return compute_kpi(Star(spark, data_dir), "total_products_ordered")


def kpi_percent_product_not_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of products that have never been ordered."""
    return compute_kpi(Star(spark, data_dir), "percent_product_not_ordered")
