"""Breakdowns of sales, profit, price, discount and shipping time by dimension hierarchy."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from tallyhouse.reports.summary import (
    CATEGORY,
    CITY,
    COUNTRY,
    PRODUCT,
    SUB_CATEGORY,
    summarize,
)
from tallyhouse.sources.datasets import Star

YEAR = "order_date_year"
GROSS = "total_gross_sales"
PROFIT = "total_profit"

_VOLUME = ("total_orders", "total_quantity", GROSS, "total_net_sales", PROFIT)
_TERMS = ("profit_margin_pct", "weighted_discount_pct", "avg_days_to_ship")
# Measures for geography and time breakdowns, including distinct customer and product counts.
MARKET_MEASURES = (
    "total_customers_ordered",
    "total_products_ordered",
    *_VOLUME,
    "weighted_avg_price",
    *_TERMS,
)
# Measures for product hierarchy breakdowns, including per-order and per-unit averages.
RANGE_MEASURES = (
    "total_customers_ordered",
    *_VOLUME,
    "avg_quantity_per_order",
    "avg_net_sales_per_order",
    "weighted_avg_price",
    "avg_profit_per_quantity",
    *_TERMS,
)
YEARLY_MEASURES = ("total_customers_ordered", *_VOLUME, "weighted_avg_price", *_TERMS)


@dataclass(frozen=True)
class Breakdown:
    """A grouped report, sorted by the ``leading`` measure descending within each parent group."""

    by: tuple[str, ...]
    measures: tuple[str, ...]
    leading: str

    def of(self, star: Star) -> DataFrame:
        return self.in_order(summarize(star, self.by, self.measures))

    def in_order(self, df: DataFrame) -> DataFrame:
        parent_sort_keys = [
            desc(name) if name == YEAR else asc(name) for name in self.by[:-1]
        ]
        return df.orderBy(*parent_sort_keys, desc(self.leading))


BREAKDOWNS = {
    "magnitude_country": Breakdown(COUNTRY, MARKET_MEASURES, GROSS),
    "magnitude_city": Breakdown(CITY, MARKET_MEASURES, GROSS),
    "magnitude_category": Breakdown(CATEGORY, RANGE_MEASURES, PROFIT),
    "magnitude_subcategory": Breakdown(SUB_CATEGORY, RANGE_MEASURES, PROFIT),
    "magnitude_product": Breakdown(PRODUCT, RANGE_MEASURES, PROFIT),
    "magnitude_year": Breakdown((YEAR,), MARKET_MEASURES, GROSS),
    "magnitude_month": Breakdown((YEAR, "month_name"), MARKET_MEASURES, GROSS),
    "magnitude_category_year": Breakdown((*CATEGORY, YEAR), YEARLY_MEASURES, PROFIT),
    "magnitude_subcategory_year": Breakdown(
        (*SUB_CATEGORY, YEAR), YEARLY_MEASURES, PROFIT
    ),
    "magnitude_product_year": Breakdown((*PRODUCT, YEAR), YEARLY_MEASURES, PROFIT),
}


def magnitude_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales measures by customer country, sorted by gross sales descending."""
    return BREAKDOWNS["magnitude_country"].of(Star(spark, data_dir))


def magnitude_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales measures by city, sorted by gross sales descending within each country."""
    return BREAKDOWNS["magnitude_city"].of(Star(spark, data_dir))


def magnitude_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit, sales and order size by category, sorted by profit descending."""
    return BREAKDOWNS["magnitude_category"].of(Star(spark, data_dir))


def magnitude_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit, sales and order size by sub-category.

    Rows are sorted by profit descending within each category.
    """
    return BREAKDOWNS["magnitude_subcategory"].of(Star(spark, data_dir))


def magnitude_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit, sales and order size by product name.

    Products with the same name within a sub-category are aggregated together.
    """
    return BREAKDOWNS["magnitude_product"].of(Star(spark, data_dir))


def magnitude_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales measures by order year, sorted by gross sales descending."""
    return BREAKDOWNS["magnitude_year"].of(Star(spark, data_dir))


def magnitude_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales measures by month, sorted by year and then gross sales, both descending."""
    return BREAKDOWNS["magnitude_month"].of(Star(spark, data_dir))


def magnitude_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly measures per category, with years sorted by profit descending."""
    return BREAKDOWNS["magnitude_category_year"].of(Star(spark, data_dir))


def magnitude_subcategory_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly measures per sub-category, with years sorted by profit descending."""
    return BREAKDOWNS["magnitude_subcategory_year"].of(Star(spark, data_dir))


def magnitude_product_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly measures per product name, with years sorted by profit descending."""
    return BREAKDOWNS["magnitude_product_year"].of(Star(spark, data_dir))
