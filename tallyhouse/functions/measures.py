"""Shared definitions of the business measures over the fact table.

Sums are additive across any grouping, so they can be pre-aggregated before a join and rolled up
after it. Distinct counts are non-additive. Ratios are computed last, from final sums and counts.

Amounts are summed as integer cents, which is as exact as summing decimals and several times faster.
Totals up to 9e16 are supported; larger ones raise an overflow error, with or without ANSI mode.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.arithmetic import (
    rounded_percent,
    rounded_ratio,
    whole_quotient,
)


@dataclass(frozen=True)
class Sum:
    """An additive measure: the SQL for each row's unscaled integer value, and its decimal scale."""

    term: str
    decimals: int = 0

    def value_of(self, unscaled: str) -> str:
        if not self.decimals:
            return unscaled
        scale_factor = f"{0.1**self.decimals:.{self.decimals}f}"
        return f"CAST({unscaled} * {scale_factor} AS DECIMAL(38, {self.decimals}))"


@dataclass(frozen=True)
class Ratio:
    """A derived measure: the total of one or more sums, divided by another sum or a count."""

    divide: Callable[[str, str], Column]
    dividends: tuple[str, ...]
    divisor: str


def cents(amount: str) -> str:
    """Build SQL converting an amount to integer cents. A double preserves all ten of its digits."""
    return f"bigint(rint(double({amount}) * 100))"


# Null for an unshipped line, negative if the shipping date precedes the order.
DAYS_TO_SHIP = "datediff(shipping_date, order_date)"

# Calendar attributes of an order line. A month name lookup is much cheaper than date formatting.
PERIODS = {
    "order_date_year": "year(order_date)",
    "month_start": "trunc(order_date, 'month')",
    "month_name": """elt(month(order_date), 'January', 'February', 'March', 'April', 'May', 'June',
                         'July', 'August', 'September', 'October', 'November', 'December')""",
}

# Maps each distinct-count measure to the fact column it counts.
DISTINCT_COUNTS = {
    "total_customers_ordered": "customer_key",
    "total_products_ordered": "product_key",
    "total_orders": "order_id",
}

SUMS = {
    "total_lines": Sum("1"),
    "total_quantity": Sum("quantity"),
    "total_gross_sales": Sum(cents("gross_sales"), 2),
    "total_net_sales": Sum(cents("net_sales"), 2),
    "total_profit": Sum(cents("profit"), 2),
    # The discount amount is split because a single sum would lose two more digits to its scale.
    "discount_on_units": Sum(
        f"({cents('gross_sales')} div 100) * {cents('discount')}", 2
    ),
    "discount_on_cents": Sum(
        f"({cents('gross_sales')} % 100) * {cents('discount')}", 4
    ),
    "total_days_to_ship": Sum(DAYS_TO_SHIP),
    "shipped_lines": Sum("int(shipping_date IS NOT NULL)"),
}

RATIOS = {
    "avg_quantity_per_order": Ratio(
        whole_quotient, ("total_quantity",), "total_orders"
    ),
    "avg_net_sales_per_order": Ratio(
        rounded_ratio, ("total_net_sales",), "total_orders"
    ),
    "weighted_avg_price": Ratio(
        rounded_ratio, ("total_gross_sales",), "total_quantity"
    ),
    "avg_profit_per_quantity": Ratio(
        rounded_ratio, ("total_profit",), "total_quantity"
    ),
    "profit_margin_pct": Ratio(rounded_percent, ("total_profit",), "total_gross_sales"),
    "weighted_discount_pct": Ratio(
        rounded_percent, ("discount_on_units", "discount_on_cents"), "total_gross_sales"
    ),
    "avg_days_to_ship": Ratio(whole_quotient, ("total_days_to_ship",), "shipped_lines"),
}


def get_base_measures(measures: Iterable[str]) -> list[str]:
    """Return the sums and distinct counts that the measures depend on, without duplicates."""
    names = []
    for name in measures:
        names += (
            [*RATIOS[name].dividends, RATIOS[name].divisor]
            if name in RATIOS
            else [name]
        )
    return list(dict.fromkeys(names))


def build_unscaled_sums(names: Iterable[str]) -> list[Column]:
    """Build ``agg`` expressions for the sums as unscaled integers. ``measure`` scales them."""
    return [expr(f"{checked_sum(SUMS[name].term)} AS {name}") for name in names]


def build_rollup_sums(names: Iterable[str]) -> list[Column]:
    """Build ``agg`` expressions that roll up pre-aggregated unscaled sums."""
    return [expr(f"{checked_sum(name)} AS {name}") for name in names]


def checked_sum(term: str) -> str:
    """Build SQL for an integer sum that raises on overflow instead of wrapping around."""
    if SparkSession.active().conf.get("spark.sql.ansi.enabled").lower() == "true":
        return f"sum({term})"
    overflow = "raise_error('ARITHMETIC_OVERFLOW: a total does not fit 64 bits')"
    return f"if(try_sum({term}) IS NULL AND count({term}) > 0, {overflow}, try_sum({term}))"


def measure(name: str) -> Column:
    """Compute a measure from unscaled sums and distinct counts, aliased as ``name``."""
    if name not in RATIOS:
        return expr(f"{_base_measure_sql(name)} AS {name}")
    ratio = RATIOS[name]
    dividend = " + ".join(map(_base_measure_sql, ratio.dividends))
    return ratio.divide(dividend, _base_measure_sql(ratio.divisor)).alias(name)


def build_scaled_sums(*names: str) -> list[Column]:
    """Build ``agg`` expressions for the sums with their decimal scale applied."""
    return [
        expr(SUMS[name].value_of(checked_sum(SUMS[name].term))).alias(name)
        for name in names
    ]


def _base_measure_sql(name: str) -> str:
    return SUMS[name].value_of(name) if name in SUMS else name
