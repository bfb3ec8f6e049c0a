"""Bronze-to-silver cleansing. All transformations are row-level and work in batch and streaming."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, trim

from tallyhouse.functions.logic import all_of
from tallyhouse.functions.parsing import parse_amount, parse_date
from tallyhouse.functions.text import standardize_spelling
from tallyhouse.operators.columns import with_columns_once
from tallyhouse.schemas import ORDER_IDS, ORDER_VALUES, ORDERS, text_columns

# Maps source country spellings to the canonical names used in the warehouse.
COUNTRY_NAMES = {"USA": "United States"}
# Silver amounts allow seven digits before the decimal point.
AMOUNT_LIMIT = 10_000_000

_PARSERS = {
    "order_date": parse_date,
    "shipping_date": parse_date,
    "sales": parse_amount,
    "discount": parse_amount,
    "profit": parse_amount,
    "unit_price": parse_amount,
}


def trim_text(df: DataFrame) -> DataFrame:
    """Trim surrounding spaces from all string columns, preserving case and other whitespace."""
    return df.withColumns({name: trim(name) for name in text_columns(df.schema)})


def standardize_values(
    df: DataFrame, column: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace the listed spellings with their canonical values, matching case-insensitively."""
    canonical_value = standardize_spelling(col(column), replacements)
    return df.withColumn(column, coalesce(canonical_value, column))


def parse_orders(orders: DataFrame) -> DataFrame:
    """Parse dates and amounts, setting ``readable`` to true if all non-null values parsed."""
    parsed_df = with_columns_once(
        orders.withColumnsRenamed({name: f"_{name}_text" for name in _PARSERS}),
        {name: parse(f"_{name}_text") for name, parse in _PARSERS.items()},
    )
    all_parsed = all_of(
        f"_{name}_text IS NULL OR {name} IS NOT NULL" for name in _PARSERS
    )
    return parsed_df.selectExpr(*orders.columns, f"{all_parsed} AS readable")


def repair_amounts(parsed_df: DataFrame) -> DataFrame:
    """Reconcile ``gross_sales`` with ``unit_price`` and derive ``net_sales``.

    A non-zero price takes precedence, ignoring its sign, and sales are recomputed from it. If the
    quantity is null, positive sales are kept. A zero or null price is derived from sales instead.
    """
    sales_from_price = (
        "coalesce(abs(quantity * unit_price), if(sales > 0, sales, NULL))"
    )
    implied_price = "round(try_divide(sales, quantity), 3)"
    # Use a single projection so that both expressions read the original source values.
    repaired_df = parsed_df.withColumns(
        {
            "gross_sales": expr(f"if(unit_price != 0, {sales_from_price}, sales)"),
            "unit_price": expr(
                f"abs(if(unit_price != 0, unit_price, {implied_price}))"
            ),
        }
    )
    return repaired_df.withColumn(
        "net_sales", expr("round((1 - discount) * gross_sales, 2)")
    )


def cleanse_customers(customers: DataFrame) -> DataFrame:
    """Trim string columns and standardize country names."""
    return standardize_values(trim_text(customers), "country", COUNTRY_NAMES)


def cleanse_products(products: DataFrame) -> DataFrame:
    """Trim string columns."""
    return trim_text(products)


def cleanse_orders(orders: DataFrame) -> DataFrame:
    """Parse dates and amounts, reconcile sales with price, and derive net sales.

    All rows are preserved, as are columns outside the bronze schema. If a value fails to parse or
    an amount overflows its silver type, ``converted`` is false and all dates and amounts are null.
    """
    extra_cols = [name for name in orders.columns if name not in ORDERS.names]
    has_overflow = (
        f"greatest(abs(double(gross_sales)), abs(double(net_sales))) >= {AMOUNT_LIMIT}"
    )
    flagged_df = repair_amounts(parse_orders(orders)).withColumn(
        "converted", expr(f"readable AND ({has_overflow}) IS NOT TRUE")
    )
    cast_exprs = {
        field.name: expr(
            f"if(converted, {field.name}, NULL)::{field.dataType.simpleString()}"
        )
        for field in ORDER_VALUES
        if field.name != "quantity"
    }
    return with_columns_once(
        flagged_df, cast_exprs | {"converted": col("converted")}
    ).selectExpr(*ORDER_IDS, *ORDER_VALUES.names, *extra_cols, "converted")


CLEANSERS = {
    "customers": cleanse_customers,
    "products": cleanse_products,
    "orders": cleanse_orders,
}
