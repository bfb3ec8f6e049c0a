"""Data quality rules for cleaned data.

A failed critical check blocks the table load. Non-critical failures are recorded as warnings and
the rows are still loaded.
"""

from collections.abc import Iterable

from tallyhouse import schemas
from tallyhouse.operators.checks import Check, RowCheck, UniqueCheck, not_null, one_of

# Accepted values for customer country and product category.
COUNTRIES = ("United States", "Germany", "Italy", "France")
CATEGORIES = ("Office Supplies", "Furniture", "Technology")

# Cleaned order line columns that must be non-null to load the fact table.
REQUIRED_ORDER_COLUMNS = (
    *schemas.ORDER_IDS,
    *(
        name
        for name in schemas.ORDER_VALUES.names
        if not schemas.FACT_ORDERS[name].nullable
    ),
)


def _build_primary_key_checks(key_column: str) -> list[Check]:
    return [
        not_null("PK_NULL", [key_column]),
        UniqueCheck("PK_DUPLICATE", [key_column]),
    ]


def _build_plausibility_check(column: str, blamed_if: str = "true") -> Check:
    """Build a check that the column is positive and gross sales equal quantity times unit price.

    A sales mismatch only fails this column's check when the ``blamed_if`` predicate is true.
    """
    mismatch = f"gross_sales != quantity * unit_price AND {blamed_if}"
    return RowCheck(
        f"INVALID_{column.upper()}", f"({column} > 0) IS NOT TRUE OR ({mismatch})"
    )


def _build_constraint_checks(
    required_columns: Iterable[str], *key_columns: str
) -> list[Check]:
    return [not_null("NOT_NULL", required_columns), UniqueCheck("UNIQUE", key_columns)]


# Order lines are identified by their non-null IDs, so duplicates are detected even when an ID is
# missing. The key is the number of null IDs followed by the non-null IDs, padded with zeros.
_NON_NULL_ID_EXPRS = (
    "int(order_id IS NULL) + int(product_id IS NULL)",
    "coalesce(order_id, product_id, 0)",
    "if(order_id IS NULL, 0, ifnull(product_id, 0))",
)

# Data quality checks for each entity's cleaned rows. A null country or category passes.
CHECKS = {
    "customers": [
        *_build_primary_key_checks("customer_id"),
        one_of("INVALID_COUNTRY", "country", COUNTRIES, any_case=True),
        RowCheck("INVALID_SCORE", "(score >= 0) IS NOT TRUE"),
    ],
    "products": [
        *_build_primary_key_checks("product_id"),
        one_of("INVALID_CATEGORY", "category", CATEGORIES, any_case=True),
    ],
    "orders": [
        UniqueCheck("UNQ_ORDER_ID_PRODUCT_ID", _NON_NULL_ID_EXPRS),
        *(not_null(f"{name.upper()}_NULL", [name]) for name in schemas.ORDER_IDS),
        _build_plausibility_check("gross_sales"),
        _build_plausibility_check("quantity", blamed_if="unit_price != 0"),
        _build_plausibility_check("unit_price", blamed_if="quantity != 0"),
        RowCheck("INVALID_PROFIT", "profit >= net_sales"),
    ],
}

# Star schema constraints for each entity's cleaned rows, before surrogate keys are assigned.
CONSTRAINTS = {
    "customers": _build_constraint_checks(
        schemas.required_columns(schemas.DIM_CUSTOMERS)[1:], "customer_id"
    ),
    "products": _build_constraint_checks(
        schemas.required_columns(schemas.DIM_PRODUCTS)[1:], "product_id"
    ),
    "orders": _build_constraint_checks(
        REQUIRED_ORDER_COLUMNS, "order_id", "product_id"
    ),
}

# Foreign key checks for the fact table, run on order lines after the surrogate key lookup.
FOREIGN_KEYS = [
    RowCheck(
        "CUSTOMER_FK", "customer_id IS NOT NULL AND customer_key IS NULL", critical=True
    ),
    RowCheck(
        "PRODUCT_FK", "product_id IS NOT NULL AND product_key IS NULL", critical=True
    ),
]
