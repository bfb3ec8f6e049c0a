from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import isnull

from tallyhouse.operators.checks import run_checks
from tallyhouse.operators.cleansing import cleanse_customers, cleanse_orders
from tallyhouse.quality import rules
from tallyhouse.schemas import BACKLOG, CUSTOMERS, ORDER_VALUES, ORDERS
from tests.load_model import clean_row
from tests.support import make_df, collect_sorted_rows

MISMATCH = "GROSS_SALES QUANTITY UNIT_PRICE"

# Raw (sales, quantity, discount, profit, price), expected silver (gross, net, price), and warnings.
REPAIR_CASES = {
    "clean": (("20,00", 2, "0,10", "3,00", "10,00"), ("20", "18", "10"), ""),
    "missing sales": ((None, 2, "0", "1", "10"), ("20", "20", "10"), ""),
    "negative sales": (("-20", 2, "0", "1", "10"), ("20", "20", "10"), ""),
    "wrong sales": (("25", 2, "0", "1", "10"), ("20", "20", "10"), ""),
    "negative price": (("20", 2, "0", "1", "-10"), ("20", "20", "10"), ""),
    "zero price": (("20", 2, "0", "1", "0"), ("20", "20", "10"), ""),
    "inexact price": (("10", 3, "0", "1", None), ("10", "10", "3.333"), MISMATCH),
    "price rounded up": (
        ("11,05", 11, "0", "1", None),
        ("11.05", "11.05", "1.005"),
        MISMATCH,
    ),
    "refund, no price": (
        ("-20", 2, "0", "1", None),
        ("-20", "-20", "10"),
        f"{MISMATCH} PROFIT",
    ),
    "both missing": (
        (None, 2, "0", "1", None),
        (None, None, None),
        "GROSS_SALES UNIT_PRICE",
    ),
    "zero quantity": (
        ("20", 0, "0", "1", "10"),
        ("0", "0", "10"),
        "GROSS_SALES QUANTITY PROFIT",
    ),
    "both zero": (("20", 0, "0", "1", "0"), ("20", "20", None), "QUANTITY UNIT_PRICE"),
    "negative quantity": (("20", -2, "0", "1", "10"), ("20", "20", "10"), MISMATCH),
    "missing quantity": (("20", None, "0", "1", "10"), ("20", "20", "10"), "QUANTITY"),
    "rounded on parsing": (
        ("2,01", 2, "0,125", "1", "1,005"),
        ("2.02", "1.76", "1.01"),
        "",
    ),
    "profit equals net": (("20", 2, "0,5", "10", "10"), ("20", "10", "10"), "PROFIT"),
    "missing discount": (("20", 2, None, "1", "10"), ("20", None, "10"), ""),
}


def make_order_rows(spark, amounts):
    """Build one order row per set of amounts, each with its own delivery number."""
    rows = [
        (1, 1, 1, "3/2/2020", None, *raw, delivery_no)
        for delivery_no, raw in enumerate(amounts)
    ]
    return make_df(spark, rows, BACKLOG["raw_orders"])


@pytest.fixture(scope="module")
def repaired(spark):
    cleansed_df = cleanse_orders(
        make_order_rows(spark, [raw for raw, _, _ in REPAIR_CASES.values()])
    )
    failed_checks_df = run_checks(
        cleansed_df, rules.CHECKS["orders"], ["delivery_no"]
    ).filter("rows_failed > 0")
    return {
        row.delivery_no: row for row in cleansed_df.collect()
    }, failed_checks_df.collect()


@pytest.mark.parametrize("case", REPAIR_CASES)
def test_repairs_order_amounts_and_reports_warnings(repaired, case):
    (rows_by_delivery, failed_checks), delivery_no = repaired, list(REPAIR_CASES).index(
        case
    )
    _, amounts, warnings = REPAIR_CASES[case]
    row = rows_by_delivery[delivery_no]
    assert row.converted
    assert [row.gross_sales, row.net_sales, row.unit_price] == [
        a and Decimal(a) for a in amounts
    ]
    actual = {
        check.dq_check_name
        for check in failed_checks
        if check.delivery_no == delivery_no
    }
    assert actual == {f"INVALID_{name}" for name in warnings.split()}


def test_parse_failure_or_overflow_nulls_all_dates_and_amounts(spark):
    # Synthetic amounts that are malformed or out of range.
    invalid_amounts = [
        ("20", 2, "0", "1", "n/a"),
        ("1.234,56", 2, "0", "1", "10"),
        ("20", 2, "0", "10000000", "10"),
        ("20", 2**31 - 1, "0", "1", "9999999"),
        ("9000000", 1, "-1", "1", None),
    ]
    cleansed_df = cleanse_orders(make_order_rows(spark, invalid_amounts))
    expected_row = (1, 1, 1, *[None] * 7, False)
    assert collect_sorted_rows(
        cleansed_df.drop("quantity", "delivery_no").distinct()
    ) == [expected_row]
    assert cleansed_df.filter(isnull("quantity")).isEmpty()


def generate_fuzzed_order(rng, order_id):
    """Generate a synthetic order row whose string fields are occasionally corrupted or null."""

    def maybe_corrupt(text):
        if rng.random() < 0.9:
            return text if rng.random() < 0.95 else None
        pos = rng.randint(0, len(text))
        return (
            text[:pos]
            + rng.choice(["", *"0 /,.-+e\t"])
            + text[pos + rng.randint(0, 1) :]
        )

    def random_date():
        return maybe_corrupt(
            f"{rng.randint(1, 31)}/{rng.randint(1, 12):02}/{rng.randint(1, 2400):04}"
        )

    def random_amount(max_digits):
        integer_part = rng.randrange(10 ** rng.randint(0, max_digits))
        return maybe_corrupt(
            f"{rng.choice(['', '', '-'])}{integer_part},{rng.choice([0, 5, 125, 995, '004'])}"
        )

    quantity = rng.choice([None, 0, -3, 1, 7, 16, 2**31 - 1])
    return (
        order_id,
        1,
        1,
        random_date(),
        random_date(),
        random_amount(7),
        quantity,
        random_amount(1),
        random_amount(7),
        random_amount(6),
    )


def test_fuzzed_orders_match_reference_implementation(spark):
    rng = Random(4)
    raw_rows = [generate_fuzzed_order(rng, order_id) for order_id in range(5000)]
    cleansed = cleanse_orders(make_df(spark, raw_rows, ORDERS)).collect()
    assert 1500 < sum(row.converted for row in cleansed) < 4000
    for row in cleansed:
        bronze = dict(zip(ORDERS.names, raw_rows[row.order_id]))
        if row.converted:
            expected = clean_row("orders", bronze)
            assert all(
                row[name] == expected[name] for name in ORDER_VALUES.names
            ), bronze
        else:
            with pytest.raises(ValueError):
                clean_row("orders", bronze)


def test_uniqueness_check_counts_null_key_collisions_as_duplicates(spark):
    ids = [(1, 1, None), (None, 1, 1), (None, 1, None), (None, 1, None), (1, 1, 1)]
    results = run_checks(
        cleanse_orders(make_df(spark, ids, ORDERS)), rules.CHECKS["orders"]
    )
    assert dict(
        collect_sorted_rows(results.filter("critical"), "dq_check_name", "rows_failed")
    ) == {
        "UNQ_ORDER_ID_PRODUCT_ID": 2,
        "ORDER_ID_NULL": 3,
        "CUSTOMER_ID_NULL": 0,
        "PRODUCT_ID_NULL": 3,
    }


def test_trims_only_spaces_from_customers_before_validation(spark):
    raw_rows = [
        {"customer_id": 1, "first_name": "  Ada ", "country": " usa ", "score": None},
        {"customer_id": 1, "first_name": "\tAda\xa0", "country": "U.S.A.", "score": -1},
        {"customer_id": 1, "first_name": " ", "country": None, "score": 0},
        {"customer_id": None, "country": "ITALY", "score": 5},
    ]
    cleansed_df = cleanse_customers(make_df(spark, raw_rows, CUSTOMERS))
    assert collect_sorted_rows(cleansed_df, "first_name", "country") == [
        (None, "ITALY"),
        ("", None),
        ("\tAda\xa0", "U.S.A."),
        ("Ada", "United States"),
    ]
    assert collect_sorted_rows(run_checks(cleansed_df, rules.CHECKS["customers"])) == [
        ("INVALID_COUNTRY", False, 4, 1, "FAILED"),
        ("INVALID_SCORE", False, 4, 2, "FAILED"),
        ("PK_DUPLICATE", True, 4, 2, "FAILED"),
        ("PK_NULL", True, 4, 1, "FAILED"),
    ]
