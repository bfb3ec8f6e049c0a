from datetime import date
from decimal import Decimal
from fractions import Fraction
from hashlib import sha256
from random import Random

import pytest
from pyspark.errors import PySparkException

from tallyhouse.functions.arithmetic import (
    exact_quotient,
    percent,
    rounded_ratio,
    whole_quotient,
)
from tallyhouse.functions.measures import build_rollup_sums
from tallyhouse.functions.parsing import parse_amount, parse_date, parse_integer
from tallyhouse.functions.text import row_hash
from tallyhouse.schemas import INT
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def converted(request, spark, settings):
    """Yield a function that applies a parser to strings, with ANSI mode on and off."""

    def apply_parser(parser, texts):
        df = make_df(spark, [(text,) for text in texts], "text string")
        return dict(df.select("text", parser("text")).collect())

    with settings({"spark.sql.ansi.enabled": request.param}):
        yield apply_parser


def test_parse_amount(converted):
    valid = {
        "12,5": "12.50",
        " 12.50 ": "12.50",
        "-0,125": "-0.13",
        "1,005": "1.01",
        "0" * 60 + "7": "7",
        "1,004" + "9" * 60: "1.00",
        "9999999,994": "9999999.99",
    }
    invalid = [
        "",
        "1.234,56",
        "+1",
        "1e3",
        ",5",
        "5,",
        "5\t",
        "5\n",
        "٣",
        "9999999,995",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert converted(parse_amount, expected) == expected


def test_parse_date(converted):
    valid = {"3/2/2020": date(2020, 2, 3), " 29/02/2024 ": date(2024, 2, 29)}
    invalid = [
        "29/2/2025",
        "7/25/2025",
        "3/2/20",
        "2020-02-03",
        "003/2/2020",
        "1/1/0000",
        "",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert converted(parse_date, expected) == expected


def test_parse_integer(converted):
    valid = {"007": 7, "-0": 0, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    expected = valid | dict.fromkeys(["2147483648", "+7", " 7", "7.0", "-", "７"])
    assert converted(lambda text: parse_integer(text, INT), expected) == expected


def test_quotients_round_exactly_half_away_from_zero(spark):
    rng = Random(0)
    cents = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (10**19 * 1005 - 1, 10**22),
        (0, 5),
        (-1, 999),
    ]
    cents += [(10**17 + 1, 200), (10**13 + 1, 3)]
    cents += [
        (rng.randint(-999, 999), rng.choice([-8, 3, 40, 200])) for _ in range(200)
    ]
    amounts = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in cents]
    df = make_df(spark, amounts, "n decimal(38,2), d decimal(38,2)")
    quotients_df = df.select("*", exact_quotient("n", "d"), rounded_ratio("n", "d"))
    for n, d, actual, as_double in quotients_df.collect():
        exact = Fraction(n) / Fraction(d)
        assert abs(actual) * 100 == int(abs(exact) * 100 + Fraction(1, 2))
        assert Fraction(actual) * exact >= 0
        assert repr(as_double) == repr(float(actual))


def test_integer_division_truncates_and_division_by_zero_returns_null(spark):
    df = make_df(spark, [(7, 2), (-7, 2), (7, 0)], "n long, d long")
    actual = df.select(
        *(f("n", "d") for f in (whole_quotient, exact_quotient, percent))
    ).collect()
    assert actual == [(3, 3.5, 350.0), (-3, -3.5, -350.0), (None, None, None)]


def test_row_hash_ignores_case_and_treats_null_as_empty(spark):
    df = make_df(
        spark, [(1, "Straße", None), (1, "STRASSE", "")], "id long, a string, b string"
    )
    hashes = {row[0] for row in df.select(row_hash(df.columns)).collect()}
    assert hashes == {sha256(b"1|STRASSE|").hexdigest()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_overflow_raises_regardless_of_ansi_mode(spark, settings, ansi):
    df = make_df(
        spark, [(1, 2**62), (1, 2**62), (2, None), (3, 5)], "id long, cents long"
    )
    with settings({"spark.sql.ansi.enabled": ansi}):
        totals_df = df.groupBy("id").agg(*build_rollup_sums(["cents"]))
        assert collect_sorted_rows(totals_df.filter("id > 1")) == [(2, None), (3, 5)]
        with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
            totals_df.collect()
