"""Safe division of columns or SQL expressions. A zero or null divisor returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def whole_quotient(dividend: str, divisor: str) -> Column:
    """Return the quotient truncated toward zero."""
    return expr(_integer_division_sql(dividend, divisor))


def exact_quotient(dividend: str, divisor: str) -> Column:
    """Return the quotient as a decimal, rounded half away from zero to two places."""
    return expr(_exact_division_sql(dividend, divisor))


def rounded_ratio(dividend: str, divisor: str) -> Column:
    """Return the exact quotient rounded to two decimal places, as a double.

    Decimal division is slow, so it is only a fallback for results too close to a rounding tie.
    """
    hundredths = f"(100 * {_double_division_sql(dividend, divisor)})"
    is_safe = (
        f"abs({hundredths} - rint({hundredths})) + abs({hundredths}) * 1e-14 < 0.5"
    )
    exact = f"double({_exact_division_sql(dividend, divisor)})"
    return expr(f"if({is_safe}, bigint(rint({hundredths})) / 100, {exact})")


def rounded_percent(part: str, whole: str) -> Column:
    """Return the exact percentage rounded to two decimal places, as a double."""
    return rounded_ratio(f"({part}) * 100", whole)


def ratio(dividend: str, divisor: str) -> Column:
    """Return the unrounded quotient."""
    return expr(_double_division_sql(dividend, divisor))


def percent(part: str, whole: str) -> Column:
    """Return the unrounded percentage. Scales before dividing so equal count ratios stay equal."""
    return ratio(f"({part}) * 100", whole)


def _double_division_sql(dividend: str, divisor: str) -> str:
    return f"try_divide(double({dividend}), double({divisor}))"


def _integer_division_sql(dividend: str, divisor: str) -> str:
    return f"if(({divisor}) != 0, ({dividend}) div ({divisor}), NULL)"


def _exact_division_sql(dividend: str, divisor: str) -> str:
    """Build SQL that truncates the quotient to three decimal places, then rounds it to two.

    Floating-point division misses exact ties and decimal division rounds twice. Truncating avoids
    both problems, since only the third decimal place determines the rounding.
    """
    thousandths = _integer_division_sql(f"({dividend}) * 1000", divisor)
    return f"CAST({thousandths} * 0.001 AS DECIMAL(38, 2))"
