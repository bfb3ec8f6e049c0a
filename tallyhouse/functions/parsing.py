"""Strict parsers for raw strings. Invalid input returns null and never raises.

Spark's casts alone are too permissive: they accept '+7', '1e3' and a trailing tab. ``text`` is a
column name or any SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType


def parse_integer(text: str, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign. The value must fit ``data_type``."""
    return _if_matches(
        text, "-?[0-9]+", f"try_cast({text} AS {data_type.simpleString()})"
    )


def parse_amount(text: str) -> Column:
    """Parse an amount below ten million with a decimal comma or point, rounding to the cent."""
    amount_sql = f"try_cast(replace({text}, ',', '.') AS DECIMAL(9, 2))"
    return _if_matches(text, " *-?[0-9]+(?:[,.][0-9]+)? *", amount_sql)


def parse_date(text: str) -> Column:
    """Parse a valid day/month/year date with a four-digit year and optional zero padding."""
    date_sql = f"try_to_date(trim({text}), 'd/M/yyyy')"
    return _if_matches(text, " *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *", date_sql)


def _if_matches(text: str, pattern: str, value_sql: str) -> Column:
    return expr(rf"if({text} RLIKE r'^{pattern}\z', {value_sql}, NULL)")
