"""Case-insensitive text standardization and hashing."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, sha2, when


def standardize_spelling(text: Column, spellings: Mapping[str, str]) -> Column:
    """Map text to its canonical form in ``spellings``, ignoring case. Return null if unmatched."""
    upper = F.upper(text)
    return coalesce(
        *(
            when(upper == variant.upper(), canonical)
            for variant, canonical in spellings.items()
        )
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Return the hex SHA-256 of the upper-cased, '|'-joined columns, with nulls as empty strings.

    Changes in case only, or between null and an empty string, therefore do not affect the hash.
    """
    parts = ", ".join(f"ifnull(string({name}), '')" for name in columns)
    return sha2(F.upper(expr(f"concat_ws('|', {parts})")), 256)
