"""Data quality checks that count violations of all rules and constraints in a single pass.

Rules are Spark SQL expressions, so a rule set can be declared as plain data.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from tallyhouse.functions.logic import any_null, any_of
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import FAILED, PASSED
from tallyhouse.sizing import fits_broadcast


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that fails where the ``offends`` predicate is true. Null results pass."""

    name: str
    offends: str
    critical: bool = False

    def rows_failed(self, filter_sql: str) -> str:
        return f"count_if(({filter_sql}) AND ({self.offends}))"


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness check: n rows sharing a ``key`` are n - 1 failures. Keys with a null pass."""

    name: str
    key: Sequence[str]
    critical: bool = True

    def rows_failed(self, filter_sql: str) -> str:
        key_sql = ", ".join(
            f"if({filter_sql}, {key_expr}, NULL)" for key_expr in self.key
        )
        return f"count({key_sql}) - count(DISTINCT {key_sql})"


Check = RowCheck | UniqueCheck


def not_null(name: str, columns: Iterable[str]) -> Check:
    """Build a critical check that none of the columns is null."""
    return RowCheck(name, any_null(columns), critical=True)


def one_of(
    name: str, column: str, allowed_values: Iterable[str], *, any_case: bool = False
) -> Check:
    """Build a check that a string column contains only ``allowed_values``. Nulls pass."""
    if any_case:
        column = f"upper({column})"
        allowed_values = map(str.upper, allowed_values)
    return RowCheck(name, f"{column} NOT IN ({', '.join(map(repr, allowed_values))})")


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    group_by: Sequence[str] = (),
    filter_sql: str = "true",
) -> DataFrame:
    """Return checked and failed row counts, with one row per group and check.

    Only rows matching ``filter_sql`` are checked. Groups with no matching rows are still reported.
    """
    results_sql = ", ".join(
        f"""struct({check.name!r} AS dq_check_name, {check.critical} AS critical,
                   count_if({filter_sql}) AS rows_checked, {check.rows_failed(filter_sql)} AS rows_failed)"""
        for check in checks
    )
    return (
        df.groupBy(*group_by)
        .agg(expr(f"array({results_sql}) AS results"))
        .selectExpr(*group_by, "inline(results)")
        .withColumn("dq_status", expr(f"if(rows_failed > 0, '{FAILED}', '{PASSED}')"))
    )


def row_check_metrics(checks: Sequence[Check], filter_sql: str = "true") -> Column:
    """Build an aggregate of violation counts per row check, to be observed during a write."""
    count_exprs = (
        f"{c.rows_failed(filter_sql)} AS {c.name}"
        for c in checks
        if isinstance(c, RowCheck)
    )
    return expr(f"struct({', '.join(count_exprs)})")


def count_violations(
    df: DataFrame, checks: Sequence[Check], metrics: Row, filter_sql: str = "true"
) -> dict[str, int]:
    """Combine observed ``row_check_metrics`` with duplicate counts, reading only key columns."""
    counts = metrics.asDict()
    if unique_checks := [check for check in checks if isinstance(check, UniqueCheck)]:
        count_exprs = (
            f"{check.rows_failed(filter_sql)} AS {check.name}"
            for check in unique_checks
        )
        # Coalesce a small table to one partition to avoid two shuffles.
        input_df = df.coalesce(1) if fits_broadcast(df) else df
        counts |= input_df.selectExpr(*count_exprs).collect()[0].asDict()
    return {check.name: counts[check.name] for check in checks}


def get_failing_rows(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return rows that fail any check, with their ``failed_checks`` and a ``critical`` flag.

    If a key is duplicated within its group, all of its rows are returned, including the first.
    """
    flagged_df, failure_conditions = df, {}
    for check in checks:
        if isinstance(check, RowCheck):
            failure_conditions[check.name] = check.offends
            continue
        key_cols = {
            f"_key_{index}": expr(key_expr) for index, key_expr in enumerate(check.key)
        }
        duplicate_counts_df = (
            df.withColumns(key_cols)
            .groupBy(*group_by, *key_cols)
            .count()
            .filter("count > 1")
        )
        duplicate_keys_df = duplicate_counts_df.withColumnRenamed(
            "count", f"_{check.name}"
        )
        flagged_df = lookup(
            flagged_df.withColumns(key_cols), duplicate_keys_df, [*group_by, *key_cols]
        )
        failure_conditions[check.name] = f"_{check.name} IS NOT NULL"

    failed_names_sql = ", ".join(
        f"if({failure_conditions[name]}, {name!r}, NULL)"
        for name in sorted(failure_conditions)
    )
    is_critical = any_of(
        failure_conditions[check.name] for check in checks if check.critical
    )
    return flagged_df.filter(any_of(failure_conditions.values())).selectExpr(
        *df.columns,
        f"concat_ws(',', {failed_names_sql}) AS failed_checks",
        f"{is_critical} IS TRUE AS critical",
    )


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting the rows checked and those whose non-null key has no parent.

    ``key`` must be unique in ``parent_df``. Child rows are aggregated by key before the join, so
    hot keys do not cause skew.
    """
    key_counts_df = child_df.groupBy(key).count()
    return key_counts_df.join(
        parent_df.selectExpr(key, f"{key} AS known"), key, "left"
    ).selectExpr(
        "ifnull(sum(count), 0) AS rows_checked",
        f"ifnull(sum(count) FILTER (WHERE {key} IS NOT NULL AND known IS NULL), 0) AS rows_failed",
    )
