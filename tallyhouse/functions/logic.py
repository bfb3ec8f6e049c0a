"""Multi-column SQL predicates for use with ``where`` and ``expr``."""

from collections.abc import Iterable


def any_of(conditions: Iterable[str]) -> str:
    return _join_conditions("OR", conditions) or "false"


def all_of(conditions: Iterable[str]) -> str:
    return _join_conditions("AND", conditions) or "true"


def any_null(columns: Iterable[str]) -> str:
    return any_of(f"{name} IS NULL" for name in columns)


def _join_conditions(operator: str, conditions: Iterable[str]) -> str:
    predicate = f" {operator} ".join(f"({condition})" for condition in conditions)
    return predicate and f"({predicate})"
