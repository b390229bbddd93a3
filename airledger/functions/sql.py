"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote a column or table name so that it can contain special characters."""
    return f"`{name.replace('`', '``')}`"


def double_literal(value: float) -> str:
    """Return a SQL double literal with no loss of precision."""
    return f"({float(value)!r}D)"


def all_present(columns: Iterable[str]) -> str:
    """Return a predicate that is true when all columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Return the label of the first matching condition, or null if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {text(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the sorted, comma-separated labels of all matching conditions, or an empty string if none match."""
    labels = ", ".join(
        f"if({conditions[label]}, {text(label)}, NULL)" for label in sorted(conditions)
    )
    return f"concat_ws(',', {labels})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into one row per record."""
    return "inline(array(" + ", ".join(map(struct, records)) + "))"


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named expressions to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last (Spark defaults to nulls first)."""
    return [F.asc_nulls_last(column) for column in columns]
