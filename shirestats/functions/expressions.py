"""Conversions between Python values, SQL expression strings and columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**exprs: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal of the same type."""
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Check whether ``value`` is one of the constants in ``choices``."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"{value} IN ({in_list})" if in_list else "false"


def code_to_label(code: str, labels: Mapping[str, str | int]) -> str:
    """Map a code to its label, returning null for unmapped codes."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in labels.items()
    )
    return f"CASE {code} {branches} END"


def rows_of(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an array with one struct per mapping of field names to expressions.

    Unpivoting such an array with ``inline`` preserves the input partitioning, so a downstream
    window needs no extra shuffle.
    """
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in row.items()) for row in rows
    )
    return "array(" + ", ".join(f"named_struct({fields})" for fields in structs) + ")"
