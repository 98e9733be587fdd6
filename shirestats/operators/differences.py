"""Cell-level comparison of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shirestats.functions.expressions import literal, named_columns

TOLERANCE = 1e-9


def to_double_array(columns: Sequence[str]) -> str:
    """Build an expression that combines numeric columns into an array of doubles."""
    return f"array({', '.join(f'CAST({column} AS DOUBLE)' for column in columns)})"


def values_differ(old: str, new: str, tolerance: float = TOLERANCE) -> str:
    """Build a predicate: exactly one value is null, or they differ by more than ``tolerance``.

    The tolerance is relative to the larger magnitude, and absorbs floating-point error from
    summing in a different order.
    """
    max_diff = f"{literal(tolerance)} * greatest(abs({old}), abs({new}))"
    return f"({old} IS NULL) <> ({new} IS NULL) OR abs({old} - {new}) > {max_diff}"


def find_changed_cells(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one row per key and numeric column whose value differs between two keyed tables.

    A row missing from either table is treated as all null there. ``is_new_row`` flags rows that
    are missing from the old table.
    """
    values = to_double_array(columns)
    column_names = f"array({', '.join(map(literal, columns))})"
    return (
        old_df.select(*keys, *named_columns(_old=values))
        .join(new_df.select(*keys, *named_columns(_new=values)), list(keys), "full")
        .where("NOT _old <=> _new")
        .selectExpr("*", f"posexplode({column_names}) AS (_place, column_name)")
        .select(
            *keys,
            "column_name",
            *named_columns(
                old_value="_old[_place]",
                new_value="_new[_place]",
                is_new_row="_old IS NULL",
            ),
        )
        .where(values_differ("old_value", "new_value", tolerance))
    )
