"""Lags and percentage changes over time for each entity.

The input has one row per entity and period, so the number of periods bounds each window partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shirestats.functions.arithmetic import percent_change
from shirestats.functions.expressions import named_columns

# Year ranges are inclusive: 2019 to 2023 is five years, which is a lag of four rows.
FIVE_YEAR_LAG = 4
TEN_YEAR_LAG = 9


def lag_rows(
    value: str,
    offset: int,
    entity_keys: Sequence[str],
    order: str = "date",
    only: str | None = None,
) -> str:
    """Build a window expression for the entity's value ``offset`` rows back, regardless of gaps.

    Rows that fail the optional ``only`` condition do not count towards the offset and get null.
    They are skipped inside the window, so lags with different conditions still share one sort.
    """
    window = f"OVER (PARTITION BY {', '.join(entity_keys)} ORDER BY {order})"
    if only is None:
        return f"lag({value}, {offset}) {window}"
    # Wrap the value in an array so that IGNORE NULLS does not skip matching rows with null values.
    wrapped_value = f"CASE WHEN {only} THEN array({value}) END"
    return f"CASE WHEN {only} THEN (lag({wrapped_value}, {offset}) IGNORE NULLS {window})[0] END"


def lag_years(value: str, offset: int, entity_keys: Sequence[str], year: str) -> str:
    """Build a window expression for the value exactly ``offset`` years back, or null if missing."""
    frame = f"RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING"
    return f"max({value}) OVER (PARTITION BY {', '.join(entity_keys)} ORDER BY {year} {frame})"


@dataclass(frozen=True)
class Change:
    """Specification of a percentage change relative to an earlier row.

    Attributes:
        name: the output column.
        of: the input column.
        offset: the lag to the base value, in rows.
        base: optional output column for the base value.
        only: optional condition; rows that fail it do not count towards the offset and get null.
    """

    name: str
    of: str
    offset: int = 1
    base: str | None = None
    only: str | None = None

    def among(self, condition: str) -> "Change":
        """Return a copy restricted to the rows that match ``condition``."""
        return replace(self, only=condition)


def with_changes(
    panel_df: DataFrame,
    entity_keys: Sequence[str],
    changes: Sequence[Change],
    order: str = "date",
) -> DataFrame:
    """Add percentage change columns to a panel. They share one shuffle by entity and one sort."""
    base_exprs, change_exprs = {}, {}
    for change in changes:
        base_col = change.base or f"_{change.name}_base"
        base_exprs[base_col] = lag_rows(
            change.of, change.offset, entity_keys, order, change.only
        )
        change_exprs[change.name] = percent_change(change.of, base_col)
    output_base_cols = [change.base for change in changes if change.base]
    return panel_df.select("*", *named_columns(**base_exprs)).select(
        *panel_df.columns, *output_base_cols, *named_columns(**change_exprs)
    )
