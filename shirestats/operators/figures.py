"""Deduplication of load logs to the latest value of each figure.

A figure may have been fetched any number of times. These functions use aggregates rather than
windows, so a figure's fetches are combined map-side, before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shirestats.functions.expressions import named_columns


def latest_value(value: str, where: str | None = None) -> str:
    """Build an aggregate expression for the value of the latest fetch, even if it is null.

    With one ``where`` per figure, a single aggregation both selects the latest fetches and
    pivots them into columns.
    """
    return f"max_by({value}, fetched_at)" + (
        f" FILTER (WHERE {where})" if where else ""
    )


def get_latest_fetch(
    log: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one row per figure, with the ``values`` and ``fetched_at`` of its latest fetch."""
    value_aggs = {value: latest_value(value) for value in values}
    return log.groupBy(*keys).agg(
        *named_columns(**value_aggs, fetched_at="max(fetched_at)")
    )


def deduplicate_parsed_rows(
    parsed_df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one parsed row per key, regardless of response order.

    Keeps the latest ``fetched_at``, breaking ties by the highest ``response_id`` and then the
    greatest ``values``, nulls last. Rows with a null in any key column are dropped.
    """
    order_cols = ", ".join(["fetched_at", "response_id", *values])
    return (
        parsed_df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(*named_columns(_winner=f"max(struct({order_cols}))"))
        .select(*keys, "_winner.*")
    )
