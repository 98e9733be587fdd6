"""Union, pivot and resample long-format facts.

*Facts* are rows of an entity column, ``measure``, ``date`` and ``amount``, at most one per
entity, measure and date. A *panel* has one row per entity and date and a column per measure.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import literal, named_columns, rows_of


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(dfs_by_name: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union like :func:`union_by_name`, recording each DataFrame's name in ``tag_col``."""
    return union_by_name(
        df.withColumn(tag_col, F.lit(name)) for name, df in dfs_by_name.items()
    )


def unpivot_to_facts(
    panel_df: DataFrame,
    entity_col: str,
    measures: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the given measure columns of a panel into facts, keeping null amounts."""
    facts_expr = rows_of(
        {"measure": literal(m), "amount": f"CAST({m} AS DOUBLE)"} for m in measures
    )
    return panel_df.selectExpr(entity_col, "date", f"inline({facts_expr})", *keep)


def pivot_to_panel(
    facts_df: DataFrame, entity_col: str, measures: Iterable[str], **extra_aggs: str
) -> DataFrame:
    """Pivot facts to one row per entity and date that occurs for any measure.

    Each measure yields its amount and ``has_<measure>``, which distinguishes a missing fact from
    a null one. This is a full outer join of any number of sources in one shuffle. It partitions
    by entity alone, whose row count is bounded by the number of dates, so later windows over an
    entity's dates need no further shuffle. ``extra_aggs`` adds named aggregates over the facts
    of each output row.
    """
    return pivot_prepartitioned(
        facts_df.repartition(entity_col), entity_col, measures, **extra_aggs
    )


def pivot_prepartitioned(
    facts_df: DataFrame, entity_col: str, measures: Iterable[str], **extra_aggs: str
) -> DataFrame:
    """Pivot like :func:`pivot_to_panel` for facts already partitioned or bucketed by entity."""
    pivot_aggs = {}
    for measure in measures:
        pivot_aggs[measure] = f"max(amount) FILTER (WHERE measure = {literal(measure)})"
        pivot_aggs[f"has_{measure}"] = f"max(measure = {literal(measure)})"
    return facts_df.groupBy(entity_col, "date").agg(
        *named_columns(**pivot_aggs, **extra_aggs)
    )


def annual_means(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return the non-null count (``n_values``) and ``mean`` per key and calendar year (``date``)."""
    return df.groupBy(*keys, *named_columns(date=f"trunc({date_col}, 'year')")).agg(
        *named_columns(n_values=f"count({value_col})", mean=f"avg({value_col})")
    )


def complete_year_mean(min_values: str | int) -> str:
    """Return a SQL expression for the :func:`annual_means` mean, or null for an incomplete year."""
    return f"CASE WHEN n_values >= {min_values} THEN mean END"
