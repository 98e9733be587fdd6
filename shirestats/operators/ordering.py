"""Row numbers and running totals over groups of any size.

A window function sends an entire group to one task. These operators range partition the rows
instead and derive offsets from a small table of per-partition counts. Range boundaries are
sampled and differ between evaluations, so the partitions are checkpointed before being counted.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns
from shirestats.storage.workspace import checkpoint

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add consecutive row numbers from 1.

    The result stays sorted within and across partitions, so it can be written in order.
    """
    checkpointed_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id_expr = f"CAST(shiftright(_id, {_ROW_BITS}) AS INT)"
    # Only one count per partition is collected to the driver, never the rows.
    partition_sizes = dict(
        checkpointed_df.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return checkpointed_df.withColumn(
        output_col, F.expr(f"{offset_expr} + (_id & {2**_ROW_BITS - 1}L)")
    ).drop("_id")


def with_cumulative_count(
    counts_df: DataFrame, group_keys: Sequence[str], order_by: Column, count_col: str
) -> DataFrame:
    """Add ``n_before``, the sum of the preceding counts in the group, and the group's ``n_total``.

    ``counts_df`` has one row per group (never null) and distinct value of ``order_by``, so ties
    are already aggregated into ``count_col``. Ranks and exact quantiles can be derived from the
    two new columns.
    """
    renames = {f"{count_col}_total": "n_total", f"{count_col}_before": "n_before"}
    return with_cumulative_counts(
        counts_df, group_keys, order_by, [count_col]
    ).withColumnsRenamed(renames)


def with_cumulative_counts(
    counts_df: DataFrame,
    group_keys: Sequence[str],
    order_by: Column,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before`` and ``<col>_total`` per count column, as in :func:`with_cumulative_count`."""
    partitioned_df = counts_df.repartitionByRange(*group_keys, order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    checkpointed_df = checkpoint(partitioned_df)
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    offset_exprs = {
        f"_{c}_ahead": f"sum({c}) OVER ({partition_clause} ORDER BY _slice) - {c}"
        for c in count_cols
    }
    total_exprs = {
        f"{c}_total": f"sum({c}) OVER ({partition_clause})" for c in count_cols
    }
    offsets_df = (
        checkpointed_df.groupBy(*group_keys, "_slice")
        .agg(*named_columns(**{c: f"sum({c})" for c in count_cols}))
        .select(*group_keys, "_slice", *named_columns(**offset_exprs, **total_exprs))
    )
    running_window = (
        Window.partitionBy(*group_keys, "_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_counts = {
        f"{c}_before": F.sum(c).over(running_window) + F.expr(f"_{c}_ahead - {c}")
        for c in count_cols
    }
    return (
        checkpointed_df.join(offsets_df, [*group_keys, "_slice"])
        .withColumns(preceding_counts)
        .drop("_slice", *offset_exprs)
    )


def median_from_cumulative_counts(value_col: str, count_col: str) -> str:
    """Return a SQL aggregate for the exact median over :func:`with_cumulative_count` output."""
    contains_midpoint = f"n_total BETWEEN 2 * n_before AND 2 * (n_before + {count_col})"
    return f"avg({value_col}) FILTER (WHERE {contains_midpoint})"
