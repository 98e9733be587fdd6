"""Skew-resistant joins that distribute the rows of a hot key across many tasks.

None of them forces a broadcast: a side is broadcast if it is measured to be small and shuffled
otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns
from shirestats.operators.sizes import (
    MAX_ROWS_PER_TASK,
    is_below_broadcast_threshold,
    prefilter_by_keys,
    split_skewed_groups,
)

DEFAULT_SALTS = 16
# For mostly small groups, where more salts would create more replicas than there are rows to join.
SMALL_SALT_COUNT = 4
COPIES_PER_CHUNK = 65_536
_BITS_PER_LEVEL = 3


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    salts: int = DEFAULT_SALTS,
    used: str | None = None,
) -> DataFrame:
    """Join each row of ``df`` to its group's row in ``groups_df`` (``inner`` or any ``left`` join).

    Each group row is replicated ``salts`` times and ``df`` is salted by a hash of ``spread_by``,
    so a skewed group is distributed across several tasks. The salt also gives each side its own
    shuffle, which adaptive query execution (AQE) needs to split those tasks further; it cannot
    split a join that sits directly on an aggregate with the same keys.

    If ``groups_df`` was aggregated from ``df``, ``used`` can name a :func:`used_salts_bitmask`
    column. Groups are then replicated only for the salts that occur, so the replicas never
    outnumber the rows of ``df``.
    """
    replicated_df = groups_df.selectExpr(
        "*", f"explode(sequence(0, {salts - 1})) AS _salt"
    )
    if used:
        replicated_df = replicated_df.where(f"bit_get({used}, _salt) = 1").drop(used)
    salted_df = df.selectExpr("*", f"{_salt(spread_by, salts)} AS _salt")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def selective_salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    source: DataFrame,
    how: str = "left",
    limit: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Join like :func:`salted_join`, but salt only the groups with more than ``limit`` rows.

    This suits joins that are nearly one-to-one. ``source`` is the stored table that ``df`` is
    derived from; if it is small, no group can be skewed and the row count is skipped. Join keys
    must not be null.
    """
    unskewed_df, skewed_df = (
        (df, None)
        if is_below_broadcast_threshold(source)
        else split_skewed_groups(df, keys, limit)
    )
    joined_df = unskewed_df.join(groups_df, list(keys), how)
    if skewed_df is None:
        return joined_df
    skewed_groups_df = prefilter_by_keys(groups_df, skewed_df, keys)
    return joined_df.unionByName(
        salted_join(skewed_df, skewed_groups_df, keys, spread_by, how)
    )


def used_salts_bitmask(spread_by: Sequence[str]) -> str:
    """Return a SQL aggregate for the bitmask of salts a group uses in :func:`salted_join`."""
    return f"bit_or(shiftleft(1L, {_salt(spread_by, DEFAULT_SALTS)}))"


def _salt(spread_by: Sequence[str], salts: int) -> str:
    return f"pmod(hash({', '.join(spread_by)}), {salts})"


def range_join(
    points_df: DataFrame, ranges_df: DataFrame, point: str, low: str, high: str
) -> DataFrame:
    """Join each integer point to every range that contains it, with inclusive bounds.

    Each range is assigned to the few bins that cover it in the coarsest grid whose bins are no
    wider than the range. Each point probes its bin in every grid in use (at most 22). This makes
    it an equi-join, regardless of how wide the ranges are or how they overlap.
    """
    width_expr = f"CAST({high} AS DECIMAL(20)) - {low} + 1"
    ranges_with_grid_df = ranges_df.where(f"{low} <= {high}").selectExpr(
        "*",
        f"CAST(log2({width_expr}) / {_BITS_PER_LEVEL} AS INT) * {_BITS_PER_LEVEL} AS _grid",
    )
    binned_ranges_df = ranges_with_grid_df.selectExpr(
        "*",
        f"explode(sequence(shiftright({low}, _grid), shiftright({high}, _grid))) AS _cell",
    )
    grids_in_use = ranges_with_grid_df.agg(F.collect_set("_grid")).scalar()
    binned_points_df = (
        points_df.withColumn("_grids", grids_in_use)
        .selectExpr("*", "explode(_grids) AS _grid")
        .selectExpr("*", f"shiftright({point}, _grid) AS _cell")
    )
    return (
        salted_join(
            binned_points_df,
            binned_ranges_df,
            ["_grid", "_cell"],
            [point],
            "inner",
            SMALL_SALT_COUNT,
        )
        .where(f"{point} BETWEEN {low} AND {high}")
        .drop("_grids", "_grid", "_cell")
    )


def outer_join_on_shared_columns(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join on all shared columns, returning each column once.

    A row that occurs j times on the left and k times on the right is returned j * k times.
    Duplicates are counted before the join and expanded after it, so no single task has to build
    their cross product.
    """
    keys = [name for name in left_df.columns if name in right_df.columns]
    if not keys:
        raise ValueError("the two tables share no column")
    left_counts_df = (
        left_df.groupBy(*left_df.columns)
        .agg(*named_columns(_left="count(1)"))
        .alias("l")
    )
    right_counts_df = (
        right_df.groupBy(*right_df.columns)
        .agg(*named_columns(_right="count(1)"))
        .alias("r")
    )
    join_condition = " AND ".join(f"l.`{key}` <=> r.`{key}`" for key in keys)
    output_exprs = {
        name: f"coalesce(l.`{name}`, r.`{name}`)" if name in keys else f"`{name}`"
        for name in [*left_df.columns, *right_df.columns]
    }
    joined_df = left_counts_df.join(
        right_counts_df, F.expr(join_condition), "full"
    ).select(
        *named_columns(
            **output_exprs, _copies="coalesce(_left, 1) * coalesce(_right, 1)"
        )
    )
    return repeat_rows(joined_df, "_copies")


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least 1), in chunks distributed across all tasks.

    The partition count is explicit because the chunks look tiny to Spark until they are exploded.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_size_expr = f"CAST(least({chunk}, {count_col} - _done) AS INT)"
    return (
        df.selectExpr(
            "*", f"explode(sequence(0L, {count_col} - 1L, {chunk}L)) AS _done"
        )
        .repartition(num_partitions, *df.columns, "_done")
        .selectExpr("*", f"explode(sequence(1, {chunk_size_expr})) AS _copy")
        .drop(count_col, "_done", "_copy")
    )
