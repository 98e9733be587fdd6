"""Build a version history (SCD Type 2) with validity intervals from a fetch log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shirestats.functions.expressions import named_columns
from shirestats.operators.gathering import repartition_by_keys, measure_skew
from shirestats.operators.sizes import MAX_ROWS_PER_TASK, split_skewed_groups
from shirestats.storage.workspace import checkpoint

# Truncating would convert through the session time zone, where DST skips or repeats hours.
_FETCH_HOUR_EXPR = "24L * unix_date(CAST(fetched_at AS DATE)) + hour(fetched_at)"


def build_version_history(
    fetch_log_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    limit: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per run of consecutive fetches with the same value, using null-safe equality.

    Adds ``version_no``, ``valid_from``, ``valid_to`` (null for the current version) and
    ``n_fetches``. Rows with the same keys and ``fetched_at`` are duplicates and count once.

    Rows are counted first to choose the number of partitions. A key with up to about ``limit``
    fetches is processed in a single window. Beyond that, its fetches are partitioned by hour.
    """
    fetches_df = fetch_log_df.select(*keys, "fetched_at", value_col)
    skew_stats = measure_skew(fetches_df, keys, limit)
    unskewed_df = fetches_df
    skewed_df = None
    if skew_stats.is_crowded:
        unskewed_df, skewed_df = split_skewed_groups(fetches_df, keys[:1], limit)
    runs_df = _collapse_consecutive_values(
        repartition_by_keys(unskewed_df, keys, skew_stats.n_rows), keys, value_col
    )
    history_df = runs_df.withColumnRenamed("_run", "version_no")
    return (
        history_df
        if skewed_df is None
        else history_df.unionByName(_build_history_by_hour(skewed_df, keys, value_col))
    )


def _collapse_consecutive_values(
    fetches_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse runs of equal values per key, numbered by ``_run``. The last has a null ``valid_to``."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY fetched_at)"
    is_run_start = f"lag(fetched_at) {over_clause} IS NULL OR NOT {value_col} <=> lag({value_col}) {over_clause}"
    run_aggs = named_columns(
        **{value_col: f"max({value_col})"},
        valid_from="min(fetched_at)",
        valid_to="max_by(_next, fetched_at)",
        n_fetches="count(1)",
    )
    return (
        fetches_df.select(
            "*",
            *named_columns(
                _starts=is_run_start, _next=f"lead(fetched_at) {over_clause}"
            ),
        )
        .select(
            "*", *named_columns(_run=f"CAST(count_if(_starts) {over_clause} AS INT)")
        )
        .where("NOT _next <=> fetched_at")
        .groupBy(*keys, "_run")
        .agg(*run_aggs)
    )


def _build_history_by_hour(
    fetch_log_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build the version history for keys with any number of fetches.

    A run in the interior of an hour is already a complete version. Only the first and last run of
    each hour enter the per-key window, so its size is bounded by the number of hours.
    """
    fetches_df = fetch_log_df.distinct().select(
        "*", *named_columns(_hour=_FETCH_HOUR_EXPR)
    )
    runs_df = checkpoint(
        _collapse_consecutive_values(fetches_df, [*keys, "_hour"], value_col)
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY valid_from)"
    is_continuation = f"_run = 1 AND row_number() {over_clause} > 1 AND {value_col} <=> lag({value_col}) {over_clause}"
    boundary_runs_df = (
        runs_df.where("_run = 1 OR valid_to IS NULL")
        .select(
            "*",
            *named_columns(
                _new_versions=f"IF({is_continuation}, 0, greatest(_run - 1, 1))"
            ),
        )
        .select(
            "*",
            *named_columns(version_no=f"CAST(sum(_new_versions) {over_clause} AS INT)"),
        )
    )
    version_aggs = named_columns(
        **{value_col: f"max({value_col})"},
        valid_from="min(valid_from)",
        valid_to="max_by(_end, valid_from)",
        n_fetches="sum(n_fetches)",
    )
    boundary_versions_df = (
        boundary_runs_df.select(
            "*",
            *named_columns(_end=f"coalesce(valid_to, lead(valid_from) {over_clause})"),
        )
        .groupBy(*keys, "version_no")
        .agg(*version_aggs)
    )
    # An hour's last run has both a version and a run number, giving the offset for interior runs.
    offsets_df = boundary_runs_df.where("_run > 2").select(
        *keys, "_hour", *named_columns(_offset="version_no - _run")
    )
    interior_versions_df = (
        runs_df.where("_run > 1 AND valid_to IS NOT NULL")
        .join(offsets_df, [*keys, "_hour"])
        .select("*", *named_columns(version_no="_offset + _run"))
    )
    return boundary_versions_df.unionByName(
        interior_versions_df.select(*boundary_versions_df.columns)
    )
