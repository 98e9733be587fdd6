"""Seasonal adjustment using the ratio-to-moving-average method."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import named_columns
from shirestats.plans.shared.measures import (
    read_latest_observations,
    get_series_ids_by_frequency,
)
from shirestats.sources.codes import MONTHLY
from shirestats.sources.inputs import Inputs


def seasonally_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust every monthly series, so that partial years can be interpreted.

    ``trend`` is a centred moving average over 13 non-null months, with the first and last given
    half weight. ``seasonal_factor`` is a calendar month's mean ratio of value to trend, normalised
    so that the 12 factors average 1; it is null for the whole series if any month has no ratio.
    Window sizes are bounded by the number of months in a series, and all windows share a single
    shuffle on ``series_id``.
    """
    inputs = Inputs(spark, data_dir)
    series_partition = "PARTITION BY series_id"
    ordered_spec = f"{series_partition} ORDER BY 12 * year(obs_date) + month(obs_date)"
    window_13m = f"OVER ({ordered_spec} RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING)"
    window_11m = f"OVER ({ordered_spec} RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)"
    trend_expr = f"""CASE WHEN count(obs_value) {window_13m} = 13
        THEN (sum(obs_value) {window_13m} + sum(obs_value) {window_11m}) / 24 END"""
    ratio_expr = (
        "CASE WHEN obs_value > 0 AND trend > 0 THEN try_divide(obs_value, trend) END"
    )
    monthly_cols = named_columns(
        usual=f"avg({ratio_expr}) OVER ({series_partition}, month(obs_date))",
        is_first=f"obs_date = min(obs_date) OVER ({series_partition}, month(obs_date))",
    )
    deduped_ratio_expr = "CASE WHEN is_first THEN usual END"
    factor_expr = f"""CASE WHEN count({deduped_ratio_expr}) OVER ({series_partition}) = 12
        THEN try_divide(usual, avg({deduped_ratio_expr}) OVER ({series_partition})) END"""
    return (
        read_latest_observations(inputs, "day(obs_date) = 1")
        .join(get_series_ids_by_frequency(inputs, MONTHLY), "series_id", "left_semi")
        .select("series_id", "obs_date", "obs_value", *named_columns(trend=trend_expr))
        .select("*", *monthly_cols)
        .select(
            "series_id",
            "obs_date",
            "obs_value",
            "trend",
            *named_columns(seasonal_factor=factor_expr),
        )
        .select(
            "*", *named_columns(adjusted_value="try_divide(obs_value, seasonal_factor)")
        )
    )
