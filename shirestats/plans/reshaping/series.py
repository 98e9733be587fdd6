"""Annual averages, percent changes and revision history across all time series."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.arithmetic import percent_change
from shirestats.functions.dates import is_in_or_after_year
from shirestats.functions.expressions import code_to_label, named_columns
from shirestats.operators.changes import (
    FIVE_YEAR_LAG,
    TEN_YEAR_LAG,
    lag_rows,
    lag_years,
)
from shirestats.operators.panels import annual_means, complete_year_mean
from shirestats.operators.versions import build_version_history
from shirestats.plans.shared.measures import (
    read_annual_observations,
    read_latest_observations,
)
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import VALUES_PER_YEAR
from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import SERIES_LOG
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir


def annual_series_average(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resample every series to annual means, with null for years missing any month or quarter."""
    inputs = Inputs(spark, data_dir)
    observations = read_latest_observations(
        inputs, is_in_or_after_year("obs_date", settings.history_from)
    )
    subannual_series = (
        inputs["source_catalog"]
        .select(
            *named_columns(
                series_id="entry_code",
                needed=code_to_label("frequency", VALUES_PER_YEAR),
            )
        )
        .where("needed > 1")
    )
    annual_value = complete_year_mean("coalesce(needed, 1)")
    # One row per date limits skew by series, and one shuffle serves both the aggregation and the join.
    return (
        annual_means(
            observations.repartition("series_id"),
            ["series_id"],
            "obs_date",
            "obs_value",
        )
        .join(subannual_series, "series_id", "left")
        .select(
            "series_id", "date", "n_values", *named_columns(annual_value=annual_value)
        )
    )


def series_change_by_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute 1-, 5- and 10-year changes of annual series using both row and calendar-year lags.

    The dashboard tables use row lags. Where the two differ, missing years have made the row lag
    cover a longer period.
    """
    observations = (
        read_annual_observations(Inputs(spark, data_dir))
        .where(is_in_or_after_year("obs_date", settings.history_from))
        .selectExpr(
            "series_id", "obs_date AS date", "obs_value", "year(obs_date) AS year"
        )
    )
    lags = (1, FIVE_YEAR_LAG, TEN_YEAR_LAG)
    lag_exprs = {
        f"row_chg_{k}": lag_rows("obs_value", k, ["series_id"], "year") for k in lags
    }
    lag_exprs |= {
        f"year_chg_{k}": lag_years("obs_value", k, ["series_id"], "year") for k in lags
    }
    change_exprs = {name: percent_change("obs_value", name) for name in lag_exprs}
    columns = ["series_id", "date", "obs_value"]
    return observations.select(*columns, *named_columns(**lag_exprs)).select(
        *columns, *named_columns(**change_exprs)
    )


def series_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each observation with its validity interval (SCD Type 2)."""
    series_log = Inputs(spark, data_dir)[SERIES_LOG.table]
    history = build_version_history(series_log, SERIES_LOG.figure, SERIES_LOG.value)
    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/series_revision_history"
    )
    return table.overwrite(history)
