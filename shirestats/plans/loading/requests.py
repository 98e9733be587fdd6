"""Serve requests from archives of raw downloads, emulating the upstream sources."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import (
    code_to_label,
    literal,
    named_columns,
    is_in,
)
from shirestats.operators.figures import deduplicate_parsed_rows
from shirestats.operators.gathering import repartition_skew_aware
from shirestats.operators.panels import complete_year_mean, union_with_tag
from shirestats.plans.shared.geography import (
    build_county_series_ids,
    build_state_series_ids,
)
from shirestats.plans.shared.measures import get_county_series_start_years
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources import codes
from shirestats.sources.archives import EmploymentArchive, SeriesArchive
from shirestats.sources.inputs import Inputs
from shirestats.sources.responses import (
    select_valid_rows,
    select_quarantined_rows,
    with_outcome,
)
from shirestats.sources.schemas import SERIES_LOG
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir

# Value columns read from each employment row. They break ties in this order; greater values win.
_EMPLOYMENT_VALUE_TYPES = {
    "annual_avg_emplvl": "BIGINT",
    "annual_avg_estabs": "BIGINT",
    "annual_avg_wkly_wage": "BIGINT",
    "disclosure_code": "STRING",
}
_EMPLOYMENT_KEY_TYPES = {"area_fips": "STRING", "own_code": "INT"}


@dataclass(frozen=True)
class RequestResult:
    """The requested ``rows`` and the ``quarantine`` records from the scanned files."""

    rows: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class SeriesRequestResult(RequestResult):
    """A request result that also holds the requests that matched no rows."""

    unanswered: DataFrame


def request_employment(
    spark: SparkSession,
    archive_path: str,
    years: Iterable[int] | None = None,
    quarter: str | None = None,
    industry: str | None = None,
    output_dir: str | None = None,
) -> RequestResult:
    """Return one row per area and ownership for each requested year, quarter and industry.

    A filter of None selects all values. Year, quarter and industry come from the partition path,
    regardless of the row's own values. Rows are deduplicated across pages and retries by latest
    fetch, then highest response id. If ``output_dir`` is set, the parsed and quarantined rows are
    written there in a single pass.
    """
    field_types = _EMPLOYMENT_KEY_TYPES | _EMPLOYMENT_VALUE_TYPES
    column_specs = {name: (name, data_type) for name, data_type in field_types.items()}
    scanned_df = EmploymentArchive(spark, archive_path).scan(
        years, quarter, industry, column_specs
    )
    parsed_df = _persist_parsed_rows(scanned_df, output_dir)
    partition_exprs = {
        "data_year": "try_cast(year AS INT)",
        "qtr": "qtr",
        "industry_code": "industry",
    }
    valid_df = select_valid_rows(parsed_df).select(
        *named_columns(**partition_exprs), *field_types, "response_id", "fetched_at"
    )
    key_columns = [*partition_exprs, *_EMPLOYMENT_KEY_TYPES]
    latest_df = deduplicate_parsed_rows(
        valid_df, key_columns, list(_EMPLOYMENT_VALUE_TYPES)
    ).select(
        *key_columns,
        "disclosure_code",
        "annual_avg_estabs",
        "annual_avg_emplvl",
        "annual_avg_wkly_wage",
        "response_id",
        "fetched_at",
    )
    return RequestResult(latest_df, select_quarantined_rows(parsed_df))


def request_series(
    archive_path: str, requests: DataFrame, output_dir: str | None = None
) -> SeriesRequestResult:
    """Serve requests for a ``series_id`` from ``first_date`` to ``last_date``, inclusive.

    Each request yields one row per date, or one per calendar year (dated 1 January) if it is
    ``annual``. A row has the request's columns, its ``date``, the non-null count ``n_values`` and
    the mean ``obs_value``. The mean is null if the count is below ``values_needed``, an optional
    request column that defaults to 1. Extra columns pass through, and requests are deduplicated.
    If ``output_dir`` is set, the parsed rows, quarantine and unanswered requests are written there.
    """
    spark = requests.sparkSession
    distinct_requests = requests.distinct()
    observations = read_archived_observations(
        archive_path, distinct_requests, output_dir
    )
    min_values = (
        "coalesce(values_needed, 1)"
        if "values_needed" in distinct_requests.columns
        else 1
    )
    # Force a sort-merge join: stored observations compress so well that Spark would otherwise
    # broadcast millions of them.
    matched_df = (
        observations.rows.select(*SERIES_LOG.figure, SERIES_LOG.value)
        .join(distinct_requests.hint("merge"), "series_id")
        .where("obs_date BETWEEN first_date AND last_date")
    )
    result_df = (
        matched_df.groupBy(
            *distinct_requests.columns,
            *named_columns(date="IF(annual, trunc(obs_date, 'year'), obs_date)"),
        )
        .agg(*named_columns(n_values="count(obs_value)", mean="avg(obs_value)"))
        .select(
            *distinct_requests.columns,
            "date",
            "n_values",
            *named_columns(obs_value=complete_year_mean(min_values)),
        )
    )
    unanswered_df = distinct_requests.subtract(
        matched_df.select(*distinct_requests.columns)
    )
    if output_dir:
        unanswered_df = Table(spark, f"{output_dir}/unanswered").overwrite(
            unanswered_df
        )
    return SeriesRequestResult(result_df, observations.quarantine, unanswered_df)


def read_archived_observations(
    archive_path: str, series_ids_df: DataFrame, output_dir: str | None = None
) -> RequestResult:
    """Return the latest value and its source response for each date of each given ``series_id``."""
    parsed_df = _persist_parsed_rows(
        SeriesArchive(series_ids_df.sparkSession, archive_path).scan(series_ids_df),
        output_dir,
    )
    valid_df = select_valid_rows(parsed_df)
    if output_dir:
        valid_df = repartition_skew_aware(valid_df, ["series_id"], SERIES_LOG.figure)
    latest_df = deduplicate_parsed_rows(valid_df, SERIES_LOG.figure, [SERIES_LOG.value])
    return RequestResult(latest_df, select_quarantined_rows(parsed_df))


def build_series_requests(
    spark: SparkSession,
    series_ids: Iterable[str],
    first_date: date = date.min,
    last_date: date = date.max,
    annual: bool = False,
) -> DataFrame:
    """Build requests for a small set of series over one date range, for :func:`request_series`."""
    if last_date < first_date:
        raise ValueError(f"the last date, {last_date}, lies before the first")
    return _build_requests(
        _create_series_id_df(spark, series_ids),
        f"DATE'{first_date}'",
        annual,
        last_date,
    )


def build_dashboard_series_requests(
    inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the series requests needed by the three dashboard marts, tagged with ``geo_level``."""
    county_start_years = get_county_series_start_years(settings)
    county_start_expr = (
        f"make_date({code_to_label('measure', county_start_years)}, 1, 1)"
    )
    history_start_expr = f"make_date({settings.history_from}, 1, 1)"
    national_ids_df = _create_series_id_df(
        inputs.spark, codes.NATIONAL_SERIES_IDS.values()
    )
    requests_by_level = {
        "county": _build_requests(
            build_county_series_ids(inputs, county_start_years),
            county_start_expr,
            annual=False,
        ),
        "state": _build_requests(
            build_state_series_ids(inputs, codes.STATE_SERIES_TEMPLATES),
            history_start_expr,
            annual=True,
        ),
        "national": _build_requests(national_ids_df, history_start_expr, annual=True),
    }
    return union_with_tag(requests_by_level, "geo_level")


def employment_archive_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the employment downloads as raw CSV files and serve every request they cover.

    The files are written to ``archive/employment``. ``requests/employment`` holds the parsed and
    quarantined rows, plus the responses that could not be archived (``unfiled``) with the reasons.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    archive_path = f"{output_dir}/archive/employment"
    results_dir = f"{output_dir}/requests/employment"
    unarchived_df = EmploymentArchive(spark, archive_path).add(
        Inputs(spark, data_dir)["saved_responses"]
    )
    Table(spark, f"{results_dir}/unfiled").overwrite(unarchived_df)
    return request_employment(spark, archive_path, output_dir=results_dir).rows


def series_archive_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Archive the series downloads as raw JSON files and serve the dashboard marts' requests.

    The files are written to ``archive/series``. ``requests/series`` holds the parsed and
    quarantined rows, the ``unanswered`` requests, and the responses that could not be archived
    (``unfiled``) with the reasons.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    archive_path = f"{output_dir}/archive/series"
    results_dir = f"{output_dir}/requests/series"
    unarchived_df = SeriesArchive(spark, archive_path).add(inputs["saved_responses"])
    Table(spark, f"{results_dir}/unfiled").overwrite(unarchived_df)
    result_df = request_series(
        archive_path, build_dashboard_series_requests(inputs, settings), results_dir
    ).rows
    return result_df.select("geo_level", "series_id", "date", "n_values", "obs_value")


def _create_series_id_df(spark: SparkSession, series_ids: Iterable[str]) -> DataFrame:
    array_expr = f"CAST(array({', '.join(map(literal, series_ids))}) AS ARRAY<STRING>)"
    return spark.sql(f"SELECT explode({array_expr}) AS series_id")


def _build_requests(
    series_ids_df: DataFrame,
    first_date_expr: str,
    annual: bool,
    last_date: date = date.max,
) -> DataFrame:
    """Build one request per ``series_id``. Annual means of monthly series need all twelve values."""
    monthly_ids = (
        codes.NATIONAL_SERIES_IDS[measure]
        for measure in codes.MONTHLY_NATIONAL_MEASURES
    )
    min_monthly_values = codes.VALUES_PER_YEAR[codes.MONTHLY] if annual else 1
    request_columns = named_columns(
        first_date=first_date_expr,
        last_date=f"DATE'{last_date}'",
        annual=str(annual),
        values_needed=f"IF({is_in('series_id', monthly_ids)}, {min_monthly_values}, 1)",
    )
    return series_ids_df.where("series_id IS NOT NULL").select(
        "series_id", *request_columns
    )


def _persist_parsed_rows(parsed_df: DataFrame, output_dir: str | None) -> DataFrame:
    if output_dir is None:
        return parsed_df
    table = Table(
        parsed_df.sparkSession, f"{output_dir}/parsed", partition_by=["outcome"]
    )
    return table.overwrite(with_outcome(parsed_df)).drop("outcome")
