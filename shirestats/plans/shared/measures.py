"""Read the latest values from each source, keyed by area and date.

Each function filters its load log with predicates that can be pushed down to the Parquet scan, then
deduplicates to the latest fetch per key. Areas are not limited to listed counties unless noted.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.arithmetic import sum_columns, thousands_to_persons
from shirestats.functions.dates import is_year_start, is_in_or_after_year, year_start
from shirestats.functions.expressions import literal, named_columns, is_in
from shirestats.functions.text import matches_template
from shirestats.operators.figures import latest_value, get_latest_fetch
from shirestats.operators.sizes import with_lookup_join_hint, narrowed_to_list
from shirestats.plans.shared.geography import (
    build_county_series_ids,
    build_state_series_ids,
)
from shirestats.settings import Settings
from shirestats.sources import codes
from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import (
    EMPLOYMENT_LOG,
    NATIONAL_LOG,
    REGIONAL_LOG,
    EDUCATION_LOG,
    SERIES_LOG,
)

EDUCATION_TOTALS = {
    "total_hsg": sum_columns(codes.GRADUATE_VARIABLES),
    "total_18up_pop": sum_columns(codes.ADULT_VARIABLES),
}
LABOUR_MEASURES = ("num_unemployed", "clf")
EMPLOYMENT_SLICE_KEYS = ["own_code", "industry_code", "data_year"]
IS_TOTAL_EMPLOYMENT = f"own_code = {codes.ALL_OWNERSHIPS} AND industry_code = {literal(codes.ALL_INDUSTRIES)}"
IS_PRIVATE_SECTOR = f"own_code = {codes.PRIVATE_OWNERSHIP} AND industry_code <> {literal(codes.ALL_INDUSTRIES)}"


def read_latest_observations(inputs: Inputs, predicate: str = "true") -> DataFrame:
    """Return the latest fetch of each observation matching a predicate on ``series_id`` or date."""
    return _deduplicate_observations(inputs, inputs[SERIES_LOG.table].where(predicate))


def read_latest_employment(inputs: Inputs, predicate: str = "true") -> DataFrame:
    """Return the latest employment and establishment counts by ``fips`` and slice, filtered by key."""
    log = (
        inputs[EMPLOYMENT_LOG.table]
        .where(predicate)
        .withColumnRenamed("area_fips", "fips")
    )
    value_cols = ["annual_avg_emplvl", "annual_avg_estabs"]
    return get_latest_fetch(log, ["fips", *EMPLOYMENT_SLICE_KEYS], value_cols)


def get_series_ids_by_frequency(inputs: Inputs, frequency: str) -> DataFrame:
    """Return the ``series_id`` of each catalog entry with the given frequency."""
    entries = inputs["source_catalog"].where(f"frequency = {literal(frequency)}")
    return entries.selectExpr("entry_code AS series_id")


def read_annual_observations(inputs: Inputs) -> DataFrame:
    """Return the latest observations dated 1 January for series marked annual in the catalog."""
    observations = read_latest_observations(inputs, is_year_start("obs_date"))
    return observations.join(
        get_series_ids_by_frequency(inputs, codes.ANNUAL), "series_id"
    )


def series_filter_expr(
    templates: Mapping[str, str], first_years: Mapping[str, int]
) -> str:
    """Build a predicate for observations that match a measure's id template from its first year."""
    return " OR ".join(
        f"({matches_template('series_id', templates[measure])} AND {is_in_or_after_year('obs_date', year)})"
        for measure, year in first_years.items()
    )


def county_series(inputs: Inputs, first_years: Mapping[str, int]) -> DataFrame:
    """Return facts for listed counties from each measure's first year onwards.

    Includes ``state_abbr`` and ``fetched_at``. Series that belong to no listed county are
    filtered out before the first shuffle.
    """
    log = inputs[SERIES_LOG.table].where(
        series_filter_expr(codes.COUNTY_SERIES_TEMPLATES, first_years)
    )
    series_ids = build_county_series_ids(inputs, first_years)
    filtered_log = narrowed_to_list(
        log, series_ids.select("series_id"), inputs["counties"], len(first_years)
    )
    observations = inputs.latest_fetches(SERIES_LOG, filtered_log, source=log)
    lookup = with_lookup_join_hint(
        series_ids, inputs["counties"], fan_out=len(first_years)
    )
    return observations.join(lookup, "series_id").selectExpr(
        "fips",
        "state_abbr",
        "measure",
        "obs_date AS date",
        "obs_value AS amount",
        "fetched_at",
    )


def get_county_series_start_years(settings: Settings) -> dict[str, int]:
    """Return the first year of each of the five county measures; population starts earlier."""
    first_years = dict.fromkeys(
        codes.COUNTY_SERIES_TEMPLATES, settings.county_series_from
    )
    return first_years | {"population": settings.history_from}


def read_county_series_history(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return :func:`county_series` for all five measures."""
    return county_series(inputs, get_county_series_start_years(settings))


def read_state_series(inputs: Inputs, first_years: Mapping[str, int]) -> DataFrame:
    """Return state-level facts from each measure's first year onwards.

    The many county population ids also match the state template and are filtered out at the scan.
    """
    series_ids = build_state_series_ids(inputs, first_years)
    log = inputs[SERIES_LOG.table].where(
        series_filter_expr(codes.STATE_SERIES_TEMPLATES, first_years)
    )
    filtered_log = narrowed_to_list(
        log, series_ids.select("series_id"), inputs["states"], len(first_years)
    )
    return (
        _deduplicate_observations(inputs, filtered_log)
        .join(series_ids, "series_id")
        .selectExpr("state_abbr", "measure", "obs_date AS date", "obs_value AS amount")
    )


def filter_state_and_national_series(
    inputs: Inputs, log: DataFrame, first_year: int
) -> DataFrame:
    """Prefilter a series ``log``, keeping at least all state and national rows from ``first_year``."""
    first_years = dict.fromkeys(codes.STATE_SERIES_TEMPLATES, first_year)
    national_ids = inputs.spark.tvf.explode(
        F.lit([*codes.NATIONAL_SERIES_IDS.values()])
    )
    series_ids = (
        build_state_series_ids(inputs, first_years)
        .select("series_id")
        .union(national_ids)
    )
    recent_log = log.where(is_in_or_after_year("obs_date", first_year))
    return narrowed_to_list(recent_log, series_ids, inputs["states"], len(first_years))


def read_county_incomes(inputs: Inputs, first_year: int) -> DataFrame:
    """Return ``fips``, ``state_abbr``, ``date`` and ``household_income`` for listed counties."""
    facts = county_series(inputs, {"household_income": first_year})
    return facts.selectExpr("fips", "state_abbr", "date", "amount AS household_income")


def read_county_populations(inputs: Inputs, first_year: int) -> DataFrame:
    """Return ``fips``, ``date`` and ``county_population`` (whole persons) for listed counties."""
    facts = county_series(inputs, {"population": first_year})
    return facts.select(
        "fips", "date", *named_columns(county_population=thousands_to_persons("amount"))
    )


def read_total_employment_log(inputs: Inputs, years: Iterable[int]) -> DataFrame:
    """Return all fetches of total employment (all ownerships and industries) for the given years."""
    return (
        inputs[EMPLOYMENT_LOG.table]
        .where(IS_TOTAL_EMPLOYMENT)
        .where(is_in("data_year", years))
    )


def total_employment(inputs: Inputs, years: Iterable[int]) -> DataFrame:
    """Return total employment as ``fips``, ``date``, ``annual_avg_emplvl`` and ``fetched_at``."""
    log = inputs.fetches(EMPLOYMENT_LOG, read_total_employment_log(inputs, years))
    return get_latest_fetch(
        log, ["area_fips", "data_year"], ["annual_avg_emplvl"]
    ).selectExpr(
        "area_fips AS fips",
        f"{year_start('data_year')} AS date",
        "annual_avg_emplvl",
        "fetched_at",
    )


def read_gdp_log(inputs: Inputs, years: Iterable[int]) -> DataFrame:
    """Return all fetches of regional GDP for the given years."""
    return inputs["regional_accounts"].where(gdp_filter_expr(years))


def gdp_filter_expr(years: Iterable[int]) -> str:
    """Build a predicate that selects the given years' GDP rows from the regional accounts."""
    period_filter = is_in("time_period", map(str, years))
    return f"line_code = {literal(codes.REGIONAL_GDP_LINE)} AND {period_filter}"


def area_gdp(inputs: Inputs, years: Iterable[int]) -> DataFrame:
    """Return ``fips``, ``date``, ``gdp`` (thousands of dollars) and ``fetched_at``."""
    log = inputs.fetches(REGIONAL_LOG, read_gdp_log(inputs, years))
    latest_df = get_latest_fetch(log, ["geo_fips", "time_period"], ["data_value"])
    return latest_df.select(
        *named_columns(
            fips="geo_fips", date=year_start("time_period"), gdp="data_value"
        ),
        "fetched_at",
    )


def read_national_gdp(
    inputs: Inputs, years: Iterable[int], table_code: str = codes.NATIONAL_GDP_TABLE
) -> DataFrame:
    """Return ``date`` and ``gdp`` (millions of dollars), with at most one row per year."""
    log = inputs["national_accounts"].where(
        f"table_code = {literal(table_code)} AND line_number = {literal(codes.NATIONAL_GDP_LINE)}"
        f" AND {is_in('time_period', map(str, years))}"
    )
    return get_latest_fetch(
        inputs.fetches(NATIONAL_LOG, log), ["time_period"], ["data_value"]
    ).select(*named_columns(date=year_start("time_period"), gdp="data_value"))


def read_education_log(inputs: Inputs, years: Iterable[int]) -> DataFrame:
    """Return all fetches of the ten aliased education variables for the given years."""
    variable_filter = is_in("variable_code", codes.EDUCATION_VARIABLES.values())
    year_filter = is_in("data_year", map(str, years))
    return inputs["survey_estimates"].where(f"{variable_filter} AND {year_filter}")


def schooling(inputs: Inputs, years: Iterable[int], margins: bool = False) -> DataFrame:
    """Pivot the ten education estimates to one row per ``fips`` and ``date``, with two totals.

    If ``margins`` is set, each variable's margin of error is added as ``<alias>_moe``.
    """
    agg_exprs = {}
    for alias, code in codes.EDUCATION_VARIABLES.items():
        agg_exprs[alias] = latest_value(
            "estimate", where=f"variable_code = {literal(code)}"
        )
        if margins:
            agg_exprs[f"{alias}_moe"] = latest_value(
                "moe", where=f"variable_code = {literal(code)}"
            )
    value_cols = ["estimate", "moe"] if margins else ["estimate"]
    raw_log = read_education_log(inputs, years)
    log = inputs.fetches(EDUCATION_LOG, raw_log, value_cols, source=raw_log)
    pivoted_df = log.groupBy("geoid", "data_year").agg(*named_columns(**agg_exprs))
    return pivoted_df.select(
        *named_columns(fips="geoid", date=year_start("data_year")),
        *agg_exprs,
        *named_columns(**EDUCATION_TOTALS),
    )


def _deduplicate_observations(inputs: Inputs, log: DataFrame) -> DataFrame:
    return get_latest_fetch(
        inputs.fetches(SERIES_LOG, log), SERIES_LOG.figure, [SERIES_LOG.value]
    )
