"""Data quality checks for duplicates, coverage gaps, outliers, revisions and mismatched totals."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import is_year_start, year_start
from shirestats.functions.expressions import literal, named_columns
from shirestats.operators.changes import Change, with_changes
from shirestats.operators.figures import latest_value
from shirestats.operators.panels import union_by_name, union_with_tag, unpivot_to_facts
from shirestats.operators.sizes import (
    MAX_ROWS_PER_TASK,
    is_below_broadcast_threshold,
    split_skewed_groups,
)
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import get_areas_by_state, filter_listed_counties
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import COUNTY_SERIES_TEMPLATES
from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import LOAD_LOGS, LoadLog

SPIKE_FACTOR = 5.0


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and keys with refetched, conflicting or null values per load log and period."""
    inputs = Inputs(spark, data_dir)
    profiles = {
        log.table: profile_load_log(inputs[log.table], log) for log in LOAD_LOGS
    }
    counts = named_columns(
        n_rows="sum(n_rows)",
        n_figures="count(1)",
        n_copies="sum(n_rows - n_fetches)",
        n_refetched="count_if(n_fetches > 1)",
        n_conflicting="count_if(conflicting)",
        n_missing="count_if(missing)",
    )
    return (
        union_with_tag(profiles, "table_name")
        .groupBy("table_name", "period")
        .agg(*counts)
    )


def profile_load_log(
    df: DataFrame, log: LoadLog, limit: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each key's ``period``, row and fetch counts, and conflicting and missing flags.

    A single shuffle by key serves both aggregations. Only a skewed series or area with more than
    ``limit`` rows is shuffled twice, to distribute its fetches across tasks before counting them.
    """
    unskewed, skewed = (
        (df, None)
        if is_below_broadcast_threshold(df)
        else split_skewed_groups(df, log.figure[:1], limit)
    )
    stats = _aggregate_fetch_stats(unskewed.repartition(*log.figure), log)
    return stats if skewed is None else stats.union(_aggregate_fetch_stats(skewed, log))


def _aggregate_fetch_stats(df: DataFrame, log: LoadLog) -> DataFrame:
    fetches = df.groupBy(*log.figure, "fetched_at").agg(
        *named_columns(n_rows="count(1)", value=f"max({log.value})")
    )
    aggregates = named_columns(
        period=log.period,
        n_rows="sum(n_rows)",
        n_fetches="count(1)",
        conflicting="min(value) < max(value) OR count(value) NOT IN (0, count(1))",
        missing=f"{latest_value('value')} IS NULL",
    )
    return fetches.groupBy(*log.figure).agg(*aggregates).drop(*log.figure)


def panel_coverage_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the ranges of consecutive published years in which a listed county is missing a measure.

    Gaps lengthen the period covered by the county's changes and make its district totals null.
    ``n_null`` counts the years in a gap that have a record with a null value.
    """
    inputs = Inputs(spark, data_dir)
    years = settings.published_years
    series = measures.county_series(
        inputs, dict.fromkeys(COUNTY_SERIES_TEMPLATES, years.start)
    )
    employment = measures.total_employment(inputs, years).withColumnRenamed(
        "annual_avg_emplvl", "employment"
    )
    facts = union_by_name(
        [
            series.where(is_year_start("date")).drop("state_abbr", "fetched_at"),
            unpivot_to_facts(
                filter_listed_counties(employment, inputs), "fips", ["employment"]
            ),
            unpivot_to_facts(
                filter_listed_counties(measures.area_gdp(inputs, years), inputs),
                "fips",
                ["gdp"],
            ),
        ]
    )
    coverage = facts.selectExpr(
        "fips", "measure", "year(date) AS year", "amount IS NOT NULL AS known"
    ).where(f"year < {years.stop}")

    # A sentinel year just past the range closes any trailing gap, even for a measure with no rows.
    measure_literals = ", ".join(
        map(literal, [*COUNTY_SERIES_TEMPLATES, "employment", "gdp"])
    )
    sentinels = inputs["counties"].selectExpr(
        "fips",
        f"explode(array({measure_literals})) AS measure",
        f"{years.stop} AS year",
        "true AS known",
    )
    window = "OVER (PARTITION BY fips, measure ORDER BY year)"
    gap_columns = named_columns(
        first_year=f"lag(year, 1, {years.start - 1}) {window} + 1",
        last_year="year - 1",
        n_null=f"nulls_so_far - lag(nulls_so_far, 1, 0) {window}",
    )
    return (
        coverage.unionByName(sentinels)
        .select("*", *named_columns(nulls_so_far=f"count_if(NOT known) {window}"))
        .where("known")
        .select("fips", "measure", *gap_columns)
        .where("first_year <= last_year")
    )


def series_spike_check(
    spark: SparkSession, data_dir: str, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Find positive observations more than ``factor`` times higher or lower than both neighbours.

    These outliers are mostly misplaced decimal points, and each would distort two published changes.
    """
    window = "OVER (PARTITION BY series_id ORDER BY obs_date)"
    direction = f"""CASE
        WHEN obs_value > {literal(factor)} * greatest(previous_value, next_value) THEN 'high'
        WHEN obs_value * {literal(factor)} < least(previous_value, next_value) THEN 'low' END"""
    neighbours = named_columns(
        previous_value=f"lag(obs_value) {window}",
        next_value=f"lead(obs_value) {window}",
    )
    return (
        measures.read_latest_observations(Inputs(spark, data_dir))
        .where("obs_value > 0")
        .select("series_id", "obs_date", "obs_value", *neighbours)
        .select("*", *named_columns(direction=direction))
        .where(
            "previous_value IS NOT NULL AND next_value IS NOT NULL AND direction IS NOT NULL"
        )
    )


def gdp_revision_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each county's GDP level and growth between the first release and the latest revision."""
    inputs = Inputs(spark, data_dir)
    aggregates = named_columns(
        n_fetches="count(DISTINCT fetched_at)",
        first_level="min_by(data_value, fetched_at)",
        latest_level=latest_value("data_value"),
    )
    gdp_levels = (
        measures.read_gdp_log(inputs, settings.gdp_years)
        .groupBy(*named_columns(fips="geo_fips", date=year_start("time_period")))
        .agg(*aggregates)
    )
    growth_specs = [
        Change("first_growth", of="first_level"),
        Change("latest_growth", of="latest_level"),
    ]
    sign_flipped = "signum(first_growth) * signum(latest_growth) <=> -1D"
    comparison = with_changes(
        filter_listed_counties(gdp_levels, inputs), ["fips"], growth_specs
    )
    return comparison.select("*", *named_columns(sign_flipped=sign_flipped))


def state_county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's published employment with the sum of its listed counties.

    Returns one row per state, ownership, industry and year. The residual covers suppressed counties
    and employment with no known location, so it is reported rather than treated as an error.
    """
    inputs = Inputs(spark, data_dir)
    areas = get_areas_by_state(inputs).join(inputs["states"], "state_abbr", "left_semi")
    totals = named_columns(
        state_level="max(annual_avg_emplvl) FILTER (WHERE is_state)",
        county_sum="sum(annual_avg_emplvl) FILTER (WHERE NOT is_state)",
        n_reported="count_if(NOT is_state AND annual_avg_emplvl IS NOT NULL)",
        n_null="count_if(NOT is_state AND annual_avg_emplvl IS NULL)",
    )
    return (
        measures.read_latest_employment(inputs)
        .join(areas, "fips")
        .groupBy("state_abbr", *measures.EMPLOYMENT_SLICE_KEYS)
        .agg(*totals)
        .select("*", *named_columns(residual="state_level - county_sum"))
    )
