"""Lineage from the county indicators to the source values they were computed from."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import is_in_or_after_year, year_start
from shirestats.functions.expressions import (
    code_to_label,
    literal,
    named_columns,
    rows_of,
)
from shirestats.operators.changes import lag_rows
from shirestats.operators.gathering import repartition_by_keys
from shirestats.operators.panels import pivot_prepartitioned, union_by_name
from shirestats.operators.sizes import broadcast_if_small
from shirestats.plans.loading.current import merge_downloads
from shirestats.plans.marts.amendments import with_feed_snapshots
from shirestats.plans.marts.catalog import HEADLINE_COLUMNS
from shirestats.plans.marts.county import (
    COUNTY_MART_SPEC,
    get_county_indicator_definitions,
    with_county_metrics,
    with_published_units,
)
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import (
    build_county_series_ids,
    filter_listed_counties,
)
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import COUNTY_SERIES_TEMPLATES, EDUCATION_VARIABLES
from shirestats.sources.inputs import Inputs
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir

# The measures used in each indicator's formula.
INDICATOR_OPERANDS = {
    "gdp_growth": ["gdp"],
    "education": list(EDUCATION_VARIABLES),
    "income": ["household_income"],
    "poverty": ["ppl_pov", "population"],
    "unemployment": ["num_unemployed", "clf"],
    "employment_change": ["annual_avg_emplvl"],
    "population_change": ["population"],
}
# A county has about 200 fact rows, and the lineage columns double the size of each.
_ROWS_PER_COUNTY = 400
_SOURCE_RECORD_STRUCT = "struct(measure, date AS source_date, amount AS source_value, fetched_at, response_id)"


def county_indicator_lineage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Persist the source values of every county indicator and the fetch that supplied each one.

    Downloads are merged first, unless a refresh has already merged them into the output directory.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    merge_downloads(inputs, COUNTY_MART_SPEC.tables, output_dir, settings)
    lineage_df = trace_indicators(
        with_feed_snapshots(inputs, COUNTY_MART_SPEC.tables, output_dir), settings
    )
    return Table(spark, f"{output_dir}/county_indicator_lineage").overwrite(lineage_df)


def trace_indicators(
    merged_inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per non-null published value and source value in its formula.

    ``merged_inputs`` has feed snapshots in place of the load logs. A change metric has two source
    values: the current row's and the lagged row's. ``source_value`` is in the source's unit, and
    ``response_id`` is null when the value comes from the load log.

    Values are computed with the county mart's definitions. Source records are carried through the
    same shuffle and windows, which avoids joining back to the sources.
    """
    operands = dict.fromkeys(
        measure for names in INDICATOR_OPERANDS.values() for measure in names
    )
    source_map_expr = (
        f"map_from_entries(collect_list(struct(measure, {_SOURCE_RECORD_STRUCT})))"
    )
    estimated_rows = merged_inputs["counties"].count() * _ROWS_PER_COUNTY
    facts = repartition_by_keys(
        _build_facts_with_lineage(merged_inputs, settings), ["fips"], estimated_rows
    )
    pivoted_df = pivot_prepartitioned(facts, "fips", operands, figures=source_map_expr)
    panel = with_published_units(
        pivoted_df.select("*", *named_columns(**measures.EDUCATION_TOTALS))
    )

    changes = {
        definition.change.name: definition.change
        for definition in get_county_indicator_definitions(settings)
    }
    lag_exprs, lineage_rows = {}, []
    for indicator, column in HEADLINE_COLUMNS["county"].items():
        source_exprs = [
            f"figures[{literal(measure)}]" for measure in INDICATOR_OPERANDS[indicator]
        ]
        if change := changes.get(column):
            lag_column = f"{indicator}_base"
            lag_exprs[lag_column] = lag_rows(
                source_exprs[0], change.offset, ["fips"], only=change.only
            )
            source_exprs.append(lag_column)
        source_array_expr = f"array({', '.join(source_exprs)})"
        lineage_rows.append(
            {
                "indicator": literal(indicator),
                "published_value": column,
                "used": source_array_expr,
            }
        )
    return (
        with_county_metrics(
            filter_listed_counties(panel, merged_inputs).select(
                "*", *named_columns(**lag_exprs)
            ),
            settings,
        )
        .where(is_in_or_after_year("date", settings.publish_from))
        .selectExpr("fips", "date", f"inline({rows_of(lineage_rows)})")
        .where("published_value IS NOT NULL")
        .selectExpr("fips", "date", "indicator", "published_value", "inline(used)")
    )


def _build_facts_with_lineage(inputs: Inputs, settings: Settings) -> DataFrame:
    """Build facts with ``fetched_at`` and ``response_id``, keeping each survey variable separate."""

    def to_facts(
        df: DataFrame, fips: str, date: str, measure: str, value: str
    ) -> DataFrame:
        fact_columns = named_columns(
            fips=fips, date=date, measure=measure, amount=f"double({value})"
        )
        return df.select(*fact_columns, "fetched_at", "response_id")

    start_years = measures.get_county_series_start_years(settings)
    series_ids_df = build_county_series_ids(inputs, start_years)
    series_df = inputs["series_observations"].where(
        measures.series_filter_expr(COUNTY_SERIES_TEMPLATES, start_years)
    )
    series_df = series_df.join(
        broadcast_if_small(series_ids_df, inputs["counties"], len(start_years)),
        "series_id",
    )
    survey_df = measures.read_education_log(inputs, settings.survey_years)
    measure_expr = code_to_label(
        "variable_code", {code: name for name, code in EDUCATION_VARIABLES.items()}
    )
    employment_df = measures.read_total_employment_log(
        inputs, settings.employment_years
    )
    gdp_df = measures.read_gdp_log(inputs, settings.gdp_years)
    year_date_expr = year_start("data_year")
    period_date_expr = year_start("time_period")
    return union_by_name(
        [
            to_facts(series_df, "fips", "obs_date", "measure", "obs_value"),
            to_facts(survey_df, "geoid", year_date_expr, measure_expr, "estimate"),
            to_facts(
                employment_df,
                "area_fips",
                year_date_expr,
                "'annual_avg_emplvl'",
                "annual_avg_emplvl",
            ),
            to_facts(gdp_df, "geo_fips", period_date_expr, "'gdp'", "data_value"),
        ]
    )
