"""Root-cause analysis of null values in the published district metrics."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import is_in_or_after_year, year_start
from shirestats.functions.expressions import literal, named_columns, is_in, rows_of
from shirestats.operators.changes import lag_rows
from shirestats.operators.figures import latest_value
from shirestats.operators.joins import salted_join
from shirestats.plans.marts.county import (
    get_district_indicator_definitions,
    compute_district_metrics,
)
from shirestats.plans.marts.district import build_member_panel
from shirestats.plans.shared.geography import DISTRICT_KEYS
from shirestats.plans.shared.measures import LABOUR_MEASURES, read_education_log
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import (
    ADULT_VARIABLES,
    GRADUATE_VARIABLES,
    EDUCATION_VARIABLES,
)
from shirestats.sources.inputs import Inputs
from shirestats.storage.workspace import checkpoint

# The member-county measures required to compute each district level column.
REQUIRED_MEASURES = {
    "add_pop": ["population"],
    "add_emp_lvl": ["annual_avg_emplvl"],
    "add_gdp_level": ["gdp"],
    "add_hhi": ["household_income"],
    "add_ur": LABOUR_MEASURES,
    "add_percent_in_pov": ["ppl_pov", "population"],
    "add_total_hsg": GRADUATE_VARIABLES,
    "add_total_18up": ADULT_VARIABLES,
    "add_hsg": [*GRADUATE_VARIABLES, *ADULT_VARIABLES],
}
_LEVEL_KEYS = [*DISTRICT_KEYS, "cause_date", "level"]
_CELL_KEYS = [*DISTRICT_KEYS, "date", "column_name", "cause_date"]


def district_blank_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the causes of each null cell in the district mart, with the member counties involved.

    A cell is identified by district, ``date`` and ``column_name``. ``cause_date`` is that date or,
    for a change metric, its base year. When a member county causes the null, ``fips`` and
    ``measure`` (the survey variable, for education) identify the missing value, and ``cause`` is
    ``null`` if the source suppressed it or ``absent`` if it was never loaded. The remaining causes
    are not tied to a county: ``year_not_read``, ``zero_divisor`` and ``no_base_row``.
    """
    inputs = Inputs(spark, data_dir)
    member_panel = checkpoint(build_member_panel(inputs, settings))
    null_cells = checkpoint(
        _find_null_cells(compute_district_metrics(member_panel, settings), settings)
    )
    missing_measures = _find_missing_measures(member_panel, inputs, settings)
    member_causes = checkpoint(
        salted_join(
            missing_measures,
            null_cells.where("reason IS NULL"),
            _LEVEL_KEYS,
            ["fips"],
            "inner",
        )
        .where("cause = 'null' OR absence_counts")
        .select(*_CELL_KEYS, "fips", "measure", "cause")
    )
    # If no member is missing data, a null level can only be a rate with a zero denominator.
    other_causes = null_cells.join(
        member_causes.select(*_CELL_KEYS).distinct(), _CELL_KEYS, "left_anti"
    ).select(*_CELL_KEYS, *named_columns(cause="coalesce(reason, 'zero_divisor')"))
    return member_causes.unionByName(other_causes, allowMissingColumns=True)


def _find_null_cells(districts: DataFrame, settings: Settings) -> DataFrame:
    """Return each null cell with its underlying null ``level``, or a ``reason`` unrelated to members."""

    def build_null_check(
        column: str,
        level: str,
        date_col: str,
        null_condition: str,
        reason: str = "NULL",
    ) -> dict:
        range_reason = f"IF({_is_in_source_range_expr(level, date_col, settings)}, NULL, 'year_not_read')"
        # Population is summed over the members that have it, so absence only counts if none does.
        absence_counts = (
            f"{date_col} = date AND NOT any_population"
            if level == "add_pop"
            else "true"
        )
        id_fields = {
            "column_name": literal(column),
            "level": literal(level),
            "cause_date": date_col,
        }
        cause_fields = {
            "reason": f"coalesce({reason}, {range_reason})",
            "absence_counts": absence_counts,
        }
        return {**id_fields, **cause_fields, "blank": null_condition}

    lag_exprs = {}
    checks = [
        build_null_check(name, name, "date", f"{name} IS NULL")
        for name in REQUIRED_MEASURES
    ]
    for change in (
        indicator.change for indicator in get_district_indicator_definitions(settings)
    ):
        base_col = f"{change.name}_base"
        base_date_col = f"{change.name}_day"
        lag_exprs[base_col] = lag_rows(
            change.of, change.offset, DISTRICT_KEYS, only=change.only
        )
        lag_exprs[base_date_col] = lag_rows(
            "date", change.offset, DISTRICT_KEYS, only=change.only
        )
        is_invalid_base = f"coalesce({base_col}, 0) = 0 AND {change.only or 'true'}"
        base_reason = f"CASE WHEN {base_date_col} IS NULL THEN 'no_base_row' WHEN {base_col} = 0 THEN 'zero_divisor' END"
        checks.append(
            build_null_check(change.name, change.of, "date", f"{change.of} IS NULL")
        )
        checks.append(
            build_null_check(
                change.name, change.of, base_date_col, is_invalid_base, base_reason
            )
        )
    return (
        districts.select("*", *named_columns(**lag_exprs))
        .where(is_in_or_after_year("date", settings.publish_from))
        .selectExpr(*DISTRICT_KEYS, "date", f"inline({rows_of(checks)})")
        .where("blank")
    )


def _is_in_source_range_expr(level: str, date_col: str, settings: Settings) -> str:
    """Return a SQL predicate that is true if all sources of ``level`` are read for the date's year."""
    years_by_measure = dict.fromkeys(EDUCATION_VARIABLES, settings.survey_years)
    years_by_measure |= {
        "annual_avg_emplvl": settings.employment_years,
        "gdp": settings.gdp_years,
    }

    def in_range_expr(measure: str) -> str:
        if measure in years_by_measure:
            return is_in(f"year({date_col})", years_by_measure[measure])
        is_population = measure == "population"
        return is_in_or_after_year(
            date_col,
            settings.history_from if is_population else settings.county_series_from,
        )

    return " AND ".join(sorted(set(map(in_range_expr, REQUIRED_MEASURES[level]))))


def _find_missing_measures(
    member_panel: DataFrame, inputs: Inputs, settings: Settings
) -> DataFrame:
    """Return one row per member county, date, missing measure and level that requires it."""
    is_null_exprs = {
        alias: latest_value(
            "estimate IS NULL", where=f"variable_code = {literal(code)}"
        )
        for alias, code in EDUCATION_VARIABLES.items()
    }
    education_null_flags = (
        read_education_log(inputs, settings.survey_years)
        .groupBy(*named_columns(fips="geoid", date=year_start("data_year")))
        .agg(*named_columns(**is_null_exprs))
    )

    def cause_expr(measure: str) -> str:
        if measure in EDUCATION_VARIABLES:
            return f"CASE WHEN {measure} IS NULL THEN 'absent' WHEN {measure} THEN 'null' END"
        return f"CASE WHEN NOT has_{measure} THEN 'absent' WHEN {measure} IS NULL THEN 'null' END"

    cause_structs = rows_of(
        {
            "level": literal(level),
            "measure": literal(measure),
            "cause": cause_expr(measure),
        }
        for level, measures in REQUIRED_MEASURES.items()
        for measure in measures
    )
    return (
        member_panel.join(education_null_flags, ["fips", "date"], "left")
        .selectExpr(
            *DISTRICT_KEYS, "date AS cause_date", "fips", f"inline({cause_structs})"
        )
        .where("cause IS NOT NULL")
    )
