"""Imputation of missing values, so that a single gap need not make a district total null."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import literal, named_columns
from shirestats.operators.joins import SMALL_SALT_COUNT, salted_join
from shirestats.operators.raking import Margin, rake
from shirestats.plans.shared.geography import get_areas_by_state
from shirestats.plans.shared.measures import (
    read_annual_observations,
    read_latest_employment,
)
from shirestats.sources.codes import ALL_INDUSTRIES, PRIVATE_OWNERSHIP
from shirestats.sources.inputs import Inputs
from shirestats.storage.workspace import checkpoint

RAKING_ITERATIONS = 10
STATE_SECTOR_MARGIN = Margin(
    ["state_abbr", "data_year", "industry_code"], "sector_target"
)
COUNTY_MARGIN = Margin(["state_abbr", "data_year", "fips"], "county_target")


def interpolate_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing and null years between the known values of each annual series."""
    year_window = "OVER (PARTITION BY series_id ORDER BY year)"
    known_year_expr = "CASE WHEN obs_value IS NOT NULL THEN year END"
    boundary_cols = named_columns(
        year_before=f"last({known_year_expr}) IGNORE NULLS {year_window}",
        value_before=f"last(obs_value) IGNORE NULLS {year_window}",
        year_after=f"lead({known_year_expr}) IGNORE NULLS {year_window}",
        value_after=f"lead(obs_value) IGNORE NULLS {year_window}",
        # Each row fills its own year if its value is null, plus any missing years before the next row.
        first_gap="IF(obs_value IS NULL, year, year + 1)",
        last_gap=f"lead(year) {year_window} - 1",
    )
    delta_expr = "(value_after - value_before) * (gap - year_before) / (year_after - year_before)"
    return (
        read_annual_observations(Inputs(spark, data_dir))
        .selectExpr("series_id", "year(obs_date) AS year", "obs_value")
        .select("*", *boundary_cols)
        .where(
            "year_before IS NOT NULL AND year_after IS NOT NULL AND first_gap <= last_gap"
        )
        .selectExpr("*", "explode(sequence(first_gap, last_gap)) AS gap")
        .selectExpr(
            "series_id",
            "make_date(gap, 1, 1) AS date",
            "year_before",
            "year_after",
            f"value_before + {delta_expr} AS filled_value",
            "gap > year AS was_absent",
        )
    )


def fill_suppressed_employment(
    spark: SparkSession, data_dir: str, iterations: int = RAKING_ITERATIONS
) -> DataFrame:
    """Impute suppressed county private sector employment by raking (iterative proportional fitting).

    Estimates are seeded with the establishment count, then scaled alternately to the state-sector
    and county residuals (the published total minus its published components).
    """
    cells_df = get_suppressed_cells(Inputs(spark, data_dir))
    return rake(
        cells_df, "workplaces", STATE_SECTOR_MARGIN, COUNTY_MARGIN, iterations
    ).selectExpr("fips", "industry_code", "data_year", "estimate AS estimated_level")


def get_suppressed_cells(inputs: Inputs) -> DataFrame:
    """Return listed counties' null sector cells, with ``workplaces`` and both margin targets."""
    summary_df = checkpoint(_aggregate_cells_and_margins(inputs))
    cells_df = summary_df.where("fips IS NOT NULL AND industry_code IS NOT NULL").drop(
        "unexplained"
    )
    county_targets_df = summary_df.where("industry_code IS NULL").select(
        *COUNTY_MARGIN.keys, *named_columns(county_target="unexplained")
    )
    sector_targets_df = summary_df.where("fips IS NULL").select(
        *STATE_SECTOR_MARGIN.keys, *named_columns(sector_target="unexplained")
    )
    joined_df = cells_df.join(county_targets_df, COUNTY_MARGIN.keys)
    return salted_join(
        joined_df,
        sector_targets_df,
        STATE_SECTOR_MARGIN.keys,
        spread_by=["fips"],
        salts=SMALL_SALT_COUNT,
    )


def _aggregate_cells_and_margins(inputs: Inputs) -> DataFrame:
    """Aggregate suppressed cells and both margins in a single pass.

    Each record contributes to up to three groups: its county margin (null ``industry_code``), its
    state-sector margin (null ``fips``) and, if it is suppressed, its own cell. ``unexplained`` is
    the group's total minus its published components.
    """
    is_sector = f"industry_code <> {literal(ALL_INDUSTRIES)}"
    is_suppressed = f"NOT is_state AND {is_sector} AND annual_avg_emplvl IS NULL"
    stack_expr = f"""stack(3,
        fips, NULL,          NOT {is_sector}, NOT is_state,
        NULL, industry_code, is_state,        {is_sector},
        fips, industry_code, false,           {is_suppressed}
    ) AS (fips, industry_code, is_total, applies)"""
    total_expr = "max(annual_avg_emplvl) FILTER (WHERE is_total)"
    component_sum_expr = (
        "coalesce(sum(annual_avg_emplvl) FILTER (WHERE NOT is_total), 0)"
    )
    return (
        read_latest_employment(inputs, f"own_code = {PRIVATE_OWNERSHIP}")
        .join(get_areas_by_state(inputs), "fips")
        .selectExpr(
            "state_abbr",
            "data_year",
            "annual_avg_emplvl",
            "annual_avg_estabs",
            stack_expr,
        )
        .where("applies")
        .groupBy("state_abbr", "data_year", "fips", "industry_code")
        .agg(
            *named_columns(
                unexplained=f"CAST({total_expr} - least({total_expr}, {component_sum_expr}) AS DOUBLE)",
                workplaces="CAST(greatest(max(annual_avg_estabs), 1) AS DOUBLE)",
            )
        )
    )
