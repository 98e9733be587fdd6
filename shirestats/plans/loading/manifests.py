"""Manifests of required and completed downloads, used to resume an interrupted extraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns
from shirestats.functions.text import fill_template, matches_template
from shirestats.operators.joins import selective_salted_join
from shirestats.plans.shared.geography import build_county_series_ids
from shirestats.plans.shared.measures import read_latest_observations
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import (
    ALL_INDUSTRIES,
    COUNTY_SERIES_TEMPLATES,
    EMPLOYMENT_REQUEST_TEMPLATE,
    ANNUAL_QUARTER_CODE,
)
from shirestats.sources.inputs import Inputs


def series_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each county's five series as ``loaded``, ``missing`` or ``no_id`` (no abbreviation)."""
    inputs = Inputs(spark, data_dir)
    is_county_series = " OR ".join(
        matches_template("series_id", t) for t in COUNTY_SERIES_TEMPLATES.values()
    )
    loaded_df = (
        read_latest_observations(inputs, is_county_series)
        .groupBy("series_id")
        .agg(
            *named_columns(
                n_dates="count(1)",
                last_date="max(obs_date)",
                last_fetch="max(fetched_at)",
            )
        )
    )
    status_expr = """CASE WHEN series_id = '' THEN 'no_id'
                     WHEN n_dates IS NULL THEN 'missing' ELSE 'loaded' END"""
    # All counties without an abbreviation share the empty id, so that join key may be skewed.
    expected_df = build_county_series_ids(inputs, COUNTY_SERIES_TEMPLATES).fillna(
        {"series_id": ""}
    )
    joined_df = selective_salted_join(
        expected_df, loaded_df, ["series_id"], ["fips"], inputs["counties"]
    )
    return joined_df.selectExpr(
        "fips",
        "measure",
        "nullif(series_id, '') AS series_id",
        "coalesce(n_dates, 0) AS n_dates",
        "last_date",
        "last_fetch AS last_fetched_at",
        f"{status_expr} AS status",
    )


def employment_request_manifest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    quarters: Sequence[str] = (ANNUAL_QUARTER_CODE,),
    industries: Sequence[str] = (ALL_INDUSTRIES,),
) -> DataFrame:
    """List the employment files for every state and year, and flag those pending download.

    There is one file per combination of ``quarters`` and ``industries``, identified by its path.
    """
    inputs = Inputs(spark, data_dir)
    years_expr = f"sequence({settings.employment_from}, {settings.last_year})"
    expected_df = (
        inputs["states"]
        .selectExpr("state_abbr", f"explode({years_expr}) AS data_year")
        .withColumn("quarter", F.explode(F.lit(sorted(set(quarters)))))
        .withColumn("industry", F.explode(F.lit(sorted(set(industries)))))
        .select(
            "state_abbr",
            "data_year",
            *named_columns(request_path=fill_template(EMPLOYMENT_REQUEST_TEMPLATE)),
        )
    )
    last_success_expr = (
        "max(fetched_at) FILTER (WHERE http_status = 200 AND payload <> '')"
    )
    attempts_df = (
        inputs["saved_responses"]
        .where(matches_template("request_path", EMPLOYMENT_REQUEST_TEMPLATE))
        .groupBy("request_path")
        .agg(*named_columns(n_attempts="count(1)", last_success_at=last_success_expr))
    )
    return expected_df.join(attempts_df, "request_path", "left").selectExpr(
        *expected_df.columns,
        "coalesce(n_attempts, 0) AS n_attempts",
        "last_success_at",
        "last_success_at IS NULL AS pending",
    )
