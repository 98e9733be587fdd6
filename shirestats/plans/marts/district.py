"""The district figures of the county table on rows of their own."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import is_in_or_after_year
from shirestats.plans.marts.county import (
    COUNTY_MART_SPEC,
    COUNTY_PUBLICATION,
    build_county_panel,
    compute_district_metrics,
)
from shirestats.plans.marts.mart import Mart
from shirestats.plans.shared.geography import DISTRICT_KEYS, in_districts
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs
from shirestats.storage.publishing import Publication

DISTRICT_PUBLICATION = Publication(
    name="district_mart",
    key=(*DISTRICT_KEYS, "date"),
    labels=COUNTY_PUBLICATION.labels,
    columns={
        "state_abbr": "string",
        "district": "string",
        "date": "date",
        "n_counties": "bigint",
        **{
            name: dtype
            for name, dtype in COUNTY_PUBLICATION.columns.items()
            if name.startswith("add_")
        },
    },
)


def district_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and publish the seven indicators with one row per district and year.

    The county mart repeats these metrics on every member's row, so summing them there double-counts.
    """
    mart = Mart(DISTRICT_PUBLICATION, build_district_mart, COUNTY_MART_SPEC.tables)
    return mart.run(Inputs(spark, data_dir), output_dir, settings)


def build_district_mart(
    inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one row per district and published date for which any member county has data."""
    metrics = compute_district_metrics(build_member_panel(inputs, settings), settings)
    return metrics.where(is_in_or_after_year("date", settings.publish_from)).selectExpr(
        *DISTRICT_PUBLICATION.columns
    )


def build_member_panel(inputs: Inputs, settings: Settings) -> DataFrame:
    """Build the county panel, restricted to counties that belong to a district."""
    return in_districts(build_county_panel(inputs, settings), inputs)
