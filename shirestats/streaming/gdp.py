"""Streaming GDP table built from raw regional accounts downloads."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import year_start
from shirestats.operators.changes import Change, with_changes
from shirestats.operators.figures import deduplicate_parsed_rows
from shirestats.plans.shared.measures import gdp_filter_expr
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs
from shirestats.sources.parsers import parse_regional_accounts
from shirestats.sources.responses import select_valid_rows, select_quarantined_rows
from shirestats.storage.layers import KeyedTable
from shirestats.streaming.live_table import LiveRollUp


class AreaGdp(LiveRollUp):
    """GDP level and growth by area. Invalid responses are quarantined."""

    name = "area_gdp"
    source = "saved_responses"
    key = ("geo_fips", "date")
    scope = ("geo_fips",)

    @cached_property
    def quarantine(self) -> KeyedTable:
        return KeyedTable(
            self.inputs.spark, f"{self.folder}/quarantine", ["response_id"]
        )

    def apply(self, batch_df: DataFrame) -> None:
        parsed_df = parse_regional_accounts(batch_df).persist()
        try:
            self.quarantine.upsert(select_quarantined_rows(parsed_df))
            super().apply(select_valid_rows(parsed_df))
        finally:
            parsed_df.unpersist()

    def figures_of(self, batch_df: DataFrame) -> DataFrame:
        levels_df = batch_df.where(gdp_filter_expr(self.settings.gdp_years)).selectExpr(
            "geo_fips",
            f"{year_start('time_period')} AS date",
            "fetched_at",
            "response_id",
            "data_value AS gdp_level",
        )
        return self.merge(levels_df)

    def merge(self, df: DataFrame) -> DataFrame:
        return deduplicate_parsed_rows(df, self.key, ["gdp_level"])

    def derive(self, observations_df: DataFrame) -> DataFrame:
        growth_df = with_changes(
            observations_df, ["geo_fips"], [Change("gdp_growth", of="gdp_level")]
        )
        return growth_df.select(
            "geo_fips", "date", "gdp_level", "gdp_growth", "response_id"
        )


def stream_gdp_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Parse new GDP downloads and incrementally update each area's stored level and growth."""
    return AreaGdp(Inputs(spark, data_dir), output_dir, settings).catch_up()
