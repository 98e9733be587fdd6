"""Streaming aggregation of the employment log into district totals."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import named_columns
from shirestats.operators.figures import get_latest_fetch
from shirestats.operators.gathering import repartition_skew_aware
from shirestats.plans.indicators.definitions import DISTRICT_EMPLOYMENT
from shirestats.plans.shared.geography import DISTRICT_KEYS, get_district_counties
from shirestats.plans.shared.measures import EMPLOYMENT_SLICE_KEYS
from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import EMPLOYMENT_LOG
from shirestats.streaming.live_table import LiveRollUp


class DistrictEmployment(LiveRollUp):
    """District employment by ownership, industry and year."""

    name = "district_employment"
    source = EMPLOYMENT_LOG.table
    key = scope = (*DISTRICT_KEYS, *EMPLOYMENT_SLICE_KEYS)

    def lookup_of(self, inputs: Inputs) -> DataFrame:
        return get_district_counties(inputs)

    def figures_of(self, batch_df: DataFrame) -> DataFrame:
        partitioned_df = repartition_skew_aware(batch_df, ["area_fips"])
        latest_df = get_latest_fetch(
            partitioned_df, EMPLOYMENT_LOG.figure, ["annual_avg_emplvl"]
        )
        return latest_df.withColumnRenamed("area_fips", "fips").join(
            self.lookup, "fips"
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_fetch(df, ["fips", *self.scope], ["annual_avg_emplvl"])

    def derive(self, observations_df: DataFrame) -> DataFrame:
        aggregations = named_columns(
            n_counties="count(1)",
            **DISTRICT_EMPLOYMENT.levels,
            updated_at="max(fetched_at)"
        )
        return observations_df.groupBy(*self.scope).agg(*aggregations)


def stream_district_employment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream county employment and its revisions into stored district totals."""
    return DistrictEmployment(Inputs(spark, data_dir), output_dir).catch_up()
