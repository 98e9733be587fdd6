"""Live tables built from the series observation log."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.dates import is_in_or_after_year
from shirestats.functions.expressions import literal, named_columns
from shirestats.operators.figures import latest_value, get_latest_fetch
from shirestats.operators.panels import annual_means, complete_year_mean
from shirestats.plans.indicators.definitions import (
    COUNTY_UNEMPLOYMENT,
    with_county_indicators,
)
from shirestats.plans.shared.geography import build_county_series_ids
from shirestats.plans.shared.measures import (
    LABOUR_MEASURES,
    get_series_ids_by_frequency,
    series_filter_expr,
)
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import COUNTY_SERIES_TEMPLATES, MONTHLY, VALUES_PER_YEAR
from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import SERIES_LOG
from shirestats.streaming.live_table import LiveRollUp, LiveTable


class CurrentObservations(LiveTable):
    """The latest value of each observation, with its first and latest fetch timestamps."""

    name = "current_observations"
    source = SERIES_LOG.table
    key = SERIES_LOG.figure
    cluster_by = ("series_id",)

    def apply(self, batch_df: DataFrame) -> None:
        observations_df = batch_df.select(
            "*", *named_columns(first_fetched_at="fetched_at")
        )
        if self.results.exists():
            batch_keys_df = batch_df.select(*self.key).distinct()
            candidates_df = self.results.read_near(batch_df)
            observations_df = observations_df.unionByName(
                candidates_df.join(batch_keys_df, list(self.key), "left_semi")
            )
        agg_cols = named_columns(
            obs_value=latest_value("obs_value"),
            fetched_at="max(fetched_at)",
            first_fetched_at="min(first_fetched_at)",
        )
        self.results.upsert(observations_df.groupBy(*self.key).agg(*agg_cols))


class AnnualAverages(LiveRollUp):
    """The running annual mean of each monthly series, final once a year has twelve months."""

    name = "annual_averages"
    source = SERIES_LOG.table
    key = ("series_id", "date")
    scope = ("series_id", "year")

    def lookup_of(self, inputs: Inputs) -> DataFrame:
        return get_series_ids_by_frequency(inputs, MONTHLY)

    def figures_of(self, batch_df: DataFrame) -> DataFrame:
        recent_df = batch_df.where(
            is_in_or_after_year("obs_date", self.settings.history_from)
        )
        facts_df = self.merge(
            recent_df.select("*", *named_columns(year="year(obs_date)"))
        )
        return facts_df.join(self.lookup, "series_id", "left_semi")

    def merge(self, facts_df: DataFrame) -> DataFrame:
        return get_latest_fetch(
            facts_df, ["series_id", "year", "obs_date"], ["obs_value"]
        )

    def derive(self, facts_df: DataFrame) -> DataFrame:
        mean_cols = named_columns(
            running_mean="mean",
            annual_value=complete_year_mean(VALUES_PER_YEAR[MONTHLY]),
        )
        annual_df = annual_means(facts_df, ["series_id"], "obs_date", "obs_value")
        return annual_df.select("series_id", "date", "n_values", *mean_cols)


class CountyUnemployment(LiveRollUp):
    """County unemployment rates and their year-over-year changes.

    Each affected county is recomputed in full, since revising a year alters the next year's change.
    """

    name = "county_unemployment"
    source = SERIES_LOG.table
    key = ("fips", "date")
    scope = ("fips",)

    def lookup_of(self, inputs: Inputs) -> DataFrame:
        return build_county_series_ids(inputs, LABOUR_MEASURES)

    def figures_of(self, batch_df: DataFrame) -> DataFrame:
        start_years = dict.fromkeys(LABOUR_MEASURES, self.settings.county_base_year)
        labour_df = batch_df.where(
            series_filter_expr(COUNTY_SERIES_TEMPLATES, start_years)
        )
        return (
            get_latest_fetch(labour_df, SERIES_LOG.figure, ["obs_value"])
            .join(self.lookup, "series_id")
            .selectExpr(
                "fips", "measure", "obs_date AS date", "obs_value", "fetched_at"
            )
        )

    def merge(self, facts_df: DataFrame) -> DataFrame:
        return get_latest_fetch(facts_df, ["fips", "measure", "date"], ["obs_value"])

    def derive(self, facts_df: DataFrame) -> DataFrame:
        measure_exprs = {
            name: latest_value("obs_value", where=f"measure = {literal(name)}")
            for name in LABOUR_MEASURES
        }
        panel_df = (
            facts_df.repartition("fips")
            .groupBy("fips", "date")
            .agg(*named_columns(**measure_exprs, updated_at="max(fetched_at)"))
        )
        return (
            with_county_indicators(panel_df, [COUNTY_UNEMPLOYMENT])
            .where(is_in_or_after_year("date", self.settings.publish_from))
            .select(
                "fips",
                "date",
                *LABOUR_MEASURES,
                "co_unemployment_rate",
                "co_ur_chg",
                "updated_at",
            )
        )


def stream_current_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed fetches and revisions, and upsert the latest observations."""
    return CurrentObservations(Inputs(spark, data_dir), output_dir).catch_up()


def stream_annual_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update annual averages from monthly observations and their revisions."""
    return AnnualAverages(Inputs(spark, data_dir), output_dir, settings).catch_up()


def stream_county_unemployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update county rates from the two labour series, which arrive separately."""
    return CountyUnemployment(Inputs(spark, data_dir), output_dir, settings).catch_up()
