"""Distribution of household income across counties.

A state, a district or one year of national data can contain any share of all counties, so ranks
and medians are computed over range partitions rather than in one task per group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.arithmetic import thousands_to_persons
from shirestats.functions.expressions import named_columns
from shirestats.operators.changes import lag_rows
from shirestats.operators.lookups import salted_lookup
from shirestats.operators.ordering import (
    median_from_cumulative_counts,
    with_cumulative_count,
)
from shirestats.operators.panels import pivot_to_panel
from shirestats.plans.shared.geography import DISTRICT_KEYS, WILDCARD, in_districts
from shirestats.plans.shared.measures import read_county_incomes, county_series
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs
from shirestats.storage.workspace import checkpoint

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative error of a quantile's rank is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def county_income_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank counties by income in their state and nationwide, with the change in national rank.

    Ties share a rank and leave a gap after it, as with SQL ``RANK``.
    """
    incomes_df = checkpoint(_read_non_null_incomes(Inputs(spark, data_dir), settings))
    national_keys = ["date", "household_income"]
    state_keys = ["state_abbr", *national_keys]
    counts_df = (
        incomes_df.groupingSets([state_keys, national_keys], *state_keys)
        .agg(*named_columns(nationwide="grouping(state_abbr) = 1", n="count(1)"))
        .fillna({"state_abbr": WILDCARD})
    )
    group_keys = ["nationwide", "state_abbr", "date"]
    cumulative_df = with_cumulative_count(
        counts_df, group_keys, F.desc("household_income"), "n"
    )
    state_ranks_df = cumulative_df.where("NOT nationwide").select(
        *state_keys, *named_columns(state_rank="n_before + 1")
    )
    national_ranks_df = cumulative_df.where("nationwide").select(
        *national_keys, *named_columns(national_rank="n_before + 1", n_ranked="n_total")
    )
    rank_change_expr = f"{lag_rows('national_rank', 1, ['fips'])} - national_rank"
    ranked_df = incomes_df
    for ranks_df, keys in (
        (state_ranks_df, state_keys),
        (national_ranks_df, national_keys),
    ):
        key_counts_df = incomes_df.groupBy(*keys).count()
        ranked_df = salted_lookup(
            ranked_df, ranks_df, keys, spread_by=["fips"], sizes=key_counts_df
        )
    return ranked_df.select(
        *incomes_df.columns,
        "state_rank",
        "national_rank",
        "n_ranked",
        *named_columns(places_gained=rank_change_expr),
    )


def district_income_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the mean, population-weighted mean, median and range of county incomes per district.

    Only counties with an income and a positive population are included. The median is exact.
    """
    inputs = Inputs(spark, data_dir)
    measures = ("household_income", "population")
    facts_df = county_series(inputs, dict.fromkeys(measures, settings.publish_from))
    group_keys = [*DISTRICT_KEYS, "date"]
    counts_df = (
        pivot_to_panel(facts_df, "fips", measures)
        .select(
            "*",
            *named_columns(
                income="household_income", people=thousands_to_persons("population")
            ),
        )
        .where("income IS NOT NULL AND people > 0")
        .transform(in_districts, inputs)
        .groupBy(*group_keys, "income")
        .agg(*named_columns(n="count(1)", people="sum(people)"))
    )
    summary_aggs = named_columns(
        n_counties="sum(n)",
        mean_income="sum(income * n) / sum(n)",
        weighted_income="sum(income * people) / sum(people)",
        median_income=median_from_cumulative_counts("income", "n"),
        min_income="min(income)",
        max_income="max(income)",
    )
    return (
        with_cumulative_count(counts_df, group_keys, F.asc("income"), "n")
        .groupBy(*group_keys)
        .agg(*summary_aggs)
    )


def approx_income_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate county income quantiles per state and nationwide (``*``), for legends."""
    incomes_df = _read_non_null_incomes(Inputs(spark, data_dir), settings)
    probabilities = ", ".join(f"{probability}D" for probability in QUANTILES.values())
    percentile_expr = f"percentile_approx(household_income, array({probabilities}), {QUANTILE_ACCURACY})"
    quantile_exprs = {name: f"bands[{i}]" for i, name in enumerate(QUANTILES)}
    return (
        incomes_df.groupingSets(
            [["state_abbr", "date"], ["date"]], "state_abbr", "date"
        )
        .agg(*named_columns(n_counties="count(1)", bands=percentile_expr))
        .select("state_abbr", "date", "n_counties", *named_columns(**quantile_exprs))
        .fillna({"state_abbr": WILDCARD})
    )


def _read_non_null_incomes(inputs: Inputs, settings: Settings) -> DataFrame:
    return read_county_incomes(inputs, settings.publish_from).where(
        "household_income IS NOT NULL"
    )
