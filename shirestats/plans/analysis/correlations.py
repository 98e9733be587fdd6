"""Pairwise correlations between the seven county indicators."""

from itertools import combinations, permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.dates import is_in_or_after_year
from shirestats.functions.expressions import literal, named_columns, rows_of
from shirestats.operators.gathering import repartition_by_keys
from shirestats.operators.lookups import salted_lookup
from shirestats.operators.ordering import with_cumulative_counts
from shirestats.plans.marts.county import build_county_panel, with_county_metrics
from shirestats.plans.shared.geography import WILDCARD
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs
from shirestats.storage.workspace import checkpoint

INDICATORS = (
    "co_hsg",
    "co_percent_in_pov",
    "co_unemployment_rate",
    "county_emp_5_yr_rounded",
    "county_gdp_growth",
    "county_pop_change_10_yr_rounded",
    "household_income",
)
MIN_COUNTIES = 3
_GROUP_KEYS = ["nationwide", "state_abbr", "date"]
_INDICATOR_INDICES = range(len(INDICATORS))


def indicator_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each indicator pair, per state and nationwide.

    Each year and pair uses the counties that have both values and requires at least three. Ties
    get their average rank. If either indicator is constant, both correlations are null.
    """
    pairs_expr = rows_of(
        {"first": literal(i), "second": literal(j), "a": a, "b": b}
        | {"rank_a": f"rank_{i}_{j}", "rank_b": f"rank_{j}_{i}"}
        for (i, a), (j, b) in combinations(enumerate(INDICATORS), 2)
    )
    observations_df = (
        _with_ranks(_build_county_year_indicators(Inputs(spark, data_dir), settings))
        .selectExpr(*_GROUP_KEYS, f"inline({pairs_expr})")
        .where("a IS NOT NULL AND b IS NOT NULL")
    )
    indicator_names_expr = f"array({', '.join(map(literal, INDICATORS))})"
    correlation_aggs = named_columns(
        n_counties="count(1)",
        linear_corr=_correlation_expr("a", "b"),
        rank_corr=_correlation_expr("rank_a", "rank_b"),
    )
    return (
        observations_df.groupBy(*_GROUP_KEYS, "first", "second")
        .agg(*correlation_aggs)
        .where(f"n_counties >= {MIN_COUNTIES}")
        .selectExpr(
            "IF(nationwide, 'all', 'state') AS geo_level",
            "state_abbr",
            "date",
            f"{indicator_names_expr}[first] AS indicator_a",
            f"{indicator_names_expr}[second] AS indicator_b",
            "n_counties",
            "linear_corr",
            "rank_corr",
        )
    )


def _build_county_year_indicators(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the indicators per listed county and published date, checkpointed with a ``row_id``."""
    return checkpoint(
        with_county_metrics(build_county_panel(inputs, settings), settings)
        .where(is_in_or_after_year("date", settings.publish_from))
        .join(inputs["counties"], "fips")
        .select(
            "state_abbr",
            "date",
            *INDICATORS,
            *named_columns(row_id="monotonically_increasing_id()"),
        )
    )


def _with_ranks(county_years_df: DataFrame) -> DataFrame:
    """Return each county-year twice, once with its state ranks and once with its national ranks.

    ``rank_<i>_<j>`` ranks indicator i among the counties that also have indicator j. Each value is
    sorted once, with one count for every other indicator, and pairs are formed only afterwards.
    """
    non_null_bitmask_expr = " + ".join(
        f"IF({name} IS NULL, 0, {1 << j})" for j, name in enumerate(INDICATORS)
    )
    values_df = (
        county_years_df.selectExpr("*", "explode(array(false, true)) AS nationwide")
        .withColumn(
            "state_abbr", F.expr(f"IF(nationwide, {literal(WILDCARD)}, state_abbr)")
        )
        .withColumn("present", F.expr(non_null_bitmask_expr))
        .selectExpr(
            "*", f"posexplode(array({', '.join(INDICATORS)})) AS (place, value)"
        )
        .where("value IS NOT NULL")
        .drop(*INDICATORS)
    )
    keys = [*_GROUP_KEYS, "place", "value"]
    count_aggs = {
        f"with_{j}": f"sum(bit_get(present, {j}))" for j in _INDICATOR_INDICES
    }
    counts_df = values_df.groupBy(*keys).agg(
        *named_columns(**count_aggs, count="count(1)")
    )
    cumulative_df = with_cumulative_counts(
        counts_df, [*_GROUP_KEYS, "place"], F.col("value"), list(count_aggs)
    )
    avg_rank_exprs = {
        f"rank_{j}": f"with_{j}_before + (with_{j} + 1) / 2" for j in _INDICATOR_INDICES
    }
    ranks_df = cumulative_df.select(*keys, *named_columns(**avg_rank_exprs))
    ranked_df = salted_lookup(
        values_df.drop("present"), ranks_df, keys, ["row_id"], sizes=cumulative_df
    )

    pivot_aggs = {
        name: f"max(value) FILTER (WHERE place = {i})"
        for i, name in enumerate(INDICATORS)
    }
    for i, j in permutations(_INDICATOR_INDICES, 2):
        pivot_aggs[f"rank_{i}_{j}"] = f"max(rank_{j}) FILTER (WHERE place = {i})"
    n_values = 2 * len(INDICATORS) * county_years_df.count()
    return (
        repartition_by_keys(ranked_df, ["row_id"], n_values)
        .groupBy(*_GROUP_KEYS, "row_id")
        .agg(*named_columns(**pivot_aggs))
    )


def _correlation_expr(a: str, b: str) -> str:
    """Return a SQL aggregate for Pearson's r, with noise near 0 zeroed and clamped to [-1, 1]."""
    corr_expr = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    has_variance = f"min({a}) < max({a}) AND min({b}) < max({b})"
    return f"CASE WHEN {has_variance} THEN IF(abs({corr_expr}) < 1e-9, 0D, greatest(least({corr_expr}, 1), -1)) END"
