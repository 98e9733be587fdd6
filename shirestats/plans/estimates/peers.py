"""Clustering of similar counties into peer groups."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.arithmetic import safe_divide
from shirestats.operators.clustering import equal_size_bucket, k_means, standardise
from shirestats.operators.ordering import with_row_number
from shirestats.operators.panels import pivot_to_panel
from shirestats.plans.shared.measures import county_series
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import COUNTY_SERIES_TEMPLATES
from shirestats.sources.inputs import Inputs

FEATURES = {
    "z_income": "ln(household_income)",
    "z_unemployment": safe_divide("num_unemployed", "clf"),
    "z_poverty": safe_divide("ppl_pov", "population"),
    "z_size": "ln(population)",
}
# Convergence tolerance: the fraction of counties that may remain closer to another centroid.
MAX_UNCONVERGED_FRACTION = 0.02


def county_peer_groups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_groups: int = 5,
) -> DataFrame:
    """Cluster counties by income, unemployment, poverty and population in the last year.

    A county's peers are a fairer benchmark than its neighbours. Clusters are initialised as
    equal-sized income buckets and refined by k-means. ``distance`` is the distance to the cluster
    centroid, so lower values indicate more typical counties.
    """
    facts_df = county_series(
        Inputs(spark, data_dir),
        dict.fromkeys(COUNTY_SERIES_TEMPLATES, settings.last_year),
    )
    valid_df = (
        pivot_to_panel(
            facts_df.where(f"date = DATE'{settings.last_year}-01-01'"),
            "fips",
            COUNTY_SERIES_TEMPLATES,
        )
        .select("fips", *COUNTY_SERIES_TEMPLATES)
        .dropna()
        .where("household_income > 0 AND clf > 0 AND population > 0")
    )
    ranked_df = with_row_number(valid_df, ["household_income", "fips"], "place")
    initial_cluster = equal_size_bucket("place", ranked_df.count(), n_groups)
    clustered_df = k_means(
        standardise(ranked_df, FEATURES),
        list(FEATURES),
        initial_cluster,
        MAX_UNCONVERGED_FRACTION,
    )
    return clustered_df.selectExpr(
        "fips", *FEATURES, "cluster AS peer_group", "distance"
    )
