"""Data quality checks for the place names used as join keys."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import named_columns
from shirestats.functions.text import extract_county_name
from shirestats.operators.joins import SMALL_SALT_COUNT, salted_join
from shirestats.operators.panels import union_with_tag
from shirestats.operators.spelling import fuzzy_match_names
from shirestats.plans.shared.geography import COUNTY_NAME_KEYS
from shirestats.sources.inputs import Inputs


def geography_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source names of listed counties that would not match the county list in a join by name."""
    inputs = Inputs(spark, data_dir)

    def count_name_variants(
        table: str, fips_column: str, name_column: str, match_expr: str
    ) -> DataFrame:
        return (
            inputs[table]
            .where(f"{name_column} IS NOT NULL")
            .groupBy(*named_columns(fips=fips_column, raw_name=name_column))
            .agg(*named_columns(n_rows="count(1)"))
            .select("*", *named_columns(match_name=match_expr))
        )

    sources = {
        "survey": count_name_variants(
            "survey_estimates", "geoid", "place_name", extract_county_name("raw_name")
        ),
        "regional": count_name_variants(
            "regional_accounts", "geo_fips", "geo_name", "raw_name"
        ),
    }
    return (
        union_with_tag(sources, "source")
        .join(inputs["counties"], "fips")
        .where("match_name <> county_name")
        .select("source", "fips", "raw_name", "match_name", "county_name", "n_rows")
    )


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find county names that do not appear exactly once in both the county list and the crosswalk."""
    inputs = Inputs(spark, data_dir)
    combined = inputs["counties"].unionByName(
        inputs["district_members"], allowMissingColumns=True
    )
    counts = named_columns(
        n_counties="count(fips)",
        n_entries="count(entry_id)",
        n_districts="count(DISTINCT district)",
    )
    problem = """CASE WHEN n_counties = 0 THEN 'unknown_county'
                      WHEN n_entries = 0 THEN 'unmapped'
                      WHEN n_counties > 1 THEN 'ambiguous_name'
                      WHEN n_districts > 1 THEN 'several_districts'
                      WHEN n_entries > 1 THEN 'repeated_entry' END"""
    return (
        combined.groupBy(*COUNTY_NAME_KEYS)
        .agg(*counts)
        .select(
            *COUNTY_NAME_KEYS,
            *named_columns(problem=problem),
            "n_counties",
            "n_entries",
            "n_districts",
        )
        .where("problem IS NOT NULL")
    )


def crosswalk_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest county name in the same state for each unmatched crosswalk entry.

    The maximum edit distance is 2. Matching ignores case and leading or trailing spaces, but is
    accent-sensitive. Ties are broken by the lowest FIPS code.
    """
    return suggest_county_names(Inputs(spark, data_dir))


def suggest_county_names(inputs: Inputs) -> DataFrame:
    """Compute :func:`crosswalk_name_suggestions` for the given inputs."""
    normalized_name = "lower(trim(county_name))"
    entries = inputs["district_members"]
    names = inputs["counties"].select(*COUNTY_NAME_KEYS).distinct()
    unmatched_entries = salted_join(
        entries, names, COUNTY_NAME_KEYS, ["entry_id"], "left_anti", SMALL_SALT_COUNT
    )
    unmatched = unmatched_entries.select(
        "entry_id",
        "state_abbr",
        *named_columns(entry_name="county_name", typed=normalized_name),
    )
    reference_names = (
        inputs["counties"]
        .groupBy("state_abbr", *named_columns(known=normalized_name))
        .agg(*named_columns(fips="min(fips)", county_name="min_by(county_name, fips)"))
    )
    unmatched_names = unmatched.select("state_abbr", "typed").distinct()
    best_matches = (
        fuzzy_match_names(
            unmatched_names, reference_names, ["state_abbr"], "typed", "known"
        )
        .groupBy("state_abbr", "typed")
        .agg(*named_columns(best="min(struct(distance, fips, county_name))"))
    )
    return salted_join(
        unmatched, best_matches, ["state_abbr", "typed"], ["entry_id"]
    ).selectExpr(
        "entry_id",
        "state_abbr",
        "entry_name",
        "best.fips AS suggested_fips",
        "best.county_name AS suggested_name",
        "best.distance AS distance",
    )
