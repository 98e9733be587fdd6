"""Map the manually maintained, name-keyed reference tables to county FIPS codes.

Names are matched exactly and within a state. All downstream joins use codes as the join key,
because names are not unique across states and are spelt differently by every source.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shirestats.functions.expressions import literal, named_columns, rows_of
from shirestats.functions.text import fill_template
from shirestats.operators.joins import selective_salted_join
from shirestats.operators.sizes import with_lookup_join_hint, broadcast_if_small
from shirestats.sources.codes import COUNTY_SERIES_TEMPLATES, STATE_SERIES_TEMPLATES
from shirestats.sources.inputs import Inputs

COUNTY_NAME_KEYS = ["state_abbr", "county_name"]
DISTRICT_KEYS = ["state_abbr", "district"]
# Placeholder for the state or district in a row that covers all of them.
WILDCARD = "*"


def with_district(counties: DataFrame, inputs: Inputs, how: str = "left") -> DataFrame:
    """Add ``district`` and ``entry_id``, using the first entry if a county has duplicates."""
    first_entries = (
        inputs["district_members"]
        .groupBy(*COUNTY_NAME_KEYS)
        .agg(
            *named_columns(
                district="min_by(district, entry_id)", entry_id="min(entry_id)"
            )
        )
    )
    return _join_on_county_name(counties, first_entries, inputs, how)


def with_abbreviation(counties: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the ``abbreviation`` used in population series ids, or null if the county has none."""
    abbreviations = inputs["county_abbreviations"].distinct()
    return _join_on_county_name(counties, abbreviations, inputs, "left")


def get_district_counties(inputs: Inputs) -> DataFrame:
    """Return ``fips``, ``state_abbr`` and ``district`` for each listed county with a district."""
    return with_district(inputs["counties"], inputs, "inner").select(
        "fips", *DISTRICT_KEYS
    )


def in_districts(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Filter to counties that have a district, adding ``state_abbr`` and ``district``."""
    return rows.join(
        broadcast_if_small(get_district_counties(inputs), inputs["counties"]), "fips"
    )


def with_geography(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Filter to listed counties, adding their name, state and nullable district."""
    counties = inputs["counties"]
    return rows.join(
        with_lookup_join_hint(with_district(counties, inputs), counties), "fips"
    )


def count_counties_per_district(inputs: Inputs) -> DataFrame:
    """Count the listed counties in each district as ``district_size``."""
    return (
        get_district_counties(inputs)
        .groupBy(*DISTRICT_KEYS)
        .agg(*named_columns(district_size="count(1)"))
    )


def filter_listed_counties(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Keep the rows whose ``fips`` is in the ``counties`` table."""
    return rows.join(inputs["counties"], "fips", "left_semi")


def build_county_series_ids(inputs: Inputs, measures: Iterable[str]) -> DataFrame:
    """Return ``fips``, ``state_abbr``, ``measure`` and ``series_id`` for each listed county."""
    templates = {measure: COUNTY_SERIES_TEMPLATES[measure] for measure in measures}
    counties = inputs["counties"]
    if "population" in templates:
        counties = with_abbreviation(counties, inputs)
    return counties.selectExpr("fips", "state_abbr", _ids(templates))


def build_state_series_ids(inputs: Inputs, measures: Iterable[str]) -> DataFrame:
    """Return ``state_abbr``, ``measure`` and ``series_id`` for each state."""
    templates = {measure: STATE_SERIES_TEMPLATES[measure] for measure in measures}
    return inputs["states"].selectExpr("state_abbr", _ids(templates))


def get_state_areas(inputs: Inputs) -> DataFrame:
    """Return ``state_abbr`` and the state-level area code as ``fips``."""
    return inputs["states"].selectExpr("state_abbr", "state_fips AS fips")


def get_areas_by_state(inputs: Inputs) -> DataFrame:
    """Return ``state_abbr``, ``fips`` and ``is_state`` for each state and listed county."""
    counties = inputs["counties"].selectExpr("state_abbr", "fips", "false AS is_state")
    return counties.unionByName(
        get_state_areas(inputs).selectExpr("*", "true AS is_state")
    )


def _join_on_county_name(
    counties: DataFrame, lookup_df: DataFrame, inputs: Inputs, how: str
) -> DataFrame:
    return selective_salted_join(
        counties, lookup_df, COUNTY_NAME_KEYS, ["fips"], inputs["counties"], how
    )


def _ids(templates: Mapping[str, str]) -> str:
    id_exprs = (
        {"measure": literal(m), "series_id": fill_template(t)}
        for m, t in templates.items()
    )
    return f"inline({rows_of(id_exprs)})"
