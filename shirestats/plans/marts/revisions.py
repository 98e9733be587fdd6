"""Incremental update of the county mart that rebuilds only the districts affected by new fetches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shirestats.operators.differences import find_changed_cells
from shirestats.operators.joins import SMALL_SALT_COUNT, salted_join
from shirestats.operators.panels import union_by_name
from shirestats.operators.sizes import prefilter_by_keys
from shirestats.plans.marts.amendments import (
    apply_history_overrides,
    filter_fetches,
    recover_output_dir,
)
from shirestats.plans.marts.catalog import MARTS
from shirestats.plans.marts.county import COUNTY_PUBLICATION, build_county_mart
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import (
    DISTRICT_KEYS,
    build_county_series_ids,
    with_district,
)
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import COUNTY_SERIES_TEMPLATES
from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import (
    EMPLOYMENT_LOG,
    REGIONAL_LOG,
    EDUCATION_LOG,
    SERIES_LOG,
)
from shirestats.storage.tables import Table
from shirestats.storage.workspace import checkpoint

DEFAULT_CUTOFF = datetime(2026, 3, 5)
_AREA_LOGS = (EDUCATION_LOG, EMPLOYMENT_LOG, REGIONAL_LOG)


def county_mart_apply_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cut_off: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Incrementally update the county mart from its snapshot as of ``cut_off`` (UTC).

    A fetch after the cutoff rebuilds the county's whole district, or just the county if it has none.
    Returns the published table with an ``action`` column: ``kept`` for rows carried over, and
    ``inserted``, ``revised`` or ``confirmed`` for rebuilt rows. A completed update is not rerun.
    Downloads merged into the output directory count as fetches.
    """
    mart = MARTS["county"].direct()
    key_columns = list(COUNTY_PUBLICATION.key)
    output_dir = recover_output_dir(spark, output_dir)
    inputs = apply_history_overrides(Inputs(spark, data_dir), mart.tables, output_dir)
    fingerprint = mart.stamp(inputs, settings)
    cutoff_suffix = f" as of {cut_off}"
    actions_table = Table(spark, f"{output_dir}/changes/revisions")
    already_applied = actions_table.was_built_from(fingerprint + cutoff_suffix)
    if not (already_applied and mart.is_current(inputs, output_dir, settings)):
        after_cutoff = f"fetched_at > TIMESTAMP_NTZ '{cut_off}'"
        mart.refresh(
            filter_fetches(inputs, f"NOT {after_cutoff}"), output_dir, settings
        )
        snapshot = COUNTY_PUBLICATION.read(spark, output_dir)
        counties = checkpoint(
            _find_affected_counties(filter_fetches(inputs, after_cutoff), settings)
        )
        rebuilt = checkpoint(
            build_county_mart(_filter_inputs_to_counties(counties, inputs), settings)
        )
        replaced, unaffected = (
            snapshot.join(counties, "fips", how) for how in ("left_semi", "left_anti")
        )
        actions_table.overwrite(
            _classify_row_changes(replaced, rebuilt), fingerprint + cutoff_suffix
        )
        has_downloads = inputs.has_downloads(mart.tables)
        COUNTY_PUBLICATION.publish(
            rebuilt.unionByName(unaffected), output_dir, fingerprint, has_downloads
        )
    published = COUNTY_PUBLICATION.read(spark, output_dir).join(
        actions_table.read(), key_columns, "left"
    )
    return published.selectExpr(
        *COUNTY_PUBLICATION.columns, "coalesce(action, 'kept') AS action"
    )


def _find_affected_counties(new_inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the listed counties with data in ``new_inputs``, plus the other counties in their districts."""
    fips_dfs = [
        measures.read_county_series_history(new_inputs, settings).select("fips"),
        measures.read_education_log(new_inputs, settings.survey_years).selectExpr(
            "geoid AS fips"
        ),
        measures.total_employment(new_inputs, settings.employment_years).select("fips"),
        measures.read_gdp_log(new_inputs, settings.gdp_years).selectExpr(
            "geo_fips AS fips"
        ),
    ]
    updated_fips = (
        union_by_name(fips_dfs).distinct().selectExpr("fips", "true AS touched")
    )
    counties = checkpoint(
        with_district(new_inputs["counties"], new_inputs).join(
            updated_fips, "fips", "left"
        )
    )
    districts = (
        counties.where("touched").selectExpr(*DISTRICT_KEYS, "true AS near").distinct()
    )
    flagged = salted_join(
        counties, districts, DISTRICT_KEYS, ["fips"], "left", SMALL_SALT_COUNT
    )
    return flagged.where("touched OR near").select(*new_inputs["counties"].columns)


def _filter_inputs_to_counties(counties: DataFrame, inputs: Inputs) -> Inputs:
    """Restrict the inputs to the given counties, prefiltering the load logs before any shuffle."""
    series_ids = build_county_series_ids(
        inputs.replacing(counties=counties), COUNTY_SERIES_TEMPLATES
    )
    logs = {
        SERIES_LOG.table: prefilter_by_keys(
            inputs[SERIES_LOG.table], series_ids, ["series_id"]
        )
    }
    for log in _AREA_LOGS:
        area_column = log.figure[0]
        area_keys = counties.withColumnRenamed("fips", area_column)
        logs[log.table] = prefilter_by_keys(inputs[log.table], area_keys, [area_column])
    return inputs.replacing(counties=counties, **logs)


def _classify_row_changes(previous: DataFrame, rebuilt: DataFrame) -> DataFrame:
    key_columns = list(COUNTY_PUBLICATION.key)
    changed_cells = find_changed_cells(
        previous, rebuilt, key_columns, COUNTY_PUBLICATION.figures
    )
    return (
        rebuilt.join(
            previous.selectExpr(*key_columns, "true AS known"), key_columns, "left"
        )
        .join(
            changed_cells.selectExpr(*key_columns, "true AS changed").distinct(),
            key_columns,
            "left",
        )
        .selectExpr(
            *key_columns,
            "IF(known, IF(changed, 'revised', 'confirmed'), 'inserted') AS action",
        )
    )
