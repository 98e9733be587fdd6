"""Correct county names in the district membership lists and recompute the affected districts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns
from shirestats.operators.differences import find_changed_cells
from shirestats.operators.joins import SMALL_SALT_COUNT, salted_join
from shirestats.operators.sizes import fits_broadcast, prefilter_by_keys
from shirestats.plans.marts.amendments import (
    get_applied_corrections_table,
    recover_output_dir,
    with_corrections,
    with_feed_snapshots,
)
from shirestats.plans.marts.county import (
    COUNTY_MART_SPEC,
    COUNTY_PUBLICATION,
    build_county_mart,
)
from shirestats.plans.marts.facts import store_county_facts
from shirestats.plans.quality.names import suggest_county_names
from shirestats.plans.shared.geography import (
    DISTRICT_KEYS,
    get_district_counties,
    with_district,
)
from shirestats.session import run_concurrently
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import InputError, Inputs
from shirestats.storage.files import Folder, escape_glob
from shirestats.storage.tables import Table
from shirestats.storage.workspace import checkpoint

MANUAL_CORRECTIONS_TABLE = "district_corrections"
_DISTRICT_METRIC_COLUMNS = [
    name for name in COUNTY_PUBLICATION.figures if name.startswith("add_")
]


def apply_district_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Correct misspelt district members, recompute their districts and return the changed cells.

    ``corrections`` maps ``entry_id`` to the correct ``county_name``. If omitted, corrections are
    read from ``district_corrections.parquet`` in the input directory, falling back to the
    suggested ones. They replace any earlier corrections and also apply to later jobs; the source
    lists are never modified. The result is a diff against the uncorrected mart, where ``n_joined``
    is the number of counties the district gained. Reapplying the same corrections writes nothing.
    """
    output_dir = recover_output_dir(spark, output_dir)
    given = with_feed_snapshots(
        Inputs(spark, data_dir), COUNTY_MART_SPEC.tables, output_dir
    )
    _store(
        _get_default_corrections(given) if corrections is None else corrections,
        given,
        output_dir,
    )
    corrected = with_corrections(given, output_dir)
    fingerprint = COUNTY_MART_SPEC.stamp(corrected, settings)
    mart_table = COUNTY_PUBLICATION.table(spark, output_dir)
    changes_table = Table(spark, f"{output_dir}/changes/corrections")
    if changes_table.was_built_from(fingerprint) and mart_table.was_built_from(
        fingerprint
    ):
        return changes_table.read()

    members_table = Table(spark, f"{output_dir}/corrections/lists")
    tasks = {
        "lists": partial(members_table.overwrite, corrected["district_members"]),
        "uncorrected": partial(_load_uncorrected_baseline, given, output_dir, settings),
        "affected": partial(_find_affected_areas, given, corrected),
    }
    results = run_concurrently(spark, tasks)
    (facts, baseline), (districts, counties) = (
        results["uncorrected"],
        results["affected"],
    )

    affected_facts = prefilter_by_keys(facts, counties, ["fips"])
    recomputed_rows = build_county_mart(
        corrected.replacing(counties=counties), settings, affected_facts
    )
    recomputed_rows = checkpoint(recomputed_rows)
    replaced_rows, unaffected_rows = _split_by_counties(baseline, counties)
    changes_table.overwrite(
        _diff_district_rows(replaced_rows, recomputed_rows, districts), fingerprint
    )
    has_downloads = given.has_downloads(COUNTY_MART_SPEC.tables)
    COUNTY_PUBLICATION.publish(
        recomputed_rows.unionByName(unaffected_rows),
        output_dir,
        fingerprint,
        has_downloads,
    )
    return changes_table.read()


def suggest_corrections(inputs: Inputs) -> DataFrame:
    """Suggest the closest county name for each unmatched entry, if that county has no district.

    Columns other than ``entry_id`` and ``county_name`` are included for manual review.
    """
    assigned_counties = get_district_counties(inputs).selectExpr(
        "fips AS suggested_fips"
    )
    return (
        suggest_county_names(inputs)
        .where("suggested_fips IS NOT NULL")
        .join(assigned_counties, "suggested_fips", "left_anti")
        .selectExpr(
            "entry_id",
            "suggested_name AS county_name",
            "state_abbr",
            "entry_name",
            "distance",
        )
    )


def _get_default_corrections(inputs: Inputs) -> DataFrame:
    if Folder(inputs.spark, inputs.path(MANUAL_CORRECTIONS_TABLE)).exists(""):
        return inputs.spark.read.parquet(
            escape_glob(inputs.path(MANUAL_CORRECTIONS_TABLE))
        )
    return suggest_corrections(inputs)


def _store(corrections: DataFrame, inputs: Inputs, output_dir: str) -> None:
    """Validate the corrections and persist those that change a name, unless already stored."""
    requested = corrections.selectExpr(
        "bigint(entry_id) AS entry_id", "county_name AS new_name"
    )
    entries = inputs["district_members"].withColumnRenamed("county_name", "old_name")
    joined = checkpoint(requested.distinct().join(entries, "entry_id", "left"))
    is_valid = "count(1) = 1 AND count(old_name) = 1 AND count(new_name) = 1"
    if (
        invalid_row := joined.groupBy("entry_id")
        .agg(*named_columns(ok=is_valid))
        .where("NOT ok")
        .first()
    ):
        raise InputError(
            f"entry {invalid_row.entry_id} is not listed or lacks one single corrected name"
        )

    columns = "entry_id", "state_abbr", "district", "old_name", "new_name"
    applied = joined.where("old_name <> new_name").select(*columns)
    checksum_expr = (
        f"concat_ws(':', count(1), hex(bit_xor(xxhash64({', '.join(columns)}))))"
    )
    (fingerprint,) = applied.selectExpr(checksum_expr).first()
    table = get_applied_corrections_table(inputs.spark, output_dir)
    if not table.was_built_from(fingerprint):
        table.overwrite(applied, fingerprint)


def _load_uncorrected_baseline(
    given: Inputs, output_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the stored facts and the uncorrected county mart, publishing it if none exists yet."""
    if not COUNTY_PUBLICATION.table(given.spark, output_dir).exists():
        COUNTY_MART_SPEC.refresh(given, output_dir, settings)
    facts = store_county_facts(given, output_dir, settings)
    if COUNTY_MART_SPEC.is_current(given, output_dir, settings):
        return facts, COUNTY_PUBLICATION.read(given.spark, output_dir)
    return facts, checkpoint(build_county_mart(given, settings, facts))


def _find_affected_areas(
    given: Inputs, corrected: Inputs
) -> tuple[DataFrame, DataFrame]:
    """Return districts that gain or lose a county (with ``n_joined``) and the counties to recompute."""
    old_assignments = get_district_counties(given).selectExpr(
        "fips", "district AS former"
    )
    counties = with_district(given["counties"], corrected).join(
        old_assignments, "fips", "left"
    )
    counties = checkpoint(
        counties.select("*", *named_columns(moved="NOT district <=> former"))
    )
    new_and_old_districts = "inline(array(struct(district, 1 AS joined), struct(former AS district, 0 AS joined)))"
    districts = checkpoint(
        counties.where("moved")
        .selectExpr("state_abbr", new_and_old_districts)
        .where("district IS NOT NULL")
        .groupBy(*DISTRICT_KEYS)
        .agg(*named_columns(n_joined="sum(joined)"))
    )
    flagged_counties = salted_join(
        counties, districts, DISTRICT_KEYS, ["fips"], "left", SMALL_SALT_COUNT
    )
    affected_counties = flagged_counties.where("moved OR n_joined IS NOT NULL").select(
        *given["counties"].columns
    )
    return districts, checkpoint(affected_counties)


def _split_by_counties(
    df: DataFrame, counties: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that belong to ``counties`` and the rest.

    The FIPS codes are broadcast if they fit, to avoid a shuffle. Their size is measured explicitly
    because they come from joins, whose output size Spark greatly overestimates.
    """
    fips_codes = counties.select("fips")
    if fits_broadcast(fips_codes):
        fips_codes = F.broadcast(fips_codes)
    return df.join(fips_codes, "fips", "left_semi"), df.join(
        fips_codes, "fips", "left_anti"
    )


def _diff_district_rows(
    old_df: DataFrame, new_df: DataFrame, districts: DataFrame
) -> DataFrame:
    key_columns = [*DISTRICT_KEYS, "date"]
    before, after = (
        df.where("district IS NOT NULL")
        .select(*key_columns, *_DISTRICT_METRIC_COLUMNS)
        .dropDuplicates(key_columns)
        for df in (old_df, new_df)
    )
    changed_cells = find_changed_cells(
        before, after, key_columns, _DISTRICT_METRIC_COLUMNS
    ).drop("is_new_row")
    return changed_cells.join(districts, DISTRICT_KEYS)
