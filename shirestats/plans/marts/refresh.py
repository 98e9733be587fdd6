"""Refresh all three dashboard marts, or extend the county mart by a year."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import named_columns
from shirestats.operators.differences import find_changed_cells
from shirestats.operators.panels import union_with_tag
from shirestats.plans.loading.current import merge_downloads
from shirestats.plans.marts.amendments import (
    apply_overrides,
    recover_output_dir,
    with_corrections,
)
from shirestats.plans.marts.catalog import (
    AREA_EXPR_BY_LEVEL,
    GDP_LEVEL_COLUMNS,
    HEADLINE_COLUMNS,
    MART_INPUTS,
    MARTS,
)
from shirestats.plans.marts.facts import county_facts, store_county_facts
from shirestats.plans.marts.mart import Mart
from shirestats.session import run_concurrently
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs
from shirestats.storage.tables import Table


def refresh_all_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the county, state and national marts and return a summary of each by date.

    All input schemas are validated before anything is written. A mart that was already built
    from the same files and settings is skipped, so an interrupted run resumes where it stopped.
    A mart that fails keeps its last published version. If downloads have been merged into
    the output directory, the merged data overrides the corresponding load log.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = recover_output_dir(spark, output_dir)
    inputs.check(MART_INPUTS)
    _refresh_marts(
        apply_overrides(inputs, MART_INPUTS, output_dir), output_dir, settings
    )
    return build_publication_report(spark, output_dir)


def refresh_marts_with_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the downloads of all five sources, publish the three marts and return a cell-level diff.

    The diff is also persisted. Its baseline is a build from the load logs without the downloads,
    so it isolates their effect and is the same on a rerun. A rerun parses and merges only new
    responses, and rebuilds nothing if there are none.
    """
    inputs, output_dir = Inputs(spark, data_dir), recover_output_dir(spark, output_dir)
    inputs.check([*MART_INPUTS, "saved_responses"])
    reduced_logs = merge_downloads(inputs, MART_INPUTS, output_dir, settings)
    merged_inputs = apply_overrides(inputs, MART_INPUTS, output_dir)
    log_inputs = with_corrections(inputs.with_stand_ins(reduced_logs), output_dir)
    facts = store_county_facts(merged_inputs, output_dir, settings)
    _refresh_marts(
        merged_inputs,
        output_dir,
        settings,
        {name: mart.with_facts(facts) for name, mart in MARTS.items()},
    )

    diff_table = Table(spark, f"{output_dir}/changes/downloads")
    fingerprint = f"{merged_inputs.fingerprint(MART_INPUTS)} {settings}"
    if not diff_table.was_built_from(fingerprint):
        diff_columns = "date", "column_name", "old_value", "new_value"
        diffs = {
            name: _diff_published_mart(MARTS[name], baseline_df, output_dir).selectExpr(
                f"{AREA_EXPR_BY_LEVEL[name]} AS geo_id", *diff_columns
            )
            for name, baseline_df in _build_marts_from_logs(
                log_inputs, output_dir, settings
            ).items()
        }
        diff_table.overwrite(
            union_with_tag(diffs, "mart").select("mart", "geo_id", *diff_columns),
            fingerprint,
        )
    return diff_table.read()


def build_publication_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count, non-null headline metric counts and total GDP per mart and date."""
    headline_dfs = {
        name: mart.publication.read(spark, output_dir).select(
            "date",
            *named_columns(**HEADLINE_COLUMNS[name], gdp=GDP_LEVEL_COLUMNS[name]),
        )
        for name, mart in MARTS.items()
    }
    aggregations = named_columns(
        n_rows="count(1)",
        n_income="count(income)",
        n_unemployment="count(unemployment)",
        n_gdp_growth="count(gdp_growth)",
        gdp_total="sum(gdp)",
    )
    return (
        union_with_tag(headline_dfs, "mart").groupBy("mart", "date").agg(*aggregations)
    )


def county_mart_add_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Extend the published county mart by one year and return a cell-level diff.

    The added year is the one after ``settings.last_year``. The mart is first refreshed through the
    previous last year, so the diff shows only the effects of the added year and no revisions.
    The diff is persisted; a rerun writes nothing and returns it again.
    """
    mart = MARTS["county"]
    extended_settings = replace(settings, last_year=settings.last_year + 1)
    output_dir = recover_output_dir(spark, output_dir)
    inputs = apply_overrides(Inputs(spark, data_dir), mart.tables, output_dir)
    if not mart.is_current(inputs, output_dir, extended_settings):
        mart.refresh(inputs, output_dir, settings)
    baseline_df = mart.current_rows(inputs, output_dir, settings)
    mart.refresh(inputs, output_dir, extended_settings)
    diff_table = Table(spark, f"{output_dir}/changes/added_year")
    fingerprint = mart.stamp(inputs, extended_settings)
    if not diff_table.was_built_from(fingerprint):
        diff_table.overwrite(
            _diff_published_mart(mart, baseline_df, output_dir), fingerprint
        )
    return diff_table.read()


def _refresh_marts(
    inputs: Inputs,
    output_dir: str,
    settings: Settings,
    marts: Mapping[str, Mart] = MARTS,
) -> None:
    tasks = {
        name: partial(mart.refresh, inputs, output_dir, settings)
        for name, mart in marts.items()
    }
    run_concurrently(inputs.spark, tasks)


def _build_marts_from_logs(
    log_inputs: Inputs, output_dir: str, settings: Settings
) -> dict[str, DataFrame]:
    """Build all three marts from shared facts, which are persisted so they are computed only once."""
    facts_table = Table(log_inputs.spark, f"{output_dir}/changes/logged_facts")
    facts = facts_table.overwrite(county_facts(log_inputs, settings))
    # The county mart pivots supplied facts without a shuffle, so partition them by fips first.
    facts_by_mart = dict.fromkeys(MARTS, facts) | {"county": facts.repartition("fips")}
    return {
        name: mart.build(log_inputs, settings, facts_by_mart[name])
        for name, mart in MARTS.items()
    }


def _diff_published_mart(
    mart: Mart, baseline_df: DataFrame, output_dir: str
) -> DataFrame:
    """Return the metric values that differ between the published mart and the baseline."""
    published_df = mart.publication.read(baseline_df.sparkSession, output_dir)
    return find_changed_cells(
        baseline_df, published_df, mart.publication.key, mart.publication.figures
    )
