"""Upsert a feed's downloads into its snapshot and report the action taken for each record.

See :mod:`shirestats.plans.loading.current` for the snapshot tables. After a merge, a snapshot
matches the result of a full rebuild in an empty output directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import named_columns
from shirestats.operators.panels import union_with_tag
from shirestats.plans.loading.current import FeedSnapshot
from shirestats.plans.loading.feeds import (
    EMPLOYMENT_FEED,
    NATIONAL_FEED,
    REGIONAL_FEED,
    EDUCATION_FEED,
    SERIES_FEED,
    Feed,
)
from shirestats.session import run_concurrently
from shirestats.sources.inputs import Inputs
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir

_MERGE_ACTION_EXPR = """CASE WHEN logged_at IS NULL THEN 'inserted'
                           WHEN fetched_at > logged_at THEN 'replaced' ELSE 'kept' END AS action"""


def upsert_series_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded series into the current observations and return the merged table.

    ``action`` indicates whether this merge ``inserted``, ``replaced`` or ``kept`` each row.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    comparison_df = merge_feed(SERIES_FEED, Inputs(spark, data_dir), output_dir)
    actions_df = comparison_df.where("wins").select(
        *SERIES_FEED.key,
        *named_columns(action="IF(was_stored, 'replaced', 'inserted')"),
    )
    merged_df = (
        FeedSnapshot(SERIES_FEED, spark, output_dir)
        .read()
        .drop("logged_at", "response_id")
    )
    return merged_df.join(actions_df, list(SERIES_FEED.key), "left").fillna(
        {"action": "kept"}
    )


def upsert_employment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded employment files into the stored levels and report on each incoming record.

    ``action`` is ``inserted`` for a new key, ``stale`` if the record is no newer than the stored
    one, and otherwise ``confirmed`` (same level) or ``revised`` (different level).
    """
    output_dir = resolve_output_dir(spark, output_dir)
    comparison_df = merge_feed(EMPLOYMENT_FEED, Inputs(spark, data_dir), output_dir)
    action_expr = """CASE WHEN NOT was_stored THEN 'inserted'
                     WHEN NOT wins THEN 'stale'
                     WHEN annual_avg_emplvl <=> stored_value THEN 'confirmed'
                     ELSE 'revised' END"""
    new_level_expr = "IF(wins, annual_avg_emplvl, stored_value)"
    return comparison_df.select(
        *EMPLOYMENT_FEED.key,
        *named_columns(
            old_level="stored_value", new_level=new_level_expr, action=action_expr
        ),
    )


def upsert_survey_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded education estimates and margins of error, and return the merged table.

    ``action`` indicates whether a download ``inserted`` the row or ``replaced`` the load log's row,
    or whether the log's row was ``kept``. It is stable across reruns.
    """
    return _merge_with_actions(
        EDUCATION_FEED, Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def upsert_accounts_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded regional and national accounts, and return the union of the merged tables.

    ``subject`` is the area or the national table. See :func:`upsert_survey_responses` for ``action``.
    """
    inputs, output_dir = Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    tasks = {
        f.name: partial(_merge_with_actions, f, inputs, output_dir)
        for f in (REGIONAL_FEED, NATIONAL_FEED)
    }
    merged_by_feed = {
        name: df.toDF("subject", "line", *df.columns[2:])
        for name, df in run_concurrently(spark, tasks).items()
    }
    key_columns = "dataset", "subject", "line", "time_period"
    combined_df = union_with_tag(merged_by_feed, "dataset")
    return combined_df.select(
        *key_columns, "unit_mult", "data_value", "fetched_at", "action"
    )


def merge_feed(feed: Feed, inputs: Inputs, output_dir: str) -> DataFrame:
    """Merge a fact feed and return the persisted comparison of incoming and stored rows.

    Stored rows outside the incoming downloads are filtered out at the scan, so a small batch does
    not shuffle the whole table.
    """
    snapshot = FeedSnapshot(feed, inputs.spark, output_dir)
    key_columns = list(feed.key)
    tasks = {
        "stored": partial(snapshot.take_in_log, inputs),
        "parsed": partial(feed.load, inputs["saved_responses"], output_dir),
    }
    parsed_df = run_concurrently(inputs.spark, tasks)["parsed"]
    stored_df = snapshot.read_beside(parsed_df).select(
        *key_columns,
        "logged_at",
        *named_columns(stored_value=feed.values[0], stored=snapshot.standing),
    )
    merge_flags = named_columns(
        was_stored="stored IS NOT NULL",
        wins=f"stored IS NULL OR {snapshot.standing} > stored",
    )
    joined_df = (
        feed.winners(parsed_df)
        .join(stored_df, key_columns, "left")
        .select("*", *merge_flags)
    )
    report_table = Table(inputs.spark, f"{output_dir}/merges/{feed.name}")
    comparison_df = report_table.overwrite(joined_df.drop("stored"))
    upserts_df = comparison_df.where("wins").select(*snapshot.columns)
    if not upserts_df.isEmpty():
        snapshot.upsert(upserts_df)
    return comparison_df


def _merge_with_actions(feed: Feed, inputs: Inputs, output_dir: str) -> DataFrame:
    merge_feed(feed, inputs, output_dir)
    snapshot_df = FeedSnapshot(feed, inputs.spark, output_dir).read()
    return snapshot_df.selectExpr(
        *feed.key, *feed.values, "fetched_at", _MERGE_ACTION_EXPR
    )
