"""Tests for merging batches of log rows into a feed snapshot. All data is synthetic."""

from shirestats.plans.loading.current import FeedSnapshot
from shirestats.plans.loading.feeds import SERIES_FEED
from shirestats.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start
from tests.test_latest_fetches import create_fetch_log_inputs
from tests.test_plans import describe_executed_operators


def test_batch_merges_with_all_stored_layers_in_one_shuffle(
    spark, output_dir, like_a_cluster
):
    snapshot = FeedSnapshot(SERIES_FEED, spark, output_dir)
    upserted_dfs = []
    snapshot.downloads.add(spark.createDataFrame([], SCHEMAS["saved_responses"]))

    def merge_batch(*fetches: tuple) -> None:
        rows = [
            (series_id, year_start(2020), value, fetch_timestamp(day))
            for series_id, value, day in fetches
        ]
        snapshot.take_in_downloads(
            spark.createDataFrame(rows, SCHEMAS[SERIES_FEED.replaces])
        )

    merge_batch(
        ("revised", 1.0, 1),
        ("stale", 1.0, 1),
        ("repeated", 1.0, 1),
        ("untouched", 1.0, 1),
    )
    merge_batch(("revised", 2.0, 3), ("stale", 2.0, 3))
    snapshot.upsert = lambda df, *_: upserted_dfs.append(df)
    merge_batch(
        ("revised", None, 4), ("stale", 9.0, 2), ("repeated", 1.0, 1), ("new", 5.0, 1)
    )
    assert (
        sum(
            node.startswith("Exchange")
            for node in describe_executed_operators(*upserted_dfs)
        )
        == 1
    )
    assert_same_rows(
        upserted_dfs[0].select("series_id", "obs_value", "logged_at"),
        [("revised", None, fetch_timestamp(4)), ("new", 5, fetch_timestamp(1))],
    )


def test_large_layers_are_scanned_once_and_grouped_in_one_shuffle(
    spark, tmp_path, output_dir, like_a_cluster
):
    snapshot = FeedSnapshot(SERIES_FEED, spark, output_dir)
    snapshot.downloads.add(spark.createDataFrame([], SCHEMAS["saved_responses"]))
    snapshot.take_in_log(
        create_fetch_log_inputs(spark, tmp_path, ("A", 1, 1), ("B", 1, 1), (None, 7, 1))
    )
    for batch in (
        [("A", 2, 2), ("A", 2, 2), ("B", 2, 2)],
        [],
        [("B", None, 3), ("", 5, 1)],
    ):
        snapshot.take_in_downloads(
            create_fetch_log_inputs(spark, tmp_path, *batch)[SERIES_FEED.replaces]
        )

    merged_df = snapshot.stand_in_by_subject().read()
    assert_same_rows(merged_df, snapshot.read())
    assert_same_rows(
        merged_df.select("series_id", "obs_value"),
        [("A", 2), ("B", None), ("", 5), (None, 7)],
    )
    recent_df = merged_df.where("obs_date >= DATE'2020-01-01'")
    nodes = describe_executed_operators(recent_df.groupBy("series_id").count())
    assert sum(node.startswith("Exchange") for node in nodes) == 1
    scans = [node for node in nodes if node.startswith("FileScan")]
    assert len(scans) == len(snapshot.current().layers)
    assert all("GreaterThanOrEqual(obs_date" in scan for scan in scans)
