"""Tests for ingesting a large load log into a feed snapshot. All data is synthetic."""

import pytest

from shirestats import Inputs
from shirestats.operators.conflicts import ConflictError
from shirestats.plans.loading.current import FeedSnapshot
from shirestats.plans.loading.feeds import SERIES_FEED
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_tables
from tests.test_plans import describe_executed_operators

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def create_fetch_log_inputs(spark, data_dir, *fetches: tuple) -> Inputs:
    rows = [
        (series_id, year_start(2020), value, fetch_timestamp(day))
        for series_id, value, day in fetches
    ]
    return Inputs(spark, write_tables(data_dir, series_observations=rows))


def test_log_is_validated_and_deduplicated_in_one_shuffle(spark, tmp_path, output_dir):
    fetches = ("A", 9, 1), ("A", 2, 2), ("A", 2, 2), ("B", 3, 1), ("B", None, 2)
    snapshot = FeedSnapshot(SERIES_FEED, spark, output_dir)
    upserted_dfs = []
    snapshot.upsert = lambda df, *_: upserted_dfs.append(df)
    snapshot.take_in_log(create_fetch_log_inputs(spark, tmp_path, *fetches))
    assert (
        sum(
            node.startswith("Exchange")
            for node in describe_executed_operators(*upserted_dfs)
        )
        == 1
    )
    latest_df = upserted_dfs[0].select("series_id", "obs_value", "fetched_at")
    assert_same_rows(
        latest_df, [("A", 2, fetch_timestamp(2)), ("B", None, fetch_timestamp(2))]
    )


@pytest.mark.parametrize("values", [(1, None), (1, 2, 3)])
def test_conflict_in_superseded_fetch_is_reported_once(
    spark, tmp_path, output_dir, values
):
    inputs = create_fetch_log_inputs(
        spark, tmp_path, *(("A", value, 1) for value in values), ("A", 5, 2)
    )
    snapshot = FeedSnapshot(SERIES_FEED, spark, output_dir)
    with pytest.raises(
        ConflictError, match=": 1 in series_observations, such as .A, 2020-01-01"
    ):
        snapshot.take_in_log(inputs)
    assert not snapshot.exists()
