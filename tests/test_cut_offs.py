"""Tests for sharing series data across point-in-time snapshots. All data is synthetic."""

import pytest

from shirestats import Inputs
from shirestats.plans.marts.amendments import filter_fetches
from shirestats.plans.marts.catalog import MARTS
from shirestats.plans.marts.cut_offs import PointInTimeSnapshots
from shirestats.settings import DEFAULT_SETTINGS
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_tables
from tests.test_releases import NATION
from tests.test_shared_facts import FETCHES, SERIES
from tests.test_updates import ELM, STATE


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_state_and_national_series_are_materialized_once(
    spark, tmp_path, output_dir, settings_of, threshold
):
    log_rows = [
        (series_id, year_start(year), value, day and fetch_timestamp(day))
        for series_id in SERIES.values()
        for year, value, day in FETCHES
    ]
    tables = {
        "states": [STATE, STATE],
        "counties": [ELM],
        "series_observations": log_rows,
    }
    inputs = Inputs(spark, write_tables(tmp_path / "input", **tables))
    snapshots = PointInTimeSnapshots(spark, output_dir, [fetch_timestamp(2), None])
    with settings_of({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        early_inputs, latest_inputs = (
            snapshots.known_before(inputs, cutoff, DEFAULT_SETTINGS, counties=False)
            for cutoff in (fetch_timestamp(2), None)
        )

    series_df = latest_inputs["series_observations"]
    assert series_df.inputFiles() == early_inputs["series_observations"].inputFiles()
    assert {row.series_id for row in series_df.collect()} == {SERIES["01000"], NATION}
    filtered_inputs = filter_fetches(
        inputs, f"fetched_at < TIMESTAMP_NTZ '{fetch_timestamp(2)}'"
    )
    for mart in (MARTS["state"], MARTS["national"]):
        assert_same_rows(
            mart.build(early_inputs, DEFAULT_SETTINGS),
            mart.build(filtered_inputs, DEFAULT_SETTINGS),
        )
