"""Tests that marts and releases share their reads of each load log. All values are synthetic."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from shirestats import Inputs
from shirestats.operators.conflicts import ConflictError
from shirestats.plans import marts
from shirestats.plans.loading.current import merge_downloads
from shirestats.plans.marts.amendments import filter_fetches
from shirestats.plans.marts.catalog import MARTS
from shirestats.plans.marts.cut_offs import PointInTimeSnapshots
from shirestats.plans.marts.facts import store_county_facts
from shirestats.plans.marts.releases import PublishStep
from shirestats.settings import DEFAULT_SETTINGS
from shirestats.sources.codes import EDUCATION_VARIABLES
from shirestats.sources.schemas import SERIES_LOG
from shirestats.streaming.dashboards import SOURCE_TABLES, LiveDashboards, union_feeds
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_file, write_tables
from tests.test_releases import NATION
from tests.test_updates import (
    ELM,
    INCOME_SERIES_ID,
    STATE,
    responses,
    build_series_payload,
)

# Each source also gets rows under the national area code that only the other source uses.
AREAS = ["01001", "01000", "US000", "1", "", None]
SERIES = dict(
    zip(AREAS, [INCOME_SERIES_ID, "MEHOINUSAAA646N", NATION, "UNLISTEDPOP", "", None])
)
# (year, value, fetch day): covers a revision, a duplicate, a retraction and a null fetch timestamp.
FETCHES = [
    (2019, 1, 1),
    (2019, 2, 2),
    (2020, 3, 1),
    (2020, 3, 1),
    (2021, 4, 1),
    (2021, None, 2),
]
FETCHES += [(2022, 5, None)]


@pytest.fixture
def odd_dir(tmp_path) -> str:
    rows = [
        (area, year, value and value * scale, day and fetch_timestamp(day))
        for scale, area in enumerate(AREAS, 1)
        for year, value, day in FETCHES
    ]
    return write_tables(
        tmp_path / "input",
        states=[STATE],
        counties=[ELM],
        series_observations=[(SERIES[a], year_start(y), v, ts) for a, y, v, ts in rows],
        area_employment=[(a, 0, "10", y, None, 1, v, 1, ts) for a, y, v, ts in rows],
        regional_accounts=[
            (a, None, "CAGDP2-1", str(y), None, 3, v, ts) for a, y, v, ts in rows
        ],
        national_accounts=[("T10105", "1", "2020", None, 6, 9, fetch_timestamp(1))],
        survey_estimates=[
            (a, None, str(y), code, v, 1, ts)
            for a, y, v, ts in rows
            for code in EDUCATION_VARIABLES.values()
        ],
    )


@pytest.fixture
def files_read(monkeypatch) -> dict[str, list[str]]:
    """Record the input files of each mart, as one space-separated string per build."""
    files_by_mart = {name: [] for name in MARTS}
    for name, mart in MARTS.items():

        def build_and_record_files(*args, name=name, mart=mart):
            df = mart.build(*args)
            files_by_mart[name].append(" ".join(df.inputFiles()))
            return df

        monkeypatch.setitem(MARTS, name, replace(mart, build=build_and_record_files))
    return files_by_mart


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_marts_built_from_county_facts_match_marts_built_from_logs(
    spark, odd_dir, output_dir, settings_of, threshold
):
    inputs = Inputs(spark, odd_dir)
    facts_df = store_county_facts(inputs, output_dir, DEFAULT_SETTINGS)
    with settings_of({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for mart in (MARTS["state"], MARTS["national"]):
            assert_same_rows(
                mart.build(inputs, DEFAULT_SETTINGS, facts_df),
                mart.build(inputs, DEFAULT_SETTINGS),
            )


def test_micro_batch_reads_employment_gdp_and_education_once(
    spark, odd_dir, output_dir, files_read
):
    inputs = Inputs(spark, odd_dir)
    LiveDashboards(inputs, output_dir).apply(
        union_feeds({name: inputs[name] for name in SOURCE_TABLES})
    )
    feeds_by_mart = {
        name: set(re.findall(r"/current/(\w+)", *builds))
        for name, builds in files_read.items()
    }
    assert feeds_by_mart == {
        "county": set(),
        "state": {"series"},
        "national": {"series", "national"},
    }


def test_marts_built_from_snapshots_match_marts_built_from_logs(
    spark, odd_dir, output_dir, settings_of
):
    inputs = Inputs(spark, odd_dir)
    snapshots = PointInTimeSnapshots(spark, output_dir, [fetch_timestamp(2), None])
    filtered_inputs = filter_fetches(
        inputs, f"fetched_at < TIMESTAMP_NTZ '{fetch_timestamp(2)}'"
    )
    for cutoff, log_inputs in {
        fetch_timestamp(2): filtered_inputs,
        None: inputs,
    }.items():
        with settings_of({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            snapshot_inputs = snapshots.known_before(inputs, cutoff, DEFAULT_SETTINGS)
        for mart in MARTS.values():
            assert_same_rows(
                mart.build(snapshot_inputs, DEFAULT_SETTINGS),
                mart.build(log_inputs, DEFAULT_SETTINGS),
            )

    write_file(Path(odd_dir, "series_observations.parquet"), "series_observations", [])
    assert snapshots.known_before(inputs, None, DEFAULT_SETTINGS)[
        "series_observations"
    ].isEmpty()


def test_releases_reread_only_logs_with_conflicts(
    spark, odd_dir, output_dir, files_read
):
    log_rows = [
        (INCOME_SERIES_ID, year_start(2020), value, fetch_timestamp(day))
        for value, day in [(40, 1), (50, 3), (51, 3)]
    ]
    write_file(
        Path(odd_dir, "series_observations.parquet"), "series_observations", log_rows
    )
    with pytest.raises(
        ConflictError, match=f"1 in series_observations, such as .{INCOME_SERIES_ID}"
    ):
        marts.dashboard_releases(
            spark,
            odd_dir,
            output_dir,
            steps=[PublishStep(fetch_timestamp(2)), PublishStep()],
        )
    incomes_df = (
        MARTS["county"]
        .publication.read(spark, output_dir)
        .select("date", "household_income")
    )
    assert_same_rows(
        incomes_df,
        [(year_start(2019), None), (year_start(2020), 40), (year_start(2021), None)],
    )
    input_files = " ".join(files for builds in files_read.values() for files in builds)
    assert [name for name in SOURCE_TABLES if f"/{name}.parquet" in input_files] == [
        "series_observations"
    ]
    assert not list(Path(output_dir).glob("scratch-*"))


def test_refresh_aggregates_employment_gdp_and_education_once_per_version(
    spark, odd_dir, output_dir, files_read
):
    assert marts.refresh_marts_with_downloads(spark, odd_dir, output_dir).isEmpty()
    new_version_files, old_version_files = (
        " ".join(builds) for builds in zip(*files_read.values())
    )
    assert set(re.findall(r"/current/(\w+)", new_version_files)) == {
        "series",
        "national",
    }
    assert set(re.findall(r"/current/(\w+)", old_version_files)) == {
        "series",
        "national",
    }
    assert not [
        name for name in SOURCE_TABLES if f"/{name}.parquet" in old_version_files
    ]


def test_merge_returns_deduplicated_log_only_until_downloads_are_merged(
    spark, odd_dir, output_dir
):
    response_rows = responses(
        {
            f"series/series_id={INCOME_SERIES_ID}": build_series_payload(
                {2019: 70, 2023: 80}
            )
        }
    )
    write_file(
        Path(odd_dir, "saved_responses.parquet"), "saved_responses", response_rows
    )
    inputs = Inputs(spark, odd_dir)
    table = SERIES_LOG.table
    deduplicated_inputs = inputs.with_stand_ins(
        merge_downloads(inputs, [table], output_dir, DEFAULT_SETTINGS)
    )
    latest_dfs = (
        source.latest_fetches(SERIES_LOG, source[table])
        for source in (deduplicated_inputs, inputs)
    )
    assert_same_rows(*latest_dfs)
    assert merge_downloads(inputs, [table], output_dir, DEFAULT_SETTINGS) == {}
