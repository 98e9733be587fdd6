import csv
import math
from dataclasses import replace
from pathlib import Path

import pytest

from shirestats import Inputs, Settings
from shirestats.plans import marts
from shirestats.plans.loading import feeds
from shirestats.plans.marts.catalog import MARTS
from shirestats.plans.marts.county import COUNTY_PUBLICATION, build_county_mart
from shirestats.plans.reshaping import county_gdp_sorted_export
from shirestats.sources.inputs import InputError
from shirestats.statements import get_job_sql
from shirestats.storage.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.folders import fetch_timestamp, year_start, write_file, write_tables


def stop(*_):
    raise RuntimeError("stopped")


def get_table_versions(spark, output_dir: str) -> dict[str, int]:
    tables = {
        name: mart.publication.table(spark, output_dir) for name, mart in MARTS.items()
    }
    return {name: table.current().number for name, table in tables.items()}


@pytest.fixture(scope="module")
def small_mart(spark, tmp_path_factory):
    """Build a hand-checkable mart with two counties in one district and one unmapped county."""
    gdp = {"01001": [100, 110, 121], "01003": [300, 330, 379], "01005": [5, 6, 7]}
    series = {
        "MHIAA01001A052NCEN": {2021: 40_000, 2022: 40_001, 2024: 1},
        "MHIAA01003A052NCEN": {2021: 40_001, 2022: 40_002},
        "LAUCN010010000000004A": {2021: 10, 2022: 1, 2023: 1},
        "LAUCN010010000000006A": {2021: 100, 2022: 30, 2023: 29},
        "LAUCN010030000000004A": {2021: 10},
        "LAUCN010030000000006A": {2021: 900},
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("small"),
        counties=[
            ("01001", "Elm", "AA"),
            ("01003", "Yew", "AA"),
            ("01005", "Ash", "AA"),
        ],
        district_members=[
            (3, "AA", "Elm", "Fell"),
            (1, "AA", "Elm", "Vale"),
            (2, "AA", "Yew", "Vale"),
        ],
        series_observations=[
            (series_id, year_start(year), value, fetch_timestamp(1))
            for series_id, values in series.items()
            for year, value in values.items()
        ],
        regional_accounts=[
            (
                fips,
                "Another name, AA",
                "CAGDP2-1",
                str(year),
                None,
                3,
                value,
                fetch_timestamp(1),
            )
            for fips, values in gdp.items()
            for year, value in enumerate(values, 2021)
        ],
    )
    rows = sorted(
        marts.county_mart(spark, data_dir).collect(), key=lambda row: row.date
    )
    return lambda fips, column: [row[column] for row in rows if row.fips == fips]


def test_district_change_is_computed_from_district_totals(small_mart):
    assert small_mart("01003", "add_gdp_level") == [400, 440, 500]
    assert small_mart("01003", "add_gdp_chg") == pytest.approx([None, 10, 13.64])
    assert small_mart("01001", "add_gdp_chg")[:3] == small_mart("01003", "add_gdp_chg")


def test_district_rate_is_pooled_and_requires_all_counties(small_mart):
    assert small_mart("01003", "add_ur") == pytest.approx([2, None, None])


def test_district_income_rounds_half_to_even(small_mart):
    assert small_mart("01003", "add_hhi") == [40_000, 40_002, None]


def test_rate_change_is_computed_from_rounded_rates(small_mart):
    assert small_mart("01001", "co_unemployment_rate")[1:3] == pytest.approx(
        [3.33, 3.45]
    )
    assert small_mart("01001", "co_ur_chg")[2] == pytest.approx(3.60)


def test_lag_is_null_for_year_present_only_in_another_source(small_mart):
    assert small_mart("01001", "county_gdp_lag") == [None, 100, 110, None]


def test_unmapped_county_retains_county_level_metrics(small_mart):
    assert small_mart("01005", "county_name") == ["Ash"] * 3
    assert small_mart("01005", "county_gdp_level") == [5, 6, 7]
    assert small_mart("01005", "add_gdp_level") == [None] * 3


def test_year_ranges_are_configurable(spark, awkward_dir):
    settings = Settings(
        publish_from=2021, last_year=2022, employment_from=2017, gdp_from=2019
    )
    sql = get_job_sql(marts.county_mart)
    for default_filter, custom_filter in {
        "year(date) >= 2017": "year(date) >= 2021",
        "year(date) >= 2016": "year(date) >= 2020",
        "BETWEEN 2017 AND 2023": "BETWEEN 2019 AND 2022",
        "BETWEEN 2015 AND 2023": "BETWEEN 2015 AND 2022",
        "BETWEEN 2014 AND 2023": "BETWEEN 2017 AND 2022",
    }.items():
        sql = sql.replace(default_filter, custom_filter)
    assert_matches_sql(
        build_county_mart(Inputs(spark, awkward_dir), settings), awkward_dir, sql
    )


def test_settings_reject_last_year_before_start_year():
    with pytest.raises(ValueError, match="last_year"):
        Settings(last_year=2010)


def test_add_year_reports_exactly_the_changed_cells(spark, data_dir, output_dir):
    sql_through_2023 = get_job_sql(marts.county_mart)
    sql_through_2024 = sql_through_2023.replace("AND 2023", "AND 2024")
    old_rows_by_key = {
        (row[3], row[0]): row for row in run_sql(data_dir, sql_through_2023)
    }
    expected = []
    for row in run_sql(data_dir, sql_through_2024):
        key = (row[3], row[0])
        cells = list(
            zip(
                COUNTY_PUBLICATION.columns,
                old_rows_by_key.get(key, [None] * len(row)),
                row,
            )
        )[5:]
        for column, old, new in cells:
            if old != new and (
                None in (old, new) or not math.isclose(old, new, rel_tol=1e-9)
            ):
                expected.append((*key, column, old, new, key not in old_rows_by_key))

    # Publish stale data first: differences from it must not be attributed to the added year.
    stale_df = spark.createDataFrame(
        [], ", ".join(map(" ".join, COUNTY_PUBLICATION.columns.items()))
    )
    COUNTY_PUBLICATION.publish(stale_df, output_dir)
    for _ in range(2):
        assert_same_rows(
            marts.county_mart_add_year(spark, data_dir, output_dir), expected
        )
        assert COUNTY_PUBLICATION.table(spark, output_dir).current().number == 3
    assert_matches_sql(
        COUNTY_PUBLICATION.read(spark, output_dir), data_dir, sql_through_2024
    )


def test_refresh_rebuilds_only_incomplete_and_stale_tables(
    spark, tmp_path, output_dir, monkeypatch
):
    data_dir = write_tables(tmp_path / "input", **generate_edge_case_tables())
    report = marts.refresh_all_marts(spark, data_dir, output_dir).collect()
    assert_same_rows(marts.refresh_all_marts(spark, data_dir, output_dir), report)
    assert get_table_versions(spark, output_dir) == {
        "county": 1,
        "state": 1,
        "national": 1,
    }

    for table in ("states", "national_accounts"):
        write_file(
            Path(data_dir, f"{table}.parquet"),
            table,
            generate_edge_case_tables()[table][:2],
        )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(MARTS, "state", replace(MARTS["state"], build=stop))
        marts.refresh_all_marts(spark, data_dir, output_dir)
    assert get_table_versions(spark, output_dir) == {
        "county": 1,
        "state": 1,
        "national": 2,
    }
    n_state_rows = sum(row.n_rows for row in report if row.mart == "state")
    assert MARTS["state"].publication.read(spark, output_dir).count() == n_state_rows

    resumed_df = marts.refresh_all_marts(spark, data_dir, output_dir)
    assert get_table_versions(spark, output_dir) == {
        "county": 1,
        "state": 2,
        "national": 2,
    }
    assert_matches_sql(resumed_df, data_dir, get_job_sql(marts.refresh_all_marts))

    for name, mart in MARTS.items():
        monkeypatch.setitem(MARTS, name, replace(mart, build=stop))
    benchmarks_df = marts.county_benchmarks(spark, data_dir, output_dir)
    assert_matches_sql(benchmarks_df, data_dir, get_job_sql(marts.county_benchmarks))


def test_refresh_validates_all_inputs_before_writing(spark, tmp_path, output_dir):
    for name in ("counties", "states"):
        write_file(tmp_path / f"{name}.parquet", "counties", [])
    with pytest.raises(InputError) as exc_info:
        marts.refresh_all_marts(spark, str(tmp_path), output_dir)
    assert "states.state_fips should be string but is missing" in str(exc_info.value)
    assert "national_accounts.parquet does not exist" in str(exc_info.value)
    assert not Path(output_dir).exists()


def test_resumed_run_does_not_reparse_completed_feeds(
    spark, awkward_dir, output_dir, monkeypatch
):
    completed_feeds = (feeds.SERIES_FEED, feeds.EMPLOYMENT_FEED)
    failed_feed = feeds.REGIONAL_FEED
    monkeypatch.setattr(
        feeds, "FEEDS", (*completed_feeds, replace(failed_feed, parse=stop))
    )
    with pytest.raises(RuntimeError, match="stopped"):
        marts.state_mart_from_responses(spark, awkward_dir, output_dir)

    monkeypatch.setattr(
        feeds,
        "FEEDS",
        (*(replace(feed, parse=stop) for feed in completed_feeds), failed_feed),
    )
    resumed_df = marts.state_mart_from_responses(spark, awkward_dir, output_dir)
    assert_matches_sql(
        resumed_df, awkward_dir, get_job_sql(marts.state_mart_from_responses)
    )
    assert feeds.SERIES_FEED.quarantine(spark, output_dir).count() > 0


def test_export_row_numbers_are_contiguous_across_files(
    spark, awkward_dir, output_dir, like_a_cluster
):
    n_rows = county_gdp_sorted_export(spark, awkward_dir, output_dir).count()
    export_table = Table(spark, f"{output_dir}/county_gdp_sorted_export")
    assert export_table.read().count() == n_rows
    csv_paths = sorted(Path(export_table.companion("csv")).glob("*.csv"))
    row_numbers = []
    for path in csv_paths:
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == [
            "Row",
            "State",
            "date",
            "FIPS",
            "County",
            "Measure",
            "GDP in thousands",
        ]
        row_numbers += [int(row[0]) for row in rows]
    assert len(csv_paths) > 1
    assert row_numbers == list(range(1, n_rows + 1))
