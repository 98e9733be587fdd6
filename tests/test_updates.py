"""Test that downloads and revisions propagate to published tables. All payloads are synthetic."""

import json
import os
from datetime import datetime
from pathlib import Path

from shirestats import Inputs, Settings
from shirestats.plans import marts
from shirestats.plans.loading import upsert_series_responses
from shirestats.plans.quality import county_consistency_audit
from shirestats.sources.downloads import import_downloads
from shirestats.sources.schemas import SCHEMAS
from shirestats.statements import get_job_sql
from shirestats.storage.files import escape_glob
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_file, write_tables

ELM = ("01001", "Elm", "AA")
STATE = ("AA", "01", "01000", "Alder", 1, 2)
INCOME_SERIES_ID = "MHIAA01001A052NCEN"


def build_series_payload(values_by_year: dict[int, float]) -> str:
    observations = [
        {"date": f"{year}-01-01", "value": str(v)} for year, v in values_by_year.items()
    ]
    return json.dumps({"observations": observations})


def responses(payloads: dict[str, str], day: int = 5) -> list[tuple]:
    return [
        (i, path.split("/")[0], path, fetch_timestamp(day), 200, payload)
        for i, (path, payload) in enumerate(payloads.items(), 10 * day)
    ]


def test_imported_revision_is_merged_and_published(spark, tmp_path, output_dir):
    tables = {
        "counties": [ELM],
        "series_observations": [
            (INCOME_SERIES_ID, year_start(2020), 40.0, fetch_timestamp(1))
        ],
    }
    for name in SCHEMAS.keys() - {"saved_responses"}:
        write_file(tmp_path / "input" / f"{name}.parquet", name, tables.get(name, []))
    data_dir = str(tmp_path / "input")

    def refresh_and_read_income() -> list[float]:
        marts.refresh_all_marts(spark, data_dir, output_dir)
        mart_df = spark.read.parquet(escape_glob(f"{output_dir}/county_mart"))
        return [row.household_income for row in mart_df.collect()]

    assert refresh_and_read_income() == [40]
    download_path = Path(
        tmp_path, "downloads", "series", f"series_id={INCOME_SERIES_ID}", "revised.json"
    )
    download_path.parent.mkdir(parents=True)
    download_path.write_text(build_series_payload({2020: 41}))
    os.utime(download_path, (2 * 10**9, 2 * 10**9))
    import_downloads(Inputs(spark, data_dir), str(tmp_path / "downloads"))
    upsert_series_responses(spark, data_dir, output_dir)
    assert refresh_and_read_income() == [41]


def test_refresh_with_downloads_reports_changes_on_every_run(
    spark, tmp_path, output_dir
):
    gdp_record = {
        "Code": "CAGDP2-1",
        "GeoFips": "01000",
        "TimePeriod": "2020",
        "DataValue": "1,000",
    }
    downloads = {
        f"series/series_id={INCOME_SERIES_ID}": build_series_payload(
            {2019: 50, 2020: 99}
        ),
        "series/series_id=MEHOINUSA646N": build_series_payload({2020: "."}),
        "regional/state=AA": json.dumps(
            {"BEAAPI": {"Results": {"Data": [gdp_record]}}}
        ),
        "survey/year=2020": "[cut off",
    }
    observations = [
        (INCOME_SERIES_ID, 2019, 40, 1),
        (INCOME_SERIES_ID, 2020, 60, 5),
        ("MEHOINUSA646N", 2020, 7, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        states=[STATE],
        counties=[ELM],
        series_observations=[
            (s, year_start(year), value, fetch_timestamp(day))
            for s, year, value, day in observations
        ],
        saved_responses=responses(downloads),
    )
    for _ in range(2):
        assert_same_rows(
            marts.refresh_marts_with_downloads(spark, data_dir, output_dir),
            [
                ("county", "01001", year_start(2019), "household_income", 40, 50),
                ("county", "01001", year_start(2020), "co_hhi_chg", 50, 20),
                ("state", "AA", year_start(2020), "gdp_in_thousands", None, 1000),
                (
                    "national",
                    "US",
                    year_start(2020),
                    "us_median_household_income",
                    7,
                    None,
                ),
            ],
        )


def test_marts_from_responses_respect_configured_start_years(spark, tmp_path):
    population_by_year = {year: year - 1896 for year in range(1995, 2006)}
    monthly_population = [
        (f"{y}-{m:02d}-01", str(n))
        for y, n in population_by_year.items()
        for m in range(1, 13)
    ]
    downloads = {
        "series/series_id=AAPOP": build_series_payload(population_by_year),
        "series/series_id=AAELMPOP": build_series_payload(population_by_year),
        "series/series_id=POPTHM": json.dumps(
            {
                "observations": [
                    {"date": obs_date, "value": value}
                    for obs_date, value in monthly_population
                ]
            }
        ),
        "county_list/state=AA": "FIPS\tName\tState\n01001\tElm\tAA",
        "abbreviations/state=AA": "Name Abbreviations\nElm ELM",
    }
    data_dir = write_tables(
        tmp_path, states=[STATE], saved_responses=responses(downloads)
    )
    for job, column in {
        marts.county_mart_from_responses: "county_pop_change_10_yr_rounded",
        marts.state_mart_from_responses: "population_change_10_yr",
        marts.national_mart_from_responses: "us_population_change_10_yr",
    }.items():
        mart_df = job(
            spark, data_dir, settings=Settings(history_from=1995, publish_from=2005)
        )
        assert_same_rows(mart_df.select("date", column), [(year_start(2005), 9)])


def test_revisions_rebuild_only_affected_districts(spark, tmp_path, output_dir):
    district_by_county = {
        "revised": "A",
        "neighbour": "A",
        "confirmed": "B",
        "kept": "C",
    }
    county_names = [*district_by_county, "unmapped", "inserted"]
    fetches = [(name, 2020, 10, 1) for name in county_names[:-1]]
    fetches += [
        ("revised", 2020, 11, 9),
        ("confirmed", 2020, 10, 9),
        ("inserted", 2020, 1, 9),
    ]
    data_dir = write_tables(
        tmp_path,
        counties=[(name, name, "AA") for name in county_names],
        district_members=[
            (i, "AA", *entry) for i, entry in enumerate(district_by_county.items())
        ],
        regional_accounts=[
            (fips, None, "CAGDP2-1", str(year), None, 3, value, fetch_timestamp(day))
            for fips, year, value, day in [*fetches, ("kept", 2015, 5, 9)]
        ],
    )
    expected_actions = {name: name for name in county_names} | {
        "neighbour": "revised",
        "unmapped": "kept",
    }
    for _ in range(2):
        mart_df = marts.county_mart_apply_revisions(
            spark, data_dir, output_dir, cut_off=fetch_timestamp(1)
        )
        assert_same_rows(mart_df.select("fips", "action"), expected_actions.items())


def test_incremental_revision_matches_full_rebuild(spark, awkward_dir):
    mart_df = marts.county_mart_apply_revisions(
        spark, awkward_dir, cut_off=datetime(2027, 1, 1, 3)
    )
    assert_matches_sql(
        mart_df.drop("action"), awkward_dir, get_job_sql(marts.county_mart)
    )


def test_consistency_audit_checks_merged_data(spark, tmp_path):
    unemployed_id = "LAUCN010010000000004A"
    labour_force_id = "LAUCN010010000000006A"
    poverty_id = "PEAAAA01001A647NCEN"
    series_values = {
        unemployed_id: 5,
        labour_force_id: 600,
        poverty_id: 500,
        "AAELMPOP": 0.5,
    }
    survey_values = {
        1: 10,
        2: 1,
        3: 3,
        4: 3,
        5: 5,
        6: 20,
        7: None,
        8: 0,
    } | dict.fromkeys(range(9, 14), 4)
    employment_rows = [
        (2020, 0, 10),
        (2020, 3, 4),
        (2020, 5, 5),
        (2021, 0, 10),
        (2021, 3, 4),
        (2021, 5, 4),
    ]
    data_dir = write_tables(
        tmp_path,
        counties=[ELM],
        county_abbreviations=[("AA", "Elm", "ELM")],
        series_observations=[
            (s, year_start(2020), value, fetch_timestamp(3))
            for s, value in series_values.items()
        ],
        survey_estimates=[
            (fips, None, year, f"S1501_C01_{n:03d}", value, 1, fetch_timestamp(1))
            for fips, year in [
                ("01001", "2020"),
                ("01001", "20x0"),
                ("unlisted", "2020"),
            ]
            for n, value in survey_values.items()
        ],
        area_employment=[
            ("01001", o, "10", y, None, 1, n, 1, fetch_timestamp(1))
            for y, o, n in employment_rows
        ],
        saved_responses=[
            *responses(
                {
                    f"series/series_id={unemployed_id}": build_series_payload(
                        {2020: 601}
                    )
                },
                day=4,
            ),
            *responses(
                {f"series/series_id={poverty_id}": build_series_payload({2020: 999})},
                day=3,
            ),
        ],
    )
    assert_same_rows(
        county_consistency_audit(spark, data_dir),
        [
            ("01001", 2020, "unemployed", 601, 600),
            ("01001", 2020, "labour_force", 600, 500),
            ("01001", 2020, "graduates", 31, 30),
            ("01001", 2020, "young_adults", 12, 10),
            ("01001", 2021, "ownership", 8, 10),
        ],
    )
