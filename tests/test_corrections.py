"""Tests for district corrections and indicator lineage. All places and payloads are synthetic."""

import json
from pathlib import Path

import pytest

from shirestats.plans import marts
from shirestats.plans.marts.amendments import get_applied_corrections_table
from shirestats.plans.marts.county import COUNTY_PUBLICATION
from shirestats.sources.inputs import InputError
from shirestats.storage.publishing import Publication
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_tables
from tests.test_plans import describe_executed_operators
from tests.test_updates import ELM, responses


def make_gdp_row(fips: str, year: int, value: float, day: int = 1) -> tuple:
    return fips, None, "CAGDP2-1", str(year), None, 3, value, fetch_timestamp(day)


def test_corrections_recompute_affected_districts_and_persist_across_runs(
    spark, tmp_path, output_dir
):
    counties = {"1": "Alder", "2": "Birch", "4": "Birch", "8": "Hazel", "16": "Rowan"}
    entries = [
        ("Alder", "Vale"),
        ("Brich", "Vale"),
        ("Hazel", "Fell"),
        ("Hasel", "Vale"),
    ]
    data_dir = write_tables(
        tmp_path / "input",
        counties=[(fips, name, "AA") for fips, name in counties.items()],
        district_members=[(i, "AA", *entry) for i, entry in enumerate(entries)],
        regional_accounts=[make_gdp_row(fips, 2020, int(fips)) for fips in counties],
    )

    def read_districts_by_fips() -> dict[str, str | None]:
        return dict(
            COUNTY_PUBLICATION.read(spark, output_dir)
            .select("fips", "district")
            .collect()
        )

    changes_df = marts.apply_district_corrections(spark, data_dir, output_dir)
    assert changes_df.collect() == [
        ("AA", "Vale", year_start(2020), "add_gdp_level", 1, 7, 2)
    ]
    assert get_applied_corrections_table(spark, output_dir).read().collect() == [
        (1, "AA", "Vale", "Brich", "Birch")
    ]
    files_before_rerun = set(Path(output_dir).rglob("*"))
    assert_same_rows(
        marts.apply_district_corrections(spark, data_dir, output_dir), changes_df
    )
    assert set(Path(output_dir).rglob("*")) == files_before_rerun
    marts.county_mart(spark, data_dir, output_dir)
    assert read_districts_by_fips() == {
        "1": "Vale",
        "2": "Vale",
        "4": "Vale",
        "8": "Fell",
        "16": None,
    }

    manual_corrections_df = spark.sql("SELECT 0 AS entry_id, 'Hazel' AS county_name")
    with pytest.raises(InputError, match="entry 0"):
        conflicting_df = manual_corrections_df.union(spark.sql("SELECT 0, 'Rowan'"))
        marts.apply_district_corrections(
            spark, data_dir, output_dir, corrections=conflicting_df
        )
    manual_corrections_df.write.parquet(f"{data_dir}/district_corrections.parquet")
    assert_same_rows(
        marts.apply_district_corrections(spark, data_dir, output_dir),
        [
            ("AA", "Vale", year_start(2020), "add_gdp_level", 1, 8, 1),
            ("AA", "Fell", year_start(2020), "add_gdp_level", 8, None, 0),
        ],
    )
    assert read_districts_by_fips() == dict.fromkeys(counties) | {"8": "Vale"}


def test_existing_rows_are_republished_without_shuffle(
    spark, tmp_path, output_dir, settings_of, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "input",
        counties=[("1", "Birch", "AA"), ("2", "Hazel", "AA")],
        district_members=[(1, "AA", "Brich", "Vale"), (2, "AA", "Hazel", "Fell")],
        regional_accounts=[make_gdp_row("1", 2020, 1), make_gdp_row("2", 2020, 2)],
    )
    published_dfs = []
    monkeypatch.setattr(
        Publication, "publish", lambda _, df, *__: published_dfs.append(df)
    )
    with settings_of({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        marts.apply_district_corrections(spark, data_dir, output_dir)
        assert not any(
            node.startswith("Exchange")
            for node in describe_executed_operators(*published_dfs)
        )
    assert_same_rows(
        published_dfs[0].select("fips", "district"), [("1", "Vale"), ("2", "Fell")]
    )


def test_lineage_reports_base_period_row_and_latest_fetch(spark, tmp_path):
    revised_record = {"Code": "CAGDP2-1", "GeoFips": "01001", "DataValue": "150"}
    records = [revised_record | {"TimePeriod": year} for year in ("2017", "2021")]
    payload = json.dumps({"BEAAPI": {"Results": {"Data": records}}})
    data_dir = write_tables(
        tmp_path,
        counties=[ELM],
        county_abbreviations=[("AA", "Elm", "ELM")],
        series_observations=[
            ("PEAAAA01001A647NCEN", year_start(2020), 500, fetch_timestamp(2)),
            ("AAELMPOP", year_start(2020), 9, fetch_timestamp(1)),
            ("AAELMPOP", year_start(2020), 2.5, fetch_timestamp(3)),
            ("LAUCN010010000000004A", year_start(2020), 1, fetch_timestamp(1)),
        ],
        regional_accounts=[
            make_gdp_row("01001", 2017, 100, day=5),
            make_gdp_row("01001", 2021, 110),
        ],
        saved_responses=responses({"regional": payload}),
    )
    assert_same_rows(
        marts.county_indicator_lineage(spark, data_dir).drop("fips"),
        [
            (
                year_start(2020),
                "poverty",
                20,
                "ppl_pov",
                year_start(2020),
                500,
                fetch_timestamp(2),
                None,
            ),
            (
                year_start(2020),
                "poverty",
                20,
                "population",
                year_start(2020),
                2.5,
                fetch_timestamp(3),
                None,
            ),
            (
                year_start(2021),
                "gdp_growth",
                50,
                "gdp",
                year_start(2021),
                150,
                fetch_timestamp(5),
                50,
            ),
            (
                year_start(2021),
                "gdp_growth",
                50,
                "gdp",
                year_start(2017),
                100,
                fetch_timestamp(5),
                None,
            ),
        ],
    )
