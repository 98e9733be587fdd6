import os
from datetime import datetime
from pathlib import Path

from shirestats.cli import main
from shirestats.jobs import JOBS
from shirestats.sources.archives import EmploymentArchive, SeriesArchive
from shirestats.storage.files import escape_glob
from shirestats.storage.tables import Table
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start
from tests.test_response_store import create_responses_df
from tests.test_updates import build_series_payload


def test_list_shows_every_job(capsys):
    assert main(["list"]) == 0
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == " "
    ]
    assert sorted(job_names) == sorted(JOBS)


def test_run_applies_year_options_and_locate_prints_output_paths(
    spark, awkward_dir, output_dir, capsys
):
    dir_args = ["--input", awkward_dir, "--output", output_dir]
    assert main(["run", "state_mart", *dir_args, "--publish-from", "2021"]) == 0
    capsys.readouterr()
    assert main(["locate", f"{output_dir}/history/state_mart"]) == 0
    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    published_df = spark.read.parquet(escape_glob(paths["parquet"]))
    assert min(row.date.year for row in published_df.collect()) == 2021
    csv_df = spark.read.csv(escape_glob(f"{output_dir}/state_mart_csv"), header=True)
    assert "Median Household Income" in csv_df.columns


def test_population_changes_start_at_first_published_year(
    spark, awkward_dir, output_dir
):
    run_args = [
        "run",
        "county_population_change",
        "--input",
        awkward_dir,
        "--output",
        output_dir,
    ]
    result_table = Table(spark, f"{output_dir}/results/county_population_change")
    for options, first_year in (
        ([], 2010),
        (["--publish-from", "2021", "--expire"], 2021),
    ):
        assert main([*run_args, *options]) == 0
        assert min(row.date.year for row in result_table.read().collect()) == first_year
    assert result_table.superseded() == []


def test_invalid_arguments_exit_with_error_message(
    spark, awkward_dir, output_dir, capsys
):
    run_args = ["run", "crosswalk_audit", "--output", output_dir, "--input"]
    assert main([*run_args, f"{awkward_dir}/nowhere"]) == 1
    assert "nowhere" in capsys.readouterr().err
    assert main([*run_args, awkward_dir, "--last-year", "2024"]) == 1
    assert "takes no year settings" in capsys.readouterr().err


def test_downloaded_files_are_imported_once_and_parsed(
    spark, tmp_path, output_dir, capsys
):
    file = Path(tmp_path, "downloads", "county_list", "state=AA", "list.txt")
    file.parent.mkdir(parents=True)
    file.write_text("FIPS\tName\tState\n01001\tPeñasco\tAA\n", encoding="utf-8-sig")
    os.utime(file, (10**9, 10**9))
    data_dir = str(tmp_path / "input")
    for n_added in (1, 0):
        assert main(["import", str(tmp_path / "downloads"), "--input", data_dir]) == 0
        assert capsys.readouterr().out == f"{n_added} responses added\n"

    dir_args = ["--input", data_dir, "--output", output_dir]
    assert main(["run", "read_county_list", *dir_args, "--keep-result"]) == 0
    assert_same_rows(
        Table(spark, f"{output_dir}/results/read_county_list")
        .read()
        .drop("response_id"),
        [("01001", "Peñasco", "AA", datetime(2001, 9, 9, 1, 46, 40))],
    )


def test_request_series_filters_by_id_and_date_range(
    spark, tmp_path, output_dir, capsys
):
    archive_dir = str(tmp_path / "archive")
    payload = build_series_payload({1990: 1, 2020: 2, 2021: 3})
    response = (1, "series", "series/series_id=A", fetch_timestamp(1), 200, payload)
    SeriesArchive(spark, archive_dir).add(
        create_responses_df(spark, tmp_path, [response])
    )
    request_args = [
        "request",
        "series",
        "A",
        "B",
        "--archive",
        archive_dir,
        "--output",
        output_dir,
    ]
    assert main([*request_args, "--last", "2020-01-01"]) == 0
    assert capsys.readouterr().out.endswith("no observations of B\n")
    result_df = Table(spark, f"{output_dir}/answers").read()
    assert_same_rows(
        result_df.select("date", "obs_value"),
        [(year_start(1990), 1), (year_start(2020), 2)],
    )
    assert main([*request_args, "--first", "2021-01-01", "--last", "2020-01-01"]) == 1


def test_request_employment_filters_by_year(spark, tmp_path, output_dir, capsys):
    archive_dir = str(tmp_path / "archive")
    text = "area_fips,own_code,annual_avg_emplvl\nA,0,5\nx"
    paths = {year: f"employment/year={year}/qtr=a/industry=10" for year in (2020, 2021)}
    responses = [
        (year, "employment", path, fetch_timestamp(1), 200, text)
        for year, path in paths.items()
    ]
    EmploymentArchive(spark, archive_dir).add(
        create_responses_df(spark, tmp_path, responses)
    )
    dir_args = ["--archive", archive_dir, "--output", output_dir]
    assert (
        main(["request", "employment", "--years", "2021", "--quarter", "A", *dir_args])
        == 0
    )
    assert capsys.readouterr().out.startswith("1 rows and 1 in quarantine")
    result_df = Table(spark, f"{output_dir}/answers").read()
    assert_same_rows(result_df.select("data_year", "annual_avg_emplvl"), [(2021, 5)])
