"""Tests for querying raw file archives. All payloads are synthetic, some deliberately corrupt."""

import gzip
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from shirestats import Inputs
from shirestats.plans.loading.requests import request_employment, request_series
from shirestats.sources import archives
from shirestats.sources.archives import EmploymentArchive, SeriesArchive
from shirestats.sources.parsers import parse_employment, parse_series
from shirestats.sources.responses import select_valid_rows, select_quarantined_rows
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start
from tests.test_parsers import VALIDATION_CASES
from tests.test_plans import describe_executed_operators
from tests.test_response_store import create_responses_df
from tests.test_updates import build_series_payload

# This local time falls in the daylight saving gap of the test time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 120)


def add_corrupt_file(directory: Path) -> None:
    """Write an invalid gzip file that fails any job that reads it."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / "spoilt.gz").write_text("this is not compressed")


def test_employment_request_reads_only_matching_partitions(
    spark, tmp_path, output_dir, settings_of
):
    path = "employment/year=2020/qtr=a/industry=010"
    header = "year,area_fips,own_code,annual_avg_emplvl"
    cases = [
        (f"{path}/state=AA", fetch_timestamp(1), f"{header}\n1,A,0,5\n1,B,0,6"),
        (
            path,
            DST_GAP_TIMESTAMP,
            '"disclosure_code",own_code,area_fips\r\nN,0,A\r\n ,0,A\r\nN,,C\r\nx\r\n',
        ),
        (path, fetch_timestamp(9), "\narea_fips,own_code\nA,0"),
        (f"{path}x", fetch_timestamp(9), "area_fips,own_code\nA,0"),
    ]
    rows = [
        (i - 1, "employment", request_path, fetched_at, 200, text)
        for i, (request_path, fetched_at, text) in enumerate(cases)
    ]
    for _ in range(2):
        rejected_df = EmploymentArchive(spark, output_dir).add(
            create_responses_df(spark, tmp_path, rows)
        )
    assert_same_rows(
        rejected_df.select("reason"), [("no_data",), ("bad_request_path",)]
    )
    files = sorted(Path(output_dir, "year=2020", "qtr=a", "industry=010").iterdir())
    assert [file.read_bytes().decode() for file in files] == [
        row[-1] for row in rows[:2]
    ]

    for partition in (
        "2021/qtr=a/industry=010",
        "2020/qtr=1/industry=010",
        "2020/qtr=a/industry=10",
    ):
        add_corrupt_file(Path(output_dir, f"year={partition}"))
    with settings_of({"spark.sql.maxMetadataStringLength": "10000"}):
        result = request_employment(spark, output_dir, [2020, 1999], "A", "010")
        (scan,) = (
            node
            for node in describe_executed_operators(result.rows)
            if node.startswith("FileScan")
        )
    assert re.search(r"PartitionFilters: \[[^]]*year[^]]*2020", scan)
    assert_same_rows(
        result.rows,
        [
            (2020, "a", "010", "A", 0, "N", None, None, None, 0, DST_GAP_TIMESTAMP),
            (2020, "a", "010", "B", 0, None, None, 6, None, -1, fetch_timestamp(1)),
        ],
    )
    assert_same_rows(
        result.quarantine.select("reason", "rejected"), [("wrong_field_count", "x")]
    )
    assert request_employment(spark, output_dir, [1999]).rows.collect() == []


def test_file_splits_are_parsed_with_their_source_file_header(
    spark, tmp_path, output_dir, settings_of, like_a_cluster
):
    texts = [
        "own_code,name,area_fips\r\n"
        + "".join(f'{i},"x,area_fips",{i}\r\n' for i in range(3000)),
        "area_fips,own_code\n" + "\n".join(f"é\r{i},{-i}" for i in range(3000)),
    ]
    path = "employment/year=2020/qtr=a/industry=10"
    rows = [
        (i, "employment", path, fetch_timestamp(1), 200, text)
        for i, text in enumerate(texts)
    ]
    archive = EmploymentArchive(spark, output_dir)
    responses_df = create_responses_df(spark, tmp_path, rows)
    archive.add(responses_df)
    Path(output_dir, path.partition("/")[2], "by hand.csv").write_text(
        "note\narea_fips\n1"
    )
    with settings_of({"spark.sql.files.maxPartitionBytes": "10k"}):
        scanned_df = archive.scan()
        assert (
            archive._read_text(None, lineSep="\n").select("file").distinct().count() > 8
        )
        expected_df = select_valid_rows(parse_employment(responses_df))
        assert_same_rows(
            select_valid_rows(scanned_df).drop(*archive.FOLDERS), expected_df
        )
    assert_same_rows(
        select_quarantined_rows(scanned_df).select("reason"), [("no_data",)]
    )


@pytest.mark.parametrize("threshold, n_named", [("10m", 0), ("-1", 0), ("10m", 3)])
def test_series_request_reads_only_matching_partitions(
    spark, tmp_path, output_dir, settings_of, monkeypatch, threshold, n_named
):
    monkeypatch.setattr(archives, "MAX_NAMED_FOLDERS", n_named)
    edge_case_id = "é %41*=" + "x" * 300
    semiannual_payload = """{"observations": [
        {"date": "2020-01-01", "value": "1"}, {"date": "2020-07-01", "value": "4"}, {}]}"""
    annual_payload = build_series_payload({1990: 9, 2020: 2, 2021: "."})
    payloads = [
        ("A", annual_payload),
        ("A", semiannual_payload),
        (edge_case_id, semiannual_payload),
    ]
    rows = [
        (i, "series", f"series/series_id={series_id}", DST_GAP_TIMESTAMP, 200, text)
        for i, (series_id, text) in enumerate(payloads)
    ]
    archive_dir = f"{output_dir}/archive"
    SeriesArchive(spark, archive_dir).add(create_responses_df(spark, tmp_path, rows))
    for shard in list(Path(archive_dir).iterdir()):
        add_corrupt_file(shard / "series=UNASKED")

    requests = [
        ("days", "A", year_start(1990), date(2020, 7, 1), False, None),
        ("days", "A", year_start(1990), date(2020, 7, 1), False, None),
        ("years", "A", year_start(2020), year_start(2021), True, 1),
        ("months", edge_case_id, year_start(2020), year_start(2021), True, 12),
        ("too early", "A", year_start(1980), year_start(1989), False, None),
        ("absent", "B", year_start(1980), year_start(2030), False, None),
    ]
    base_schema = "label string, series_id string, first_date date, last_date date, annual boolean"
    with settings_of({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        requests_df = spark.createDataFrame(
            requests, f"{base_schema}, values_needed int"
        ).coalesce(1)
        result = request_series(archive_dir, requests_df, f"{output_dir}/answers")
    assert_same_rows(
        result.rows.select("label", "date", "n_values", "obs_value"),
        [
            ("days", year_start(1990), 1, 9),
            ("days", year_start(2020), 1, 1),
            ("days", date(2020, 7, 1), 1, 4),
            ("years", year_start(2020), 2, 2.5),
            ("years", year_start(2021), 0, None),
            ("months", year_start(2020), 2, None),
        ],
    )
    assert_same_rows(result.unanswered, requests[-2:])
    assert_same_rows(result.quarantine.select("response_id"), [(1,), (2,)])


def test_series_archive_quarantines_same_rows_as_parser(spark, tmp_path, output_dir):
    cases = [case for case in VALIDATION_CASES if case[0] == "series"]
    rows = [
        (i, "series", "series/series_id=A", fetch_timestamp(1), *case[1:3])
        for i, case in enumerate(cases)
    ]
    archive = SeriesArchive(spark, output_dir)
    responses_df = create_responses_df(spark, tmp_path, rows)
    rejected_df = archive.add(responses_df)
    scanned_df = archive.scan(spark.sql("SELECT 'A' AS series_id"))
    assert_same_rows(
        select_quarantined_rows(scanned_df).union(rejected_df),
        select_quarantined_rows(parse_series(responses_df)),
    )


def test_missing_archive_raises_file_not_found(spark, awkward_dir, output_dir):
    with pytest.raises(FileNotFoundError):
        SeriesArchive(spark, output_dir).scan(
            Inputs(spark, awkward_dir)["series_observations"]
        )


def test_large_series_request_lists_files_on_executors(
    spark, tmp_path, output_dir, monkeypatch
):
    n_series = archives.MAX_NAMED_FOLDERS + 1
    payload = build_series_payload({2020: 1})
    rows = [
        (i, "series", f"series/series_id={i}", fetch_timestamp(1), 200, payload)
        for i in range(3)
    ]
    archive = SeriesArchive(spark, output_dir)
    archive.add(create_responses_df(spark, tmp_path, rows))
    manual_files = {
        "año 100%.json": payload.encode(),
        "packed.json.gz": gzip.compress(payload.encode()),
        "not utf-8.json": b"\xff",
        "empty.json": b"",
        ".unfinished.draft": b"{",
        "_note": b"{",
    }
    (series_dir,) = Path(output_dir).glob("shard=*/series=0")
    for name, content in manual_files.items():
        (series_dir / name).write_bytes(content)

    series_ids_df = spark.range(n_series).selectExpr("string(id) AS series_id")
    scanned_df = archive.scan(series_ids_df)
    assert scanned_df.inputFiles() == []
    assert (
        select_valid_rows(scanned_df).count(),
        select_quarantined_rows(scanned_df).count(),
    ) == (5, 1)
    monkeypatch.setattr(archives, "MAX_NAMED_FOLDERS", n_series)
    assert_same_rows(scanned_df, archive.scan(series_ids_df))
