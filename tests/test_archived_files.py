"""End-to-end tests from downloads to published tables. Files are synthetic, some deliberately corrupt."""

import gzip
from pathlib import Path

from shirestats import Settings
from shirestats.cli import main
from shirestats.plans.marts.from_archives import Archives, refresh_marts_from_archives
from shirestats.sources.downloads import read_downloads
from shirestats.storage import raw_files
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_tables
from tests.test_archives import add_corrupt_file
from tests.test_releases import INCOME, LOOKUP_TABLES, NATION
from tests.test_updates import build_series_payload

TOTALS_PATH_TEMPLATE = "employment/year={}/qtr=a/industry=10"


def write_downloaded_files(directory: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def build_employment_csv(n_jobs: int) -> bytes:
    return f"area_fips,own_code,annual_avg_emplvl\r\n01001,0,{n_jobs}\r\n01001,5,1".encode()


def test_archiving_copies_files_in_blocks_and_is_idempotent(
    spark, tmp_path, output_dir, settings_of, monkeypatch
):
    payload = build_series_payload({2020: 1})
    files = {
        f"{TOTALS_PATH_TEMPLATE.format(2020)}/state=AA/año 100%.csv": build_employment_csv(
            5
        ),
        "employment/year=2020/stray.csv": build_employment_csv(6),
        "series/series_id=A/1.json": payload.encode("utf-8-sig"),
        "series/stray.json": payload.encode(),
        "survey/year=2020/1.json": b"[]",
    }
    downloads_dir = write_downloaded_files(tmp_path / "down [loads]", files)
    archives = Archives(spark, output_dir)
    monkeypatch.setattr(raw_files, "BLOCK_BYTES", 7)
    with settings_of({"spark.sql.sources.binaryFile.maxLength": "1"}):
        rejected_df = archives.add_files(downloads_dir)
    expected_rejected = [
        ("employment", "employment/year=2020/stray.csv"),
        ("series", "series/stray.json"),
    ]
    assert_same_rows(rejected_df.select("feed", "rejected"), expected_rejected)

    archives.add(read_downloads(spark, downloads_dir))
    archived_paths = sorted(
        path for path in Path(output_dir, "archive").rglob("*") if path.is_file()
    )
    assert [path.read_bytes() for path in archived_paths] == [
        build_employment_csv(5),
        payload.encode(),
    ]
    assert all(
        Path(downloads_dir, name).read_bytes() == content
        for name, content in files.items()
    )

    add_corrupt_file(archived_paths[1].parents[1] / "series=UNASKED")
    assert (
        len(archives.series.scan(spark.sql("SELECT 'A' AS series_id")).inputFiles())
        == 1
    )


def test_mart_refresh_reads_only_required_archive_files(spark, tmp_path, output_dir):
    files = {
        f"{TOTALS_PATH_TEMPLATE.format(year)}/all.csv": build_employment_csv(100)
        for year in range(2016, 2020)
    }
    files[f"{TOTALS_PATH_TEMPLATE.format(2020)}/all.csv.gz"] = gzip.compress(
        build_employment_csv(125)
    )
    files[f"series/series_id={INCOME}/1.json"] = build_series_payload(
        {2020: 50}
    ).encode()
    assert (
        main(
            [
                "archive",
                write_downloaded_files(tmp_path / "downloads", files),
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    for partition in (
        "2024/qtr=a/industry=10",
        "2020/qtr=1/industry=10",
        "2020/qtr=a/industry=62",
    ):
        add_corrupt_file(Path(output_dir, "archive", "employment", f"year={partition}"))
    for shard in list(Path(output_dir, "archive", "series").iterdir()):
        add_corrupt_file(shard / "series=UNASKED")

    response = (1, "series", f"series/series_id={NATION}", fetch_timestamp(1), 200)
    response_rows = [(*response, build_series_payload({2020: 7}))]
    data_dir = write_tables(
        tmp_path / "input", saved_responses=response_rows, **LOOKUP_TABLES
    )
    result_df = refresh_marts_from_archives(
        spark, data_dir, output_dir, Settings(publish_from=2020)
    )
    assert_same_rows(
        result_df.select("geo_id", "date", "income", "employment_change"),
        [("01001", year_start(2020), 50, 25), ("US", year_start(2020), 7, None)],
    )


def test_scan_does_not_list_other_quarter_or_industry_partitions(spark, output_dir):
    partitions = ("qtr=a/industry=10", "qtr=1/industry=10", "qtr=a/industry=62")
    files = {
        f"employment/year=2020/{partition}/all.csv": build_employment_csv(5)
        for partition in partitions
    }
    write_downloaded_files(Path(output_dir, "archive"), files)
    scanned_df = Archives(spark, output_dir).employment.scan([2020], "a", "10")
    assert len(scanned_df.inputFiles()) == 1
    assert_same_rows(scanned_df.select("annual_avg_emplvl"), [(5,), (1,)])
