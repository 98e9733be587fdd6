import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shirestats import Inputs, streaming
from shirestats.sources.downloads import import_downloads
from shirestats.sources.inputs import InputError
from shirestats.sources.schemas import SCHEMAS
from shirestats.statements import get_job_sql
from shirestats.storage import layers
from shirestats.streaming.employment import DistrictEmployment
from shirestats.streaming.gdp import AreaGdp
from shirestats.streaming.series import (
    AnnualAverages,
    CountyUnemployment,
    CurrentObservations,
)
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_file, write_tables
from tests.test_plans import describe_executed_operators

LIVE_TABLES = {
    CurrentObservations: streaming.stream_current_observations,
    AnnualAverages: streaming.stream_annual_averages,
    CountyUnemployment: streaming.stream_county_unemployment,
    DistrictEmployment: streaming.stream_district_employment,
    AreaGdp: streaming.stream_gdp_responses,
}


def land_file(data_dir: Path, table: str, name: str, rows: list[tuple]) -> Path:
    """Atomically add a Parquet file to a table's directory, as a loader would."""
    staging_path = data_dir / f"{name}.draft"
    path = data_dir / f"{table}.parquet" / f"{name}.parquet"
    write_file(staging_path, table, rows)
    path.parent.mkdir(exist_ok=True)
    return staging_path.rename(path)


@pytest.mark.parametrize("kind", LIVE_TABLES, ids=lambda table_cls: table_cls.name)
def test_restarts_and_late_files_do_not_lose_or_duplicate_rows(
    spark, tmp_path, output_dir, monkeypatch, kind
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    tables = generate_edge_case_tables()
    source_rows = tables.pop(kind.source)
    for name, rows in tables.items():
        write_file(tmp_path / f"{name}.parquet", name, rows)
    for part in range(3):
        land_file(tmp_path, kind.source, f"part-{part}", source_rows[part::4])

    def create_live_table():
        return kind(Inputs(spark, str(tmp_path)), output_dir)

    def run_until_failure(fail_on_call: int, after_write: bool) -> None:
        live_table, calls = create_live_table(), []
        original_upsert = live_table.results.upsert

        def failing_upsert(df) -> None:
            calls.append(df)
            if len(calls) < fail_on_call or after_write:
                original_upsert(df)
            if len(calls) == fail_on_call:
                raise RuntimeError("stopped")

        live_table.results.upsert = failing_upsert
        with pytest.raises(StreamingQueryException, match="stopped"):
            live_table.catch_up()
        assert live_table.read().count() > 0

    run_until_failure(fail_on_call=2, after_write=False)
    run_until_failure(fail_on_call=1, after_write=True)
    os.utime(
        land_file(tmp_path, kind.source, "years-late", source_rows[3::4]),
        (10**9, 10**9),
    )
    assert_matches_sql(
        create_live_table().catch_up(), str(tmp_path), get_job_sql(LIVE_TABLES[kind])
    )


def test_single_file_log_is_processed_once_in_multiple_batches(
    spark, awkward_dir, output_dir
):
    for _ in range(2):
        live_table = CurrentObservations(Inputs(spark, awkward_dir), output_dir)
        live_table.catch_up()
        assert live_table.results.current().number == 3


def test_each_new_source_file_is_read_exactly_once(spark, tmp_path, output_dir):
    live_table = CurrentObservations(Inputs(spark, str(tmp_path)), output_dir)
    processed_rows = []
    original_apply = live_table.apply
    live_table.apply = lambda batch_df: processed_rows.extend(
        batch_df.collect()
    ) or original_apply(batch_df)
    for day in (1, 2, 3, 4):
        land_file(
            tmp_path,
            live_table.source,
            str(day),
            [("S", year_start(2020), float(day), fetch_timestamp(day))],
        )
        assert_same_rows(
            live_table.catch_up(),
            [("S", year_start(2020), day, fetch_timestamp(day), fetch_timestamp(1))],
        )
    assert [row.obs_value for row in processed_rows] == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "kind, state", [(CurrentObservations, "results"), (CountyUnemployment, "figures")]
)
def test_batch_reads_only_affected_state_files(
    spark, tmp_path, output_dir, kind, state
):
    counties = [(f"{i:05d}", "Elm", "AA") for i in range(300)]
    observations = [
        (f"LAUCN{fips}0000000004A", year_start(2020), 1.0, fetch_timestamp(1))
        for fips, *_ in counties
    ]
    inputs = Inputs(
        spark,
        write_tables(tmp_path, counties=counties, series_observations=observations),
    )
    live_table = kind(inputs, output_dir)
    live_table.apply(inputs[kind.source])
    file_contents = {
        path: path.read_bytes()
        for path in Path(live_table.folder, state).rglob("*.parquet")
    }
    unaffected_paths = [
        path
        for path in file_contents
        if "00123" not in str(pq.ParquetFile(path).read().to_pylist())
    ]
    assert len(unaffected_paths) >= 0.9 * len(file_contents)

    # Corrupt the unaffected files so that any attempt to read them fails.
    for path in unaffected_paths:
        path.write_bytes(b"spoilt on purpose")
    revision = [("LAUCN001230000000004A", year_start(2020), 2.0, fetch_timestamp(2))]
    live_table.apply(spark.createDataFrame(revision, SCHEMAS[kind.source]))
    for path in unaffected_paths:
        path.write_bytes(file_contents[path])
    assert sorted(row[2] for row in live_table.read().collect()) == [1] * 299 + [2]


def test_changed_lookup_table_raises_input_error(spark, tmp_path, output_dir):
    counties = [("01001", "Elm", "AA"), ("01003", "Yew", "AA")]
    data_dir = write_tables(tmp_path, counties=counties[:1])
    streaming.stream_county_unemployment(spark, data_dir, output_dir)
    write_file(tmp_path / "counties.parquet", "counties", counties)
    with pytest.raises(InputError, match="have changed"):
        streaming.stream_county_unemployment(spark, data_dir, output_dir)


def test_imported_downloads_can_be_streamed(spark, tmp_path, output_dir):
    inputs = Inputs(spark, str(tmp_path / "input"))
    download_dir = tmp_path / "downloads" / "regional" / "state=AA"
    download_dir.mkdir(parents=True)
    for year, gdp_level in {2020: "1,000", 2021: "1,100", 2022: "(D)"}.items():
        record = {
            "Code": "CAGDP2-1",
            "GeoFips": "01",
            "TimePeriod": str(year),
            "DataValue": gdp_level,
        }
        (download_dir / f"{year}.json").write_text(
            json.dumps({"BEAAPI": {"Results": {"Data": [record]}}})
        )
        assert import_downloads(inputs, str(tmp_path / "downloads")) == 1
    assert_same_rows(
        AreaGdp(inputs, output_dir).catch_up().select("gdp_level", "gdp_growth"),
        [(1000, None), (1100, 10), (None, None)],
    )


def test_running_stream_recomputes_following_year_after_revision(
    spark, tmp_path, output_dir
):
    write_file(tmp_path / "counties.parquet", "counties", [("01001", "Elm", "AA")])
    unemployed_id = "LAUCN010010000000004A"
    labour_force_id = "LAUCN010010000000006A"
    batches = [
        (
            [
                (labour_force_id, year_start(year), 100.0, fetch_timestamp(1))
                for year in (2016, 2017)
            ],
            (None, None),
        ),
        (
            [
                (unemployed_id, year_start(year), 5.0, fetch_timestamp(2))
                for year in (2016, 2017)
            ],
            (5, 0),
        ),
        (
            [
                (unemployed_id, year_start(2016), 4.0, fetch_timestamp(3)),
                (unemployed_id, year_start(2017), 9.0, fetch_timestamp(1)),
            ],
            (5, 25),
        ),
    ]
    (tmp_path / "series_observations.parquet").mkdir()
    live_table = CountyUnemployment(Inputs(spark, str(tmp_path)), output_dir)
    query = live_table.follow(processingTime="100 milliseconds")
    try:
        for batch_number, (rows, expected) in enumerate(batches, 1):
            land_file(tmp_path, "series_observations", str(batch_number), rows)
            while (
                not live_table.results.exists()
                or live_table.results.current().number < batch_number
            ):
                query.processAllAvailable()
            assert_same_rows(
                live_table.read().select("co_unemployment_rate", "co_ur_chg"),
                [expected],
            )
    finally:
        query.stop()


def test_invalid_gdp_responses_are_quarantined_without_failing_stream(
    spark, tmp_path, output_dir
):
    # Synthetic payloads; the first is deliberately truncated.
    attempts = [
        ("regional", 200, '{"BEAAPI":'),
        ("regional", 503, None),
        ("series", 503, None),
    ]
    responses = [
        (i, feed, feed, fetch_timestamp(i + 1), *rest)
        for i, (feed, *rest) in enumerate(attempts)
    ]
    live_table = AreaGdp(
        Inputs(spark, write_tables(tmp_path, saved_responses=responses)), output_dir
    )
    assert live_table.catch_up().collect() == []
    quarantine_df = live_table.quarantine.read().select("response_id", "reason")
    assert_same_rows(quarantine_df, [(0, "malformed"), (1, "http_error")])


def test_affected_groups_are_merged_and_aggregated_in_one_shuffle(
    spark, tmp_path, output_dir, settings_of
):
    data_dir = write_tables(
        tmp_path,
        counties=[("01001", "Elm", "AA"), ("01003", "Yew", "AA")],
        district_members=[(1, "AA", "Elm", "North"), (2, "AA", "Yew", "North")],
    )

    def create_batch_df(*records: tuple):
        rows = [
            (fips, 0, "10", year, None, 1, n, 1, fetch_timestamp(day))
            for fips, year, n, day in records
        ]
        return spark.createDataFrame(rows, SCHEMAS[DistrictEmployment.source])

    live_table = DistrictEmployment(Inputs(spark, data_dir), output_dir)
    upserted_dfs = []
    with settings_of({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        live_table.apply(
            create_batch_df(
                ("01001", 2020, 5, 1), ("01003", 2020, 7, 1), ("01003", 2021, 9, 1)
            )
        )
        live_table.results.upsert = upserted_dfs.append
        live_table.apply(create_batch_df(("01001", 2020, 6, 2)))
        assert (
            sum(
                node.startswith("Exchange")
                for node in describe_executed_operators(*upserted_dfs)
            )
            == 1
        )
    assert_same_rows(
        *upserted_dfs, [("AA", "North", 0, "10", 2020, 2, 13, fetch_timestamp(2))]
    )
