"""Tests for streaming load logs and downloads into published tables. All payloads are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shirestats import Inputs
from shirestats.plans import marts
from shirestats.sources.schemas import SCHEMAS
from shirestats.storage.serving import ServingLayer
from shirestats.streaming.dashboards import SOURCE_TABLES, LiveDashboards
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_file
from tests.test_updates import ELM, INCOME_SERIES_ID, responses, build_series_payload


@pytest.mark.filterwarnings("error::shirestats.storage.serving.DroppedDownloadsWarning")
def test_downloads_survive_out_of_order_data_failures_and_batch_jobs(
    spark, tmp_path, output_dir, monkeypatch
):
    data_dir = str(tmp_path / "input")
    for table in SCHEMAS:
        path = Path(
            data_dir, f"{table}.parquet", *["0.parquet"] * (table in SOURCE_TABLES)
        )
        write_file(path, table, [ELM] * (table == "counties"))

    def write_batch(
        batch_id: int, fetch_day_by_year: dict[int, int], response_rows: list[tuple]
    ) -> None:
        """Write saved responses and a log row with income 10 for each year and fetch day."""
        log_rows = [
            (INCOME_SERIES_ID, year_start(year), 10, fetch_timestamp(day))
            for year, day in fetch_day_by_year.items()
        ]
        for table, rows in {
            "series_observations": log_rows,
            "saved_responses": response_rows,
        }.items():
            write_file(
                Path(data_dir, f"{table}.parquet", f"{batch_id}.parquet"), table, rows
            )

    def read_incomes() -> list[float | None]:
        return pq.read_table(f"{output_dir}/county_mart").sort_by("date")[5].to_pylist()

    def build_responses(values: dict, day: int) -> list[tuple]:
        payloads = {
            f"series/series_id={INCOME_SERIES_ID}": build_series_payload(values),
            "survey": "[cut off",
        }
        return responses(payloads, day)

    def create_dashboards() -> LiveDashboards:
        return LiveDashboards(Inputs(spark, data_dir), output_dir, expire=True)

    initial_responses = build_responses(
        {2018: ".", 2019: 50, 2020: 50, 2021: 50}, day=5
    )
    write_batch(1, {2018: 1}, initial_responses)
    create_dashboards().catch_up()
    assert read_incomes() == [None, 50, 50, 50]

    write_batch(
        2,
        {2019: 4, 2020: 5, 2021: 6},
        [*initial_responses, *build_responses({2019: 30, 2022: 30}, day=2)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ServingLayer, "switch", lambda *_: 1 / 0)
        create_dashboards().catch_up()
    assert read_incomes() == [None, 50, 50, 50]
    expected_incomes = [None, 50, 10, 10, 30]
    result_df = create_dashboards().catch_up().select("geo_id", "date", "income")
    assert_same_rows(
        result_df,
        [
            ("01001", year_start(year), income)
            for year, income in enumerate(expected_incomes, 2018)
        ],
    )
    assert_same_rows(
        create_dashboards().quarantine().select("response_id"), [(21,), (51,)]
    )

    for job in (
        marts.county_mart,
        marts.county_mart_add_year,
        marts.county_mart_apply_revisions,
    ):
        job(spark, data_dir, output_dir)
        assert read_incomes() == expected_incomes
