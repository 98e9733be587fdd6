from pathlib import Path

import pytest

from shirestats import Inputs
from shirestats.plans.loading import (
    feeds,
    upsert_accounts_responses,
    upsert_employment_files,
    upsert_series_responses,
    upsert_survey_responses,
)
from shirestats.plans.loading.current import FeedSnapshot
from shirestats.storage.layers import KeyedTable
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, write_file, write_tables

# (area, stored employment level, fetch day). The synthetic download below is fetched on day 5.
EXISTING_ROWS = [
    ("stale", 1, 5),
    ("confirmed", None, 1),
    ("revised", 3, 1),
    ("untouched", 4, 1),
]
INCOMING_VALUES = {"stale": 10, "confirmed": "n/a", "revised": 30, "inserted": 50}
EXPECTED_MERGED_ROWS = [
    ("stale", 1),
    ("confirmed", None),
    ("revised", 30),
    ("untouched", 4),
    ("inserted", 50),
]


@pytest.fixture
def delivery(tmp_path) -> str:
    csv_lines = [
        "area_fips,own_code,industry_code,year,annual_avg_emplvl",
        "stray line",
    ]
    csv_lines += [
        f"{area},0,10,2020,{level}" for area, level in INCOMING_VALUES.items()
    ]
    return write_tables(
        tmp_path,
        area_employment=[
            (a, 0, "10", 2020, None, 1, n, 1, fetch_timestamp(day))
            for a, n, day in EXISTING_ROWS
        ],
        saved_responses=[
            (
                1,
                "employment",
                "employment",
                fetch_timestamp(5),
                200,
                "\n".join(csv_lines),
            )
        ],
    )


def levels(spark, output_dir: str):
    snapshot_df = FeedSnapshot(feeds.EMPLOYMENT_FEED, spark, output_dir).read()
    return snapshot_df.select("area_fips", "annual_avg_emplvl")


def test_upsert_reports_and_merges_each_incoming_record(spark, delivery, output_dir):
    report_df = upsert_employment_files(spark, delivery, output_dir)
    assert_same_rows(
        report_df.select("area_fips", "action"),
        [(area, area) for area in INCOMING_VALUES],
    )
    assert_same_rows(levels(spark, output_dir), EXPECTED_MERGED_ROWS)
    assert all(
        "/data_year=2020/" in path for path in levels(spark, output_dir).inputFiles()
    )
    assert (
        feeds.EMPLOYMENT_FEED.quarantine(spark, output_dir).first().rejected
        == "stray line"
    )

    rerun_report_df = upsert_employment_files(spark, delivery, output_dir)
    assert {row.action for row in rerun_report_df.collect()} == {"stale"}
    assert_same_rows(levels(spark, output_dir), EXPECTED_MERGED_ROWS)


def test_upsert_can_be_retried_after_failure_before_commit(
    spark, delivery, output_dir, monkeypatch
):
    original_commit = KeyedTable.commit

    def fail_after_initial_commit(table, *args, **kwargs):
        if table.exists():
            raise RuntimeError("stopped")
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(KeyedTable, "commit", fail_after_initial_commit)
        upsert_employment_files(spark, delivery, output_dir)
    assert_same_rows(levels(spark, output_dir), [row[:2] for row in EXISTING_ROWS])

    upsert_employment_files(spark, delivery, output_dir)
    assert_same_rows(levels(spark, output_dir), EXPECTED_MERGED_ROWS)


def test_series_upsert_is_idempotent(spark, awkward_dir, output_dir):
    first_run_df = upsert_series_responses(spark, awkward_dir, output_dir)
    second_run_df = upsert_series_responses(spark, awkward_dir, output_dir)
    assert {row.action for row in first_run_df.collect()} == {
        "inserted",
        "replaced",
        "kept",
    }
    assert {row.action for row in second_run_df.collect()} == {"kept"}
    assert_same_rows(second_run_df.drop("action"), first_run_df.drop("action"))


@pytest.mark.parametrize(
    "job, feed",
    [
        (upsert_series_responses, feeds.SERIES_FEED),
        (upsert_employment_files, feeds.EMPLOYMENT_FEED),
    ],
)
def test_rerun_with_new_input_rows_matches_fresh_run(
    spark, tmp_path, output_dir, job, feed
):
    tables = generate_edge_case_tables()
    fresh_dir = str(tmp_path / "fresh")
    for step in (2, 1):
        for name in (feed.replaces, "saved_responses"):
            write_file(tmp_path / f"{name}.parquet", name, tables[name][::step])
        job(spark, str(tmp_path), output_dir)
    job(spark, str(tmp_path), fresh_dir)
    assert_same_rows(
        *(FeedSnapshot(feed, spark, d).read() for d in (output_dir, fresh_dir))
    )


def test_late_log_row_overrides_download_on_timestamp_tie_but_not_if_older(
    spark, delivery, output_dir
):
    upsert_employment_files(spark, delivery, output_dir)
    log = [*EXISTING_ROWS, ("revised", 33, 5), ("inserted", 55, 2), ("new", 6, 1)]
    rows = [
        (area, 0, "10", 2020, None, 1, n, 1, fetch_timestamp(day))
        for area, n, day in log
    ]
    write_file(Path(delivery, "area_employment.parquet"), "area_employment", rows)
    upsert_employment_files(spark, delivery, output_dir)
    assert dict(levels(spark, output_dir).collect()) == dict(
        EXPECTED_MERGED_ROWS, revised=33, new=6
    )


def compute_expected_upsert(
    spark, data_dir: str, output_dir: str, feed, value_cols: list[str]
) -> list[tuple]:
    def get_latest_by_key(df, order_cols) -> dict:
        def sort_key(row) -> list:
            return [(row[name] is not None, row[name]) for name in order_cols]

        return {
            tuple(row[k] for k in feed.key): row
            for row in sorted(df.collect(), key=sort_key)
        }

    existing = get_latest_by_key(Inputs(spark, data_dir)[feed.replaces], ["fetched_at"])
    parsed_df = feed.table(spark, output_dir).read()
    merged = {key: (row, "kept") for key, row in existing.items()}
    for key, row in get_latest_by_key(
        parsed_df, ["fetched_at", "response_id", *feed.values]
    ).items():
        if None not in key and (
            key not in existing or row.fetched_at > existing[key].fetched_at
        ):
            merged[key] = row, "replaced" if key in existing else "inserted"
    assert len({action for _, action in merged.values()}) > 1
    columns = [*value_cols, "fetched_at"]
    return [
        (*key, *(row[c] for c in columns), action)
        for key, (row, action) in merged.items()
    ]


def test_survey_upsert_matches_brute_force_on_every_run(spark, sample_dir, output_dir):
    result_dfs = [
        upsert_survey_responses(spark, sample_dir, output_dir) for _ in range(2)
    ]
    expected = compute_expected_upsert(
        spark, sample_dir, output_dir, feeds.EDUCATION_FEED, ["estimate", "moe"]
    )
    for result_df in result_dfs:
        assert_same_rows(result_df, expected)


def test_accounts_upsert_matches_brute_force(spark, sample_dir, output_dir):
    result_df = upsert_accounts_responses(spark, sample_dir, output_dir)
    expected = [
        (feed.name, *row)
        for feed in (feeds.REGIONAL_FEED, feeds.NATIONAL_FEED)
        for row in compute_expected_upsert(
            spark, sample_dir, output_dir, feed, ["unit_mult", "data_value"]
        )
    ]
    assert_same_rows(result_df, expected)
