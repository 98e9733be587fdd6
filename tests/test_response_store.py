"""Tests that each response is parsed once. Payloads are synthetic; some are deliberately corrupt."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shirestats import Inputs
from shirestats.cli import main
from shirestats.plans.loading import feeds, read_survey_responses
from shirestats.plans.loading.store import ResponseStore, load_responses
from shirestats.sources import ledger
from shirestats.sources.responses import select_valid_rows, select_quarantined_rows
from shirestats.storage import layers
from shirestats.storage.tables import Table
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, write_tables
from tests.test_plans import describe_executed_operators
from tests.test_updates import build_series_payload

HEADER = "area_fips,own_code,industry_code,year"
RESPONSES = [
    (
        5,
        "series",
        "series/series_id=X",
        fetch_timestamp(5),
        200,
        build_series_payload({2019: 1, 2020: 2}),
    ),
    (6, "series", "series/series_id=X", fetch_timestamp(6), 503, None),
    (
        7,
        "employment",
        "employment",
        fetch_timestamp(5),
        200,
        f"{HEADER}\nA,0,10,1\nA,0,10,1\nB,,10,1\nx",
    ),
    (8, "county_list", "county_list", fetch_timestamp(5), 200, "FIPS\tName\tState"),
    (
        1,
        "series",
        "series/series_id=X",
        fetch_timestamp(1),
        200,
        build_series_payload({2018: 0, 2019: 0}),
    ),
    (
        9,
        "series",
        "series/series_id=X",
        fetch_timestamp(5),
        200,
        build_series_payload({2020: "."}),
    ),
    (
        2,
        "series",
        "series/series_id=Y",
        fetch_timestamp(9),
        200,
        build_series_payload({}),
    ),
    (3, "employment", "employment", fetch_timestamp(9), 200, "old_area_fips\nA"),
    (4, "survey", "survey/year=2020", fetch_timestamp(9), 200, "[cut off"),
]


def create_responses_df(spark, data_dir: Path, rows: list[tuple]):
    return Inputs(spark, write_tables(data_dir, saved_responses=rows))[
        "saved_responses"
    ]


def fail_on_payload_read(responses_df, condition: str):
    """Return the responses with a payload column that raises if read on a row matching `condition`."""
    return responses_df.withColumn(
        "payload", F.expr(f"IF({condition}, raise_error('read'), payload)")
    )


def test_load_is_incremental_and_resumes_after_failure(
    spark, tmp_path, output_dir, monkeypatch
):
    load_responses(
        create_responses_df(spark, tmp_path / "first", RESPONSES[:4]), output_dir
    )
    responses_df = fail_on_payload_read(
        create_responses_df(spark, tmp_path / "all", RESPONSES),
        "response_id BETWEEN 5 AND 8",
    )
    original_commit = Table.commit

    def commit_unless_series(table, *args, **kwargs):
        if table.folder.path.endswith("series"):
            raise RuntimeError("stopped")
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "commit", commit_unless_series)
        load_responses(responses_df, output_dir)
    load_responses(responses_df, output_dir)
    files_before = set(Path(output_dir).rglob("*"))
    load_responses(fail_on_payload_read(responses_df, "true"), output_dir)
    assert set(Path(output_dir).rglob("*")) == files_before

    store = ResponseStore(spark.newSession(), output_dir)
    assert_same_rows(
        store.contributions(),
        [
            (5, "series", 1, "ok", 2, 2, 1),
            (6, "series", 1, "http_error", 0, 0, 0),
            (7, "employment", 1, "ok", 3, 1, 1),
            (3, "employment", 2, "ok", 0, 0, 0),
            (4, "survey", 2, "malformed", 0, 0, 0),
            (1, "series", 3, "ok", 2, 2, 1),
            (2, "series", 3, "ok", 0, 0, 0),
            (9, "series", 3, "ok", 1, 1, 1),
        ],
    )
    assert_same_rows(
        store.quarantine().select("response_id", "reason"),
        [(6, "http_error"), (7, "wrong_field_count"), (3, "no_data"), (4, "malformed")],
    )


@pytest.mark.parametrize(
    "feed", [feeds.EMPLOYMENT_FEED, feeds.REGIONAL_FEED], ids=lambda feed: feed.name
)
def test_compacted_incremental_loads_match_full_parse(
    spark, awkward_dir, output_dir, like_a_cluster, monkeypatch, feed
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    responses_df = Inputs(spark, awkward_dir)["saved_responses"]
    parsed_ids = []

    def parse_and_record_ids(new_df):
        parsed_ids.extend(
            row.response_id for row in new_df.select("response_id").collect()
        )
        return feed.parse(new_df)

    for batch_index in range(3):
        received_df = responses_df.where(f"response_id % 3 <= {batch_index}")
        loaded_df = replace(feed, parse=parse_and_record_ids).load(
            received_df, output_dir
        )
    assert len(parsed_ids) == len(set(parsed_ids))
    assert_same_rows(loaded_df, select_valid_rows(feed.parse(responses_df)))
    assert_same_rows(
        feed.quarantine(spark, output_dir),
        select_quarantined_rows(feed.parse(responses_df)),
    )


def test_reader_drops_responses_deleted_from_source(spark, tmp_path, output_dir):
    payload = '[["us","S1501_C01_001E"],["1","7"]]'
    rows = [
        (i, "survey", "survey/year=2020", fetch_timestamp(1), 200, payload)
        for i in (1, 2, 3)
    ]
    for source_rows in (rows[:2], rows[1:]):
        data_dir = write_tables(tmp_path, saved_responses=source_rows)
        survey_df = read_survey_responses(spark, data_dir, output_dir)
        assert_same_rows(
            survey_df.select("response_id", "estimate"),
            [(row[0], 7) for row in source_rows],
        )


def test_deleting_response_does_not_reparse_others(
    spark, tmp_path, output_dir, like_a_cluster
):
    payload = f"{HEADER}\nA,0,10,2020\nB,0,10, \nx"
    rows = [
        (i, "employment", "employment", fetch_timestamp(1), 200, payload)
        for i in (1, 2, 3)
    ]
    feeds.EMPLOYMENT_FEED.load(
        create_responses_df(spark, tmp_path / "first", rows[:2]), output_dir
    )
    updated_df = fail_on_payload_read(
        create_responses_df(spark, tmp_path / "later", rows[1:]), "response_id = 2"
    )
    loaded_df = feeds.EMPLOYMENT_FEED.load(updated_df, output_dir).select(
        "response_id", "data_year"
    )
    assert_same_rows(loaded_df, [(i, year) for i in (2, 3) for year in (2020, None)])
    quarantined_df = feeds.EMPLOYMENT_FEED.quarantine(spark, output_dir)
    assert_same_rows(quarantined_df.select("response_id"), [(2,), (3,)])


def test_response_can_be_deleted_or_reloaded(spark, tmp_path, output_dir, capsys):
    old = RESPONSES[4]
    new = RESPONSES[0]
    failed = RESPONSES[1]
    store = load_responses(
        create_responses_df(spark, tmp_path / "first", [old, new, failed]), output_dir
    )
    store.forget(spark.sql("SELECT explode(array(5L, 5L, 77L, NULL)) AS response_id"))
    repaired = (*failed[:4], 200, build_series_payload({2021: 3}))
    data_dir = write_tables(tmp_path / "later", saved_responses=[old, repaired])
    assert (
        main(["load", "--input", data_dir, "--store", output_dir, "--again", "6"]) == 0
    )
    assert capsys.readouterr().out == "run 1\tseries\tok\t1\nrun 2\tseries\tok\t1\n"
    expected = [(1, "series", 1, "ok", 2, 2, 2), (6, "series", 2, "ok", 1, 1, 1)]
    assert_same_rows(store.contributions(), expected)


@pytest.mark.parametrize("most_ids, n_joins", [(100, 1), (1, 2)])
def test_new_ids_are_joined_once_unless_over_broadcast_limit(
    spark, tmp_path, output_dir, monkeypatch, most_ids, n_joins
):
    def create_batch(name: str, *ids: int | None):
        rows = [
            (i, "series", "series/series_id=A", fetch_timestamp(1), 200, "")
            for i in ids
        ]
        return create_responses_df(spark, tmp_path / name, rows)

    monkeypatch.setattr(ledger, "_MOST_BROADCAST_IDS", most_ids)
    table = feeds.SERIES_FEED.table(spark, output_dir)
    appended_dfs = []
    table.add(create_batch("first", 2))
    table.table.append = lambda df, _: appended_dfs.append(
        df.where("outcome = 'recorded'")
    )
    table.add(create_batch("second", 1, 2, 3, 3, None))
    recorded_df = appended_dfs[0].select("response_id")
    assert_same_rows(recorded_df, [(1,), (3,), (3,)])
    assert (
        sum("LeftSemi" in node for node in describe_executed_operators(recorded_df))
        == n_joins
    )
