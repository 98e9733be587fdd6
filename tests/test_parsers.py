"""Tests for response validation and parsing. Payloads are synthetic, many deliberately corrupt."""

import json

import pytest

from shirestats.plans.loading import feeds, response_triage
from shirestats.plans.loading.triage import read_triage_quarantine
from shirestats.sources.responses import with_verdict
from shirestats.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_tables

SERIES_PAYLOAD = '{"observations":[{"date":"2020-01-01","value":"4.5"}]}'
VALIDATION_CASES = [
    ("series", None, SERIES_PAYLOAD, "http_error"),
    ("weather", 503, "", "http_error"),
    ("weather", 200, " \t\r\n", "empty"),
    ("series", 200, None, "empty"),
    ("weather", 200, "sunny", "unknown_feed"),
    ("series", 200, SERIES_PAYLOAD[:-1], "malformed"),
    ("series", 200, SERIES_PAYLOAD + "}", "malformed"),
    ("series", 200, SERIES_PAYLOAD + SERIES_PAYLOAD, "malformed"),
    ("series", 200, SERIES_PAYLOAD.replace('"', "'"), "malformed"),
    ("series", 200, '{"observations":[{"value":NaN}]}', "malformed"),
    ("series", 200, '{"observations":[],"note":"cut', "malformed"),
    ("series", 200, f"[{SERIES_PAYLOAD}]", "no_data"),
    ("series", 200, '{"observations":{"date":"2020-01-01"}}', "no_data"),
    ("series", 200, '{"observations":"[]"}', "no_data"),
    ("series", 200, '{"Observations":[]}', "no_data"),
    ("series", 200, "null", "no_data"),
    ("series", 200, '{"observations":[]}', "ok"),
    ("series", 200, '\n{"a":1,"a":2,"observations":[{}]}\n', "ok"),
    ("survey", 200, '{"error_message":"No such item."}', "no_data"),
    ("survey", 200, '[["NAME"],3]', "no_data"),
    ("survey", 200, '[["NAME"]]', "ok"),
    ("regional", 200, '{"BEAAPI":{"Results":{"Error":{}}}}', "no_data"),
    ("national", 200, '{"BEAAPI":{"Results":{"Data":[1]}}}', "ok"),
    ("employment", 200, "year\narea_fips", "no_data"),
    ("county_list", 200, "fips\tName\tState", "no_data"),
    ("abbreviations", 200, "Name Abbreviations", "ok"),
]


@pytest.fixture
def load(spark, output_dir):
    """Return a loader that yields a payload's parsed rows (minus metadata) and quarantined rows."""

    def load_payload(
        feed: feeds.Feed, partition_path: str, payload: str, status: int = 200
    ):
        row = (
            1,
            feed.name,
            f"{feed.name}/{partition_path}",
            fetch_timestamp(1),
            status,
            payload,
        )
        parsed_df = feed.load(
            spark.createDataFrame([row], SCHEMAS["saved_responses"]), output_dir
        )
        quarantine_df = feed.quarantine(spark, output_dir)
        return parsed_df.drop("response_id", "fetched_at"), quarantine_df.select(
            "reason", "rejected"
        )

    return load_payload


def test_response_validation_verdicts(spark):
    rows = [
        (i, case[0], case[0], fetch_timestamp(1), case[1], case[2])
        for i, case in enumerate(VALIDATION_CASES)
    ]
    validated_df = with_verdict(spark.createDataFrame(rows, SCHEMAS["saved_responses"]))
    assert_same_rows(
        validated_df.select("feed", "http_status", "payload", "verdict"),
        VALIDATION_CASES,
    )


def test_truncated_payloads_are_malformed(spark):
    payload = '{"observations":[{"date":"2020-01-01","value":"4"}],"closed":true,"n":{"a":[12]}}'
    rows = [
        (i, "series", "series", fetch_timestamp(1), 200, payload[:i])
        for i in range(1, len(payload))
    ]
    validated_df = with_verdict(spark.createDataFrame(rows, SCHEMAS["saved_responses"]))
    assert {row.verdict for row in validated_df.collect()} == {"malformed"}


def test_payloads_with_trailing_content_are_malformed(spark):
    accounts_payload = '{"BEAAPI":{"Results":{"Data":[{"TimePeriod":"2020"}]}}}'
    payloads = {
        "series": SERIES_PAYLOAD,
        "survey": '[["S1501_C01_001E","us"],["5","1"]]',
    }
    payloads |= {"regional": accounts_payload, "national": accounts_payload}
    suffixes = [
        ',"count":1',
        ',"closed":true} junk',
        ",1",
        '],"x":[1',
        ",0]",
        "]",
        " x",
        ",",
    ]
    cases = [
        (feed, payload + suffix)
        for feed, payload in payloads.items()
        for suffix in suffixes
    ]
    rows = [
        (i, feed, feed, fetch_timestamp(1), 200, payload)
        for i, (feed, payload) in enumerate(cases)
    ]
    responses_df = spark.createDataFrame(rows, SCHEMAS["saved_responses"])
    assert {row.verdict for row in with_verdict(responses_df).collect()} == {
        "malformed"
    }
    for feed in (
        feeds.SERIES_FEED,
        feeds.EDUCATION_FEED,
        feeds.REGIONAL_FEED,
        feeds.NATIONAL_FEED,
    ):
        assert [row.reason for row in feed.parse(responses_df).collect()] == [
            "malformed"
        ] * len(suffixes)


def test_duplicate_json_key_with_invalid_element_preserves_valid_rows(load):
    payload = '{"a":1,"a":2,"observations":[7,{"date":"2020-01-01","value":"4.5"}]}'
    parsed_df, _ = load(feeds.SERIES_FEED, "series_id=S", payload)
    assert_same_rows(parsed_df, [("S", year_start(2020), 4.5)])


def test_triage_quarantines_invalid_payloads_and_flags_only_unresolved_for_refetch(
    spark, tmp_path, output_dir
):
    attempts = [
        ("a", 503, "busy"),
        ("a", 200, SERIES_PAYLOAD),
        ("b", 200, SERIES_PAYLOAD[:9]),
    ]
    responses = [
        (i, "series", path, fetch_timestamp(1), *rest)
        for i, (path, *rest) in enumerate(attempts)
    ]
    triage_df = response_triage(
        spark, write_tables(tmp_path, saved_responses=responses), output_dir
    )
    assert_same_rows(
        triage_df.select("response_id", "needs_refetch"),
        enumerate([False, False, True]),
    )
    assert_same_rows(
        read_triage_quarantine(spark, output_dir).select("payload", "verdict"),
        [("busy", "http_error"), (SERIES_PAYLOAD[:9], "malformed")],
    )


@pytest.mark.parametrize("feed", feeds.FEEDS, ids=lambda feed: feed.name)
def test_failed_response_produces_one_quarantine_row_and_no_data(load, feed):
    parsed_df, quarantine_df = load(feed, "state=AA", "Too many\nrequests", status=429)
    assert parsed_df.collect() == []
    assert_same_rows(quarantine_df, [("http_error", "Too many\nrequests")])


def test_parses_series_feed(load):
    observations = [
        ("2020-01-01", "4.5"),
        ("2020-01-01", 4.5),
        ("2021-01-01", "."),
        ("1999-01-01", "1"),
    ]
    elements = [
        {"date": obs_date, "value": value}
        for obs_date, value in [*observations, ("2021-02-30", "1")]
    ]
    payload = json.dumps({"observations": [*elements, 7]})
    parsed_df, quarantine_df = load(feeds.SERIES_FEED, "series_id=X", payload)
    assert_same_rows(
        parsed_df,
        [
            ("X", year_start(2020), 4.5),
            ("X", year_start(2020), 4.5),
            ("X", year_start(2021), None),
        ],
    )
    assert_same_rows(
        quarantine_df,
        [("bad_date", '{"date":"2021-02-30","value":"1"}'), ("bad_date", None)],
    )


def test_parses_employment_feed(load, spark, output_dir):
    lines = [
        '"year","title","annual_avg_emplvl","area_fips","own_code"',
        '2020,"Elm, ""Old"", AA",4500,"01001",0',
        f'2021,"{"x," * 50_000}", ,"US000",n/a',
        "",
        '"End of file",3',
    ]
    parsed_df, quarantine_df = load(
        feeds.EMPLOYMENT_FEED, "year=2020", "\r\n".join(lines)
    )
    assert_same_rows(
        parsed_df,
        [("01001", 0, None, 2020, None, 4500), ("US000", None, None, 2021, None, None)],
    )
    assert_same_rows(quarantine_df, [("wrong_field_count", lines[-1])])
    partition_dirs = {path.split("/")[-2] for path in parsed_df.inputFiles()}
    assert partition_dirs == {"data_year=2020", "data_year=2021"}


def test_employment_payload_without_expected_header_is_quarantined(load):
    parsed_df, quarantine_df = load(
        feeds.EMPLOYMENT_FEED, "year=2020", "old_area_fips\n01001"
    )
    assert parsed_df.collect() == []
    assert_same_rows(quarantine_df, [("no_data", "old_area_fips\n01001")])


def test_parses_education_feed(load):
    table = [
        [
            "S1501_C01_001M",
            "county",
            "NAME",
            "S1501_C01_001E",
            "S1501_C01_002E",
            "state",
        ],
        ["-555555555", "011", "Elm County, Ardenia", "900", "70", "01"],
    ]
    parsed_df, _ = load(feeds.EDUCATION_FEED, "year=2020/state=AA", json.dumps(table))
    assert_same_rows(
        parsed_df,
        [
            (
                "2020",
                "01011",
                "Elm County, Ardenia",
                "S1501_C01_001",
                "pop_18_24",
                900.0,
                None,
            )
        ],
    )


def test_parses_regional_and_national_accounts_feeds(load):
    records = [
        {"TimePeriod": "2020", "UNIT_MULT": "6", "DataValue": "-1,210,500"},
        {"TimePeriod": "2020Q1", "UNIT_MULT": "six", "DataValue": "(D)"},
    ]
    payload = json.dumps({"BEAAPI": {"Results": {"Data": records}}})
    expected = [("2020", 6, -1210500.0), ("2020Q1", None, None)]
    for feed, n_rows in [(feeds.REGIONAL_FEED, 2), (feeds.NATIONAL_FEED, 1)]:
        parsed_df, _ = load(feed, "table=T", payload)
        assert_same_rows(
            parsed_df.select("time_period", "unit_mult", "data_value"),
            expected[:n_rows],
        )


def test_parses_county_list_feed(load):
    lines = [
        'FIPS\t"Name" \tState',
        ' 01001\t "St. Elm " \tAA',
        "see note",
        '01003\t""\tAA',
        "",
    ]
    parsed_df, quarantine_df = load(
        feeds.COUNTY_LIST_FEED, "state=AA", "\n".join(lines)
    )
    assert_same_rows(parsed_df, [("01001", "St. Elm ", "AA")])
    assert_same_rows(
        quarantine_df, [("wrong_field_count", lines[2]), ("empty_field", lines[3])]
    )


def test_parses_abbreviations_feed(load):
    lines = [
        ' "St.  Elm" \t ELM1',
        "Name   Abbreviations",
        "O'Hazel\tHAZ2",
        "St. Yew YEW3",
        "  ",
    ]
    parsed_df, quarantine_df = load(
        feeds.ABBREVIATIONS_FEED, "state=AA", "\r\n".join(lines)
    )
    assert_same_rows(parsed_df, [("AA", "St.  Elm", "ELM1"), ("AA", "O'Hazel", "HAZ2")])
    assert_same_rows(quarantine_df, [("wrong_field_count", lines[3])])
