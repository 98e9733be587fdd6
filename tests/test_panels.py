from datetime import date

from shirestats.functions.expressions import named_columns
from shirestats.operators.changes import Change, with_changes, lag_years
from shirestats.operators.differences import find_changed_cells
from shirestats.operators.figures import get_latest_fetch, deduplicate_parsed_rows
from shirestats.operators.panels import (
    annual_means,
    complete_year_mean,
    union_with_tag,
    pivot_to_panel,
)
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start


def create_yearly_df(spark, values: dict[int, int | None]):
    rows = [("a", year_start(year), value) for year, value in reversed(values.items())]
    return spark.createDataFrame(rows, "area string, date date, x int")


def collect_by_year(df, column: str) -> dict[int, float]:
    rows = (row for row in df.collect() if row[column] is not None)
    return {row.date.year: round(row[column], 6) for row in rows}


def test_change_periods_include_both_endpoints(spark):
    panel_df = create_yearly_df(spark, {2014 + i: 100 + 10 * i for i in range(10)})
    changes_df = with_changes(
        panel_df, ["area"], [Change(f"k{offset}", "x", offset) for offset in (1, 4, 9)]
    )
    assert (
        collect_by_year(changes_df, "k1")[2015],
        collect_by_year(changes_df, "k1")[2023],
    ) == (10.0, 5.56)
    assert min(collect_by_year(changes_df, "k4").items()) == (2018, 40.0)
    assert collect_by_year(changes_df, "k9") == {2023: 90.0}


def test_row_lag_skips_missing_year_but_calendar_lag_returns_null(spark):
    panel_df = create_yearly_df(spark, {2019: 100, 2020: 110, 2022: 121})
    calendar_lag_df = panel_df.select(
        "*", *named_columns(base=lag_years("x", 1, ["area"], "year(date)"))
    )
    assert collect_by_year(
        with_changes(panel_df, ["area"], [Change("c", "x")]), "c"
    ) == {2020: 10, 2022: 10}
    assert collect_by_year(calendar_lag_df, "base") == {2020: 100}


def test_change_is_null_for_zero_or_null_base(spark):
    panel_df = create_yearly_df(spark, {2019: 0, 2020: 5, 2021: None, 2022: 7})
    assert (
        collect_by_year(with_changes(panel_df, ["area"], [Change("c", "x")]), "c") == {}
    )


def test_lag_offset_skips_filtered_rows_but_counts_null_values(spark):
    panel_df = create_yearly_df(
        spark, {2010: 1, 2011: 50, 2012: None, 2013: 60, 2014: 3, 2016: 4, 2018: 6}
    )
    change = Change("c", "x", offset=2, base="base").among("year(date) % 2 = 0")
    assert collect_by_year(with_changes(panel_df, ["area"], [change]), "base") == {
        2014: 1,
        2018: 3,
    }


def test_null_in_latest_fetch_overrides_earlier_value(spark):
    rows = [
        ("a", 1.0, fetch_timestamp(1)),
        ("a", None, fetch_timestamp(2)),
        ("b", 2.0, fetch_timestamp(1)),
    ] * 2
    log_df = spark.createDataFrame(rows, "k string, v double, fetched_at timestamp_ntz")
    assert_same_rows(get_latest_fetch(log_df, ["k"], ["v"]), rows[1:3])


def test_deduplication_orders_by_fetch_time_then_response_id_then_value(spark):
    expected_rows = [
        ("at", fetch_timestamp(2), 1, None),
        ("id", fetch_timestamp(1), 2, 1.0),
        ("v", fetch_timestamp(1), 1, -1.0),
    ]
    superseded_rows = [
        ("at", fetch_timestamp(1), 9, 9.0),
        ("id", fetch_timestamp(1), 1, 9.0),
        ("v", fetch_timestamp(1), 1, None),
    ]
    parsed_df = spark.createDataFrame(
        [*superseded_rows, *expected_rows, (None, fetch_timestamp(1), 1, 1.0)],
        "k string, fetched_at timestamp_ntz, response_id bigint, v double",
    )
    assert_same_rows(deduplicate_parsed_rows(parsed_df, ["k"], ["v"]), expected_rows)


def test_pivot_distinguishes_missing_facts_from_null_values(spark):
    facts_df = spark.createDataFrame(
        [("a", year_start(2020), "x", 1.0), ("a", year_start(2021), "y", None)],
        "area string, date date, measure string, amount double",
    )
    assert_same_rows(
        pivot_to_panel(facts_df, "area", ["x", "y"]),
        [
            ("a", year_start(2020), 1.0, True, None, False),
            ("a", year_start(2021), None, False, None, True),
        ],
    )


def test_annual_mean_is_null_for_incomplete_year(spark):
    monthly_rows = [("s", date(2020, m, 1), m) for m in range(1, 13)]
    monthly_rows += [
        ("s", date(2021, m, 1), m if m < 9 else None) for m in range(1, 13)
    ]
    monthly_df = spark.createDataFrame(monthly_rows, "s string, day date, v int")
    means_df = annual_means(monthly_df, ["s"], "day", "v")
    assert_same_rows(
        means_df.selectExpr("date", "n_values", complete_year_mean(12)),
        [(year_start(2020), 12, 6.5), (year_start(2021), 8, None)],
    )


def test_union_matches_columns_by_name(spark):
    dfs_by_tag = {
        "one": spark.sql("SELECT 1 a, 2 b"),
        "two": spark.sql("SELECT 2 b, 1 a"),
    }
    assert_same_rows(union_with_tag(dfs_by_tag, "tag"), [(1, 2, "one"), (1, 2, "two")])


def test_changed_cells_ignore_floating_point_error(spark):
    schema = "k int, x double, n bigint"
    old_df = spark.createDataFrame([(1, 1e6, 5), (2, None, 0), (3, 1.0, None)], schema)
    new_df = spark.createDataFrame(
        [(1, 1e6 + 1e-5, 6), (2, 0.0, 0), (4, None, 7)], schema
    )
    assert_same_rows(
        find_changed_cells(old_df, new_df, ["k"], ["x", "n"]),
        [
            (1, "n", 5.0, 6.0, False),
            (2, "x", None, 0.0, False),
            (3, "x", 1.0, None, False),
            (4, "n", None, 7.0, True),
        ],
    )
