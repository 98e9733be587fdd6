import math
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shirestats.functions import arithmetic, dates, text
from shirestats.functions.expressions import code_to_label, literal, is_in


def evaluate_formula(spark, formula: str, schema: str, rows: list) -> list:
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(tuples, schema).selectExpr(formula).collect()
    ]


def round_to_nearest_double(x: float, digits: int) -> float:
    scale = 10.0**digits
    candidates = (math.floor(x * scale), math.ceil(x * scale))
    return min(candidates, key=lambda n: (abs(x - n / scale), n % 2)) / scale


def test_rounding_uses_floating_point_distance_and_breaks_ties_to_even(spark):
    one_digit = evaluate_formula(
        spark, arithmetic.round_half_even("x", 1), "x double", [0.15, 0.25, 0.35]
    )
    zero_digits = evaluate_formula(
        spark, arithmetic.round_half_even("x", 0), "x double", [2.5, 3.5, -2.5]
    )
    assert one_digit == [0.1, 0.2, 0.3]
    assert zero_digits == [2.0, 4.0, -2.0]


def test_rounding_preserves_large_values_and_avoids_negative_zero(spark):
    rounded_zero, *rest = evaluate_formula(
        spark,
        arithmetic.round_half_even("x", 4),
        "x double",
        [-1e-6, 1.7e308, -1e13 - 0.5, None],
    )
    assert math.copysign(1, rounded_zero) == 1 and rounded_zero == 0
    assert rest == [1.7e308, -1e13 - 0.5, None]


def test_rounding_matches_brute_force_near_ties(spark):
    ties = [(n + 0.5) / 1e4 for n in range(-5_000, 5_000)]
    values = [
        *ties,
        *(math.nextafter(x, direction) for x in ties for direction in (-1, 1)),
    ]
    values += [n / 1e4 for n in range(-500, 500)]
    values += [random.Random(n).uniform(-1, 1) * 10 ** (n % 12) for n in range(2_000)]
    rounded = evaluate_formula(
        spark, arithmetic.round_half_even("x", 4), "x double", values
    )
    assert rounded == [round_to_nearest_double(x, 4) for x in values]


def test_percent_rounds_before_scaling_and_handles_nulls_and_zero_denominator(spark):
    pairs = [(1, 30), (7, 100), (5, 0), (None, 3), (3, None)]
    assert evaluate_formula(
        spark, arithmetic.percent("n", "d"), "n int, d int", pairs
    ) == [
        0.0333 * 100,
        0.07 * 100,
        None,
        None,
        None,
    ]


def test_thousands_to_persons_rounds_half_to_even(spark):
    thousands = [12.917, 0.0005, 0.0015, 0.0025, None, 1e300]
    persons = evaluate_formula(
        spark, arithmetic.thousands_to_persons("x"), "x double", thousands
    )
    assert persons == [12917, 0, 2, 2, None, None]


@pytest.mark.parametrize(
    "formula, values, expected",
    [
        (arithmetic.strict_sum("x"), [1, 2], 3),
        (arithmetic.strict_sum("x"), [1, None], None),
        (arithmetic.strict_sum("x", among="x IS NOT NULL"), [1, None], 1),
        (arithmetic.strict_mean("x"), [1, 2], 1.5),
        (arithmetic.strict_mean("x"), [1, None], None),
    ],
)
def test_strict_aggregates_propagate_nulls(spark, formula, values, expected):
    assert evaluate_formula(spark, formula, "x int", values) == [expected]


@pytest.mark.parametrize(
    "formula, cases",
    [
        (text.parse_decimal("t"), {"4.5": 4.5, "-.5e1": -5.0, " 7 ": 7.0, "3.": 3.0}),
        (
            text.parse_decimal("t"),
            dict.fromkeys([".", "", "NaN", "inf", "7d", "0x1p3", "1e999"]),
        ),
        (
            text.parse_grouped_decimal("t"),
            {"-1,210,500": -1210500.0, "(D)": None, None: None},
        ),
        (
            text.parse_area_code("t"),
            {"01001": 1001, "US000": None, "+5": None, "5\n": None},
        ),
        (text.parse_area_code("t"), {"9" * 18: 10**18 - 1, "0" * 19: None, "١٢": None}),
        (
            text.extract_county_name("t"),
            {"Elm County, Ardenia": "Elm", "A County Line County": "A Line"},
        ),
        (text.split_item("t", "!!", 1), {"a!!!b": "!b", "a!!": "", "a": None}),
        (text.split_item("t", "|", 1), {"a|b": "b"}),
        (text.contains_ignore_case("t", "g.p"), {"xG.Py": True, "gdp": False}),
        (text.fill_template("LAU{t}'A"), {"01": "LAU01'A", None: None}),
        (text.matches_template("t", "A{x}-{y}Z"), {"A1-2Z": True, "B1-2Z": False}),
        (
            text.extract_partition_value("t", "year"),
            {"f/year=2020/x=1": "2020", "f/tax_year=1": None},
        ),
        (
            dates.parse_iso_date("t"),
            {"2020-02-29": date(2020, 2, 29), "2021-02-29": None},
        ),
        (
            dates.parse_iso_date("t"),
            dict.fromkeys(["2020-1-1", "2020", "2020-01-01T00", " 2020-01-01"]),
        ),
        (
            dates.year_start("t"),
            {"2020": date(2020, 1, 1), "2020Q1": None, "2000000000": None},
        ),
        (
            code_to_label("t", {"US000": "United States"}),
            {"US000": "United States", "C1": None},
        ),
        (is_in("t", []), {"a": False}),
    ],
)
def test_string_expressions(spark, formula, cases):
    assert evaluate_formula(spark, formula, "t string", list(cases)) == list(
        cases.values()
    )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("a'\"\\%_${}\né😀") | st.floats(-1e30, 1e30), max_size=20))
def test_values_round_trip_as_sql_literals(spark, values):
    values = ["${spark.app.name}", *values]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
