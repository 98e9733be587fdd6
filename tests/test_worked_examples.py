"""End-to-end job tests with expected values computed by hand or in plain Python, without SQL."""

from datetime import date, datetime
from itertools import combinations

import pytest

from shirestats.jobs import JOBS
from shirestats.plans.analysis.correlations import INDICATORS
from shirestats.plans.loading.manifests import employment_request_manifest
from shirestats.sources.codes import ADULT_VARIABLES, EDUCATION_VARIABLES
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_tables

VALE_DISTRICT_TABLES = {
    "counties": [("01001", "Elm", "AA"), ("01003", "Yew", "AA")],
    "district_members": [(1, "AA", "Elm", "Vale"), (2, "AA", "Yew", "Vale")],
    "county_abbreviations": [("AA", "Elm", "ELM")],
}


def series(series_id: str, values: dict) -> list[tuple]:
    return [
        (series_id, year_start(year), value, fetch_timestamp(1))
        for year, value in values.items()
    ]


def make_employment_rows(
    area: str, levels: dict, ownership: int = 0, industry: str = "10"
) -> list[tuple]:
    return [
        (area, ownership, industry, year, None, 1, n, 1, fetch_timestamp(1))
        for year, n in levels.items()
    ]


def make_gdp_rows(area: str, levels: dict) -> list[tuple]:
    return [
        (area, None, "CAGDP2-1", str(y), None, 3, v, fetch_timestamp(1))
        for y, v in levels.items()
    ]


def national(table: str, levels: dict) -> list[tuple]:
    return [
        (table, "1", str(year), None, 6, value, fetch_timestamp(1))
        for year, value in levels.items()
    ]


def schooling(
    area: str, year: int, adults: float, without: str = "", **overrides
) -> list[tuple]:
    """Build survey rows with 10 people at each of the eight education levels and `adults` in both age groups."""
    values = {
        alias: adults if alias in ADULT_VARIABLES else 10
        for alias in EDUCATION_VARIABLES
    } | overrides
    values_by_code = {
        EDUCATION_VARIABLES[alias]: n for alias, n in values.items() if alias != without
    }
    return [
        (area, None, str(year), code, n, 1, fetch_timestamp(1))
        for code, n in values_by_code.items()
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **VALE_DISTRICT_TABLES | tables)
    )


def test_state_mart_computes_levels_and_changes(run):
    result_df = run(
        "state_mart",
        states=[("AA", "01", "01000", "Alder", 1, 2)],
        series_observations=[
            *series("MEHOINUSAAA646N", {2015: 400, 2018: 410}),
            *series("LAUST010000000000003A", {2016: 6, 2018: 4}),
            *series("PPAAAA01000A156NCEN", {2016: 20, 2018: 19}),
            *series("GCT1501AA", {2016: 80, 2018: 82}),
            *series(
                "AAPOP", {2008: 100, **dict.fromkeys(range(2009, 2017), 1), 2018: 107}
            ),
        ],
        area_employment=make_employment_rows(
            "01000", {2014: 200, 2015: 1, 2016: 1, 2017: 1, 2018: 230}
        ),
        regional_accounts=make_gdp_rows("01000", {2017: 300, 2018: 301})
        + make_gdp_rows("01001", {2018: 5}),
    )
    levels = (410, 4, 19, 82, 7)
    changes = (None, -33.33, -5, 2.5, 230, 15, 301, 0.33)
    expected = ("AA", year_start(2018), "Alder", *levels, *changes)
    assert_same_rows(result_df.where("year(date) = 2018"), [expected])


def test_national_mart_computes_attainment_change_from_unrounded_share(run):
    monthly_rates = [(2019, m, 4) for m in range(1, 13)] + [
        (2020, m, m) for m in range(1, 13)
    ]
    result_df = run(
        "national_mart",
        series_observations=[
            ("UNRATE", date(y, m, 1), value, fetch_timestamp(1))
            for y, m, value in [*monthly_rates, (2021, 1, 9)]
        ],
        survey_estimates=schooling("1", 2019, 120_000) + schooling("1", 2020, 100_000),
        national_accounts=national("T10105", {2019: 200, 2020: 190}),
    )
    assert_same_rows(
        result_df.select(
            "us_unemployment_rate", "us_ur_chg", "us_hsg", "us_hsg_chg", "us_gdp_growth"
        ),
        [(4, None, 1 / 30, None, None), (6.5, 62.5, 0.04, 20, -5), (None,) * 5],
    )


def test_district_mart_aggregates_county_gdp(run):
    gdp_rows = make_gdp_rows("01001", {2019: 10, 2020: 30}) + make_gdp_rows(
        "01003", {2019: 90, 2020: 80}
    )
    result_df = run("district_mart", regional_accounts=gdp_rows)
    assert_same_rows(
        result_df.select(
            "district", "date", "n_counties", "add_gdp_level", "add_gdp_chg"
        ),
        [
            ("Vale", year_start(2019), 2, 100, None),
            ("Vale", year_start(2020), 2, 110, 10),
        ],
    )


def test_null_causes_identify_base_years_and_individual_variables(run):
    labour_series_ids = [
        f"LAUCN0100{county}000000000{measure}A" for county in "13" for measure in "46"
    ]
    rows = run(
        "district_blank_causes",
        series_observations=[
            *series("MHIAA01001A052NCEN", {2016: None, 2017: 1}),
            *series("MHIAA01003A052NCEN", {2016: 1, 2017: 1}),
            *series("AAELMPOP", {2017: 1}),
            *(
                row
                for series_id in labour_series_ids
                for row in series(series_id, {2017: 0})
            ),
        ],
        survey_estimates=schooling("01001", 2017, 50, without="pop_18_24")
        + schooling("01003", 2017, 50, pop_25_up=None),
    ).collect()

    def get_causes(column: str) -> set[tuple]:
        matching_rows = (row for row in rows if row.column_name == column)
        return {
            (row.cause_date, row.fips, row.measure, row.cause) for row in matching_rows
        }

    assert (
        get_causes("add_hhi")
        == get_causes("add_pop")
        == get_causes("add_total_hsg")
        == set()
    )
    assert get_causes("add_hhi_chg") == {
        (year_start(2016), "01001", "household_income", "null")
    }
    assert get_causes("add_total_18up") == {
        (year_start(2017), "01001", "pop_18_24", "absent"),
        (year_start(2017), "01003", "pop_25_up", "null"),
    }
    assert get_causes("add_ur") == {(year_start(2017), None, None, "zero_divisor")}
    assert get_causes("add_pop_change_10_yr_rounded") == {
        (None, None, None, "no_base_row")
    }
    assert (year_start(2016), None, None, "year_not_read") in get_causes("add_gdp_chg")


def test_null_causes_match_district_mart_nulls_exactly(spark, data_dir):
    mart_rows = JOBS["district_mart"](spark, data_dir).collect()
    null_cells = {
        (*row[:3], column)
        for row in mart_rows
        for column in row.asDict()
        if row[column] is None
    }
    assert {
        row[:4] for row in JOBS["district_blank_causes"](spark, data_dir).collect()
    } == null_cells


def test_real_gdp_growth_applies_national_deflator(run):
    result_df = run(
        "county_real_gdp_growth",
        regional_accounts=make_gdp_rows("01001", {2019: 100, 2020: 120}),
        national_accounts=national("T10105", {2019: 40, 2020: 50})
        + national("T10106", {2019: 40, 2020: 40}),
    )
    expected = [("01001", year_start(2020), 120, 125, 96, 20, -4)]
    assert_same_rows(result_df.where("year(date) = 2020"), expected)


def test_shift_share_decomposes_employment_change(run):
    levels = [
        ("US000", "a", 100, 150),
        ("US000", "b", 400, 400),
        ("01001", "a", 10, 12),
    ]
    levels += [("01003", "b", 10, 20)]
    rows = [
        r
        for area, industry, a, b in levels
        for r in make_employment_rows(area, {2019: a, 2023: b}, 5, industry)
    ]
    expected = [("AA", "Vale", 20, 12, 2, 3, 7)]
    assert_same_rows(run("district_shift_share", area_employment=rows), expected)


def test_location_quotient_divides_county_share_by_national_share(run):
    levels = [
        ("US000", "10", 1000),
        ("US000", "a", 100),
        ("01001", "10", 50),
        ("01001", "a", 20),
    ]
    rows = [
        row
        for area, industry, n in levels
        for row in make_employment_rows(area, {2023: n}, 5, industry)
    ]
    expected = [("01001", "a", 20, 40, 10, 4)]
    assert_same_rows(run("county_location_quotients", area_employment=rows), expected)


def test_nowcast_fits_gdp_as_square_of_employment(run):
    result_df = run(
        "county_gdp_nowcast",
        area_employment=make_employment_rows(
            "01001", {2021: 1, 2022: 2, 2023: 6, 2024: 12}
        ),
        regional_accounts=make_gdp_rows("01001", {2021: 1, 2022: 4, 2023: 36, 2024: 7}),
    )
    assert_same_rows(result_df, [("01001", 36, 0, 2, 144, 7)])


def test_population_projection_extrapolates_annual_doubling(run):
    population_rows = series("AAELMPOP", {2013: 99, 2020: 1, 2021: 2, 2022: 0, 2023: 8})
    result_df = run("county_population_projection", series_observations=population_rows)
    assert_same_rows(result_df, [("01001", 3, 2, 1_024_000)])


def test_interpolation_fills_interior_gaps_linearly(run):
    result_df = run(
        "interpolate_series_gaps",
        series_observations=series(
            "S", {2009: None, 2010: 10, 2011: None, 2013: 40, 2014: None}
        ),
        source_catalog=[("S", "series", None, "a")],
    )
    expected = [
        ("S", year_start(2011), 2010, 2013, 20, False),
        ("S", year_start(2012), 2010, 2013, 30, True),
    ]
    assert_same_rows(result_df, expected)


def test_coverage_gaps_group_consecutive_missing_years(run):
    gdp_rows = make_gdp_rows("01001", {2018: 1, 2019: None, 2021: 1})
    result_df = run("panel_coverage_gaps", regional_accounts=gdp_rows).where(
        "measure = 'gdp'"
    )
    gaps = [
        ("01001", 2017, 2017, 0),
        ("01001", 2019, 2020, 1),
        ("01001", 2022, 2023, 0),
    ]
    assert_same_rows(result_df.drop("measure"), [*gaps, ("01003", 2017, 2023, 0)])


def test_unemployment_rates_as_of_each_load_year(run):
    fetches = [("4", 5, 2024), ("6", 100, 2025), ("4", 8, 2026)]
    observations = [
        (f"LAUCN01001000000000{m}A", year_start(2020), n, datetime(y, 6, 1))
        for m, n, y in fetches
    ]
    assert_same_rows(
        run("county_unemployment_as_of", series_observations=observations).drop(
            "fips", "date"
        ),
        [(2024, 5, None, None), (2025, 5, 100, 5), (2026, 8, 100, 8)],
    )


def test_seasonal_adjustment_recovers_constant_level(run):
    months = [date(year, month, 1) for year in (2020, 2021) for month in range(1, 13)]
    factors = {day: 1.2 if day.month <= 6 else 0.8 for day in months}
    observations = [
        (name, day, 50 * factors[day], fetch_timestamp(1))
        for name in ("S", "short")
        for day in months
    ]
    result_df = run(
        "seasonally_adjusted_series",
        series_observations=[
            *observations[:-1],
            ("S", date(2020, 7, 2), 999, fetch_timestamp(1)),
        ],
        source_catalog=[(name, "series", None, "m") for name in ("S", "short")],
    )
    trends = [None] * 6 + [50] * 12 + [None] * 6
    expected = [
        ("S", d, 50 * factors[d], t, factors[d], 50) for d, t in zip(months, trends)
    ]
    assert_same_rows(result_df.where("series_id = 'S'"), expected)
    assert {
        row.seasonal_factor for row in result_df.where("series_id = 'short'").collect()
    } == {None}


def test_correlations_match_pandas(spark, sample_dir):
    county_pdf = JOBS["county_mart"](spark, sample_dir).toPandas()
    expected = []
    for level, level_pdf in {
        "state": county_pdf,
        "all": county_pdf.assign(state_abbr="*"),
    }.items():
        for group_key, group_pdf in level_pdf.groupby(["state_abbr", "date"]):
            for pair in combinations(INDICATORS, 2):
                if len(pair_pdf := group_pdf[list(pair)].dropna()) >= 3:
                    correlations = [
                        float(values.corr().iloc[0, 1])
                        for values in (pair_pdf, pair_pdf.rank())
                    ]
                    correlations = (
                        correlations if pair_pdf.nunique().min() > 1 else [None, None]
                    )
                    expected.append(
                        (level, *group_key, *pair, len(pair_pdf), *correlations)
                    )
    assert_same_rows(JOBS["indicator_correlations"](spark, sample_dir), expected)


def test_employment_manifest_lists_requested_quarters_and_industries(spark, tmp_path):
    path_template = "employment/year=2023/qtr={}/industry=62/state=AA"
    input_dir = write_tables(
        tmp_path,
        states=[("AA", "01", "01000", "Alder", 1001, 1999)],
        saved_responses=[
            (
                1,
                "employment",
                path_template.format(1),
                fetch_timestamp(1),
                200,
                "area_fips",
            )
        ],
    )
    manifest_df = employment_request_manifest(
        spark, input_dir, quarters=["1", "2", "2"], industries=["62"]
    )
    rows = (
        manifest_df.where("data_year = 2023")
        .select("request_path", "pending")
        .collect()
    )
    assert sorted(rows) == [
        (path_template.format(1), False),
        (path_template.format(2), True),
    ]


def test_attainment_margins_of_error(run):
    result_df = run(
        "attainment_margins",
        survey_estimates=[
            *schooling("usual", 2020, 50),
            *schooling("more graduates than adults", 2020, 10),
            *schooling("incomplete", 2020, 50, without="ba_18_24"),
            *schooling("empty", 2020, 0),
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("usual", year_start(2020), 80, 8**0.5, 2**0.5, 6.72**0.5),
            (
                "more graduates than adults",
                year_start(2020),
                400,
                8**0.5,
                2**0.5,
                5 * 40**0.5,
            ),
        ],
    )


def test_spike_check_flags_high_and_low_outliers(run):
    values = {
        2010: 900,
        2011: 10,
        2012: 51,
        2013: None,
        2014: 0,
        2016: 10,
        2017: 2,
        2018: 10,
    }
    superseded_row = ("X", year_start(2017), 1, datetime(2024, 1, 1))
    assert_same_rows(
        run(
            "series_spike_check",
            series_observations=[*series("X", values), superseded_row],
        ),
        [
            ("X", year_start(2011), 10, 900, 51, "low"),
            ("X", year_start(2012), 51, 10, 10, "high"),
        ],
    )


def test_revision_impact_compares_first_and_latest_vintages(run):
    initial = make_gdp_rows("01001", {2016: 1, 2019: 100, 2021: 110, 2022: 121})
    revised = [
        (*row[:-1], fetch_timestamp(2))
        for row in make_gdp_rows("01001", {2021: 95, 2022: None})
    ]
    assert_same_rows(
        run(
            "gdp_revision_impact",
            regional_accounts=initial + revised * 2 + make_gdp_rows("09999", {2019: 1}),
        ),
        [
            ("01001", year_start(2019), 1, 100, 100, None, None, False),
            ("01001", year_start(2021), 2, 110, 95, 10, -5, True),
            ("01001", year_start(2022), 2, 121, None, 10, None, False),
        ],
    )


def test_pooled_unemployment_rolls_up_to_district_state_and_total(run):
    labour_counts = {
        "01001": (10, 100),
        "01003": (7, None),
        "01005": (10, 300),
        "02001": (1, 300),
    }
    result_df = run(
        "pooled_unemployment_hierarchy",
        counties=[
            *VALE_DISTRICT_TABLES["counties"],
            ("01005", "Ash", "AA"),
            ("02001", "Elm", "BB"),
        ],
        series_observations=[
            (
                f"LAUCN{fips}000000000{code}A",
                year_start(2020),
                value,
                fetch_timestamp(1),
            )
            for fips, values in labour_counts.items()
            for code, value in zip((4, 6), values)
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("district", "AA", "Vale", year_start(2020), 1, 10, 100, 10),
            ("state", "AA", "*", year_start(2020), 2, 20, 400, 5),
            ("state", "BB", "*", year_start(2020), 1, 1, 300, 0.33),
            ("all", "*", "*", year_start(2020), 3, 21, 700, 3),
        ],
    )


def test_scorecard_compares_latest_and_previous_non_null_values(run):
    result_df = run(
        "county_latest_scorecard",
        series_observations=[
            *series("MHIAA01001A052NCEN", {2018: 50, 2019: None, 2021: 40, 2024: None}),
            *series("MHIAA01003A052NCEN", {2016: 1, 2017: 2}),
        ],
        regional_accounts=make_gdp_rows(
            "01001", {2020: 100, 2021: 110, 2022: 121, 2024: 1}
        ),
    )
    assert_same_rows(
        result_df,
        [
            (
                "01001",
                "household_income",
                year_start(2021),
                40,
                year_start(2018),
                50,
                "down",
            ),
            (
                "01001",
                "county_gdp_growth",
                year_start(2022),
                10,
                year_start(2021),
                10,
                "flat",
            ),
            ("01003", "household_income", year_start(2017), 2, None, None, None),
        ],
    )
