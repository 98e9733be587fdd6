"""Tests for rank correlations of indicators with missing values. All data is synthetic."""

from itertools import combinations
from statistics import correlation

from shirestats.plans.analysis import correlations
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_tables

VALUES = {
    "co_unemployment_rate": [5, 5, 9, None, 2, 7],
    "county_gdp_growth": [None, 3, 1, 4, 1, 8],
    "household_income": [30, 10, 30, 20, None, 60],
}


def test_each_value_is_ranked_once_across_indicator_pairs(
    spark, tmp_path, monkeypatch, like_a_cluster
):
    series_rows, account_rows = [], []
    for fips, (unemployed, growth, income) in enumerate(zip(*VALUES.values())):
        values_by_series = {
            f"LAUCN{fips}0000000004A": unemployed,
            f"LAUCN{fips}0000000006A": 100,
            f"MHIAA{fips}A052NCEN": income,
        }
        series_rows += [
            (series_id, year_start(2020), value, fetch_timestamp(1))
            for series_id, value in values_by_series.items()
        ]
        for year, gdp in {"2019": 100, "2020": growth and 100 + growth}.items():
            account_rows.append(
                (str(fips), None, "CAGDP2-1", year, None, 3, gdp, fetch_timestamp(1))
            )
    counties = [(str(fips), "Elm", "AA") for fips in range(6)]
    data_dir = write_tables(
        tmp_path,
        counties=counties,
        series_observations=series_rows,
        regional_accounts=account_rows,
    )
    original_lookup = correlations.salted_lookup
    lookup_row_counts = []

    def counting_lookup(df, *args, **kwargs):
        lookup_row_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(correlations, "salted_lookup", counting_lookup)
    result_df = correlations.indicator_correlations(spark, data_dir)
    n_values = sum(value is not None for values in VALUES.values() for value in values)
    assert sum(lookup_row_counts) == 2 * n_values

    expected = []
    for a, b in combinations(VALUES, 2):
        x, y = zip(*(pair for pair in zip(VALUES[a], VALUES[b]) if None not in pair))
        coefficients = correlation(x, y), correlation(x, y, method="ranked")
        expected += [(level, a, b, len(x), *coefficients) for level in ("state", "all")]
    assert_same_rows(result_df.drop("state_abbr", "date"), expected)
