import random
from collections import defaultdict

from shirestats.plans.analysis import (
    approx_income_quantiles,
    approx_reporting_areas,
    county_income_ranks,
)
from shirestats.statements import get_job_sql
from tests.compare import run_sql
from tests.folders import fetch_timestamp, year_start, write_tables

EXACT_AREA_COUNTS_SQL = """
    SELECT industry_code, coalesce(data_year::VARCHAR, 'all'), count(*), count(DISTINCT area_fips)
    FROM area_employment WHERE annual_avg_emplvl IS NOT NULL
    GROUP BY industry_code, ROLLUP (data_year)"""


def check_quantiles(spark, data_dir: str) -> None:
    incomes_by_group = defaultdict(list)
    for _, state, obs_date, income, *_ in run_sql(
        data_dir, get_job_sql(county_income_ranks)
    ):
        incomes_by_group[state, obs_date].append(income)
        incomes_by_group["*", obs_date].append(income)
    for row in approx_income_quantiles(spark, data_dir).collect():
        values = incomes_by_group.pop((row.state_abbr, row.date))
        assert row.n_counties == len(values)
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert estimate in values
            assert sum(v < estimate for v in values) <= (quantile + 0.01) * len(values)
            assert sum(v <= estimate for v in values) >= (quantile - 0.01) * len(values)
    assert not incomes_by_group


def check_area_counts(spark, data_dir: str) -> None:
    exact_counts = {
        row[:2]: row[2:] for row in run_sql(data_dir, EXACT_AREA_COUNTS_SQL)
    }
    for row in approx_reporting_areas(spark, data_dir).collect():
        n_rows, n_areas = exact_counts.pop(row[:2])
        assert row.n_rows == n_rows
        assert abs(row.approx_areas - n_areas) <= max(2, 0.05 * n_areas)
    assert not exact_counts


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    check_quantiles(spark, data_dir)


def test_area_counts_are_within_five_percent(spark, data_dir):
    check_area_counts(spark, data_dir)


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(
    spark, tmp_path, like_a_cluster
):
    rng = random.Random(2)
    counties = [
        (f"{i:011d}", "Elm", f"S{min(int(i**0.5), 60)}X") for i in range(40_000)
    ]
    data_dir = write_tables(
        tmp_path,
        counties=counties,
        series_observations=[
            (
                f"MHI{state}{fips}A052NCEN",
                year_start(2020),
                rng.lognormvariate(11, 0.3),
                fetch_timestamp(1),
            )
            for fips, _, state in counties
        ],
        area_employment=[
            (c[0], 0, "10", 2020, None, 1, 1, 1, fetch_timestamp(1)) for c in counties
        ],
    )
    check_quantiles(spark, data_dir)
    check_area_counts(spark, data_dir)
