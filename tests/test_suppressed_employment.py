from collections import defaultdict

import pytest

from shirestats import Inputs
from shirestats.operators.raking import rake
from shirestats.plans.estimates import fill_suppressed_employment
from shirestats.plans.estimates.gaps import (
    COUNTY_MARGIN,
    STATE_SECTOR_MARGIN,
    RAKING_ITERATIONS,
    get_suppressed_cells,
)
from tests.compare import assert_same_rows, run_sql

PRIVATE_EMPLOYMENT_SQL = """
    SELECT DISTINCT ON (area_fips, industry_code, data_year)
           area_fips, industry_code, data_year, annual_avg_emplvl, annual_avg_estabs
    FROM area_employment WHERE own_code = 5 ORDER BY fetched_at DESC"""


def compute_expected_estimates(data_dir: str) -> list[tuple]:
    state_by_county = dict(run_sql(data_dir, "SELECT fips, state_abbr FROM counties"))
    fips_by_state = dict(run_sql(data_dir, "SELECT state_abbr, state_fips FROM states"))
    employment_rows = run_sql(data_dir, PRIVATE_EMPLOYMENT_SQL)
    employment_by_cell = {
        (area, sector, year): employment
        for area, sector, year, employment, _ in employment_rows
    }

    estimates, margin_totals = {}, {}
    published_sums = defaultdict(int)
    suppressed_cells = defaultdict(list)
    for area, sector, year, employment, establishments in employment_rows:
        if area not in state_by_county or sector == "10":
            continue
        sector_key = (0, state_by_county[area], sector, year)
        county_key = (1, area, year)
        margin_totals[sector_key] = employment_by_cell.get(
            (fips_by_state.get(state_by_county[area]), sector, year)
        )
        margin_totals[county_key] = employment_by_cell.get((area, "10", year))
        for group in (sector_key, county_key):
            if employment is None:
                suppressed_cells[group].append((area, sector, year))
                estimates[area, sector, year] = float(max(establishments or 1, 1))
            else:
                published_sums[group] += employment

    for group in sorted(suppressed_cells) * 10:
        current_sum = sum(estimates[cell] for cell in suppressed_cells[group])
        if margin_totals[group] is not None and current_sum:
            for cell in suppressed_cells[group]:
                estimates[cell] *= (
                    max(margin_totals[group] - published_sums[group], 0) / current_sum
                )
    return [(*cell, estimate) for cell, estimate in estimates.items()]


def test_estimates_match_brute_force(spark, data_dir):
    assert_same_rows(
        fill_suppressed_employment(spark, data_dir),
        compute_expected_estimates(data_dir),
    )


def test_states_exceeding_single_task_limit_produce_same_estimates(spark, awkward_dir):
    cells_df = get_suppressed_cells(Inputs(spark, awkward_dir))
    block_sizes = [
        n for *_, n in cells_df.groupBy("state_abbr", "data_year").count().collect()
    ]
    assert min(block_sizes) <= 2 < max(block_sizes)
    raked_df = rake(
        cells_df,
        "workplaces",
        STATE_SECTOR_MARGIN,
        COUNTY_MARGIN,
        RAKING_ITERATIONS,
        limit=2,
    )
    assert_same_rows(
        raked_df.select("fips", "industry_code", "data_year", "estimate"),
        compute_expected_estimates(awkward_dir),
    )


def test_rake_requires_at_least_one_iteration(spark):
    with pytest.raises(ValueError, match="at least 1"):
        rake(spark.range(1), "id", STATE_SECTOR_MARGIN, COUNTY_MARGIN, sweeps=0)
