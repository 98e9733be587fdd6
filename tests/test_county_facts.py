"""Tests for incrementally appending years to the stored county facts. All data is synthetic."""

import pytest

from shirestats import Inputs, Settings
from shirestats.operators.conflicts import ConflictError
from shirestats.plans.marts.facts import county_facts, store_county_facts
from tests.compare import assert_same_rows
from tests.folders import write_file, write_tables
from tests.test_corrections import make_gdp_row


def store_facts(inputs: Inputs, output_dir: str, last_year: int):
    return store_county_facts(inputs, output_dir, Settings(last_year=last_year))


def test_appends_new_years_without_rewriting_existing_files(
    spark, awkward_dir, output_dir
):
    inputs = Inputs(spark, awkward_dir)
    first_df, second_df, third_df = (
        store_facts(inputs, output_dir, year) for year in (2021, 2023, 2024)
    )
    assert (
        set(first_df.inputFiles())
        < set(second_df.inputFiles())
        < set(third_df.inputFiles())
    )
    assert_same_rows(third_df, county_facts(inputs, Settings(last_year=2024)))


def test_appended_years_are_validated_and_rebuilt_on_log_or_range_change(
    spark, tmp_path, output_dir
):
    log_rows = [
        make_gdp_row("1", 2022, 1),
        make_gdp_row("1", 2023, 2),
        make_gdp_row("1", 2024, 3),
        make_gdp_row("1", 2024, 4),
    ]
    inputs = Inputs(spark, write_tables(tmp_path / "input", regional_accounts=log_rows))

    def store_and_collect_amounts(last_year: int) -> list[float]:
        return sorted(
            row.amount for row in store_facts(inputs, output_dir, last_year).collect()
        )

    assert (store_and_collect_amounts(2022), store_and_collect_amounts(2023)) == (
        [1],
        [1, 2],
    )
    with pytest.raises(ConflictError, match="1 in regional_accounts"):
        store_and_collect_amounts(2024)
    assert store_and_collect_amounts(2023) == [1, 2]

    revised_rows = [*log_rows[:3], make_gdp_row("1", 2023, 9, day=2)]
    write_file(
        tmp_path / "input" / "regional_accounts.parquet",
        "regional_accounts",
        revised_rows,
    )
    assert (store_and_collect_amounts(2024), store_and_collect_amounts(2022)) == (
        [1, 3, 9],
        [1],
    )
