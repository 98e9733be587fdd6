"""Tests for releases of the three marts. All places and values are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from shirestats import Inputs
from shirestats.cli import main
from shirestats.operators import conflicts
from shirestats.operators.conflicts import ConflictError
from shirestats.plans import marts
from shirestats.plans.marts.catalog import MARTS
from shirestats.plans.marts.releases import ReleaseManager
from shirestats.storage.publishing import PublicationError
from tests.compare import assert_same_rows
from tests.folders import year_start, write_file, write_tables
from tests.test_plans import describe_executed_operators

INCOME = "MHIAA01001A052NCEN"
NATION = "MEHOINUSA646N"
EARLY, ON_THE_CUT_OFF, LATE = (datetime(year, 1, 1) for year in (2024, 2025, 2026))
SERIES_ROWS = [
    (INCOME, year_start(2020), 40, EARLY),
    (INCOME, year_start(2020), 40, EARLY),
    (INCOME, year_start(2020), 50, ON_THE_CUT_OFF),
    (INCOME, year_start(2021), 55, ON_THE_CUT_OFF),
    (NATION, year_start(2020), 7, LATE),
]
LOOKUP_TABLES = {
    "states": [("AA", "01", "01000", "Alder", 1, 2)],
    "counties": [("01001", "Elm", "AA")],
}


def read_published_incomes(spark, output_dir: str) -> list[list]:
    """Return the sorted incomes of the county and national tables, read by catalog name."""
    tables = (
        MARTS[name].publication.table(spark, output_dir)
        for name in ("county", "national")
    )
    dfs = (spark.table(table.catalog_name) for table in tables)
    return [
        sorted(row[0] for row in df.select(df.colRegex("`.*_income`")).collect())
        for df in dfs
    ]


def test_release_change_report_validation_rollback_and_expiry(
    spark, tmp_path, output_dir, monkeypatch, capsys
):
    data_dir = write_tables(
        tmp_path / "input", series_observations=SERIES_ROWS, **LOOKUP_TABLES
    )
    for _ in range(2):
        assert_same_rows(
            marts.dashboard_releases(spark, data_dir, output_dir),
            [
                (1, "county", "AA", year_start(2020), 1, 1, 1, 0, 1),
                (2, "county", "AA", year_start(2020), 2, 1, 0, 0, 1),
                (2, "county", "AA", year_start(2021), 2, 1, 1, 0, 2),
                (3, "county", "AA", year_start(2020), 1, 1, 0, 0, 1),
                (3, "county", "AA", year_start(2021), 1, 0, 0, 1, 2),
                (4, "county", "AA", year_start(2020), 3, 1, 0, 0, 1),
                (4, "county", "AA", year_start(2021), 3, 1, 1, 0, 2),
                (4, "national", "US", year_start(2020), 3, 1, 1, 0, 1),
            ],
        )
    manager = ReleaseManager(spark, output_dir)
    inputs = Inputs(spark, data_dir)
    assert [switch.release for switch in manager.outlet.switches()] == [1, 2, 1, 3]
    assert read_published_incomes(spark, output_dir) == [[50, 55], [7]]

    # Each table in a release is scanned once, regardless of how many switches involve that release.
    switches = manager.outlet.switches()
    nodes = describe_executed_operators(manager.changes(switches))
    assert sum(node.startswith("FileScan") for node in nodes) <= len(
        manager.kept()
    ) * len(MARTS)
    assert manager.changes([], start=switches[-1]).isEmpty()

    # The conflict is in an old fetch that has since been superseded.
    conflicting_rows = [
        *SERIES_ROWS,
        (INCOME, year_start(2020), None, EARLY),
        (NATION, year_start(2021), 8, LATE),
    ]
    write_file(
        Path(data_dir, "series_observations.parquet"),
        "series_observations",
        conflicting_rows,
    )
    with pytest.raises(
        ConflictError, match=f"1 in series_observations, such as .{INCOME}"
    ):
        manager.publish(inputs)
    write_file(
        Path(data_dir, "series_observations.parquet"),
        "series_observations",
        SERIES_ROWS[3:],
    )
    duplicated_df = (
        MARTS["national"]
        .publication.read(spark, output_dir)
        .selectExpr("*", "stack(2, 1, 2)")
    )
    mart_with_duplicates = replace(
        MARTS["national"], build=lambda *_: duplicated_df.drop("col0")
    )
    with monkeypatch.context() as patch, pytest.raises(
        PublicationError, match="repeated key"
    ):
        patch.setitem(MARTS, "national", mart_with_duplicates)
        manager.publish(inputs)
    assert read_published_incomes(spark, output_dir) == [[50, 55], [7]]

    files_before = {path.name for path in Path(output_dir).rglob("part-*")}
    assert main(["rollback", "1", "--output", output_dir]) == 0
    assert {path.name for path in Path(output_dir).rglob("part-*")} == files_before
    assert manager.expire() and [release.number for release in manager.kept()] == [1]
    assert len(list(Path(output_dir, "history").glob("*/*"))) == 3
    assert read_published_incomes(spark, output_dir) == [[40], []]
    assert main(["rollback", "3", "--output", output_dir]) == 1
    assert main(["restore", "--output", output_dir]) == 0
    assert "roll back\trelease 1" in capsys.readouterr().out


def test_conflict_in_any_source_is_observed_during_build(
    spark, tmp_path, output_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "input",
        series_observations=[
            (s, year_start(2020), v, EARLY) for s in (INCOME, NATION) for v in (1, 2)
        ],
        survey_estimates=[
            ("1", None, "2020", "S1501_C01_001", v, 1, EARLY) for v in (1, 2)
        ],
        area_employment=[
            ("US000", 0, "10", 2020, None, 1, v, 1, EARLY) for v in (1, None)
        ],
        national_accounts=[("T10105", "1", "2020", None, 6, v, EARLY) for v in (1, 2)],
        regional_accounts=[
            ("01000", None, "CAGDP2-1", "2020", None, 3, v, EARLY) for v in (1, 2)
        ],
        **LOOKUP_TABLES,
    )
    get_metrics, observed = conflicts._metrics_of, []
    monkeypatch.setattr(
        conflicts,
        "_metrics_of",
        lambda observation: observed.append(get_metrics(observation)) or observed[-1],
    )
    with pytest.raises(ConflictError):
        marts.national_mart(spark, data_dir, output_dir)
    assert [metrics["n_conflicts"] for metrics in observed] == [1] * 4

    with pytest.raises(ConflictError, match=INCOME):
        marts.refresh_all_marts(spark, data_dir, output_dir)
    assert ReleaseManager(spark, output_dir).outlet.live() == {}


def test_staged_release_is_compared_and_promoted_only_within_max_loss(
    spark, tmp_path, output_dir, capsys
):
    revised_rows = [
        *SERIES_ROWS,
        (INCOME, year_start(2020), 60, LATE),
        (INCOME, year_start(2021), None, LATE),
    ]
    data_dir = write_tables(
        tmp_path / "input", series_observations=revised_rows, **LOOKUP_TABLES
    )
    for _ in range(2):
        assert_same_rows(
            marts.release_differences(spark, data_dir, output_dir).drop("column_name"),
            [
                ("county", "AA", "01001", year_start(2020), 50, 60, "revised"),
                ("county", "AA", "01001", year_start(2021), 55, None, "removed"),
                ("county", "AA", "01001", year_start(2021), 10, None, "removed"),
                ("national", "US", "US", year_start(2020), None, 7, "added"),
            ],
        )
    manager = ReleaseManager(spark, output_dir)
    output_args = ["--output", output_dir]
    assert main(["release", "--stage", "--input", data_dir, *output_args]) == 0
    assert len(manager.kept()) == 2 and manager.outlet.live() == {}
    assert main(["compare", "1", *output_args]) == 0
    assert capsys.readouterr().out.startswith(
        "release 2 is staged\ncounty\tadded\t3\n3 figures"
    )

    manager.serve(1)
    assert main(["promote", "2", "--max-loss", "0.6", *output_args]) == 1
    assert (
        "would blank 2 of the 3 figures of the county table" in capsys.readouterr().err
    )
    assert read_published_incomes(spark, output_dir) == [[50, 55], []]
    assert main(["promote", "2", "--max-loss", "0.7", *output_args]) == 0
    assert [switch.release for switch in manager.outlet.switches()] == [1, 2]
