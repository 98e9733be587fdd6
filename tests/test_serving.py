"""Tests that served tables recover from a version switch interrupted at any step."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shirestats.storage.files import Folder
from shirestats.storage.journal import Journal
from shirestats.storage.names import ViewCatalog
from shirestats.storage.publishing import Publication
from shirestats.storage.serving import (
    DATABASE_CONF_KEY,
    DroppedDownloadsWarning,
    ServingLayer,
)
from shirestats.storage.tables import expire_superseded_versions

TABLES = [
    Publication(n, {"k": "bigint"}, ["k"], {"k": "Key, `k`"}) for n in ("left", "right")
]


def create_drafts(spark, output_dir: str, k: int) -> dict:
    return {t.name: t.draft(spark.sql(f"SELECT {k}L AS k"), output_dir) for t in TABLES}


def read_by_table_name(spark, output_dir: str) -> list[int]:
    """Return the keys of both tables, read by catalog name from a new session."""
    left, right = (table.table(spark, output_dir).catalog_name for table in TABLES)
    union_df = spark.newSession().sql(f"FROM {left} UNION ALL FROM {right}")
    return [row.k for row in union_df.collect()]


def read_from_fixed_paths(output_dir: str) -> list[int]:
    keys = []
    for table in TABLES:
        keys += pq.read_table(f"{output_dir}/{table.name}").column(0).to_pylist()
        for file in Path(output_dir, f"{table.name}_csv").glob("*.csv"):
            keys += pd.read_csv(file)["Key, `k`"].tolist()
    return keys


@contextmanager
def killed_at(step: int):
    """Simulate a crash: fail all moves and journal writes from call `step` on, preventing rollback."""
    call_counter = count(1)

    def inject_failure(operation):
        def wrapper(*args) -> None:
            if next(call_counter) >= step:
                raise OSError("killed")
            operation(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(Folder, "move", inject_failure(Folder.move))
        patch.setattr(Journal, "write", inject_failure(Journal.write))
        yield


def test_views_serve_old_rows_after_crash_and_restore_recovers_directories(
    spark, output_dir
):
    ServingLayer(spark, output_dir).switch(create_drafts(spark, output_dir, 1))
    new_drafts = create_drafts(spark, output_dir, 2)
    # Four directories are moved out and four are moved in before the switch is journaled.
    for step in range(1, 10):
        with killed_at(step):
            ServingLayer(spark, output_dir).switch(new_drafts)
        assert read_by_table_name(spark, output_dir) == [1, 1]
        ServingLayer(spark, output_dir).restore()
        assert read_from_fixed_paths(output_dir) == [1] * 4
    ServingLayer(spark, output_dir).switch(new_drafts)
    assert (
        read_by_table_name(spark, output_dir) + read_from_fixed_paths(output_dir)
        == [2] * 6
    )
    assert [switch.number for switch in ServingLayer(spark, output_dir).switches()] == [
        1,
        2,
    ]


def test_initial_and_journaled_switches_are_atomic(spark, output_dir, monkeypatch):
    serving_layer = ServingLayer(spark, output_dir)
    initial_drafts = create_drafts(spark, output_dir, 1)
    with killed_at(3):
        serving_layer.switch(initial_drafts)
    assert read_by_table_name(spark, output_dir) == []
    serving_layer.switch(initial_drafts)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ViewCatalog, "point_at", lambda *_: 1 / 0)
        serving_layer.switch(create_drafts(spark, output_dir, 2))
    assert read_by_table_name(spark, output_dir) == [1, 1]
    expire_superseded_versions(spark, output_dir)
    assert (
        read_by_table_name(spark, output_dir) + read_from_fixed_paths(output_dir)
        == [2] * 6
    )


def test_restore_repairs_corrupt_directory_and_populates_new_catalog(spark, output_dir):
    ServingLayer(spark, output_dir).switch(create_drafts(spark, output_dir, 1))
    next(Path(output_dir, "left_csv").glob("*.csv")).write_text("cut off")
    session = spark.newSession()
    session.conf.set(DATABASE_CONF_KEY, "chosen")
    ServingLayer(session, output_dir).restore()
    assert read_from_fixed_paths(output_dir) == [1] * 4

    df = session.table("chosen.right").where("k > 0")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert (
        df.collect() == [(1,)] and plan.count("FileScan") == 1 and "GreaterThan" in plan
    )


def test_expiry_deletes_superseded_copies_and_keeps_unmanaged_files(spark, output_dir):
    Path(output_dir, "left").mkdir(parents=True)
    Path(output_dir, "left", "notes.txt").write_text("not the library's")
    for k in (1, 2, 3):
        TABLES[0].publish(spark.sql(f"SELECT {k}L AS k"), output_dir)
    assert len(expire_superseded_versions(spark, output_dir)) == 6
    (retained_dir,) = TABLES[0].table(spark, output_dir).superseded()
    assert Path(retained_dir, "notes.txt").exists()
    assert TABLES[0].read(spark, output_dir).collect() == [(3,)]


def test_warns_when_publish_drops_merged_downloads(spark, output_dir):
    TABLES[0].publish(spark.sql("SELECT 1L AS k"), output_dir, has_downloads=True)
    with pytest.warns(DroppedDownloadsWarning, match="left"):
        TABLES[0].publish(spark.sql("SELECT 2L AS k"), output_dir)
