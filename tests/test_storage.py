from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shirestats.storage import layers
from shirestats.storage.csv_files import read_csv, write_csv
from shirestats.storage.files import Folder, escape_glob, fingerprint
from shirestats.storage.layers import AppendOnlyTable, KeyedTable
from shirestats.storage.publishing import Publication, PublicationError
from shirestats.storage.tables import Table, expire_superseded_versions
from shirestats.storage.workspace import (
    CHECKPOINT_DIR_KEY,
    resolve_output_dir,
    get_shared_dir,
)
from tests.compare import assert_same_rows

RATES = Publication(
    "rates", {"k": "int", "rate": "double"}, ["k"], labels={"rate": "Rate, in %"}
)


def create_rates_df(spark, rows):
    return spark.createDataFrame(list(rows), "k int, rate double")


def test_overwrite_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    table = Table(spark, str(tmp_path))
    old_df = table.overwrite(spark.range(2))
    old_location = table.location()
    table.overwrite(old_df.selectExpr("id + 10 AS id"))
    assert_same_rows(Table(spark, str(tmp_path)).read(), [(10,), (11,)])
    assert_same_rows(old_df, [(0,), (1,)])
    assert table.superseded() == [old_location]
    assert (tmp_path / "notes.txt").exists()


def test_failed_overwrite_leaves_table_unchanged(spark, output_dir):
    table = Table(spark, output_dir)
    table.overwrite(spark.range(1))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id")
        )
    assert_same_rows(table.read(), [(0,)])


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, output_dir).read()


def test_commit_fails_after_concurrent_write(spark, output_dir):
    table = Table(spark, output_dir)
    df = table.overwrite(spark.range(1))
    base_version = table.current()
    Table(spark, output_dir).overwrite(spark.range(2))
    with pytest.raises(FileExistsError):
        table.commit(base_version.layers, df.schema, after=base_version)
    assert table.read().count() == 2


def test_upserts_keep_latest_value_per_key_without_rewriting_base_layer(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    table = KeyedTable(spark, output_dir, ["k"])
    expected = {k: k / 7 for k in range(9_000)}
    table.upsert(create_rates_df(spark, expected.items()))
    base_layer = table.current().layers[0]
    for step in range(5):
        updates = {step: None, step + 1: 0.5, -step - 1: float(step)}
        table.upsert(create_rates_df(spark, updates.items()).coalesce(1))
        expected |= updates
    assert_same_rows(table.read(), expected.items())
    assert len(table.current().layers) <= 3
    assert table.current().layers[0] == base_layer


def test_compaction_applies_shrink_function_to_appended_rows(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    table = AppendOnlyTable(spark, output_dir, shrink=lambda df: df.distinct())
    for expected_count in (4, 8, 4):
        table.append(spark.range(4))
        assert table.read().count() == expected_count


def test_csv_round_trip_preserves_strings(spark, output_dir):
    strings = ["007", "", None, " padded ", 'say "hi", twice']
    strings += ["a\\b\\", "x\r\ny\nz", "cr\r", "#1", "é😀"]
    df = spark.createDataFrame(
        [(s, i / 3) for i, s in enumerate(strings)], "t string, x double"
    )
    write_csv(df, output_dir)
    assert_same_rows(read_csv(spark, output_dir, df.schema), df)


def assert_published_rows(spark, output_dir: str, expected: list[tuple]) -> None:
    parquet_df = spark.read.parquet(escape_glob(f"{output_dir}/rates"))
    assert parquet_df.columns == ["k", "Rate, in %"]
    assert_same_rows(parquet_df, expected)
    assert_same_rows(
        read_csv(spark, f"{output_dir}/rates_csv", parquet_df.schema), expected
    )


def test_published_paths_contain_only_current_rows_with_column_labels(
    spark, output_dir
):
    for rows in ([(1, 2.5), (2, None)], [(3, 1.0)]):
        assert RATES.publish(create_rates_df(spark, rows), output_dir).columns == [
            "k",
            "rate",
        ]
        assert_published_rows(spark, output_dir, rows)


def test_publish_rolls_back_on_failure_between_moves(spark, output_dir, monkeypatch):
    RATES.publish(create_rates_df(spark, [(1, 2.5)]), output_dir)
    original_move = Folder.move
    call_counter = count(1)

    def failing_move(*args) -> None:
        if next(call_counter) == 4:
            raise OSError("stopped")
        original_move(*args)

    monkeypatch.setattr(Folder, "move", failing_move)
    with pytest.raises(OSError, match="stopped"):
        RATES.publish(create_rates_df(spark, [(7, 7.0)]), output_dir)
    assert_published_rows(spark, output_dir, [(1, 2.5)])


def test_expiry_removes_only_superseded_versions_from_current_run(spark, output_dir):
    table = Table(spark, f"{output_dir}/numbers")
    table.overwrite(spark.range(1))
    old_location = table.location()
    table.overwrite(spark.range(2))
    Path(output_dir, "numbers", "data-of-another-run").mkdir()
    assert expire_superseded_versions(spark, output_dir) == [old_location]
    assert table.superseded() == [f"{output_dir}/numbers/data-of-another-run"]
    assert table.read().count() == 2


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (lambda df: df.union(df), "repeated key"),
        (lambda df: df.selectExpr("k", "string(rate) AS rate"), "columns differ"),
        (lambda df: df.select("rate", "k"), "their order"),
    ],
)
def test_table_failing_validation_is_not_published(spark, output_dir, spoil, complaint):
    RATES.publish(create_rates_df(spark, [(1, 2.5)]), output_dir)
    with pytest.raises(PublicationError, match=complaint):
        RATES.publish(spoil(create_rates_df(spark, [(7, 7.0)])), output_dir)
    assert_same_rows(RATES.read(spark, output_dir), [(1, 2.5)])
    assert_published_rows(spark, output_dir, [(1, 2.5)])


def test_fingerprint_detects_changes_in_nested_files(spark, tmp_path):
    file = Path(tmp_path, "year=2020", "part")
    file.parent.mkdir()
    file.write_text("a")
    before = fingerprint(spark, [str(tmp_path)])
    assert fingerprint(spark, [str(tmp_path)]) == before
    file.write_text("b")
    assert fingerprint(spark, [str(tmp_path)]) != before


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert resolve_output_dir(configured_spark, None).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
