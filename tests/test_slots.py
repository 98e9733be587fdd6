from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrame

from shirestats.storage import layers, slots
from shirestats.storage.layers import AppendOnlyTable, KeyedTable
from shirestats.storage.slots import compute_bucket_count
from tests.compare import assert_same_rows

BUCKET_BYTES = 16_000


@pytest.fixture
def small_buckets(monkeypatch) -> None:
    monkeypatch.setattr(slots, "BYTES_PER_BUCKET", BUCKET_BYTES)


def figures(spark, start: int, end: int, version: int = 0) -> DataFrame:
    return spark.range(start, end).selectExpr(
        "id AS k", "xxhash64(id, 1) AS v", f"{version} AS n"
    )


def get_input_bytes(df: DataFrame) -> int:
    return sum(
        Path(unquote(urlparse(uri).path)).stat().st_size for uri in df.inputFiles()
    )


def count_buckets(table: AppendOnlyTable) -> list[int]:
    layer_dirs = (Path(table.folder.locate(layer)) for layer in table.current().layers)
    return [len(list(layer_dir.glob("bucket=*"))) for layer_dir in layer_dirs]


def test_bucket_count_doubles_between_min_and_max():
    base_capacity = slots.MIN_BUCKETS * slots.BYTES_PER_BUCKET
    sizes = [0, base_capacity, base_capacity + 1, 3 * base_capacity, 1 << 60]
    assert [compute_bucket_count(size) for size in sizes] == [
        16,
        16,
        32,
        64,
        slots.MAX_BUCKETS,
    ]


@pytest.mark.parametrize("n_rows", [10_000, 100_000])
def test_lookup_scan_size_is_bounded_regardless_of_table_size(
    spark, output_dir, small_buckets, n_rows
):
    AppendOnlyTable(spark, output_dir, cluster_by=["k"]).append(
        figures(spark, 0, n_rows)
    )
    lookup_df = figures(spark, 0, 5)
    pruned_df = AppendOnlyTable(spark, output_dir, cluster_by=["k"]).read_near(
        lookup_df
    )
    assert 0 < get_input_bytes(pruned_df) <= 5 * BUCKET_BYTES
    assert_same_rows(pruned_df.where("k < 5"), lookup_df)


def test_compacting_small_batches_increases_bucket_count(
    spark, output_dir, small_buckets, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 1)
    table = AppendOnlyTable(spark, output_dir, cluster_by=["k"])
    table.append(figures(spark, 0, 12_000))
    assert count_buckets(table) == [16]
    table.append(figures(spark, 12_000, 24_000))
    assert count_buckets(table) == [32]
    assert table.read().distinct().count() == 24_000


@pytest.mark.parametrize("listed_slots", [0, slots.MAX_LISTED_SLOTS])
def test_lookup_returns_latest_rows_across_layers_with_different_bucket_counts(
    spark, output_dir, small_buckets, monkeypatch, listed_slots
):
    monkeypatch.setattr(slots, "MAX_LISTED_SLOTS", listed_slots)
    table = KeyedTable(spark, output_dir, ["k"], cluster_by=["k"])
    for version, n_rows in enumerate([5_000, 40_000, 3]):
        table.upsert(figures(spark, 0, n_rows, version))
    assert count_buckets(table)[1] > count_buckets(table)[0]
    rows = table.read_near(figures(spark, 0, 20)).select("k", "n").collect()
    assert len(dict(rows)) == len(rows)
    assert set(range(20)) <= set(dict(rows))
    assert all(version == (2 if k < 3 else 1) for k, version in rows)


def test_lookup_matches_null_keys_and_empty_lookup_reads_no_files(spark, output_dir):
    table = AppendOnlyTable(spark, output_dir, cluster_by=["k"])
    df = spark.range(2).selectExpr("nullif(id, 0) AS k")
    table.append(df)
    table.append(df.where("false"))
    assert_same_rows(table.read_near(df), [(None,), (1,)])
    empty_df = table.read_near(df.where("false"))
    assert empty_df.collect() == empty_df.inputFiles() == []


def test_partition_by_and_cluster_by_are_mutually_exclusive(spark, output_dir):
    with pytest.raises(ValueError, match="either"):
        AppendOnlyTable(spark, output_dir, partition_by=["n"], cluster_by=["k"])


def test_append_with_accurate_size_hint_avoids_rewrite(
    spark, output_dir, small_buckets
):
    table = AppendOnlyTable(spark, output_dir, cluster_by=["k"])
    table.append(figures(spark, 0, 24_000), expected_bytes=32 * BUCKET_BYTES)
    assert count_buckets(table) == [32]
    assert table.superseded() == []
