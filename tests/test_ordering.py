import random
import statistics

import pytest
from pyspark.sql import functions as F

from shirestats.operators.ordering import (
    median_from_cumulative_counts,
    with_row_number,
    with_cumulative_count,
)
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def groups() -> dict[str, list[int]]:
    rng = random.Random(5)
    sizes = {"crowded": 3_000, "odd": 7, "even": 8, "pair": 2, "single": 1}
    values = {
        name: [rng.randint(0, 400) for _ in range(size)] for name, size in sizes.items()
    }
    return values | {"tied": [5] * 10, "split": [1, 1, 9, 9]}


def standing(spark, groups, order_by):
    rows = [(name, value) for name, values in groups.items() for value in values]
    counts_df = spark.createDataFrame(rows, "g string, v int").groupBy("g", "v").count()
    return with_cumulative_count(counts_df, ["g"], order_by, "count")


def test_row_numbers_span_partitions_and_preserve_sort_order(spark):
    numbered_df = with_row_number(
        spark.range(1_000).repartition(5), [F.desc("id")], "n"
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (999 - i, i + 1) for i in range(1_000)
    ]


def test_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"], "n").collect() == []


def test_cumulative_count_matches_brute_force(spark, groups):
    expected = [
        (name, value, sum(other > value for other in values), len(values))
        for name, values in groups.items()
        for value in set(values)
    ]
    actual_df = standing(spark, groups, F.desc("v")).select(
        "g", "v", "n_before", "n_total"
    )
    assert_same_rows(actual_df, expected)


def test_median_is_exact(spark, groups):
    median_expr = F.expr(median_from_cumulative_counts("v", "count"))
    assert_same_rows(
        standing(spark, groups, F.asc("v")).groupBy("g").agg(median_expr),
        [(name, statistics.median(values)) for name, values in groups.items()],
    )
