import pytest

from shirestats.operators import gathering
from shirestats.operators.gathering import repartition_skew_aware


@pytest.fixture(autouse=True)
def small_limits(monkeypatch, like_a_cluster) -> None:
    monkeypatch.setattr(gathering, "ROWS_PER_PART", 10)
    monkeypatch.setattr(gathering, "MAX_ROWS_PER_TASK", 50)


def test_partition_count_scales_with_rows_and_keys_stay_colocated(spark):
    n_partitions = spark.sparkContext.defaultParallelism + 3
    df = repartition_skew_aware(
        spark.range(10 * n_partitions).selectExpr("id DIV 2 AS k"), ["k"]
    )
    assert df.rdd.getNumPartitions() == n_partitions
    assert (
        len(set(df.selectExpr("k", "spark_partition_id()").collect()))
        == 5 * n_partitions
    )


def test_skewed_key_is_not_shuffled_to_a_single_partition(spark):
    df = spark.range(100).selectExpr("int(NULL) AS k", "id")
    assert repartition_skew_aware(df, ["k"]) is df
    repartitioned_df = repartition_skew_aware(df, ["k"], ["k", "id"])
    assert len(set(repartitioned_df.selectExpr("spark_partition_id()").collect())) > 5
