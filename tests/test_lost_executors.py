"""Tests that results based on sampled range partition boundaries are stable under recomputation."""

import pytest

from shirestats.jobs import JOBS
from shirestats.statements import get_job_sql
from tests.compare import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("name", ["county_income_ranks", "district_income_spread"])
def test_result_is_unchanged_after_executor_loss(
    spark, awkward_dir, like_a_cluster, name
):
    result_df = JOBS[name](spark, awkward_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_matches_sql(result_df, awkward_dir, get_job_sql(JOBS[name]))
