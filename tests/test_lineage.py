"""Tests for the physical plan of the indicator lineage query. All counties are synthetic."""

import re

from pyspark.sql import functions as F

from shirestats import Inputs
from shirestats.operators import gathering
from shirestats.plans.marts.lineage import trace_indicators
from shirestats.sources.schemas import LOAD_LOGS
from tests.folders import write_tables


def test_partition_count_scales_with_county_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(gathering, "ROWS_PER_PART", 100)

    def get_partition_count(n_counties: int) -> int:
        counties = [(str(fips), "Elm", "AA") for fips in range(n_counties)]
        inputs = Inputs(
            spark, write_tables(tmp_path / str(n_counties), counties=counties)
        )
        log_dfs = {log.table: inputs[log.table] for log in LOAD_LOGS}
        merged_dfs = {
            table: df.withColumn("response_id", F.lit(1))
            for table, df in log_dfs.items()
        }
        plan = (
            trace_indicators(inputs.replacing(**merged_dfs))
            ._jdf.queryExecution()
            .executedPlan()
        )
        (n_partitions,) = re.findall(
            r"hashpartitioning\(fips#\d+, (\d+)\), REPARTITION", plan.toString()
        )
        return int(n_partitions)

    assert get_partition_count(200) == 2 * get_partition_count(100)
