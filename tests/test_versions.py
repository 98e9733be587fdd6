import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from shirestats.operators import gathering
from shirestats.operators.versions import build_version_history
from tests.compare import assert_same_rows


def compute_expected_versions(log: list[tuple]) -> list[tuple]:
    versions = []
    for key in {row[0] for row in log}:
        fetches = sorted(
            {(fetched_at, value) for k, fetched_at, value in log if k == key}
        )
        runs = [list(run) for _, run in groupby(fetches, key=lambda fetch: fetch[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for version_number, (run, end_time) in enumerate(zip(runs, end_times), 1):
            versions.append(
                (key, version_number, run[0][1], run[0][0], end_time, len(run))
            )
    return versions


@pytest.mark.parametrize("minutes", [2, 60], ids=["many an hour", "hours apart"])
@pytest.mark.parametrize(
    "limit", [0, 100, 10**6], ids=["all by hour", "mixed", "none by hour"]
)
def test_version_history_matches_brute_force(spark, like_a_cluster, limit, minutes):
    rng, log = random.Random(8), []
    key_profiles = {
        "restless": (400, 0.7),
        "steady": (400, 0.03),
        "short": (9, 0.5),
        "once": (1, 1),
    }
    for key, (n_fetches, p_change) in key_profiles.items():
        fetched_at, value = datetime(2025, 3, 7), None
        for _ in range(n_fetches):
            fetched_at += timedelta(minutes=minutes * rng.choice([1, 1, 3, 6, 50]))
            value = rng.choice([None, 1.0, 2.0]) if rng.random() < p_change else value
            log += [(key, fetched_at, value)] * rng.choice([1, 1, 3])
    rng.shuffle(log)
    log_df = spark.createDataFrame(log, "k string, fetched_at timestamp_ntz, v double")
    assert_same_rows(
        build_version_history(log_df, ["k"], "v", limit), compute_expected_versions(log)
    )


def test_partition_count_scales_with_log_size(spark, monkeypatch):
    monkeypatch.setattr(gathering, "ROWS_PER_PART", 100)
    n_partitions = spark.sparkContext.defaultParallelism + 12
    select_exprs = "id AS k", "TIMESTAMP_NTZ'2025-01-01' AS fetched_at", "1D AS v"
    history_df = build_version_history(
        spark.range(100 * n_partitions).selectExpr(*select_exprs), ["k"], "v"
    )
    assert history_df.rdd.getNumPartitions() == n_partitions
