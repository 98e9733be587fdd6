import math

import numpy as np
import pytest

from shirestats.operators.clustering import equal_size_bucket, k_means, standardise
from shirestats.plans.estimates import county_peer_groups
from shirestats.plans.reshaping import county_facts_long
from shirestats.statements import get_job_sql
from tests.compare import run_sql

RAW_FEATURES_SQL = f"""
    SELECT fips, ln(household_income), num_unemployed / clf, ppl_pov / population, ln(population)
    FROM (SELECT fips, measure, amount FROM ({get_job_sql(county_facts_long)})
          WHERE date = '2023-01-01')
    PIVOT (max(amount) FOR measure IN (
        'household_income', 'num_unemployed', 'clf', 'ppl_pov', 'population'))
    WHERE household_income > 0 AND clf > 0 AND population > 0
      AND num_unemployed + ppl_pov IS NOT NULL
    ORDER BY household_income, fips"""


def test_peer_groups_converge_with_lower_inertia_than_income_buckets(spark, data_dir):
    expected = run_sql(data_dir, RAW_FEATURES_SQL)
    raw_features = np.array([row[1:] for row in expected])
    points = (raw_features - raw_features.mean(axis=0)) / raw_features.std(axis=0)
    by_fips = {row.fips: row for row in county_peer_groups(spark, data_dir).collect()}
    rows = [by_fips.pop(row[0]) for row in expected]
    assert not by_fips
    np.testing.assert_allclose([row[1:5] for row in rows], points, atol=1e-9)

    groups = np.array([row.peer_group for row in rows])
    assert set(groups) == set(range(5))
    centroids = np.array([points[groups == group].mean(axis=0) for group in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), groups]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    assert (distances.min(axis=1) < assigned_distances).sum() <= math.ceil(
        0.02 * len(rows)
    )
    buckets = np.array_split(points, 5)
    assert (assigned_distances**2).sum() <= sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets
    )


@pytest.mark.parametrize(
    "values, n_clusters",
    [
        ([0, 1, 2, 100, 101, 102], 3),
        ([0, 0, 0, 9, 9, 9], 2),
        ([4, 7], 2),
        ([], 0),
    ],
    ids=[
        "middle band empties",
        "too few distinct points",
        "too few points",
        "no points",
    ],
)
def test_k_means_returns_fewer_clusters_only_with_too_few_distinct_points(
    spark, values, n_clusters
):
    points_df = spark.createDataFrame(
        list(enumerate(map(float, values), 1)), "n int, x double"
    )
    clustered = k_means(
        points_df, ["x"], equal_size_bucket("n", len(values), 3), tolerance=0
    ).collect()
    assert len({row.cluster for row in clustered}) == n_clusters
    assert all(row.distance <= 1 for row in clustered)


def test_equal_size_bucket_assigns_remainder_to_first_buckets(spark):
    buckets = spark.range(1, 8).selectExpr(equal_size_bucket("id", 7, 5)).collect()
    assert [row[0] for row in buckets] == [0, 0, 1, 1, 2, 3, 4]


def test_standardise_maps_constant_feature_to_zero(spark):
    z_scores = standardise(spark.range(3), {"flat": "0.1D", "rising": "id"}).collect()
    assert [row.flat for row in z_scores] == [0, 0, 0]
    assert [row.rising for row in z_scores] == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])
