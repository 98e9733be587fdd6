"""Feature standardisation and k-means. Only the k centroids are collected to the driver."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shirestats.functions.expressions import literal, named_columns

Centroids = dict[int, Sequence[float]]


def standardise(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add each feature's z-score, using the population standard deviation, or 0 if constant."""
    moments = {
        name: f"struct(avg({x}), CASE WHEN min({x}) < max({x}) THEN stddev_pop({x}) END)"
        for name, x in features.items()
    }
    z_scores = {}
    for name, (mean, stddev) in (
        df.agg(*named_columns(**moments)).first().asDict().items()
    ):
        centred = f"(({features[name]}) - {literal(mean)})"
        z_scores[name] = f"{centred} / {literal(stddev)}" if stddev else "0D"
    return df.select("*", *named_columns(**z_scores))


def equal_size_bucket(row_number: str, n_rows: int, n_buckets: int) -> str:
    """Build an expression for a row's 0-based bucket. Buckets are near-equal, larger ones first."""
    size, n_larger = divmod(n_rows, n_buckets)
    upper_bounds = [
        bucket * size + min(bucket, n_larger) for bucket in range(1, n_buckets + 1)
    ]
    return (
        "("
        + " + ".join(f"CAST({row_number} > {bound} AS INT)" for bound in upper_bounds)
        + ")"
    )


def k_means(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: str,
    tolerance: float,
) -> DataFrame:
    """Add ``cluster`` and ``distance`` (to the cluster's centroid) using Lloyd's algorithm.

    ``initial_assignment`` is a SQL expression for each point's first cluster. No step is random or
    increases the sum of squared distances, so the result is deterministic and no worse than that
    assignment. It stops when the fraction of points closer to another centroid is at most
    ``tolerance``. Each iteration is one partial aggregation over ``points``, which should be
    checkpointed.
    """
    assignment = initial_assignment
    centroids, _ = _compute_centroids(points, features, assignment, moves="false")
    while centroids:
        assigned_dist = _assigned_centroid_distance(features, centroids, assignment)
        min_dist = _min_distance(features, centroids)
        next_assignment = _nearest_cluster(features, centroids)
        next_centroids, moved_fraction = _compute_centroids(
            points, features, next_assignment, moves=f"{min_dist} < {assigned_dist}"
        )
        if moved_fraction <= tolerance or next_centroids == centroids:
            return points.select(
                "*",
                *named_columns(cluster=assignment, distance=f"sqrt({assigned_dist})"),
            )
        if len(next_centroids) < len(centroids):
            next_assignment, next_centroids = _reseed_empty_clusters(
                points, features, centroids, next_centroids
            )
        assignment = next_assignment
        centroids = next_centroids
    return points.select("*", *named_columns(cluster="0", distance="0D"))


def _compute_centroids(
    points: DataFrame, features: Sequence[str], assignment: str, moves: str
) -> tuple[Centroids, float]:
    """Return the centroids of an assignment, and the fraction of points where ``moves`` is true."""
    mean = f"array({', '.join(f'avg({feature})' for feature in features)})"
    clusters = (
        points.select(*features, *named_columns(cluster=assignment, moves=moves))
        .groupBy("cluster")
        .agg(*named_columns(mean=mean, size="count(1)", moving="count_if(moves)"))
        .collect()
    )
    moved_fraction = sum(c.moving for c in clusters) / max(
        sum(c.size for c in clusters), 1
    )
    return {c.cluster: c.mean for c in sorted(clusters)}, moved_fraction


def _reseed_empty_clusters(
    points: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    next_centroids: Centroids,
) -> tuple[str, Centroids]:
    """Move each empty cluster's centroid to the point farthest from its nearest centroid."""
    centroids = dict(centroids)
    while empty_clusters := centroids.keys() - next_centroids.keys():
        candidate = f"struct({_min_distance(features, centroids)}, array({', '.join(features)}))"
        distance, farthest = (
            points.agg(*named_columns(farthest=f"max({candidate})")).first().farthest
        )
        if distance > 0:
            centroids[min(empty_clusters)] = farthest
        else:
            del centroids[min(empty_clusters)]
        next_centroids, _ = _compute_centroids(
            points, features, _nearest_cluster(features, centroids), moves="false"
        )
    return _nearest_cluster(features, centroids), next_centroids


def _squared_distance(features: Sequence[str], centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({x} - {literal(c)}, 2D)" for x, c in zip(features, centroid)
    )


def _min_distance(features: Sequence[str], centroids: Centroids) -> str:
    distances = ", ".join(
        _squared_distance(features, centroid) for centroid in centroids.values()
    )
    return f"array_min(array({distances}))"


def _nearest_cluster(features: Sequence[str], centroids: Centroids) -> str:
    candidates = (
        f"struct({_squared_distance(features, c)}, {k})" for k, c in centroids.items()
    )
    return f"array_min(array({', '.join(candidates)})).col2"


def _assigned_centroid_distance(
    features: Sequence[str], centroids: Centroids, assignment: str
) -> str:
    branches = (
        f"WHEN {k} THEN {_squared_distance(features, c)}" for k, c in centroids.items()
    )
    return f"CASE {assignment} {' '.join(branches)} END"
