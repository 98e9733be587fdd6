"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the fraction ``support`` of a group's points whose
covariance has the smallest determinant. It is computed with concentration steps (Rousseeuw and Van
Driessen, 1999): select the points nearest to the current estimate, then refit.

Each step is one aggregation over all points. Points are summed into narrow distance bins, so no
group's points are ever sorted or collected. The identity matrix is added to every covariance to
keep it invertible; features should be scaled so that a difference of 1 is at the noise level.
"""

import math
import warnings
from collections.abc import Sequence
from itertools import combinations_with_replacement, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shirestats.functions.expressions import named_columns
from shirestats.operators.lookups import lookup
from shirestats.storage.workspace import checkpoint, ship_library

MAX_STEPS = 30
# A cohort has converged once a step reduces its log determinant by no more than this.
_TOLERANCE = 0.01
_BINS_PER_DOUBLING = 64
_NORMAL_IQR = 1.349
_MODEL_SCHEMA = "cohort bigint, center array<double>, precision array<double>, log_det double, gain double"


class ConvergenceWarning(UserWarning):
    """Some estimates did not converge within the maximum number of steps."""


def fit_cohorts(
    points_df: DataFrame,
    features: Sequence[str],
    support: float,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Estimate the ``center`` and row-major ``precision`` matrix of each ``cohort`` of any size.

    Features must be finite. Estimates are initialised from each feature's median and interquartile
    range. Cohorts that have not converged after ``max_steps`` keep their last estimate, with a
    warning.
    """
    ship_library(points_df.sparkSession)
    n_features = len(features)
    # Correct for the central fraction of a normal sample underestimating the full covariance.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )

    def run_concentration_step(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("ring")
        counts = bins["n"].to_numpy()
        support_size = support * counts.sum()
        bin_weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
        means = bin_weights @ np.array(bins["sums"].to_pylist()) / support_size
        center = means[:n_features]
        second_moments = np.zeros((n_features, n_features))
        second_moments[np.triu_indices(n_features)] = means[n_features:]
        covariance = (
            second_moments + np.triu(second_moments, 1).T - np.outer(center, center)
        )
        scatter = consistency_factor * covariance + np.eye(n_features)
        log_det = np.linalg.slogdet(scatter).logabsdet
        return pa.table(
            {
                "cohort": bins["cohort"][:1],
                "center": [center],
                "precision": [np.linalg.inv(scatter).ravel()],
                "log_det": [log_det],
                "gain": [bins["log_det"][0].as_py() - log_det],
            }
        )

    products = (f"{a} * {b}" for a, b in combinations_with_replacement(features, 2))
    sums_expr = f"array({', '.join(f'sum({term})' for term in [*features, *products])})"
    bin_expr = f"floor({_BINS_PER_DOUBLING} * log2(1 + {squared_mahalanobis_distance(features)}))"
    models_df = checkpoint(_compute_initial_estimates(points_df, features))
    is_improving = f"gain > {_TOLERANCE}"
    for step in count():
        if not (n_unconverged := models_df.where(is_improving).count()):
            break
        if step == max_steps:
            message = (
                f"{n_unconverged} cohorts have not settled after {max_steps} steps"
            )
            warnings.warn(message, ConvergenceWarning, stacklevel=2)
            break
        bins_df = (
            lookup(
                points_df, models_df.where(is_improving), ["cohort"], spread_by=features
            )
            .groupBy("cohort", *named_columns(ring=bin_expr))
            .agg(*named_columns(n="count(1)", sums=sums_expr, log_det="max(log_det)"))
        )
        updated_df = bins_df.groupBy("cohort").applyInArrow(
            run_concentration_step, _MODEL_SCHEMA
        )
        models_df = checkpoint(
            updated_df.union(models_df.where(f"NOT {is_improving}")).repartition(
                "cohort"
            )
        )
    return models_df.select("cohort", "center", "precision")


def squared_mahalanobis_distance(features: Sequence[str]) -> str:
    """Build the SQL for the squared Mahalanobis distance of a point joined to its model."""
    deviations = [f"({feature} - center[{i}])" for i, feature in enumerate(features)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * len(features) + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(len(features)), 2)
    )
    return f"({' + '.join(terms)})"


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at a positive value."""
    shape, half_value = dof / 2, value / 2
    powers = (shape + n for n in range(int(value) + 60))
    return sum(
        math.exp(p * math.log(half_value) - half_value - math.lgamma(p + 1))
        for p in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _compute_initial_estimates(
    points_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    # An exact percentile stores only the distinct values, so rounding bounds its memory use.
    quartiles = {
        x: f"percentile(rint({x} * 8) / 8, array(0.25, 0.5, 0.75))" for x in features
    }
    variance = {x: f"(pow(({x}[2] - {x}[0]) / {_NORMAL_IQR}, 2) + 1)" for x in features}
    diagonal = (
        f"1 / {variance[a]}" if a == b else "0D" for a in features for b in features
    )
    initial_cols = named_columns(
        center=f"array({', '.join(f'{x}[1]' for x in features)})",
        precision=f"array({', '.join(diagonal)})",
        log_det="double('inf')",
        gain="double('inf')",
    )
    return (
        points_df.groupBy("cohort")
        .agg(*named_columns(**quartiles))
        .select("cohort", *initial_cols)
    )
