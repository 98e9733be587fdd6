"""Skew-aware repartitioning by key in one shuffle, scaling partition count rather than size.

Spark runs a partial aggregation before each grouping's shuffle. When most groups have only a row or
two, this reduces nothing and spills its input, and each further grouping shuffles all rows again.
Repartitioning first lets any number of groupings and windows on those keys run without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.operators.sizes import MAX_ROWS_PER_TASK, is_below_broadcast_threshold

ROWS_PER_PART = 500_000
_NUM_HASH_BUCKETS = 4096


@dataclass(frozen=True)
class SkewStats:
    """A DataFrame's row count, and whether any key may have too many rows for one task."""

    n_rows: int
    is_crowded: bool


def measure_skew(df: DataFrame, keys: Sequence[str], limit: int) -> SkewStats:
    """Measure skew by counting rows per hash bucket of ``keys``, so that only counts are shuffled.

    The keys are skewed if any bucket exceeds the average bucket size by more than ``limit`` rows.
    """
    bucket_counts_df = df.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    ).count()
    n_rows, max_bucket_size = (
        n or 0 for n in bucket_counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    return SkewStats(n_rows, max_bucket_size > limit + n_rows // _NUM_HASH_BUCKETS)


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition about ``n_rows`` rows into bounded-size partitions, at least one per core."""
    return df.repartition(_get_num_partitions(df, n_rows), *keys)


def repartition_skew_aware(
    df: DataFrame, *choices: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Repartition by the first set of keys in ``choices`` that is not skewed.

    The first choice is hash-partitioned as in :func:`repartition_by_keys`. Later, finer choices are
    range-partitioned, so that similar rows stay together and compress well. If every choice is
    skewed, ``df`` is returned unchanged so that a partial aggregation can reduce it before the
    shuffle. Small inputs are also returned unchanged.

    Measuring skew takes an extra scan of the keys. If ``df`` is an expensive selection from
    another DataFrame, pass that as ``source`` to scan it instead.
    """
    source = df if source is None else source
    if is_below_broadcast_threshold(source):
        return df
    for keys in choices:
        skew_stats = measure_skew(source, keys, MAX_ROWS_PER_TASK)
        if skew_stats.is_crowded:
            continue
        repartition = df.repartition if keys is choices[0] else df.repartitionByRange
        return repartition(_get_num_partitions(df, skew_stats.n_rows), *keys)
    return df


def _get_num_partitions(df: DataFrame, n_rows: int) -> int:
    return max(
        ceil(n_rows / ROWS_PER_PART), df.sparkSession.sparkContext.defaultParallelism, 2
    )
