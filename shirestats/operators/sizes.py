"""Size-based plan selection for cases where Spark's own estimates are wrong or come too late."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from shirestats.operators.bloom import apply_bloom_filter
from shirestats.storage.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 << 20
MAX_ROWS_PER_TASK = 1_000_000
# Rows in memory are several times as large as in a compressed file.
_SIZE_EXPANSION_FACTOR = 4
_NUM_BUCKETS = 1024


def broadcast_if_small(
    lookup_df: DataFrame, source: DataFrame, fan_out: int = 1
) -> DataFrame:
    """Add a broadcast hint to a lookup with at most ``fan_out`` rows per row of a small ``source``.

    Spark estimates a join's size as the product of its sides, so it would rather broadcast the
    fact table than a lookup that is itself a join result. This applies the session's broadcast
    threshold to the source's file size instead. No hint is added if that size is above the
    threshold or unknown.
    """
    return (
        F.broadcast(lookup_df)
        if is_below_broadcast_threshold(source, fan_out)
        else lookup_df
    )


def with_lookup_join_hint(
    lookup_df: DataFrame, source: DataFrame, fan_out: int = 1
) -> DataFrame:
    """Hint like :func:`broadcast_if_small`, but use a shuffle hash join for a larger lookup.

    This avoids sorting the other side of the join. A hash table cannot spill, so the keys must not
    be skewed, and no hint is added if the estimated partition size exceeds ``MAX_BROADCAST_BYTES``.
    """
    if is_below_broadcast_threshold(source, fan_out):
        return F.broadcast(lookup_df)
    num_partitions = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_bytes = (
        estimate_size_bytes(source) * fan_out * _SIZE_EXPANSION_FACTOR // num_partitions
    )
    return (
        lookup_df.hint("shuffle_hash")
        if partition_bytes <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def is_below_broadcast_threshold(source: DataFrame, fan_out: int = 1) -> bool:
    """Check whether ``fan_out`` times the source's estimated size fits the broadcast threshold."""
    threshold = source.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(source) * fan_out * _SIZE_EXPANSION_FACTOR <= threshold


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which for a plain scan is the size of its files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether ``df`` takes at most ``limit`` bytes and the session allows broadcasts.

    This scans ``df``, which should therefore be materialized or cheap to compute.
    """
    if df.sparkSession._jconf.autoBroadcastJoinThreshold() < 0:
        return False
    row_bytes = F.lit(8 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += _SIZE_EXPANSION_FACTOR * F.zeroifnull(
                F.octet_length(F.to_json(field.name))
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], limit: int = MAX_ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``limit`` rows and skewed groups (``None`` if absent).

    The first part can use a fast path that processes each group in one task. Keys must not be null.
    """
    group_sizes_df = rows.groupBy(*keys).count()
    skewed_keys_df = checkpoint(group_sizes_df.where(f"count > {limit}").select(*keys))
    if skewed_keys_df.isEmpty():
        return rows, None
    if fits_broadcast(skewed_keys_df):
        skewed_keys_df = F.broadcast(skewed_keys_df)
    else:
        # Salt the join: shuffling by the keys alone would send each skewed group to a single task.
        rows = rows.withColumn("_part", F.pmod(F.xxhash64("*"), F.lit(_NUM_BUCKETS)))
        skewed_keys_df = skewed_keys_df.selectExpr(
            "*", f"explode(sequence(0L, {_NUM_BUCKETS - 1})) AS _part"
        )
    unskewed_df, skewed_df = (
        rows.join(skewed_keys_df, skewed_keys_df.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return unskewed_df.drop("_part"), skewed_df.drop("_part")


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``keys`` do not occur in ``other_df``, without shuffling ``rows``.

    This is only a prefilter for a later join. If ``other_df`` has too many distinct keys to
    broadcast, a Bloom filter is used instead, and that join removes the few false positives. Both
    are sent to every task, so all rows are kept if the session has broadcasts disabled.
    """
    if rows.sparkSession._jconf.autoBroadcastJoinThreshold() < 0:
        return rows
    distinct_keys_df = checkpoint(other_df.select(*keys).distinct())
    if not fits_broadcast(distinct_keys_df):
        return apply_bloom_filter(
            rows, distinct_keys_df, keys, distinct_keys_df.count()
        )
    return rows.join(F.broadcast(distinct_keys_df), list(keys), "left_semi")


def narrowed_to_list(
    rows: DataFrame, wanted: DataFrame, source: DataFrame, fan_out: int = 1
) -> DataFrame:
    """Filter like :func:`prefilter_by_keys`, given at most ``fan_out`` keys per row of ``source``.

    ``wanted`` contains only the key columns. If ``source`` is small, no job is run to measure it.
    """
    if is_below_broadcast_threshold(source, fan_out):
        return rows.join(F.broadcast(wanted), wanted.columns, "left_semi")
    return apply_bloom_filter(rows, wanted, wanted.columns, source.count() * fan_out)
