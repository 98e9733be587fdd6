"""Hash bucketing of stored rows, so that key lookups scan little data at any table size.

A layer is partitioned into a power-of-two number of *buckets*, one directory each. A bucket has 64
*slots*, by which its files are sorted. Both come from the low bits of the same hash, so a row's
position at a smaller bucket count can be derived from its position at a larger one. One pass over
the lookup keys is therefore enough to prune layers of all sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from shirestats.functions.expressions import named_columns, is_in

SLOTS_PER_BUCKET = 64
BYTES_PER_BUCKET = 16 << 20
MIN_BUCKETS = 16
MAX_BUCKETS = 1 << 16
# Beyond this many slots, Parquet data skipping no longer helps, so whole buckets are read instead.
MAX_LISTED_SLOTS = 1024


def compute_bucket_count(n_bytes: int) -> int:
    """Return the number of buckets for a layer of ``n_bytes`` bytes."""
    required_buckets = max(ceil(n_bytes / BYTES_PER_BUCKET), MIN_BUCKETS)
    return min(1 << (required_buckets - 1).bit_length(), MAX_BUCKETS)


@dataclass(frozen=True)
class BucketSpec:
    """SQL expressions for a row's ``slot`` and ``bucket``, based on a hash of ``columns``."""

    columns: Sequence[str]
    n_buckets: int

    @property
    def slot(self) -> str:
        return f"pmod(xxhash64({', '.join(self.columns)}), {self.n_buckets * SLOTS_PER_BUCKET})"

    @property
    def bucket(self) -> str:
        return f"({self.slot} DIV {SLOTS_PER_BUCKET})"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the ``slot`` and ``bucket`` columns, then partition and sort the rows for writing."""
        bucketed_df = df.select("*", *named_columns(slot=self.slot, bucket=self.bucket))
        # Unlike repartitioning, rebalancing splits a skewed bucket across several tasks.
        rebalanced_df = bucketed_df.hint("rebalance", "bucket")
        return rebalanced_df.sortWithinPartitions("bucket", "slot", *self.columns)


class AffectedSlots:
    """The buckets and slots that a DataFrame's rows hash to. Collects only one bitmask per bucket."""

    def __init__(self, df: DataFrame, bucket_spec: BucketSpec) -> None:
        self._placement = bucket_spec
        mask_agg = named_columns(
            mask=f"bit_or(shiftleft(1L, int({bucket_spec.slot} % {SLOTS_PER_BUCKET})))"
        )
        mask_rows = (
            df.groupBy(*named_columns(bucket=bucket_spec.bucket))
            .agg(*mask_agg)
            .collect()
        )
        masks = {bucket: mask % (1 << SLOTS_PER_BUCKET) for bucket, mask in mask_rows}
        self._buckets, self._slots = sorted(masks), None
        if sum(mask.bit_count() for mask in masks.values()) <= MAX_LISTED_SLOTS:
            self._slots = [
                bucket * SLOTS_PER_BUCKET + bit
                for bucket in self._buckets
                for bit in range(SLOTS_PER_BUCKET)
                if masks[bucket] >> bit & 1
            ]

    def buckets(self, n_buckets: int) -> set[int]:
        """Return a layer's affected buckets. ``n_buckets`` must not exceed the spec's count."""
        return {bucket % n_buckets for bucket in self._buckets}

    def condition(self, n_buckets: int) -> str:
        """Return a SQL predicate matching the affected rows of a layer with ``n_buckets`` buckets.

        A key matches in all layers or in none, so an old version of a row is never read without
        the newer one.
        """
        if self._slots is None:
            return is_in(self._placement.bucket, self._buckets)
        layer_slots = sorted(
            {slot % (n_buckets * SLOTS_PER_BUCKET) for slot in self._slots}
        )
        if n_buckets == self._placement.n_buckets:
            return is_in("slot", layer_slots)
        return f"{is_in('slot', layer_slots)} AND {is_in(self._placement.slot, self._slots)}"
