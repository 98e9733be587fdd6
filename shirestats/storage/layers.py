"""Layered tables that support appends and upserts without a full rewrite."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shirestats.functions.expressions import named_columns
from shirestats.operators.panels import union_by_name
from shirestats.storage.files import escape_glob
from shirestats.storage.slots import (
    MIN_BUCKETS,
    AffectedSlots,
    BucketSpec,
    compute_bucket_count,
)
from shirestats.storage.tables import Table, no_check

MAX_LAYERS = 8
# A layer with more than MIN_BUCKETS buckets stores its bucket count in this file.
_BUCKET_COUNT_KEY = "_buckets"


class AppendOnlyTable(Table):
    """An append-only table that stores each batch as a separate layer.

    Once there are more than ``MAX_LAYERS``, the newest layers are compacted into one, with
    ``shrink`` applied to their rows. A large old layer is included only when the later layers have
    reached its size, so write cost scales with the batches rather than the table.

    With ``cluster_by`` instead of ``partition_by``, each layer is hash-bucketed on those columns.
    The bucket count grows with the layer, so the data :meth:`read_near` scans scales with the
    number of rows looked up rather than the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        shrink: Callable[[DataFrame], DataFrame] = lambda df: df,
        cluster_by: Sequence[str] = (),
    ) -> None:
        if partition_by and cluster_by:
            raise ValueError("a table takes either partition_by or cluster_by")
        super().__init__(spark, path, ["bucket"] if cluster_by else partition_by)
        self._shrink = shrink
        self._cluster_by = list(cluster_by)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match ``keys_df`` on ``cluster_by``.

        Only the buckets that ``keys_df`` hashes to are listed and read.
        """
        version = self._required()
        bucket_counts = {layer: self._bucket_count(layer) for layer in version.layers}
        affected_slots = AffectedSlots(
            keys_df, BucketSpec(self._cluster_by, max(bucket_counts.values()))
        )
        schema = StructType.fromJson(version.schema).add("slot", "long")
        layer_dfs = []
        for layer, n_buckets in bucket_counts.items():
            target_dirs = {
                f"bucket={bucket}" for bucket in affected_slots.buckets(n_buckets)
            }
            existing_dirs = sorted(target_dirs.intersection(self.folder.names(layer)))
            paths = (
                escape_glob(self.folder.locate(f"{layer}/{name}"))
                for name in existing_dirs
            )
            layer_df = self.spark.read.schema(schema).parquet(*paths)
            layer_dfs.append(
                layer_df.where(affected_slots.condition(n_buckets)).drop("slot")
            )
        return self._combine(layer_dfs)

    def read_layers(self) -> DataFrame:
        """Return the union of all layers, including rows superseded by a later layer."""
        version = self._required()
        return union_by_name(
            self._read_layer(name, version.schema) for name in version.layers
        )

    def read_partition(self, value: str) -> DataFrame:
        """Read one value of the first partition column without listing the other partitions."""
        version = self._required()
        column = self.partition_by[0]
        data_schema = StructType(
            [f for f in StructType.fromJson(version.schema) if f.name != column]
        )
        folders = (f"{layer}/{column}={value}" for layer in version.layers)
        layer_dfs = [
            self._read_layer(f, data_schema.jsonValue())
            for f in folders
            if self.folder.exists(f)
        ]
        return (
            self._combine(layer_dfs) if layer_dfs else self.read().drop(column).limit(0)
        )

    def append(
        self,
        df: DataFrame,
        stamp: str | None = None,
        check: Callable[[], None] = no_check,
        expected_bytes: int = 0,
    ) -> DataFrame:
        """Atomically append the rows and return them as stored. ``stamp`` defaults to the old one.

        ``expected_bytes`` estimates their stored size, which avoids writing a large batch twice.
        """
        previous = self.current()
        schema = df.schema.jsonValue()
        new_layer = self._write_layer(df, compute_bucket_count(expected_bytes))
        check()
        new_layer = self._with_enough_buckets(new_layer, schema)
        layers = [*previous.layers, new_layer] if previous else [new_layer]
        if len(layers) > MAX_LAYERS:
            layers = self._fold_newest(layers, schema)
        self.commit(
            layers,
            df.schema,
            stamp=stamp or previous and previous.stamp,
            after=previous,
        )
        return self._read_layer(new_layer, schema)

    def _write_layer(
        self, df: DataFrame, n_buckets: int = MIN_BUCKETS, **options
    ) -> str:
        if not self._cluster_by:
            return super()._write_layer(df, **options)
        name = super()._write_layer(
            BucketSpec(self._cluster_by, n_buckets).arrange(df), **options
        )
        if n_buckets > MIN_BUCKETS:
            self.folder.create_text(f"{name}/{_BUCKET_COUNT_KEY}", str(n_buckets))
        return name

    def _bucket_count(self, layer: str) -> int:
        count_file = f"{layer}/{_BUCKET_COUNT_KEY}"
        return (
            int(self.folder.read_text(count_file))
            if self.folder.exists(count_file)
            else MIN_BUCKETS
        )

    def _with_enough_buckets(self, layer: str, schema: dict) -> str:
        """Rewrite a layer with more buckets if needed; its size is only known after writing."""
        n_buckets = (
            compute_bucket_count(self.folder.size(layer))
            if self._cluster_by
            else MIN_BUCKETS
        )
        if n_buckets <= self._bucket_count(layer):
            return layer
        return self._write_layer(self._read_layer(layer, schema), n_buckets)

    def _fold_newest(self, layers: list[str], schema: dict) -> list[str]:
        sizes = [self.folder.size(name) for name in layers]
        max_start = len(layers) - 2
        start = next(
            (i for i in range(max_start) if sizes[i] <= sum(sizes[i + 1 :])), max_start
        )
        compacted_df = self._combine(
            [self._read_layer(name, schema) for name in layers[start:]]
        )
        n_buckets = compute_bucket_count(sum(sizes[start:]))
        return [
            *layers[:start],
            self._write_layer(self._shrink(compacted_df), n_buckets),
        ]

    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        return union_by_name(layers)


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one row per key, taken from the latest layer that contains it.

    Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partition_by, cluster_by=cluster_by)
        self.keys = list(keys)

    def upsert(
        self,
        df: DataFrame,
        stamp: str | None = None,
        check: Callable[[], None] = no_check,
    ) -> None:
        """Insert the rows, replacing stored rows with the same key. Keys in ``df`` must be unique."""
        self.append(df, stamp, check)

    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge the layers, keeping the latest row for each key.

        The anti join avoids shuffling the large base layer as long as the later layers are small.
        """
        base_df, *delta_dfs = layers
        if not delta_dfs:
            return base_df
        updates_df = union_by_name(
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(delta_dfs)
        )
        unchanged_df = base_df.join(updates_df, self.keys, "left_anti")
        if len(delta_dfs) > 1:
            value_columns = (name for name in base_df.columns if name not in self.keys)
            latest_exprs = {name: f"max_by(`{name}`, _layer)" for name in value_columns}
            updates_df = updates_df.groupBy(*self.keys).agg(
                *named_columns(**latest_exprs)
            )
        return unchanged_df.unionByName(updates_df.drop("_layer")).select(
            *base_df.columns
        )
