"""Per-feed snapshot tables of current values, built by upserting load log rows and downloads.

For each key, the row with the latest fetch time wins. Ties go to the load log over a download, then
to the higher response id, then to the greater values. This is a total order, so merges are
order-independent and idempotent. A merge writes only changed records, and commits them atomically
with a checkpoint of how far each source has been ingested.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import named_columns
from shirestats.operators.conflicts import ConflictObserver
from shirestats.operators.gathering import repartition_skew_aware
from shirestats.operators.panels import union_by_name
from shirestats.operators.sizes import (
    estimate_size_bytes,
    is_below_broadcast_threshold,
    prefilter_by_keys,
)
from shirestats.plans.loading.feeds import FACT_FEEDS, Feed
from shirestats.plans.shared.measures import EMPLOYMENT_SLICE_KEYS
from shirestats.session import run_concurrently
from shirestats.settings import Settings
from shirestats.sources.inputs import Inputs, InputOverride
from shirestats.storage.layers import KeyedTable
from shirestats.storage.tables import no_check

# For each feed, the key columns shared by all records in a single download.
_DOWNLOAD_KEYS_BY_FEED = {
    "series": ["series_id"],
    "employment": EMPLOYMENT_SLICE_KEYS,
    "survey": ["data_year"],
    "regional": ["line_code"],
    "national": ["table_code"],
}
_LOG_LINEAGE_COLUMNS = "fetched_at AS logged_at", "bigint(NULL) AS response_id"


class FeedSnapshot(KeyedTable):
    """A feed's current state: one row per key, with its values and their ``fetched_at``.

    ``response_id`` identifies the source download, or is null if the values came from the load log.
    ``logged_at`` is the key's latest fetch time in the log.
    """

    def __init__(self, feed: Feed, spark: SparkSession, output_dir: str) -> None:
        super().__init__(
            spark, f"{output_dir}/current/{feed.name}", feed.key, feed.partition_by
        )
        self.feed = feed
        self.downloads = feed.table(spark, output_dir)
        self.columns = [
            *feed.key,
            *feed.values,
            "fetched_at",
            "logged_at",
            "response_id",
        ]
        precedence_fields = [
            "fetched_at",
            "response_id IS NULL AS is_logged",
            "response_id",
            *feed.values,
        ]
        self.standing = f"struct({', '.join(precedence_fields)})"

    def take_in_log(self, inputs: Inputs) -> None:
        """Merge the load log unless its files are unchanged. Raise if it has conflicting rows."""
        log, observer = self.feed.log, ConflictObserver()
        fingerprint = inputs.fingerprint([log.table])
        if self._progress().get("log") == fingerprint:
            return
        inputs = inputs.watched_by(observer)
        latest_df = inputs.latest_fetches(log, inputs[log.table], self.feed.values)
        log_df = latest_df.selectExpr("*", *_LOG_LINEAGE_COLUMNS)
        self._store(
            self._changed_by(log_df) if self.exists() else log_df,
            observer.verify,
            log=fingerprint,
        )

    def take_in_downloads(self, log_rows: DataFrame | None = None) -> None:
        """Merge the downloads parsed since the last merge, plus any additional ``log_rows``."""
        last_merged_load = self._progress().get("load", 0)
        last_parsed_load = self.downloads.last_load()
        if last_merged_load == last_parsed_load and log_rows is None:
            return
        incoming_df = self.downloads.read(after_load=last_merged_load)
        incoming_df = incoming_df.selectExpr(
            "*", "CAST(NULL AS TIMESTAMP_NTZ) AS logged_at"
        ).select(self.columns)
        if log_rows is not None:
            incoming_df = incoming_df.union(
                log_rows.selectExpr("*", *_LOG_LINEAGE_COLUMNS).select(self.columns)
            )
        incoming_df = incoming_df.dropna(subset=self.keys)
        candidates_df = incoming_df.selectExpr("*", "false AS is_stored")
        if self.exists():
            # A stored row outranks the rows it supersedes, so the layers need no deduplication first.
            stored_df = self._beside(self.read_layers(), incoming_df).select(
                self.columns
            )
            candidates_df = candidates_df.union(
                stored_df.selectExpr("*", "true AS is_stored")
            )
        aggregations = named_columns(
            new=f"max({self.standing})",
            last_logged="max(logged_at)",
            old=f"max({self.standing}) FILTER (WHERE is_stored)",
            old_logged_at="max(logged_at) FILTER (WHERE is_stored)",
        )
        changed_df = (
            repartition_skew_aware(candidates_df, self.keys[:1], self.keys)
            .groupBy(*self.keys)
            .agg(*aggregations)
            .where("NOT (new <=> old AND last_logged <=> old_logged_at)")
            .select(*self.keys, "new.*", *named_columns(logged_at="last_logged"))
        )
        self._store(changed_df, load=last_parsed_load)

    def read_beside(self, incoming_df: DataFrame) -> DataFrame:
        """Read the stored rows a batch may affect, which limits the shuffle for small batches."""
        return self._beside(self.read(), incoming_df)

    def stand_in(self) -> InputOverride:
        """Return the current snapshot as an input override for the load log."""
        stamp = f"merged {self._required().layers[-1]}"
        snapshot_df = self.read()
        return InputOverride(
            lambda: snapshot_df, stamp, has_downloads=True, is_settled=True
        )

    def stand_in_by_subject(self) -> InputOverride:
        """Like :meth:`stand_in`, for readers that filter by key and then group by area or series.

        When the delta layers are too large to broadcast, each layer is read once, and a single
        shuffle serves both deduplication and the downstream grouping. Keys are unique within a
        layer, so repeated fetches cannot cause skew.
        """
        version = self._required()
        override = self.stand_in()
        layers = [self._read_layer(name, version.schema) for name in version.layers]
        delta_bytes = sum(
            estimate_size_bytes(layer.select(self.keys)) for layer in layers[1:]
        )
        if (
            len(layers) == 1
            or delta_bytes <= self.spark._jconf.autoBroadcastJoinThreshold()
        ):
            return override
        # Set the count explicitly: coalesced partitions would be too large to both sort and group.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        window_clause = f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY layer_no)"
        snapshot_df = (
            union_by_name(
                layer.selectExpr("*", f"{n} AS layer_no")
                for n, layer in enumerate(layers)
            )
            .repartition(num_partitions, self.keys[0])
            .select(
                "*", *named_columns(is_newest=f"lead(layer_no) {window_clause} IS NULL")
            )
            .where("is_newest")
            .select(self.columns)
        )
        return replace(override, read=lambda: snapshot_df)

    def _beside(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        download_keys = _DOWNLOAD_KEYS_BY_FEED[self.feed.name]
        leading_key = self.keys[:1]
        filtered_df = prefilter_by_keys(stored_df, incoming_df, download_keys)
        return (
            filtered_df
            if download_keys == leading_key or is_below_broadcast_threshold(stored_df)
            else prefilter_by_keys(filtered_df, incoming_df, leading_key)
        )

    def _changed_by(self, incoming_df: DataFrame) -> DataFrame:
        """Return the post-merge state of new or changed records. Expects one incoming row per key."""
        old_columns = named_columns(old=self.standing, old_logged_at="logged_at")
        new_columns = named_columns(new=f"greatest({self.standing}, old)")
        last_logged_expr = "greatest(logged_at, old_logged_at)"
        return (
            incoming_df.join(
                self.read().select(*self.keys, *old_columns), self.keys, "left"
            )
            .select("*", *new_columns)
            .where(f"NOT (new <=> old AND {last_logged_expr} <=> old_logged_at)")
            .select(*self.keys, "new.*", *named_columns(logged_at=last_logged_expr))
        )

    def _store(
        self,
        changed_df: DataFrame,
        check: Callable[[], None] = no_check,
        **checkpoint: str | int,
    ) -> None:
        self.upsert(
            changed_df.select(self.columns),
            json.dumps(self._progress() | checkpoint),
            check,
        )

    def _progress(self) -> dict:
        version = self.current()
        return json.loads(version.stamp) if version else {}


def merge_downloads(
    inputs: Inputs, tables: Collection[str], output_dir: str, settings: Settings
) -> dict[str, InputOverride]:
    """Merge log rows and downloads into the snapshot of each load log in ``tables``.

    Only responses that no earlier run has parsed are parsed and merged. A newly created snapshot
    holds just the log's latest fetches until the downloads are merged. That log-only state is
    returned, keyed by log table, so the caller does not have to deduplicate the log again.
    """

    def update_snapshot(feed: Feed) -> InputOverride | None:
        snapshot = FeedSnapshot(feed.for_years_of(settings), inputs.spark, output_dir)
        is_new = not snapshot.exists()
        tasks = {
            "log": partial(snapshot.take_in_log, inputs),
            "responses": partial(snapshot.downloads.mirror, inputs["saved_responses"]),
        }
        run_concurrently(inputs.spark, tasks)
        log_override = (
            replace(snapshot.stand_in(), has_downloads=False) if is_new else None
        )
        snapshot.take_in_downloads()
        return log_override

    merge_tasks = {
        f.replaces: partial(update_snapshot, f)
        for f in FACT_FEEDS
        if f.replaces in tables
    }
    return {
        table: override
        for table, override in run_concurrently(inputs.spark, merge_tasks).items()
        if override
    }


def load_feed_snapshots(
    spark: SparkSession, tables: Collection[str], output_dir: str
) -> dict[str, FeedSnapshot]:
    """Return the snapshots that exist in ``output_dir`` for ``tables``, keyed by load log table."""
    feeds = (feed for feed in FACT_FEEDS if feed.replaces in tables)
    snapshots = {feed.replaces: FeedSnapshot(feed, spark, output_dir) for feed in feeds}
    return {
        table: snapshot for table, snapshot in snapshots.items() if snapshot.exists()
    }
