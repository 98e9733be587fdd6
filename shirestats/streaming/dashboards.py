"""Stream log rows and downloads, arriving in any order, into the three dashboard tables.

One query reads the five load logs and the saved responses, so the output directory has a single
writer. Each micro-batch is merged into the same feed snapshots that the batch jobs use. Tables
whose inputs changed are then rebuilt and published atomically. Every step tracks its progress, so
a batch replayed after a restart completes the remaining work without double counting.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shirestats.functions.expressions import literal, is_in
from shirestats.operators.panels import union_by_name, union_with_tag
from shirestats.plans.loading.current import FeedSnapshot
from shirestats.plans.loading.feeds import FACT_FEEDS
from shirestats.plans.marts.amendments import recover_output_dir, with_corrections
from shirestats.plans.marts.catalog import MARTS
from shirestats.plans.marts.extracts import read_published_indicators
from shirestats.plans.marts.facts import store_county_facts
from shirestats.session import run_concurrently
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import SCHEMAS
from shirestats.storage.serving import TableVersion, ServingLayer
from shirestats.storage.tables import Table, expire_superseded_versions
from shirestats.streaming.landing import (
    MAX_FILES_PER_BATCH,
    backlog,
    read_file_stream,
    await_and_stop,
    start_foreach_batch,
)

_RESPONSES_TABLE = "saved_responses"
SOURCE_TABLES = (*(feed.replaces for feed in FACT_FEEDS), _RESPONSES_TABLE)


class LiveDashboards:
    """Maintains an output directory's published tables from the files of six source tables.

    The county, state and district lookup tables are reloaded on every publish. If ``expire`` is
    set, each batch ends by deleting the superseded versions written by the current run.
    """

    def __init__(
        self,
        inputs: Inputs,
        output_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        expire: bool = False,
    ) -> None:
        self.inputs = inputs
        self.spark = inputs.spark
        self.settings = settings
        self.expire = expire
        self.output_dir = recover_output_dir(self.spark, output_dir)
        self.folder = f"{self.output_dir}/dashboard_stream"
        self.figures = {
            feed.name: FeedSnapshot(
                feed.for_years_of(settings), self.spark, self.output_dir
            )
            for feed in FACT_FEEDS
        }

    def follow(
        self, files_per_batch: int = MAX_FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        """Start streaming from the six source directories. ``trigger`` is passed to Spark."""
        sources = {
            table: (self.inputs.path(table), files_per_batch) for table in SOURCE_TABLES
        }
        return self._start(sources, **trigger)

    def catch_up(self) -> DataFrame:
        """Process all available files in micro-batches and return the published indicators."""
        backlog_tasks = {
            table: partial(
                backlog, self.inputs, table, f"{self.folder}/unpacked/{table}"
            )
            for table in SOURCE_TABLES
        }
        await_and_stop(
            self._start(run_concurrently(self.spark, backlog_tasks), availableNow=True)
        )
        if not all(snapshot.exists() for snapshot in self.figures.values()):
            self.apply(
                union_feeds(
                    {table: self.inputs[table].limit(0) for table in SOURCE_TABLES}
                )
            )
        self.publish()
        return self.read()

    def apply(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch in the :func:`union_feeds` schema and publish the affected tables."""
        # Stage the batch partitioned by feed so the source files are read once, not once per merge.
        staging_table = Table(
            self.spark, f"{self.folder}/arrivals", partition_by=["feed"]
        )
        staged_df = staging_table.overwrite(batch_df.where(is_in("feed", self.figures)))
        partitions = staging_table.folder.names(staging_table.current().layers[0])
        merge_tasks = {
            name: partial(
                _merge_batch, snapshot, staged_df.where(f"feed = {literal(name)}")
            )
            for name, snapshot in self.figures.items()
            if f"feed={name}" in partitions or not snapshot.exists()
        }
        run_concurrently(self.spark, merge_tasks)
        self.publish()
        staging_table.expire()
        if self.expire:
            expire_superseded_versions(self.spark, self.output_dir)

    def publish(self) -> None:
        """Rebuild and publish the tables whose feed snapshots or lookup tables have changed.

        The county facts cover all areas, so the state and national tables are built on them too.
        """
        overrides = {
            snapshot.feed.replaces: snapshot.stand_in()
            for snapshot in self.figures.values()
        }
        inputs = with_corrections(
            self.inputs.with_stand_ins(overrides), self.output_dir
        )
        serving_layer = ServingLayer(self.spark, self.output_dir)
        marts = {mart.publication.name: mart for mart in MARTS.values()}
        fingerprints = {
            name: mart.stamp(inputs, self.settings) for name, mart in marts.items()
        }
        stale_tables = [
            name
            for name in marts
            if not serving_layer.table(name).was_built_from(fingerprints[name])
        ]
        if not stale_tables:
            return
        grouped_overrides = {
            s.feed.replaces: s.stand_in_by_subject() for s in self.figures.values()
        }
        facts = store_county_facts(
            inputs.with_stand_ins(grouped_overrides), self.output_dir, self.settings
        )

        def stage_version(name: str) -> TableVersion:
            mart = marts[name].with_facts(facts)
            return mart.draft(
                inputs, self.output_dir, self.settings, fingerprints[name]
            )

        serving_layer.switch(
            run_concurrently(
                self.spark,
                {name: partial(stage_version, name) for name in stale_tables},
            )
        )

    def read(self) -> DataFrame:
        """Read the seven published indicators at county, district, state and national level."""
        return read_published_indicators(self.spark, self.output_dir)

    def quarantine(self) -> DataFrame:
        """Return each quarantined response and record once, with its ``feed`` and ``reason``."""
        download_logs = {
            name: snapshot.downloads for name, snapshot in self.figures.items()
        }
        return union_with_tag(
            {name: log.quarantine() for name, log in download_logs.items()}, "feed"
        )

    def _start(
        self, sources: Mapping[str, tuple[str, int]], **trigger
    ) -> StreamingQuery:
        streams = {
            table: read_file_stream(self.spark, table, *args)
            for table, args in sources.items()
        }
        paths = (path for path, _ in sources.values())
        return start_foreach_batch(
            union_feeds(streams), self.apply, self.folder, paths, **trigger
        )


def union_feeds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union any of the six source tables into a ``feed`` column plus one struct per table."""
    feed_columns = {feed.replaces: F.lit(feed.name) for feed in FACT_FEEDS} | {
        _RESPONSES_TABLE: F.col("feed")
    }

    def to_union_schema(table: str, df: DataFrame) -> DataFrame:
        structs = {name: F.lit(None) for name in SOURCE_TABLES}
        structs[table] = F.struct(
            *(field.split()[0] for field in SCHEMAS[table].split(","))
        )
        typed_structs = (
            column.cast(f"struct<{SCHEMAS[name]}>").alias(name)
            for name, column in structs.items()
        )
        return df.select(feed_columns[table].alias("feed"), *typed_structs)

    return union_by_name(to_union_schema(table, df) for table, df in tables.items())


def stream_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update the three published tables from new log rows and downloads."""
    return LiveDashboards(Inputs(spark, data_dir), output_dir, settings).catch_up()


def _merge_batch(figures: FeedSnapshot, arrivals: DataFrame) -> None:
    def select_table_rows(table: str) -> DataFrame:
        return arrivals.where(f"{table} IS NOT NULL").select(f"{table}.*")

    figures.downloads.add(select_table_rows(_RESPONSES_TABLE))
    figures.take_in_downloads(log_rows=select_table_rows(figures.feed.replaces))
