"""Base classes for tables that are maintained incrementally by a streaming query.

A revision may arrive years late, so there is no watermark and state could never be evicted. State
is therefore persisted in tables rather than held in executor memory. Each micro-batch reads only
the affected buckets of those tables and writes only the rows that it changes.

Merging keeps the latest fetch, so it is insensitive to ordering and duplicates. Replaying a
micro-batch after a restart is therefore idempotent, regardless of which writes had completed.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shirestats.operators.gathering import repartition_skew_aware
from shirestats.operators.sizes import is_below_broadcast_threshold, prefilter_by_keys
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import InputError, Inputs
from shirestats.storage.layers import AppendOnlyTable, KeyedTable
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir
from shirestats.streaming.landing import (
    MAX_FILES_PER_BATCH,
    backlog,
    read_file_stream,
    await_and_stop,
    start_foreach_batch,
)

# Approximate on-disk size of one fact row.
_BYTES_PER_FACT_ROW = 12


class LiveTable(ABC):
    """A result table that is updated incrementally from the files of one input table.

    Attributes:
        name: the subdirectory of the output directory.
        source: the input table to stream from.
        key: the primary key columns of the result table.
        cluster_by: the columns that micro-batches use to look up existing result rows, if any.
    """

    name: str
    source: str
    key: Sequence[str]
    cluster_by: Sequence[str] = ()

    def __init__(
        self,
        inputs: Inputs,
        output_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.inputs = inputs
        self.settings = settings
        self.folder = f"{resolve_output_dir(inputs.spark, output_dir)}/{self.name}"
        self.results = KeyedTable(
            inputs.spark, f"{self.folder}/results", self.key, cluster_by=self.cluster_by
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Process one micro-batch of source rows. Implementations must be idempotent."""

    def read(self) -> DataFrame:
        """Read the result table as of the last completed micro-batch."""
        return self.results.read()

    def follow(
        self,
        path: str | None = None,
        files_per_batch: int = MAX_FILES_PER_BATCH,
        **trigger_options,
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``path``, which defaults to the input table's path.

        ``trigger_options`` are passed to Spark. A restarted query resumes from its checkpoint.
        """
        self.lookup = self._checked_lookup()
        path = path or self.inputs.path(self.source)
        stream_df = read_file_stream(
            self.inputs.spark, self.source, path, files_per_batch
        )
        return start_foreach_batch(
            stream_df, self.apply, self.folder, [path], **trigger_options
        )

    def catch_up(self) -> DataFrame:
        """Process all available files in several micro-batches and return the result."""
        path, files_per_batch = backlog(
            self.inputs, self.source, f"{self.folder}/unpacked"
        )
        await_and_stop(self.follow(path, files_per_batch, availableNow=True))
        if not self.results.exists():
            self.apply(self.inputs[self.source].where("false"))
        return self.read()

    def lookup_of(self, inputs: Inputs) -> DataFrame | None:
        """Return the static lookup table used to filter source rows, if there is one."""
        return None

    @cached_property
    def lookup(self) -> DataFrame | None:
        """The persisted result of :meth:`lookup_of`, checked for staleness on every start."""
        return self._checked_lookup()

    def _checked_lookup(self) -> DataFrame | None:
        current_df = self.lookup_of(self.inputs.reopened())
        if current_df is None:
            return None
        lookup_table = Table(self.inputs.spark, f"{self.folder}/lookup")
        if not lookup_table.exists():
            return lookup_table.overwrite(current_df)
        stored_df = lookup_table.read()
        if (
            not current_df.subtract(stored_df)
            .union(stored_df.subtract(current_df))
            .isEmpty()
        ):
            raise InputError(
                f"the lists behind {self.folder} have changed, and rows that it has passed over "
                "may now matter; start the stream in a new output folder"
            )
        return stored_df


class LiveRollUp(LiveTable):
    """A live table whose rows are computed from groups of fact rows.

    Each micro-batch's facts are appended to a state table. The affected groups are then merged
    with their existing facts, recomputed and upserted into the result table.

    Attributes:
        scope: the grouping columns; each result row depends on the facts of only one group.
    """

    scope: Sequence[str]

    @abstractmethod
    def figures_of(self, batch_df: DataFrame) -> DataFrame:
        """Return one row per relevant fact in a micro-batch, deduplicating before any join."""

    @abstractmethod
    def merge(self, facts_df: DataFrame) -> DataFrame:
        """Deduplicate facts from multiple micro-batches to one row per fact."""

    @abstractmethod
    def derive(self, facts_df: DataFrame) -> DataFrame:
        """Compute result rows from complete groups of deduplicated facts."""

    @cached_property
    def figures(self) -> AppendOnlyTable:
        path = f"{self.folder}/figures"
        return AppendOnlyTable(
            self.inputs.spark, path, shrink=self.merge, cluster_by=self.scope
        )

    def apply(self, batch_df: DataFrame) -> None:
        is_first_batch = not self.figures.exists()
        expected_bytes = (
            0
            if is_below_broadcast_threshold(batch_df)
            else batch_df.count() * _BYTES_PER_FACT_ROW
        )
        facts_df = self.figures.append(
            self.figures_of(batch_df), expected_bytes=expected_bytes
        )
        if not is_first_batch:
            candidates_df = self.figures.read_near(facts_df)
            affected_df = self._in_groups_of(facts_df, candidates_df)
            facts_df = self.merge(
                repartition_skew_aware(affected_df, self.scope, source=candidates_df)
            )
        self.results.upsert(self.derive(facts_df))

    def _in_groups_of(
        self, incoming_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Prefilter candidates to the incoming groups at scan time, using a hash of the group key.

        False positives are harmless because they always include the entire group.
        """
        hash_expr = f"xxhash64({', '.join(self.scope)}) AS _group"
        matched_df = prefilter_by_keys(
            candidates_df.selectExpr("*", hash_expr),
            incoming_df.selectExpr(hash_expr),
            ["_group"],
        )
        return matched_df.drop("_group")
