"""Incremental cache of a feed's parsed responses, in which each response is loaded exactly once.

Valid rows, quarantined rows and the log of loaded responses are partitions of one table. A load
commits all three atomically, so an interrupted load has no effect. Saved responses are assumed to
be immutable: the payloads of already loaded responses are not checked again.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import literal, named_columns
from shirestats.operators.lookups import lookup
from shirestats.operators.sizes import MAX_BROADCAST_BYTES, prefilter_by_keys
from shirestats.sources.responses import (
    QUARANTINE_COLUMNS,
    select_valid_rows,
    with_outcome,
)
from shirestats.storage.layers import AppendOnlyTable
from shirestats.storage.workspace import checkpoint

_RESPONSE_METADATA_COLUMNS = ["response_id", "request_path", "fetched_at"]
# A row containing a single id takes 16 bytes.
_MOST_BROADCAST_IDS = MAX_BROADCAST_BYTES // 16


class ParsedResponseCache:
    """Persisted output of one parser for the responses of one feed.

    ``variant`` identifies the parser's settings. Rows from different variants are never mixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: str,
        parse: Callable[[DataFrame], DataFrame],
        variant: str = "",
        partition_by: Sequence[str] = (),
    ) -> None:
        self.table = AppendOnlyTable(spark, path, ["outcome", *partition_by])
        self._of_feed = f"feed = {literal(feed)}"
        self._parse = parse
        self._variant = variant

    def last_load(self) -> int:
        """Return the highest load number so far, or 0 before the first load."""
        return self._state().get("last_load", 0)

    def add(self, responses: DataFrame, load_no: int | None = None) -> None:
        """Parse and append the responses whose ids are not loaded yet, regardless of their age.

        If there are none, nothing is parsed or written. ``load_no`` defaults to the next number.
        """
        responses = responses.where(self._of_feed)
        if state := self._state():
            if state["variant"] != self._variant:
                path = self.table.folder.path
                raise ValueError(
                    f"{path} was parsed {state['variant']}, not {self._variant}"
                )
            responses = self._unrecorded(responses)
        if responses is not None:
            self.table.append(*self._load_of(responses, load_no))

    def mirror(self, responses: DataFrame) -> None:
        """Sync the cache to exactly these responses. Reparse all only if the variant changed."""
        responses = responses.where(self._of_feed)
        if self._state().get("variant") == self._variant:
            self._drop(
                self.record().join(responses, _RESPONSE_METADATA_COLUMNS, "left_anti")
            )
            self.add(responses)
        else:
            self.table.overwrite(*self._load_of(responses))

    def forget(self, responses: DataFrame) -> None:
        """Atomically delete the valid, quarantined and log rows of each given ``response_id``.

        The remaining rows are copied without reparsing. Unknown ids are ignored.
        """
        if self.table.exists():
            self._drop(self.record().join(responses, "response_id", "left_semi"))

    def read(self, after_load: int = 0) -> DataFrame:
        """Return the valid rows, optionally only those from loads after ``after_load``."""
        accepted_df = self.table.read_partition("accepted").where(
            f"load_no > {after_load}"
        )
        return select_valid_rows(accepted_df).drop("load_no")

    def quarantine(self) -> DataFrame:
        """Return the quarantined responses and records with their rejection reasons."""
        return self.table.read_partition("quarantined").select(*QUARANTINE_COLUMNS)

    def record(self) -> DataFrame:
        """Return one row per loaded response, valid or not, with its ``load_no``."""
        return self.table.read_partition("recorded").select(
            *_RESPONSE_METADATA_COLUMNS, "load_no"
        )

    def _state(self) -> dict:
        version = self.table.current()
        return json.loads(version.stamp) if version else {}

    def _drop(self, to_delete_df: DataFrame) -> None:
        if to_delete_df.isEmpty():
            return
        join_keys = ["response_id"]
        stored_df = self.table.read()
        deleted_ids_df = checkpoint(to_delete_df.select(*join_keys).distinct())
        remaining_df = lookup(
            stored_df, deleted_ids_df, join_keys, stored_df.columns, "left_anti"
        )
        self.table.overwrite(remaining_df, self.table.current().stamp)

    def _unrecorded(self, responses: DataFrame) -> DataFrame | None:
        """Return the responses that are not loaded yet, or None if there are none.

        Ids are compared first so that loaded payloads are skipped or filtered out at the scan.
        """
        join_keys = ["response_id"]
        new_ids_df = checkpoint(
            responses.select(*join_keys).join(self.record(), join_keys, "left_anti")
        )
        stats_df = new_ids_df.selectExpr(
            "min(response_id)", "max(response_id)", "count(1)"
        )
        min_id, max_id, n_new = stats_df.first()
        if min_id is None:
            return None
        candidates_df = responses.where(
            responses["response_id"].between(min_id, max_id)
        )
        # Smaller id sets need no prefilter: the lookup broadcasts them and drops the other payloads.
        if n_new > _MOST_BROADCAST_IDS:
            candidates_df = prefilter_by_keys(candidates_df, new_ids_df, join_keys)
        return lookup(candidates_df, new_ids_df, join_keys, join_keys, "left_semi")

    def _load_of(
        self, responses: DataFrame, load_no: int | None = None
    ) -> tuple[DataFrame, str]:
        """Return all rows to write for a load, and the stamp to commit with them."""
        last_load_no = self.last_load()
        load_no = load_no or last_load_no + 1
        log_df = responses.select(
            *_RESPONSE_METADATA_COLUMNS, *named_columns(outcome="'recorded'")
        )
        load_df = with_outcome(self._parse(responses)).unionByName(
            log_df, allowMissingColumns=True
        )
        state = {"variant": self._variant, "last_load": max(last_load_no, load_no)}
        return load_df.select("*", *named_columns(load_no=str(load_no))), json.dumps(
            state
        )
