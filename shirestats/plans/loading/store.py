"""Load downloads incrementally and report what each response contributed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import named_columns
from shirestats.operators.figures import deduplicate_parsed_rows
from shirestats.operators.panels import union_with_tag
from shirestats.plans.loading.feeds import FACT_FEEDS, Feed
from shirestats.session import run_concurrently
from shirestats.sources.inputs import Inputs
from shirestats.sources.responses import HEADER_KEYWORDS, VERDICT_OK, has_header_keyword
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir

DEFAULT_CUTOFF = datetime(2026, 7, 16)
_COUNT_COLUMNS = ["n_rows", "n_figures", "n_current"]


class ResponseStore:
    """A directory holding the parsed rows, quarantine and load history of each fact feed."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.spark = spark
        self._ledgers = {feed.name: feed.table(spark, store_dir) for feed in FACT_FEEDS}
        self._report = Table(spark, f"{store_dir}/contributions")

    def load(self, responses: DataFrame, run_no: int | None = None) -> None:
        """Run one incremental load, parsing and storing only responses with unrecorded ids.

        ``responses`` may be the full history or just the latest batch. A run with no new responses
        is a no-op. Each feed is committed atomically, so an interrupted run can be retried.
        ``run_no`` defaults to the highest run number so far plus one.
        """
        run_no = run_no or 1 + max(
            cache.last_load() for cache in self._ledgers.values()
        )
        tasks = {
            name: partial(cache.add, responses, run_no)
            for name, cache in self._ledgers.items()
        }
        run_concurrently(self.spark, tasks)

    def forget(self, responses: DataFrame) -> None:
        """Roll back the load of each given ``response_id``, for example after a faulty download.

        Keys whose current value came from it fall back to the remaining responses. A later run that
        receives the same id reloads it, which is how a repaired payload is ingested.
        """
        tasks = {
            name: partial(cache.forget, responses)
            for name, cache in self._ledgers.items()
        }
        run_concurrently(self.spark, tasks)

    def rows(self, feed_name: str) -> DataFrame:
        """Return a feed's stored rows, equivalent to a fresh parse of all loaded responses."""
        return self._ledgers[feed_name].read()

    def quarantine(self) -> DataFrame:
        """Return each quarantined response and record once, with its ``feed`` and ``reason``."""
        quarantine_by_feed = {
            name: cache.quarantine() for name, cache in self._ledgers.items()
        }
        return union_with_tag(quarantine_by_feed, "feed")

    def contributions(self) -> DataFrame:
        """Return the ``feed``, ``run_no``, ``verdict`` and three counts for each loaded response.

        ``n_rows`` counts its parsed rows, ``n_figures`` their distinct non-null keys, and
        ``n_current`` the keys for which it is the latest response, with ties going to the higher
        id. The report is stored, and recomputed only after the loaded data has changed.
        """
        stamp = str([cache.table.current().number for cache in self._ledgers.values()])
        if not self._report.was_built_from(stamp):
            reports_by_feed = {
                feed.name: self._contributions(feed) for feed in FACT_FEEDS
            }
            columns = "response_id", "feed", "run_no", "verdict", *_COUNT_COLUMNS
            self._report.overwrite(
                union_with_tag(reports_by_feed, "feed").select(*columns), stamp
            )
        return self._report.read()

    def _contributions(self, feed: Feed) -> DataFrame:
        cache = self._ledgers[feed.name]
        has_complete_key = " AND ".join(f"{column} IS NOT NULL" for column in feed.key)
        key_counts_df = cache.read().groupBy(*feed.key, "response_id").count()
        response_counts_df = key_counts_df.groupBy("response_id").agg(
            *named_columns(
                n_rows="sum(count)", n_figures=f"count_if({has_complete_key})"
            )
        )
        latest_df = deduplicate_parsed_rows(cache.read(), feed.key, values=[])
        current_counts_df = latest_df.groupBy("response_id").agg(
            *named_columns(n_current="count(1)")
        )

        # A header that only partially matches the expected one fails parsing but passes triage.
        passes_triage = (
            has_header_keyword("rejected", feed.name)
            if feed.name in HEADER_KEYWORDS
            else "false"
        )
        rejected_df = cache.quarantine().where("position IS NULL")
        rejected_df = rejected_df.where(f"reason <> 'no_data' OR NOT {passes_triage}")
        return (
            cache.record()
            .join(
                rejected_df.selectExpr("response_id", "reason AS verdict"),
                "response_id",
                "left",
            )
            .join(response_counts_df, "response_id", "left")
            .join(current_counts_df, "response_id", "left")
            .fillna({"verdict": VERDICT_OK, **dict.fromkeys(_COUNT_COLUMNS, 0)})
            .withColumnRenamed("load_no", "run_no")
        )


def load_responses(responses: DataFrame, store_dir: str) -> ResponseStore:
    """Run :meth:`ResponseStore.load` once against ``store_dir`` and return the store."""
    store = ResponseStore(responses.sparkSession, store_dir)
    store.load(responses)
    return store


def load_new_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the downloads in two runs, parsing each once, and report what each contributed.

    Run 1 loads the backlog fetched before ``cutoff`` (UTC), and run 2 loads the remainder.
    """
    responses = Inputs(spark, data_dir)["saved_responses"]
    store = ResponseStore(spark, f"{resolve_output_dir(spark, output_dir)}/responses")
    store.load(responses.where(f"fetched_at < TIMESTAMP_NTZ '{cutoff}'"), run_no=1)
    store.load(responses, run_no=2)
    return store.contributions()
