"""Deduplicate the load logs once and reuse the result for releases at several cut-offs.

The cut-offs split time into intervals (``span``), and a release only ever uses the latest fetch per
key in an interval. Those fetches are materialized for the keys that the three marts read, each with
the time it was superseded, so a release selects its rows with a simple filter. The few state and
national series are also stored separately, so their marts do not scan county series in every release.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.dates import is_in_or_after_year
from shirestats.functions.expressions import literal, named_columns, is_in
from shirestats.operators.conflicts import ConflictError, ConflictObserver
from shirestats.operators.figures import get_latest_fetch
from shirestats.operators.panels import union_by_name
from shirestats.operators.sizes import narrowed_to_list
from shirestats.plans.marts.amendments import filter_fetches
from shirestats.plans.marts.catalog import MART_INPUTS
from shirestats.plans.marts.facts import FACT_SOURCES
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import (
    build_county_series_ids,
    build_state_series_ids,
)
from shirestats.session import run_concurrently
from shirestats.settings import Settings
from shirestats.sources import codes, schemas
from shirestats.sources.inputs import Inputs, InputOverride
from shirestats.sources.schemas import LOAD_LOGS, LoadLog
from shirestats.storage.files import Folder, escape_glob

# Only these logs justify the extra scan in `Inputs.latest_fetches`; the others are mostly filtered out on read.
_LOW_SELECTIVITY_LOGS = (schemas.SERIES_LOG, schemas.EDUCATION_LOG)


class PointInTimeSnapshots:
    """Snapshots of the three marts' source data as of just before each cut-off (UTC).

    Snapshots are built lazily on first use and stored in a scratch directory under
    ``output_dir`` until :meth:`close` is called.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, cut_offs: Iterable[datetime | None]
    ) -> None:
        self.spark, self.moments = spark, set(cut_offs)
        self._folder = Folder(spark, output_dir)
        self._scratch = self._folder.new_name("scratch-")
        self._reduced: dict[str, dict[str, DataFrame | None]] = {}
        self._without_counties: dict[str, DataFrame] = {}

    def known_before(
        self,
        inputs: Inputs,
        cut_off: datetime | None,
        settings: Settings,
        counties: bool = True,
        files: str | None = None,
    ) -> Inputs:
        """Return the inputs as of just before ``cut_off``, or their latest state if it is None.

        A log with a conflict is not deduplicated, so that only releases that read the conflicting
        rows fail. With a single cut-off there is nothing to reuse, so no log is deduplicated. If
        ``counties`` is false, county series may be omitted. ``files`` is a precomputed fingerprint
        of the inputs that the marts of one release can share.
        """
        if cut_off not in self.moments:
            raise ValueError(f"{cut_off} is not one of the cut-offs")
        if len(self.moments) > 1:
            not_superseded = "replaced_at IS NULL"
            if cut_off:
                not_superseded += f" OR replaced_at >= TIMESTAMP_NTZ '{cut_off}'"
            for table, fetches in self._stored(
                inputs, settings, counties, files
            ).items():
                if fetches is not None:
                    reader = partial(fetches.where, not_superseded)
                    has_downloads = inputs.has_downloads([table])
                    override = InputOverride(
                        reader, has_downloads=has_downloads, is_settled=True
                    )
                    inputs = inputs.with_stand_ins({table: override})
        return (
            filter_fetches(inputs, f"fetched_at < TIMESTAMP_NTZ '{cut_off}'")
            if cut_off
            else inputs
        )

    def close(self) -> None:
        self._folder.remove_if_own(self._scratch)

    def _stored(
        self, inputs: Inputs, settings: Settings, counties: bool, files: str | None
    ) -> dict[str, DataFrame | None]:
        """Return the deduplicated logs, rebuilding them if the input files or settings changed."""
        cache_key = f"{files or inputs.fingerprint(MART_INPUTS)} {settings}"
        if cache_key not in self._reduced:
            tasks = {
                log.table: partial(self._store, log, inputs, settings)
                for log in LOAD_LOGS
            }
            self._reduced[cache_key] = run_concurrently(self.spark, tasks)
        logs = self._reduced[cache_key]
        series_table = schemas.SERIES_LOG.table
        if counties or logs[series_table] is None:
            return logs
        if cache_key not in self._without_counties:
            non_county_series = measures.filter_state_and_national_series(
                inputs, logs[series_table], settings.history_from
            )
            self._without_counties[cache_key] = self._written(non_county_series)
        return logs | {series_table: self._without_counties[cache_key]}

    def _store(
        self, log: LoadLog, inputs: Inputs, settings: Settings
    ) -> DataFrame | None:
        """Materialize and return a log's latest fetches per interval, or None if it has a conflict."""
        observer = ConflictObserver()
        window = f"OVER (PARTITION BY {', '.join(log.figure)} ORDER BY span)"
        fetches = self._latest_per_span(
            log, inputs.watched_by(observer), settings
        ).select(
            *log.figure,
            log.value,
            "fetched_at",
            *named_columns(replaced_at=f"lead(fetched_at) {window}"),
        )
        materialized = self._written(fetches)
        try:
            observer.verify()
        except ConflictError:
            return None
        return materialized

    def _written(self, df: DataFrame) -> DataFrame:
        path = self._folder.locate(f"{self._scratch}/{uuid4().hex}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def _latest_per_span(
        self, log: LoadLog, inputs: Inputs, settings: Settings
    ) -> DataFrame:
        """Return the latest fetch per key and interval; null timestamps get a null span, sorted first."""
        cut_off_flags = (
            f"int(fetched_at >= TIMESTAMP_NTZ '{cut_off}')"
            for cut_off in self.moments
            if cut_off
        )
        fetches = _filter_required_fetches(log, inputs, settings).select(
            "*", *named_columns(span=" + ".join(cut_off_flags))
        )
        log_by_span = replace(log, figure=(*log.figure, "span"))
        if log in _LOW_SELECTIVITY_LOGS:
            return inputs.latest_fetches(log_by_span, fetches)
        return get_latest_fetch(
            inputs.fetches(log_by_span, fetches), log_by_span.figure, [log.value]
        )


def _filter_required_fetches(
    log: LoadLog, inputs: Inputs, settings: Settings
) -> DataFrame:
    """Filter a log to a superset of the fetches that the three marts read."""
    if log == schemas.SERIES_LOG:
        return _read_required_series(inputs, settings)
    if log == schemas.EDUCATION_LOG:
        return measures.read_education_log(inputs, settings.survey_years)
    if log == schemas.EMPLOYMENT_LOG:
        return measures.read_total_employment_log(inputs, settings.employment_years)
    if log == schemas.REGIONAL_LOG:
        return measures.read_gdp_log(inputs, settings.gdp_years)
    return inputs[log.table].where(f"line_number = {literal(codes.NATIONAL_GDP_LINE)}")


def _read_required_series(inputs: Inputs, settings: Settings) -> DataFrame:
    """Read the series fetches for listed counties, states and the nation."""
    county_years = FACT_SOURCES["series"].years(settings)
    national_ids = [*codes.NATIONAL_SERIES_IDS.values()]
    state_years = dict.fromkeys(codes.STATE_SERIES_TEMPLATES, settings.history_from)
    predicates = [
        measures.series_filter_expr(codes.COUNTY_SERIES_TEMPLATES, county_years),
        measures.series_filter_expr(codes.STATE_SERIES_TEMPLATES, state_years),
        f"({is_in('series_id', national_ids)} AND {is_in_or_after_year('obs_date', settings.history_from)})",
    ]
    series_id_dfs = [
        build_county_series_ids(inputs, county_years).select("series_id"),
        build_state_series_ids(inputs, state_years).select("series_id"),
        inputs.spark.tvf.explode(F.lit(national_ids)).toDF("series_id"),
    ]
    log = inputs[schemas.SERIES_LOG.table].where(" OR ".join(predicates))
    areas = inputs["counties"].unionByName(inputs["states"], allowMissingColumns=True)
    return narrowed_to_list(
        log,
        union_by_name(series_id_dfs),
        areas,
        max(len(county_years), len(state_years)),
    )
