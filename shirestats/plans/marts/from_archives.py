"""Build the marts from archives of raw files, reading only the files they need.

The employment archive holds every quarter and industry, but the marts need only the annual totals
for a few years. From the series archive they need only the series of listed areas. The survey and
accounts data arrive in a few responses per state, each of which is parsed once.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shirestats.operators.panels import union_with_tag
from shirestats.plans.loading.feeds import with_parsed_responses
from shirestats.plans.loading.requests import (
    RequestResult,
    read_archived_observations,
    build_dashboard_series_requests,
    request_employment,
)
from shirestats.plans.marts.amendments import with_corrections
from shirestats.plans.marts.extracts import read_published_indicators
from shirestats.plans.marts.releases import ReleaseManager
from shirestats.session import run_concurrently
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources import codes, schemas
from shirestats.sources.archives import EmploymentArchive, SeriesArchive
from shirestats.sources.inputs import Inputs, InputOverride
from shirestats.storage.tables import Table

_REFERENCE_TABLES = ("states", "counties", "county_abbreviations", "district_members")
_UNARCHIVED_TABLES = (
    schemas.EDUCATION_LOG.table,
    schemas.REGIONAL_LOG.table,
    schemas.NATIONAL_LOG.table,
)


class Archives:
    """The series and employment archives, stored under ``archive`` in the output directory."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark, self.output_dir = spark, output_dir
        self.series = SeriesArchive(spark, f"{output_dir}/archive/series")
        self.employment = EmploymentArchive(spark, f"{output_dir}/archive/employment")

    def add(self, responses: DataFrame) -> DataFrame:
        """Archive saved responses. Persist and return those that cannot be archived."""
        return self._file("responses", lambda archive: archive.add(responses))

    def add_files(self, download_dir: str) -> DataFrame:
        """Copy downloaded files into the archives. Persist and return those that cannot be archived."""
        return self._file("files", lambda archive: archive.add_files(download_dir))

    def supply(self, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS) -> Inputs:
        """Override the series and employment load logs with the archived data the marts need.

        Parsed rows and quarantined records are persisted under ``requests/tables``.
        """
        tables_dir = f"{self.output_dir}/requests/tables"
        series_requests = build_dashboard_series_requests(inputs)
        employment_args = (
            self.employment.folder.path,
            settings.employment_years,
            codes.ANNUAL_QUARTER_CODE,
        )
        tasks = {
            schemas.SERIES_LOG.table: lambda: read_archived_observations(
                self.series.folder.path, series_requests, f"{tables_dir}/series"
            ),
            schemas.EMPLOYMENT_LOG.table: lambda: request_employment(
                self.spark,
                *employment_args,
                codes.ALL_INDUSTRIES,
                f"{tables_dir}/employment",
            ),
        }
        results = run_concurrently(self.spark, tasks)
        return inputs.with_stand_ins(
            {table: _to_input_override(result) for table, result in results.items()}
        )

    def _file(
        self, input_kind: str, add_to_archive: Callable[..., DataFrame]
    ) -> DataFrame:
        tasks = {
            "series": partial(add_to_archive, self.series),
            "employment": partial(add_to_archive, self.employment),
        }
        rejected_df = union_with_tag(run_concurrently(self.spark, tasks), "feed")
        return Table(self.spark, f"{self.output_dir}/unfiled/{input_kind}").overwrite(
            rejected_df
        )


def refresh_marts_from_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a release of all three marts from raw downloads, parsing only the files they need.

    Saved responses are first added to the existing archives. No load log is read.
    Returns the seven published indicators for every county, district, state and the nation.
    """
    inputs = Inputs(spark, data_dir)
    release_manager = ReleaseManager(spark, output_dir)
    inputs.check([*_REFERENCE_TABLES, "saved_responses"])
    archives = Archives(spark, release_manager.output_dir)
    archives.add(inputs["saved_responses"])
    parsed = with_parsed_responses(
        archives.supply(inputs, settings),
        _UNARCHIVED_TABLES,
        release_manager.output_dir,
    )
    release = release_manager.stage_from(
        with_corrections(parsed, release_manager.output_dir), settings
    )
    release_manager.serve(release.number)
    return read_published_indicators(spark, release_manager.output_dir)


def _to_input_override(result: RequestResult) -> InputOverride:
    return InputOverride(
        lambda: result.rows.drop("response_id"), has_downloads=True, is_settled=True
    )
