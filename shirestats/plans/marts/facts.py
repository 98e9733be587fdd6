"""The four sources of the county table as facts, read afresh or kept in buckets by county.

Sources publish at different times of the year, so most updates change one of the four. Stored
facts let such an update read and shuffle that log alone: aligning the sources and taking every
county's changes then runs on the buckets as they lie. A fact rests on the fetches of its own year
alone, so a later last year adds its facts to those of an unchanged log.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

from pyspark.sql import DataFrame

from shirestats.operators.conflicts import ConflictObserver
from shirestats.operators.panels import union_by_name, unpivot_to_facts
from shirestats.plans.shared import measures
from shirestats.session import run_concurrently
from shirestats.settings import Settings
from shirestats.sources.inputs import Inputs
from shirestats.storage.buckets import BucketedTable

FACT_COLUMNS = ("fips", "date", "measure", "amount")
# A county has about 130 fact rows, so a full bucket is roughly the most one task should pivot.
MOST_COUNTIES_PER_BUCKET = 20_000
_MIN_COUNTIES_PER_BUCKET = 500
_MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class FactSource:
    """A source's input tables, with functions to get its configured years and read their facts."""

    tables: Sequence[str]
    years: Callable[[Settings], object]
    facts: Callable[..., DataFrame]

    def read(self, inputs: Inputs, settings: Settings) -> DataFrame:
        return self.read_years(inputs, self.years(settings))

    def read_years(self, inputs: Inputs, years: object) -> DataFrame:
        return self.facts(inputs, years).select(*FACT_COLUMNS)


def _get_series_start_years(settings: Settings) -> dict[str, int]:
    """Return series start years: except for population, the earliest a published metric can need."""
    start_year = max(
        settings.county_series_from, min(settings.base_year, settings.employment_from)
    )
    return measures.get_county_series_start_years(
        replace(settings, county_series_from=start_year)
    )


def _make_unpivot_reader(
    reader: Callable[..., DataFrame], *columns: str
) -> Callable[..., DataFrame]:
    return lambda inputs, years: unpivot_to_facts(
        reader(inputs, years), "fips", columns
    )


FACT_SOURCES = {
    "series": FactSource(
        ("series_observations", "counties", "county_abbreviations"),
        _get_series_start_years,
        measures.county_series,
    ),
    "survey": FactSource(
        ("survey_estimates",),
        lambda settings: settings.survey_years,
        _make_unpivot_reader(measures.schooling, *measures.EDUCATION_TOTALS),
    ),
    "employment": FactSource(
        ("area_employment",),
        lambda settings: settings.employment_years,
        _make_unpivot_reader(measures.total_employment, "annual_avg_emplvl"),
    ),
    "gdp": FactSource(
        ("regional_accounts",),
        lambda settings: settings.gdp_years,
        _make_unpivot_reader(measures.area_gdp, "gdp"),
    ),
}


def county_facts(inputs: Inputs, settings: Settings) -> DataFrame:
    """Union the facts of all sources directly from the inputs, including non-county areas."""
    return union_by_name(
        source.read(inputs, settings) for source in FACT_SOURCES.values()
    )


def store_county_facts(
    inputs: Inputs, output_dir: str, settings: Settings
) -> DataFrame:
    """Refresh changed sources in the bucketed copy of :func:`county_facts` and return it."""
    table = BucketedTable(
        inputs.spark, f"{output_dir}/county_facts", "fips", _choose_bucket_count(inputs)
    )

    def refresh_source(name: str, source: FactSource) -> None:
        files = inputs.fingerprint(source.tables)
        years = source.years(settings)
        stored_fingerprint = table.stamps().get(name)
        fingerprint = _make_fingerprint(files, years)
        if stored_fingerprint != fingerprint:
            observer = ConflictObserver()
            new_years = _get_incremental_years(stored_fingerprint, files, years)
            facts = source.read_years(inputs.watched_by(observer), new_years or years)
            write = table.extend_part if new_years else table.replace_part
            write(name, facts, fingerprint, observer.verify)

    run_concurrently(
        inputs.spark,
        {
            name: partial(refresh_source, name, source)
            for name, source in FACT_SOURCES.items()
        },
    )
    return table.read()


def _make_fingerprint(files: str, years: object) -> str:
    return f"{files} {years}"


def _get_incremental_years(
    stored_fingerprint: str | None, files: str, years: object
) -> range | None:
    """Return the years to append if all earlier ones were stored from the same files, else None."""
    if not isinstance(years, range):
        return None
    suffixes = (
        years[n:]
        for n in range(1, len(years))
        if stored_fingerprint == _make_fingerprint(files, years[:n])
    )
    return next(suffixes, None)


def _choose_bucket_count(inputs: Inputs) -> int:
    """Return a power-of-two bucket count, so a growing county list rarely forces a full rewrite."""
    n_counties = inputs["counties"].count()
    n_partitions = int(inputs.spark.conf.get("spark.sql.shuffle.partitions"))
    useful_parallelism = min(n_counties // _MIN_COUNTIES_PER_BUCKET, n_partitions)
    target_buckets = max(
        ceil(n_counties / MOST_COUNTIES_PER_BUCKET), useful_parallelism, 1
    )
    return min(1 << (target_buckets - 1).bit_length(), _MAX_BUCKETS)
