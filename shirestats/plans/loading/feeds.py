"""Parse each feed of saved responses into a stored table and a quarantine."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shirestats.operators.figures import deduplicate_parsed_rows
from shirestats.session import run_concurrently
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources import parsers, schemas
from shirestats.sources.inputs import Inputs, InputOverride
from shirestats.sources.ledger import ParsedResponseCache
from shirestats.storage.workspace import resolve_output_dir

Parser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A raw response format and the input table that its parsed rows can replace.

    Attributes:
        name: the value of the ``feed`` column in its responses.
        parse: the parser for its responses.
        replaces: the name of the input table it can replace.
        key: the key columns of that table.
        values: the value columns, used to break ties between rows of the same response.
        partition_by: the partition columns of the stored table.
        variant: a text description of the parser settings.
    """

    name: str
    parse: Parser
    replaces: str
    key: Sequence[str]
    values: Sequence[str]
    partition_by: Sequence[str] = ()
    variant: str = "as usual"

    @classmethod
    def of_log(
        cls,
        name: str,
        parse: Parser,
        log: schemas.LoadLog,
        *extra_value_columns: str,
        partition_by: Sequence[str] = (),
    ) -> "Feed":
        return cls(
            name,
            parse,
            log.table,
            log.figure,
            [log.value, *extra_value_columns],
            partition_by,
        )

    @property
    def log(self) -> schemas.LoadLog | None:
        """The load log of a fact feed, or None for other feeds."""
        return next(
            (log for log in schemas.LOAD_LOGS if log.table == self.replaces), None
        )

    def for_years_of(self, settings: Settings) -> "Feed":
        """Return the feed set to parse from the configured first year. Only affects the series feed."""
        first_year = settings.first_series_year
        if (
            self.log != schemas.SERIES_LOG
            or first_year == DEFAULT_SETTINGS.first_series_year
        ):
            return self
        return replace(
            self,
            parse=partial(self.parse, first_year=first_year),
            variant=f"from {first_year}",
        )

    def table(self, spark: SparkSession, output_dir: str) -> ParsedResponseCache:
        path = f"{output_dir}/parsed/{self.name}"
        return ParsedResponseCache(
            spark, path, self.name, self.parse, self.variant, self.partition_by
        )

    def load(self, responses: DataFrame, output_dir: str) -> DataFrame:
        """Parse and store the responses, then read back the valid rows.

        Responses already cached in ``output_dir`` by an earlier run are not parsed again.
        """
        cache = self.table(responses.sparkSession, output_dir)
        cache.mirror(responses)
        return cache.read()

    def quarantine(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the quarantined responses and records with their rejection reasons."""
        return self.table(spark, output_dir).quarantine()

    def winners(self, parsed_df: DataFrame) -> DataFrame:
        """Deduplicate parsed rows to one row per key."""
        return deduplicate_parsed_rows(parsed_df, self.key, self.values)


SERIES_FEED = Feed.of_log("series", parsers.parse_series, schemas.SERIES_LOG)
EMPLOYMENT_FEED = Feed.of_log(
    "employment",
    parsers.parse_employment,
    schemas.EMPLOYMENT_LOG,
    partition_by=["data_year"],
)
EDUCATION_FEED = Feed.of_log(
    "survey", parsers.parse_schooling, schemas.EDUCATION_LOG, "moe"
)
REGIONAL_FEED = Feed.of_log(
    "regional", parsers.parse_regional_accounts, schemas.REGIONAL_LOG, "unit_mult"
)
NATIONAL_FEED = Feed.of_log(
    "national", parsers.parse_national_accounts, schemas.NATIONAL_LOG, "unit_mult"
)
COUNTY_LIST_FEED = Feed(
    "county_list",
    parsers.parse_county_list,
    replaces="counties",
    key=["fips"],
    values=["county_name", "state_abbr"],
)
ABBREVIATIONS_FEED = Feed(
    "abbreviations",
    parsers.parse_abbreviations,
    replaces="county_abbreviations",
    key=["state_abbr", "county_name"],
    values=["abbreviation"],
)
FACT_FEEDS = (
    SERIES_FEED,
    EMPLOYMENT_FEED,
    EDUCATION_FEED,
    REGIONAL_FEED,
    NATIONAL_FEED,
)
FEEDS = (*FACT_FEEDS, COUNTY_LIST_FEED, ABBREVIATIONS_FEED)


def with_parsed_responses(
    inputs: Inputs,
    tables: Iterable[str],
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Inputs:
    """Return inputs in which each of ``tables`` that has a feed comes from the saved responses."""
    responses = inputs.reopened()["saved_responses"]

    def build_override(feed: Feed) -> InputOverride:
        parsed_df = feed.for_years_of(settings).load(responses, output_dir)
        latest_df = feed.winners(parsed_df).drop(
            "response_id", *([] if feed.log else ["fetched_at"])
        )
        return InputOverride(lambda: latest_df, has_downloads=True, is_settled=True)

    tasks = {
        feed.replaces: partial(build_override, feed)
        for feed in FEEDS
        if feed.replaces in tables
    }
    return inputs.with_stand_ins(run_concurrently(inputs.spark, tasks))


def read_series_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store saved time-series JSON as typed, long-format observations."""
    return _load_feed(SERIES_FEED, spark, data_dir, output_dir)


def read_employment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved employment CSV files and store the typed rows partitioned by year."""
    return _load_feed(EMPLOYMENT_FEED, spark, data_dir, output_dir)


def read_survey_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store saved education JSON as long-format estimates and margins of error by alias."""
    return _load_feed(EDUCATION_FEED, spark, data_dir, output_dir)


def read_regional_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store saved county and state accounts as typed, long-format rows."""
    return _load_feed(REGIONAL_FEED, spark, data_dir, output_dir)


def read_national_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store saved national accounts as typed, long-format rows by table and line."""
    return _load_feed(NATIONAL_FEED, spark, data_dir, output_dir)


def read_county_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store the saved tab-separated county lists."""
    return _load_feed(COUNTY_LIST_FEED, spark, data_dir, output_dir)


def read_abbreviation_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store the saved whitespace-separated tables of county abbreviations."""
    return _load_feed(ABBREVIATIONS_FEED, spark, data_dir, output_dir)


def _load_feed(
    feed: Feed, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return feed.load(
        Inputs(spark, data_dir)["saved_responses"],
        resolve_output_dir(spark, output_dir),
    )
