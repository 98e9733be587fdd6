"""Configuration of the year ranges that a run reads and publishes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Year ranges of the sources and the first published year.

    Sources are read from before ``publish_from`` because a change metric needs its base year:
    filtering the history first would leave the first published changes null.

    Attributes:
        publish_from: first year of the published tables.
        last_year: last year of education, employment and GDP data. Series have no upper bound.
        history_from: first year of population, state and national series.
        county_series_from: first year of county income, labour and poverty series.
        survey_from: first year of education estimates.
        employment_from: first year of employment levels.
        gdp_from: first year of GDP.
    """

    publish_from: int = 2017
    last_year: int = 2023
    history_from: int = 2000
    county_series_from: int = 2010
    survey_from: int = 2015
    employment_from: int = 2014
    gdp_from: int = 2017

    def __post_init__(self) -> None:
        for name in ("publish_from", "survey_from", "employment_from", "gdp_from"):
            if getattr(self, name) > self.last_year:
                raise ValueError(
                    f"{name} must not be later than last_year ({self.last_year})"
                )

    @property
    def base_year(self) -> int:
        """The baseline year for the first published year-over-year change."""
        return self.publish_from - 1

    @property
    def county_base_year(self) -> int:
        """The first year of county series that a published year-over-year change can depend on."""
        return max(self.base_year, self.county_series_from)

    @property
    def first_series_year(self) -> int:
        """The earliest year read for any series."""
        return min(self.history_from, self.county_series_from)

    @property
    def published_years(self) -> range:
        return range(self.publish_from, self.last_year + 1)

    @property
    def survey_years(self) -> range:
        return range(self.survey_from, self.last_year + 1)

    @property
    def employment_years(self) -> range:
        return range(self.employment_from, self.last_year + 1)

    @property
    def gdp_years(self) -> range:
        return range(self.gdp_from, self.last_year + 1)


DEFAULT_SETTINGS = Settings()
# Population series have enough history to publish their changes from an earlier year.
DEFAULT_POPULATION_SETTINGS = Settings(publish_from=2010)
