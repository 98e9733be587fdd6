"""Indicator definitions shared by the single-indicator jobs and the county table.

In column names, ``co_`` stands for the county and ``add_`` for its area development district.
District rates are computed from summed counts, not by averaging county rates. Rate changes are
relative and use the rounded rates, so readers can reproduce them from the published table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from shirestats.functions.arithmetic import percent, strict_mean, strict_sum
from shirestats.functions.expressions import named_columns
from shirestats.operators.changes import (
    FIVE_YEAR_LAG,
    TEN_YEAR_LAG,
    Change,
    with_changes,
)
from shirestats.plans.shared.geography import DISTRICT_KEYS


@dataclass(frozen=True)
class Indicator:
    """Column definitions for one indicator at one geographic level.

    Attributes:
        change: Specification of the indicator's change over time.
        levels: SQL expressions by output column name: row-level for counties, aggregates for
            districts.
    """

    change: Change
    levels: Mapping[str, str] = field(default_factory=dict)

    def among(self, condition: str) -> "Indicator":
        """Return a copy whose change is computed only over rows matching ``condition``."""
        return replace(self, change=self.change.among(condition))


COUNTY_GDP = Indicator(
    Change("county_gdp_growth", of="county_gdp_level", base="county_gdp_lag")
)
COUNTY_EDUCATION = Indicator(
    Change("co_hsg_chg", of="co_hsg"),
    {"co_hsg": percent("total_hsg", "total_18up_pop")},
)
COUNTY_INCOME = Indicator(Change("co_hhi_chg", of="household_income"))
COUNTY_POVERTY = Indicator(
    Change("co_pov_chg", of="co_percent_in_pov"),
    {"co_percent_in_pov": percent("ppl_pov", "county_population")},
)
COUNTY_UNEMPLOYMENT = Indicator(
    Change("co_ur_chg", of="co_unemployment_rate"),
    {"co_unemployment_rate": percent("num_unemployed", "clf")},
)
COUNTY_EMPLOYMENT = Indicator(
    Change(
        "county_emp_5_yr_rounded",
        "annual_avg_emplvl",
        FIVE_YEAR_LAG,
        base="county_emp_lag_5yr",
    )
)
COUNTY_POPULATION = Indicator(
    Change(
        "county_pop_change_10_yr_rounded",
        "county_population",
        TEN_YEAR_LAG,
        base="county_pop_lag_10yr",
    )
)

DISTRICT_GDP = Indicator(
    Change("add_gdp_chg", of="add_gdp_level"),
    {"add_gdp_level": strict_sum("county_gdp_level")},
)
DISTRICT_EDUCATION = Indicator(
    Change("add_hsg_chg", of="add_hsg"),
    {
        "add_total_hsg": strict_sum("total_hsg"),
        "add_total_18up": strict_sum("total_18up_pop"),
        "add_hsg": percent(strict_sum("total_hsg"), strict_sum("total_18up_pop")),
    },
)
DISTRICT_INCOME = Indicator(
    Change("add_hhi_chg", of="add_hhi"),
    {"add_hhi": f"rint({strict_mean('household_income')})"},
)
DISTRICT_POVERTY = Indicator(
    Change("add_pov_chg", of="add_percent_in_pov"),
    {
        "add_percent_in_pov": percent(
            strict_sum("ppl_pov"), strict_sum("county_population")
        )
    },
)
DISTRICT_UNEMPLOYMENT = Indicator(
    Change("add_ur_chg", of="add_ur"),
    {"add_ur": percent(strict_sum("num_unemployed"), strict_sum("clf"))},
)
DISTRICT_EMPLOYMENT = Indicator(
    Change("add_emp_chg_5_yr", "add_emp_lvl", FIVE_YEAR_LAG),
    {"add_emp_lvl": strict_sum("annual_avg_emplvl")},
)
DISTRICT_POPULATION = Indicator(
    Change("add_pop_change_10_yr_rounded", "add_pop", TEN_YEAR_LAG),
    {"add_pop": strict_sum("county_population")},
)


def with_county_indicators(
    panel_df: DataFrame, indicators: Sequence[Indicator]
) -> DataFrame:
    """Add the indicators' rates and changes to a panel with one row per ``fips`` and ``date``."""
    rates_df = panel_df.select("*", *named_columns(**_levels(indicators)))
    return with_changes(
        rates_df, ["fips"], [indicator.change for indicator in indicators]
    )


def aggregate_district_indicators(
    county_df: DataFrame, indicators: Sequence[Indicator]
) -> DataFrame:
    """Aggregate county rows to one row per district and date, with ``n_counties``.

    Changes are computed after aggregation, because a lag over a district's county rows would
    return a different county's value. Partial aggregation reduces even large districts before
    the shuffle.
    """
    totals_df = county_df.groupBy(*DISTRICT_KEYS, "date").agg(
        *named_columns(n_counties="count(1)", **_levels(indicators))
    )
    return with_changes(
        totals_df, DISTRICT_KEYS, [indicator.change for indicator in indicators]
    )


def _levels(indicators: Sequence[Indicator]) -> dict[str, str]:
    return {
        name: expr
        for indicator in indicators
        for name, expr in indicator.levels.items()
    }
