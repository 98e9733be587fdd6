"""Consistency checks across the measures of each county and year."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.arithmetic import sum_columns, thousands_to_persons
from shirestats.functions.dates import is_year_start
from shirestats.functions.expressions import literal, named_columns, rows_of
from shirestats.operators.panels import union_by_name
from shirestats.plans.loading.feeds import (
    EMPLOYMENT_FEED,
    EDUCATION_FEED,
    SERIES_FEED,
    Feed,
)
from shirestats.plans.shared.geography import (
    build_county_series_ids,
    filter_listed_counties,
)
from shirestats.session import run_concurrently
from shirestats.sources import codes
from shirestats.sources.inputs import Inputs
from shirestats.storage.workspace import resolve_output_dir

_EXCEEDS_TEMPLATE = "{part} > {whole}"
# Components and totals are rounded independently, so allow a tolerance of 1.
_DIFFERS_TEMPLATE = "abs({part} - {whole}) > 1"


def county_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rule violations each county and year would have after merging the downloads.

    A component must not exceed its total (``unemployed``, ``labour_force``, ``poverty``,
    ``graduates``), and a breakdown must sum to its total (``young_adults``, ``older_adults``,
    ``ownership``). Rules with a missing term are skipped. Stored values are not modified.
    """
    inputs = Inputs(spark, data_dir)
    feed_filters = {
        SERIES_FEED.name: (SERIES_FEED, is_year_start("obs_date")),
        EDUCATION_FEED.name: (EDUCATION_FEED, r"data_year RLIKE r'\A[0-9]{4}\z'"),
        EMPLOYMENT_FEED.name: (
            EMPLOYMENT_FEED,
            f"industry_code = {literal(codes.ALL_INDUSTRIES)}",
        ),
    }
    merge_tasks = {
        name: partial(_get_latest_amounts, inputs, *args)
        for name, args in feed_filters.items()
    }
    series, survey, employment = run_concurrently(spark, merge_tasks).values()
    violations = [
        _check_series_rules(series, inputs),
        _check_survey_rules(survey),
        _check_employment_rules(employment),
    ]
    return filter_listed_counties(union_by_name(violations), inputs)


def _get_latest_amounts(inputs: Inputs, feed: Feed, condition: str) -> DataFrame:
    """Return the latest ``amount`` per key across downloads and the load log; ties go to the log."""
    parsed = feed.load(
        inputs["saved_responses"], resolve_output_dir(inputs.spark, None)
    )
    columns = *feed.key, f"CAST({feed.values[0]} AS DOUBLE) AS amount"
    recency_expr = (
        "2 * timestampdiff(MICROSECOND, TIMESTAMP_NTZ '2000-01-01', fetched_at)"
    )
    fetches = [
        feed.winners(parsed.where(condition)).selectExpr(
            *columns, f"{recency_expr} AS standing"
        ),
        inputs[feed.replaces]
        .where(condition)
        .selectExpr(*columns, f"{recency_expr} + 1 AS standing"),
    ]
    return (
        union_by_name(fetches)
        .groupBy(*feed.key)
        .agg(*named_columns(amount="max_by(amount, standing)"))
    )


def _check_series_rules(series: DataFrame, inputs: Inputs) -> DataFrame:
    facts = series.join(
        build_county_series_ids(inputs, codes.COUNTY_SERIES_TEMPLATES), "series_id"
    )
    population_expr = (
        f"CAST({thousands_to_persons(_term_amount_expr('population'))} AS DOUBLE)"
    )
    return _find_rule_violations(
        facts.selectExpr(
            "fips", "year(obs_date) AS data_year", "measure AS term", "amount"
        ),
        unemployed=(
            _term_amount_expr("num_unemployed"),
            _term_amount_expr("clf"),
            _EXCEEDS_TEMPLATE,
        ),
        labour_force=(_term_amount_expr("clf"), population_expr, _EXCEEDS_TEMPLATE),
        poverty=(_term_amount_expr("ppl_pov"), population_expr, _EXCEEDS_TEMPLATE),
    )


def _check_survey_rules(survey: DataFrame) -> DataFrame:
    def sum_variables(numbers: Iterable[int]) -> str:
        return sum_columns(
            _term_amount_expr(codes.EDUCATION_CODE_TEMPLATE.format(number))
            for number in numbers
        )

    key_columns = named_columns(
        fips="geoid", data_year="try_cast(data_year AS INT)", term="variable_code"
    )
    return _find_rule_violations(
        survey.select(*key_columns, "amount"),
        graduates=(
            sum_variables([*range(3, 6), *range(9, 14)]),
            sum_variables([1, 6]),
            _EXCEEDS_TEMPLATE,
        ),
        young_adults=(
            sum_variables(range(2, 6)),
            sum_variables([1]),
            _DIFFERS_TEMPLATE,
        ),
        older_adults=(
            sum_variables(range(7, 14)),
            sum_variables([6]),
            _DIFFERS_TEMPLATE,
        ),
    )


def _check_employment_rules(employment: DataFrame) -> DataFrame:
    ownership_sum = sum_columns(
        map(_term_amount_expr, (codes.PUBLIC_OWNERSHIP, codes.PRIVATE_OWNERSHIP))
    )
    return _find_rule_violations(
        employment.selectExpr(
            "area_fips AS fips", "data_year", "own_code AS term", "amount"
        ),
        ownership=(
            ownership_sum,
            _term_amount_expr(codes.ALL_OWNERSHIPS),
            _DIFFERS_TEMPLATE,
        ),
    )


def _term_amount_expr(name: str | int) -> str:
    return f"max(amount) FILTER (WHERE term = {literal(name)})"


def _find_rule_violations(facts: DataFrame, **rules: tuple[str, str, str]) -> DataFrame:
    """Return violations per county-year. Each rule is (part aggregate, total aggregate, violation template)."""
    results_expr = rows_of(
        {
            "rule_name": literal(name),
            "part_value": part,
            "whole_value": whole,
            "broken": template.format(part=part, whole=whole),
        }
        for name, (part, whole, template) in rules.items()
    )
    aggregated = facts.groupBy("fips", "data_year").agg(
        *named_columns(outcomes=results_expr)
    )
    rule_results = aggregated.selectExpr("fips", "data_year", "inline(outcomes)")
    return rule_results.where("broken").drop("broken")
