"""Margins of error (MOE) for the high-school attainment rate."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.arithmetic import safe_divide, sum_columns
from shirestats.functions.expressions import named_columns
from shirestats.plans.shared.measures import schooling
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import ADULT_VARIABLES, GRADUATE_VARIABLES
from shirestats.sources.inputs import Inputs


def attainment_margins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the high-school attainment rate and its MOE for each area with complete estimates.

    The MOE of a sum is the root sum of squares of its components' MOEs, with nulls treated as 0.
    The rate uses the standard formula for a proportion, falling back to the more conservative
    ratio formula when the value under the square root is negative.
    """
    intermediate_cols = named_columns(
        share=safe_divide("total_hsg", "total_18up_pop"),
        graduates_sq=_sum_squared_moe_expr(GRADUATE_VARIABLES),
        adults_sq=_sum_squared_moe_expr(ADULT_VARIABLES),
    )
    proportion_radicand = "graduates_sq - share * share * adults_sq"
    ratio_radicand = "graduates_sq + share * share * adults_sq"
    moe_numerator = (
        f"sqrt(IF({proportion_radicand} < 0, {ratio_radicand}, {proportion_radicand}))"
    )
    return (
        schooling(Inputs(spark, data_dir), settings.survey_years, margins=True)
        .where("total_hsg IS NOT NULL AND total_18up_pop > 0")
        .select("*", *intermediate_cols)
        .selectExpr(
            "fips AS geoid",
            "date",
            "100D * share AS hsg_rate",
            "sqrt(graduates_sq) AS total_hsg_moe",
            "sqrt(adults_sq) AS total_18up_moe",
            f"{safe_divide('100D', 'total_18up_pop')} * {moe_numerator} AS hsg_rate_moe",
        )
    )


def _sum_squared_moe_expr(aliases: Iterable[str]) -> str:
    return sum_columns(f"coalesce({alias}_moe * {alias}_moe, 0D)" for alias in aliases)
