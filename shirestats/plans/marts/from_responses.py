"""Build the marts directly from raw downloads.

Each required feed is parsed into a persisted table, and invalid records are quarantined. Later runs
parse only new responses, then build the mart exactly as they would from the load logs.
"""

from pyspark.sql import DataFrame, SparkSession

from shirestats.plans.loading.feeds import with_parsed_responses
from shirestats.plans.marts.amendments import recover_output_dir, with_corrections
from shirestats.plans.marts.catalog import MARTS
from shirestats.plans.marts.mart import Mart
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs


def county_mart_from_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the county mart using only saved responses and the district lists."""
    return _publish_from_responses(
        MARTS["county"], Inputs(spark, data_dir), output_dir, settings
    )


def state_mart_from_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the state mart using only saved responses and the state list."""
    return _publish_from_responses(
        MARTS["state"], Inputs(spark, data_dir), output_dir, settings
    )


def national_mart_from_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the national mart using only saved responses."""
    return _publish_from_responses(
        MARTS["national"], Inputs(spark, data_dir), output_dir, settings
    )


def _publish_from_responses(
    mart: Mart, inputs: Inputs, output_dir: str | None, settings: Settings
) -> DataFrame:
    output_dir = recover_output_dir(inputs.spark, output_dir)
    parsed_inputs = with_parsed_responses(inputs, mart.tables, output_dir, settings)
    return mart.direct().publish(
        with_corrections(parsed_inputs, output_dir), output_dir, settings
    )
