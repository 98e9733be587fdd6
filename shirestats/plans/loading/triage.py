"""Validate saved responses before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns
from shirestats.operators.joins import salted_join, used_salts_bitmask
from shirestats.sources.inputs import Inputs
from shirestats.sources.responses import VERDICT_OK, with_verdict
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir


def response_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a verdict to every saved response and quarantine invalid ones with their payload.

    ``needs_refetch`` is true if no attempt at the same request succeeded.
    """
    classified_df = with_verdict(
        Inputs(spark, data_dir)["saved_responses"]
    ).withColumns(
        {
            "payload": F.expr(f"CASE WHEN verdict <> '{VERDICT_OK}' THEN payload END"),
            "outcome": F.expr(
                f"IF(verdict = '{VERDICT_OK}', 'accepted', 'quarantined')"
            ),
        }
    )
    stored_df = _get_triage_table(
        spark, resolve_output_dir(spark, output_dir)
    ).overwrite(classified_df)
    verdicts_df = stored_df.select("response_id", "feed", "request_path", "verdict")
    failed_requests_df = (
        verdicts_df.groupBy("request_path")
        .agg(
            *named_columns(
                never_ok=f"every(verdict <> '{VERDICT_OK}')",
                salts=used_salts_bitmask(["response_id"]),
            )
        )
        .where("never_ok")
    )
    flagged_df = salted_join(
        verdicts_df, failed_requests_df, ["request_path"], ["response_id"], used="salts"
    )
    return flagged_df.select(
        *verdicts_df.columns, *named_columns(needs_refetch="never_ok IS NOT NULL")
    )


def read_triage_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses quarantined by the last :func:`response_triage`, with payload and verdict."""
    return (
        _get_triage_table(spark, output_dir)
        .read()
        .where("outcome = 'quarantined'")
        .drop("outcome")
    )


def _get_triage_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/response_triage", partition_by=["outcome"])
