"""Input overrides stored in an output directory: merged downloads and name corrections.

Every job that publishes to the directory applies both, so no job reverts another's changes.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.plans.loading.current import FeedSnapshot, load_feed_snapshots
from shirestats.session import run_concurrently
from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import LOAD_LOGS
from shirestats.storage.serving import ServingLayer
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir


def recover_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Resolve the output directory and recover from any interrupted serving layer swap."""
    output_dir = resolve_output_dir(spark, output_dir)
    ServingLayer(spark, output_dir).restore()
    return output_dir


def apply_overrides(inputs: Inputs, tables: Collection[str], output_dir: str) -> Inputs:
    """Apply the corrections and the snapshots of ``tables`` in ``output_dir`` to the inputs."""
    return with_corrections(with_feed_snapshots(inputs, tables, output_dir), output_dir)


def apply_history_overrides(
    inputs: Inputs, tables: Collection[str], output_dir: str
) -> Inputs:
    """Like :func:`apply_overrides`, but append merged downloads to the logs, for jobs with a cutoff."""
    for table, snapshot in _load_up_to_date_snapshots(
        inputs, tables, output_dir
    ).items():
        override = snapshot.stand_in()
        downloads_df = (
            override.read()
            .where("response_id IS NOT NULL")
            .drop("logged_at", "response_id")
        )
        union_downloads = partial(downloads_df.unionByName, allowMissingColumns=True)
        inputs = inputs.deriving(
            table, union_downloads, override.stamp, has_downloads=True
        )
    return with_corrections(inputs, output_dir)


def filter_fetches(inputs: Inputs, condition: str) -> Inputs:
    """Return the inputs with every load log filtered by a condition on ``fetched_at``."""
    return inputs.where(**{log.table: condition for log in LOAD_LOGS})


def with_feed_snapshots(
    inputs: Inputs, tables: Collection[str], output_dir: str
) -> Inputs:
    """Return the inputs with load logs replaced by their snapshots in ``output_dir``, if any."""
    snapshots = _load_up_to_date_snapshots(inputs, tables, output_dir)
    return inputs.with_stand_ins(
        {table: snapshot.stand_in() for table, snapshot in snapshots.items()}
    )


def get_applied_corrections_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of corrected district list entries, with ``old_name`` and ``new_name``."""
    return Table(spark, f"{output_dir}/corrections/applied")


def with_corrections(inputs: Inputs, output_dir: str) -> Inputs:
    """Apply the stored name corrections. A correction expires once its source entry is edited."""
    table = get_applied_corrections_table(inputs.spark, output_dir)
    if not table.exists():
        return inputs
    join_keys = ["entry_id", "state_abbr", "county_name"]
    corrections_df = (
        table.read()
        .withColumnRenamed("old_name", "county_name")
        .select(*join_keys, "new_name")
    )

    def correct_county_names(members_df: DataFrame) -> DataFrame:
        corrected_name = F.coalesce("new_name", "county_name")
        corrected_df = members_df.join(corrections_df, join_keys, "left").withColumn(
            "county_name", corrected_name
        )
        return corrected_df.select(*members_df.columns)

    return inputs.deriving(
        "district_members", correct_county_names, f"corrected {table.current().stamp}"
    )


def _load_up_to_date_snapshots(
    inputs: Inputs, tables: Collection[str], output_dir: str
) -> dict[str, FeedSnapshot]:
    snapshots = load_feed_snapshots(inputs.spark, tables, output_dir)
    run_concurrently(
        inputs.spark,
        {
            table: partial(snapshot.take_in_log, inputs)
            for table, snapshot in snapshots.items()
        },
    )
    return snapshots
