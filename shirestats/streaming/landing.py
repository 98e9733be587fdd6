"""Helpers for incrementally ingesting input tables with the file stream source."""

import hashlib
import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import SCHEMAS
from shirestats.storage.files import Folder, escape_glob
from shirestats.storage.tables import Table

CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_MAX_ROWS_PER_FILE = 500_000
# By default, Spark ignores new files whose modification time is more than a week old.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**options)
        .parquet(escape_glob(path))
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    base_dir: str,
    source_paths: Iterable[str],
    **trigger_options,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. A restart with the same paths resumes from its checkpoint."""
    checkpoint_id = hashlib.sha256("\n".join(source_paths).encode()).hexdigest()[:16]
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{base_dir}/progress/{checkpoint_id}")
        .trigger(**(trigger_options or {"processingTime": "1 minute"}))
        .start()
    )


def await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backlog(inputs: Inputs, table: str, copy_to: str) -> tuple[str, int]:
    """Return a table's stream source directory and the files per micro-batch for a backfill.

    A directory is streamed in place. Spark cannot stream a single file, so it is first split into
    several files in a staging directory, which is reused until the source file is replaced.
    """
    path = inputs.path(table)
    if Folder(inputs.spark, path).is_file(""):
        staging_table = Table(inputs.spark, copy_to)
        fingerprint = inputs.fingerprint([table])
        if not staging_table.was_built_from(fingerprint):
            input_df = inputs.reopened()[table]
            rows_per_file = min(
                math.ceil(input_df.count() / CATCH_UP_BATCHES), _MAX_ROWS_PER_FILE
            )
            staging_table.overwrite(
                input_df, fingerprint, maxRecordsPerFile=rows_per_file
            )
        path = staging_table.location()
        source_df = staging_table.read()
    else:
        source_df = inputs.reopened()[table]
    files_per_batch = math.ceil(len(source_df.inputFiles()) / CATCH_UP_BATCHES)
    return path, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
