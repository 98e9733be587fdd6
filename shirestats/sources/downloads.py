"""Ingest a folder of downloaded files as saved responses."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import literal, named_columns
from shirestats.sources.inputs import InputError, Inputs
from shirestats.storage.files import Folder, scan_files

_REQUEST_PATH_PATTERN = r"([^/=]+(?:/[^/=]+=[^/]*)*)/[^/]+\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``saved_responses`` row per file at ``<folder>/<feed>/<name>=<value>/.../<file>``.

    Each file is treated as a successful response fetched at its modification time. Its id is a hash
    of its path and that time, so ids are stable across reads. Zero-byte files are skipped, which
    leaves their requests pending.
    """
    text = "make_valid_utf8(CAST(content AS STRING))"
    payload = f"regexp_replace({text}, {literal(_BYTE_ORDER_MARK)}, '')"
    return _scan_files_with_metadata(spark, folder, payload=payload)


def list_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """List the same files as :func:`read_downloads` without reading their contents.

    Instead of a payload, each row has a ``source`` column with the path relative to the folder.
    """
    relative_path_start = len(Folder(spark, folder).qualified().rstrip("/")) + 2
    return _scan_files_with_metadata(
        spark, folder, source=f"substr(path, {relative_path_start})"
    )


def file_metadata_exprs(path_col: str, modified_at_col: str) -> dict[str, str]:
    """Build SQL expressions for a response id and fetch time (UTC) from file metadata alone."""
    since_epoch = f"INTERVAL 1 MICROSECOND * unix_micros({modified_at_col})"
    return {
        "response_id": f"xxhash64({path_col}, {modified_at_col})",
        "fetched_at": f"TIMESTAMP_NTZ'1970-01-01' + {since_epoch}",
    }


def import_downloads(inputs: Inputs, downloads_dir: str) -> int:
    """Append files not yet in ``saved_responses`` to that table and return the number added.

    A new table is partitioned by feed, so that each parser scans only its own feed.
    """
    spark = inputs.spark
    path = inputs.path("saved_responses")
    table_dir = Folder(spark, path)
    if table_dir.is_file(""):
        raise InputError(
            f"{path} is a single file; responses can only be added to a folder"
        )
    table_dir.make("")
    partition_by_feed = all(
        name.startswith(("feed=", "_", ".")) for name in table_dir.names()
    )

    existing_df = inputs.reopened()["saved_responses"]
    n_existing = existing_df.count()
    new_df = read_downloads(spark, downloads_dir).join(
        existing_df, "response_id", "left_anti"
    )
    new_df.write.parquet(
        path, mode="append", partitionBy=["feed"] if partition_by_feed else []
    )
    return inputs.reopened()["saved_responses"].count() - n_existing


def _scan_files_with_metadata(
    spark: SparkSession, folder: str, **extra_columns: str
) -> DataFrame:
    request_path = f"regexp_extract(path, {literal(_REQUEST_PATH_PATTERN)}, 1)"
    metadata_exprs = file_metadata_exprs("path", "modificationTime")
    return scan_files(spark, [folder]).select(
        *named_columns(
            response_id=metadata_exprs["response_id"],
            feed=f"substring_index({request_path}, '/', 1)",
            request_path=request_path,
            fetched_at=metadata_exprs["fetched_at"],
            http_status="200",
            **extra_columns,
        )
    )
