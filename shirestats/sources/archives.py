"""Archives of raw downloads, partitioned so that each scan reads only the files it needs.

Each file stores one unmodified payload and is named ``<fetch time>_<response id>``. Files with
other names may be added manually; their modification time is used as the fetch time. Scans return
the same output as the parsers for the same payloads, with valid and invalid rows in one DataFrame.
"""

from codecs import BOM_UTF8
from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.expressions import literal, named_columns, is_in
from shirestats.functions.text import extract_partition_value
from shirestats.operators.lookups import lookup
from shirestats.sources import parsers
from shirestats.sources.downloads import file_metadata_exprs, list_downloads
from shirestats.sources.responses import parse_text_records, select_rejected_responses
from shirestats.storage.files import Folder, escape_glob
from shirestats.storage.raw_files import copy_files, read_files, write_files
from shirestats.storage.workspace import checkpoint

NUM_SERIES_SHARDS = 64
# Maximum number of series folders passed to Spark's reader. Above this, executors list the files.
MAX_NAMED_FOLDERS = 32
_FOLDERS_PER_TASK = 50_000
_FILE_STEM_EXPR = "concat(translate(string(fetched_at), ' :', 'T-'), '_', response_id)"
_FILE_NAME_PATTERN = literal(
    r"\A(\d{4}-\d\d-\d\d)T(\d\d)-(\d\d)-([\d.]+)_(-?\d+)\..+\z"
)
_EMPLOYMENT_REQUEST_PATTERN = (
    r"\Aemployment/(year=\d{4}/qtr=[a-z0-9]+/industry=[0-9-]+)(?:/|\z)"
)
_EMPLOYMENT_PARTITION_PATH_EXPR = (
    f"regexp_extract(request_path, {literal(_EMPLOYMENT_REQUEST_PATTERN)}, 1)"
)
_SERIES_PARTITION_PATH_EXPR = "concat('shard=', shard, '/series=', series)"
# File extensions that Spark's text reader decompresses automatically.
_COMPRESSION_SUFFIX_PATTERN = literal(r"(\.gz|\.bz2)\z")
# File systems limit names to 255 bytes.
_MAX_PARTITION_VALUE_LENGTH = 200


class _Archive:
    FOLDERS: Sequence[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def _copy(
        self, files: DataFrame, downloads: str, partition_path_expr: str, extension: str
    ) -> None:
        """Copy downloaded files into the archive, naming them like imported responses."""
        compression_suffix = f"regexp_extract(source, {_COMPRESSION_SUFFIX_PATTERN}, 1)"
        target_path = f"concat({partition_path_expr}, '/', {_FILE_STEM_EXPR}, '{extension}', {compression_suffix})"
        copy_manifest = files.select("source", *named_columns(name=target_path))
        copy_files(
            copy_manifest, Folder(self.spark, downloads), self.folder, without=BOM_UTF8
        )

    def _require_folder(self) -> None:
        if not self.folder.exists(""):
            raise FileNotFoundError(f"there is no archive at {self.folder.path}")

    def _read_text(self, wanted: Iterable[str] | None, **options) -> DataFrame:
        """Read ``value``, partition columns and ``file`` metadata, listing only ``wanted`` folders."""
        self._require_folder()
        if wanted is None:
            partition_dirs = [
                name
                for name in self.folder.names()
                if name.startswith(f"{self.FOLDERS[0]}=")
            ]
        else:
            partition_dirs = filter(self.folder.exists, wanted)
        schema = ", ".join(f"{column} string" for column in ("value", *self.FOLDERS))
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        paths = [
            escape_glob(self.folder.locate(name)) for name in sorted(partition_dirs)
        ]
        # Without files there are no partition columns, and the text source rejects extra columns.
        text_df = reader.text(paths, **options) if paths else reader.parquet()
        return text_df.selectExpr("*", "_metadata AS file")


class EmploymentArchive(_Archive):
    """Archive of CSV files partitioned by ``year=/qtr=/industry=``."""

    FOLDERS = ("year", "qtr", "industry")

    def add(self, responses: DataFrame) -> DataFrame:
        """Archive the valid employment responses and return the rest as quarantine rows."""
        first_line = _strip_carriage_return(r"substring_index(payload, '\n', 1)")
        parsed_df = parsers.with_employment_layout(
            parse_text_records(responses, "employment"), first_line
        )
        path_error = f"CASE WHEN {_EMPLOYMENT_PARTITION_PATH_EXPR} = '' THEN 'bad_request_path' END"
        validated_df = parsed_df.withColumn(
            "reason", F.expr(f"coalesce(reason, {path_error})")
        )
        target_path = (
            f"concat({_EMPLOYMENT_PARTITION_PATH_EXPR}, '/', {_FILE_STEM_EXPR}, '.csv')"
        )
        files = validated_df.where("reason IS NULL").select(
            *named_columns(name=target_path, content="payload")
        )
        write_files(files, self.folder)
        return select_rejected_responses(validated_df)

    def add_files(self, downloads: str) -> DataFrame:
        """Copy employment files of any size from a download folder without parsing them.

        Returns quarantine rows for files whose path lacks a year, quarter or industry.
        """
        files = list_downloads(self.spark, downloads).where("feed = 'employment'")
        has_partition_path = f"{_EMPLOYMENT_PARTITION_PATH_EXPR} <> ''"
        self._copy(
            files.where(has_partition_path),
            downloads,
            _EMPLOYMENT_PARTITION_PATH_EXPR,
            ".csv",
        )
        return _to_quarantine_rows(files.where(f"NOT {has_partition_path}"))

    def scan(
        self,
        years: Iterable[int] | None = None,
        quarter: str | None = None,
        industry: str | None = None,
        columns: parsers.ColumnSpecs = parsers.EMPLOYMENT_COLUMNS,
    ) -> DataFrame:
        """Parse the requested files, keeping the partition columns. A None filter matches all.

        If years are given, partitions for other years, quarters and industries are pruned before
        listing. Files are read line by line, with large files split across tasks, and each line is
        joined to its file's column layout. As a result, lines have no ``position``, and any line
        identical to its file's header is skipped along with the header.
        """
        years = None if years is None else sorted({f"{year:04d}" for year in years})
        predicates = ["true" if years is None else is_in("year", years)]
        predicates += (
            [] if quarter is None else [f"qtr = {literal(str(quarter).lower())}"]
        )
        predicates += (
            [] if industry is None else [f"industry = {literal(str(industry))}"]
        )
        subpath = "" if quarter is None else f"/qtr={str(quarter).lower()}"
        subpath += (
            "" if quarter is None or industry is None else f"/industry={industry}"
        )
        partition_dirs = (
            None if years is None else [f"year={year}{subpath}" for year in years]
        )
        lines = (
            self._read_text(partition_dirs, lineSep="\n")
            .where(" AND ".join(predicates))
            .select(
                "*",
                *named_columns(
                    request_path="file.file_path",
                    record=_strip_carriage_return("value"),
                ),
            )
        )
        layouts = checkpoint(
            parsers.with_employment_layout(_extract_headers(lines), "heading", columns)
        )
        records = lines.select("request_path", "record", *self.FOLDERS)
        records_with_layout = lookup(
            records, layouts.where("reason IS NULL"), ["request_path"], ["record"]
        )
        rows = records_with_layout.where("record <> heading").unionByName(
            layouts.where("reason IS NOT NULL"), allowMissingColumns=True
        )
        null_cols = named_columns(position="int(NULL)", rejected="string(NULL)")
        return parsers.parse_employment_records(
            rows.select("*", *null_cols), columns, keep=self.FOLDERS
        )


class SeriesArchive(_Archive):
    """Archive of JSON files partitioned by ``shard=/series=``.

    The shard is the CRC-32 of the series id modulo 64, which lets tasks list the archive in
    parallel. In folder names the id is percent-encoded, with ``~`` in place of ``%``.
    """

    FOLDERS = ("shard", "series")

    def add(self, responses: DataFrame) -> DataFrame:
        """Archive every successfully fetched series payload without parsing it.

        Returns quarantine rows for errors that a scan cannot detect: failed requests, requests
        without a series id, and empty payloads (Spark skips zero-byte files).
        """
        reason = """CASE WHEN NOT http_status <=> 200 THEN 'http_error'
                         WHEN series_id IS NULL THEN 'bad_request_path'
                         WHEN coalesce(payload, '') = '' THEN 'empty' END"""
        series_df = responses.where("feed = 'series'").select(
            "*",
            *named_columns(
                series_id=extract_partition_value("request_path", "series_id")
            ),
        )
        target_path = (
            f"concat({_SERIES_PARTITION_PATH_EXPR}, '/', {_FILE_STEM_EXPR}, '.json')"
        )
        successful_df = _with_series_partition_columns(
            series_df.where("http_status = 200 AND series_id IS NOT NULL")
        )
        write_files(
            successful_df.select(*named_columns(name=target_path, content="payload")),
            self.folder,
        )
        return select_rejected_responses(
            series_df.select("*", *named_columns(reason=reason))
        )

    def add_files(self, downloads: str) -> DataFrame:
        """Copy series files from a download folder. Return quarantine rows for those with no id."""
        files = list_downloads(self.spark, downloads).where("feed = 'series'")
        files = files.select(
            "*",
            *named_columns(
                series_id=extract_partition_value("request_path", "series_id")
            ),
        )
        valid_files = _with_series_partition_columns(
            files.where("series_id IS NOT NULL")
        )
        self._copy(valid_files, downloads, _SERIES_PARTITION_PATH_EXPR, ".json")
        return _to_quarantine_rows(files.where("series_id IS NULL"))

    def scan(self, series_ids: DataFrame) -> DataFrame:
        """Parse the archived observations for the given ``series_id`` values, for all dates.

        Other series' partitions are pruned before listing. Files are read as text and passed to the
        payload parser, because Spark's JSON source would ignore content after the first value.
        """
        distinct_ids = checkpoint(series_ids.select("series_id").dropna().distinct())
        responses = self._files_of(distinct_ids).select(
            *_file_metadata_columns(),
            *named_columns(
                feed="'series'",
                request_path="concat('series/series_id=', series_id)",
                http_status="200",
                payload="value",
            ),
        )
        return parsers.parse_series(responses, first_year=0)

    def _files_of(self, wanted: DataFrame) -> DataFrame:
        """Read ``series_id``, ``value`` and ``file``. Large requests are listed on the executors."""
        n_series = wanted.count()
        if n_series <= MAX_NAMED_FOLDERS:
            series_partitions = _with_series_partition_columns(wanted)
            partition_dirs = [
                row[0]
                for row in series_partitions.selectExpr(
                    _SERIES_PARTITION_PATH_EXPR
                ).collect()
            ]
            files = self._read_text(partition_dirs, wholetext=True)
            return lookup(files, series_partitions, self.FOLDERS, ["file.file_name"])
        self._require_folder()
        n_cores = self.spark.sparkContext.defaultParallelism
        repartitioned_ids = wanted.repartition(
            max(ceil(n_series / _FOLDERS_PER_TASK), n_cores), "series_id"
        )
        subfolders = _with_series_partition_columns(repartitioned_ids).select(
            "series_id", *named_columns(subfolder=_SERIES_PARTITION_PATH_EXPR)
        )
        file_metadata = "struct(file_path, file_name, file_modification_time)"
        return read_files(subfolders, self.folder).select(
            "series_id", *named_columns(value="string(content)", file=file_metadata)
        )


def _to_quarantine_rows(files: DataFrame) -> DataFrame:
    """Convert a download listing to quarantine rows, using each path as the rejected text."""
    return select_rejected_responses(
        files.select("*", *named_columns(reason="'bad_request_path'", payload="source"))
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's metadata and ``heading``: its first line, or empty if not a header.

    Lines that cannot be a header are aggregated to one row per file before the shuffle.
    """
    header_candidate = "IF(contains(record, 'area_fips'), record, '')"
    response_cols = named_columns(request_path="file.file_path", reason="string(NULL)")
    return (
        lines.where("file.file_block_start = 0")
        .select(
            "file",
            *named_columns(
                heading=header_candidate, place="monotonically_increasing_id()"
            ),
        )
        .groupBy("file", "heading")
        .agg(*named_columns(place="min(place)"))
        .groupBy("file")
        .agg(*named_columns(heading="min_by(heading, place)"))
        .select(*_file_metadata_columns(), "heading", *response_cols)
    )


def _file_metadata_columns() -> list[Column]:
    """Derive ``response_id`` and ``fetched_at`` from the ``file`` metadata column."""

    def parse_file_name(replacement: str, data_type: str) -> str:
        extracted = (
            f"regexp_replace(file.file_name, {_FILE_NAME_PATTERN}, '{replacement}')"
        )
        return f"CASE WHEN file.file_name RLIKE {_FILE_NAME_PATTERN} THEN try_cast({extracted} AS {data_type}) END"

    parsed_exprs = {
        "response_id": parse_file_name("$5", "BIGINT"),
        "fetched_at": parse_file_name("$1 $2:$3:$4", "TIMESTAMP_NTZ"),
    }
    fallback_exprs = file_metadata_exprs(
        "file.file_path", "file.file_modification_time"
    )
    return named_columns(
        **{
            name: f"coalesce({parsed_exprs[name]}, {fallback_exprs[name]})"
            for name in parsed_exprs
        }
    )


def _with_series_partition_columns(df: DataFrame) -> DataFrame:
    encoded = "replace(replace(url_encode(series_id), '*', '%2A'), '%', '~')"
    hashed = "concat('~~', sha2(series_id, 256))"
    series = (
        f"IF(length({encoded}) <= {_MAX_PARTITION_VALUE_LENGTH}, {encoded}, {hashed})"
    )
    shard = f"string(crc32(series_id) % {NUM_SERIES_SHARDS})"
    return df.select("*", *named_columns(shard=shard, series=series))


def _strip_carriage_return(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
