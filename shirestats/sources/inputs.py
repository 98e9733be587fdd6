"""Read, override and validate the input tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shirestats.operators.conflicts import ConflictObserver
from shirestats.operators.figures import get_latest_fetch
from shirestats.operators.gathering import repartition_skew_aware
from shirestats.session import run_concurrently
from shirestats.sources.schemas import SCHEMAS, LoadLog
from shirestats.storage.files import Folder, escape_glob, fingerprint


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class InputOverride:
    """A data source that overrides an input table.

    Attributes:
        read: returns the DataFrame.
        stamp: version token that changes with the data. Unique by default, which prevents reuse.
        follows_files: whether the data also depends on the table's own files.
        has_downloads: whether downloads were merged into the data.
        is_settled: whether the data is known to be deduplicated to one row per key.
    """

    read: Callable[[], DataFrame]
    stamp: str = field(default_factory=lambda: uuid4().hex)
    follows_files: bool = False
    has_downloads: bool = False
    is_settled: bool = False


class Inputs:
    """The tables of an input folder, each a file or folder named ``<table>.parquet``.

    ``inputs["counties"]`` reads a table with its declared schema. Keyword arguments override a
    table with a DataFrame, for data that is stored elsewhere or was just parsed.
    """

    def __init__(self, spark: SparkSession, folder: str, **tables: DataFrame) -> None:
        if unknown := tables.keys() - SCHEMAS.keys():
            raise InputError(f"unknown input tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = folder
        self._stand_ins = {
            name: InputOverride(lambda df=df: df) for name, df in tables.items()
        }
        self._watch: ConflictObserver | None = None
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._source(name).read()
        return self._tables[name]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def reopened(self) -> "Inputs":
        """Return a copy with refreshed file listings. A table's files are listed on first read."""
        return self.with_stand_ins({})

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a refreshed copy with the named tables overridden by the given DataFrames."""
        return self.with_stand_ins(Inputs(self.spark, self.folder, **tables)._stand_ins)

    def with_stand_ins(self, overrides: Mapping[str, InputOverride]) -> "Inputs":
        inputs = Inputs(self.spark, self.folder)
        inputs._stand_ins, inputs._watch = {**self._stand_ins, **overrides}, self._watch
        return inputs

    def deriving(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        stamp: str,
        **flags: bool,
    ) -> "Inputs":
        """Return a copy with ``transform``, identified by ``stamp``, applied to one table."""
        source = self._source(name)
        updates = {
            "read": lambda: transform(source.read()),
            "stamp": f"{source.stamp}({stamp})",
        }
        return self.with_stand_ins({name: replace(source, **updates, **flags)})

    def where(self, **conditions: str) -> "Inputs":
        """Return a copy with each named table filtered by its condition."""
        inputs = self
        for name, condition in conditions.items():
            inputs = inputs.deriving(
                name, lambda df, c=condition: df.where(c), condition
            )
        return inputs

    def watched_by(self, observer: ConflictObserver) -> "Inputs":
        """Return a refreshed copy whose :meth:`fetches` reports conflicts to ``observer``."""
        inputs = self.reopened()
        inputs._watch = observer
        return inputs

    def fetches(
        self,
        log: LoadLog,
        df: DataFrame,
        value_cols: Sequence[str] = (),
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Prepare log rows for deduplication, reporting conflicts if an observer is attached.

        ``value_cols`` defaults to the log's main value column. An observer blocks predicate
        pushdown, so pass only the rows that are needed. For a large subset, pass the ``source``
        it was selected from to apply :func:`repartition_skew_aware` ahead of the observer.
        """
        if self._watch is None or self._source(log.table).is_settled:
            return df
        if source is not None:
            df = repartition_skew_aware(df, log.figure[:1], log.figure, source=source)
        return self._watch.distinct_fetches(
            log.table, df, log.figure, value_cols or [log.value]
        )

    def latest_fetches(
        self,
        log: LoadLog,
        df: DataFrame,
        value_cols: Sequence[str] = (),
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Deduplicate a full log, or a subset of ``source``, as :func:`get_latest_fetch` does."""
        value_cols = value_cols or [log.value]
        if self._source(log.table).is_settled:
            return df.select(*log.figure, *value_cols, "fetched_at")
        if self._watch is None or source is not None:
            return get_latest_fetch(
                self.fetches(log, df, value_cols, source), log.figure, value_cols
            )
        return self._watch.latest_fetches(log.table, df, log.figure, value_cols)

    def has_downloads(self, names: Iterable[str]) -> bool:
        return any(self._source(name).has_downloads for name in names)

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a fingerprint that is stable while the named tables are unchanged.

        Read from :meth:`reopened` afterwards, so the fingerprint never covers an unread file.
        """
        sources = {name: self._source(name) for name in names}
        paths = [
            self.path(name) for name, source in sources.items() if source.follows_files
        ]
        stamps = [
            f"{name}={source.stamp}" for name, source in sources.items() if source.stamp
        ]
        return " ".join([fingerprint(self.spark, paths), *stamps] if paths else stamps)

    def check(self, names: Iterable[str]) -> None:
        """Validate the files against the declared schemas and report all mismatches at once.

        Reading alone does not validate: Spark fills declared columns missing from files with nulls.
        """
        errors_by_table = run_concurrently(
            self.spark, {name: partial(self._problems, name) for name in names}
        )
        if errors := [
            error for table_errors in errors_by_table.values() for error in table_errors
        ]:
            raise InputError("; ".join(errors))

    def _source(self, name: str) -> InputOverride:
        def read_files() -> DataFrame:
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                escape_glob(self.path(name))
            )

        return self._stand_ins.get(name) or InputOverride(
            read_files, stamp="", follows_files=True
        )

    def _problems(self, name: str) -> list[str]:
        if not Folder(self.spark, self.path(name)).exists(""):
            return [f"{self.path(name)} does not exist"]
        try:
            actual_types = dict(
                self.spark.read.parquet(escape_glob(self.path(name))).dtypes
            )
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self[name].dtypes
            if actual_types.get(column) != expected_type
        ]
