"""Validate and publish dashboard tables.

Dashboards read a table through its catalog view or from the fixed paths ``<name>`` (Parquet) and
``<name>_csv``; see :mod:`shirestats.storage.serving`. The library's own jobs read the immutable
versions in ``history/<name>``, so a later publish does not affect them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shirestats.session import run_concurrently
from shirestats.storage.serving import (
    FORMAT_SUFFIXES,
    TableVersion,
    ServingLayer,
    ServedTable,
)
from shirestats.storage.tables import no_check


class PublicationError(ValueError):
    """Raised when a table fails validation. The previously published version stays live."""


@dataclass(frozen=True)
class Publication:
    """The data contract of a published dashboard table.

    Attributes:
        name: the table's directory name inside the output directory.
        columns: name and type of every column, in order.
        key: the columns that uniquely identify a row.
        labels: the headers used in the output files, where they differ from the column names.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    labels: Mapping[str, str]

    @property
    def figures(self) -> list[str]:
        """The names of the numeric columns."""
        return [
            name
            for name, dtype in self.columns.items()
            if dtype in ("double", "bigint")
        ]

    def table(self, spark: SparkSession, output_dir: str) -> ServedTable:
        return ServingLayer(spark, output_dir).table(self.name)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the published table, mapping labels back to column names."""
        return self.table(spark, output_dir).read().toDF(*self.columns)

    def publish(
        self,
        df: DataFrame,
        output_dir: str,
        fingerprint: str | None = None,
        has_downloads: bool = False,
    ) -> DataFrame:
        """Validate ``df``, publish it as the live version, and return the published table."""
        serving_layer = ServingLayer(df.sparkSession, output_dir)
        serving_layer.restore()
        serving_layer.switch(
            {self.name: self.draft(df, output_dir, fingerprint, has_downloads)}
        )
        return self.read(df.sparkSession, output_dir)

    def draft(
        self,
        df: DataFrame,
        output_dir: str,
        fingerprint: str | None = None,
        has_downloads: bool = False,
        check: Callable[[], None] = no_check,
    ) -> TableVersion:
        """Stage and validate a new version without making it live.

        ``df`` is computed and written once, after which ``check`` can raise to reject it. The key
        uniqueness check and the Parquet and CSV copies all read the written data.
        """
        self._check_columns(df)
        table = self.table(df.sparkSession, output_dir)
        labelled_df = df.toDF(*(self.labels.get(name, name) for name in self.columns))
        layer = table.new_subfolder()
        schema = labelled_df.schema.jsonValue()
        labelled_df.write.parquet(table.folder.locate(layer))
        check()

        version = TableVersion(
            0, schema, [layer], {}, fingerprint, list(self.columns), {}, has_downloads
        )
        tasks = {
            fmt: partial(table.write_copy, version, fmt) for fmt in FORMAT_SUFFIXES
        }
        tasks["key"] = partial(
            self._check_key, table.rows_of(version).toDF(*self.columns)
        )
        results = run_concurrently(df.sparkSession, tasks)
        return replace(version, copies={fmt: results[fmt] for fmt in FORMAT_SUFFIXES})

    def _check_columns(self, df: DataFrame) -> None:
        expected_dtypes = list(self.columns.items())
        if df.dtypes != expected_dtypes:
            mismatch = sorted(set(df.dtypes) ^ set(expected_dtypes)) or "their order"
            raise PublicationError(f"{self.name}: the columns differ in {mismatch}")

    def _check_key(self, df: DataFrame) -> None:
        duplicate = df.groupBy(*self.key).count().where("count > 1").first()
        if duplicate:
            raise PublicationError(f"{self.name}: repeated key {duplicate.asDict()}")
