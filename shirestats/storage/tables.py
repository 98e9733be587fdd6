"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Here data is written to a
new subfolder and then committed with a numbered manifest in ``_versions`` that lists the table's
subfolders. Until the manifest exists, readers see the previous version. Nothing is deleted
automatically; :meth:`Table.superseded` lists the paths eligible for cleanup.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shirestats.storage.files import Folder, escape_glob
from shirestats.storage.journal import Journal

_WRITTEN_TABLES: dict[str, "Table"] = {}


def no_check() -> None:
    """No-op default for the post-write validation callback."""


@dataclass(frozen=True)
class Version:
    """The metadata of one table version.

    Attributes:
        number: the version number, starting at 1.
        schema: the table schema in Spark's JSON format.
        layers: the data subfolders, oldest first.
        companions: auxiliary subfolders by role, such as a CSV copy or a quarantine.
        stamp: a fingerprint of the inputs, so that a restarted job can skip completed work.
    """

    number: int
    schema: dict
    layers: list[str]
    companions: dict[str, str]
    stamp: str | None


class Table:
    """A versioned table that is overwritten in full. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = list(partition_by)
        self._versions = Journal(self.folder, "_versions")

    def current(self) -> Version | None:
        """Return the latest version, or ``None`` before the first commit."""
        record = self._versions.last()
        return Version(**record) if record else None

    def exists(self) -> bool:
        return self.current() is not None

    def was_built_from(self, stamp: str) -> bool:
        version = self.current()
        return version is not None and version.stamp == stamp

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not affect the result."""
        version = self._required()
        return self._combine(
            [self._read_layer(name, version.schema) for name in version.layers]
        )

    def location(self) -> str:
        """Return the current version's Parquet path, for tools that are not version-aware."""
        layers = self._required().layers
        if len(layers) != 1:
            raise ValueError(
                f"{self.folder.path} is not held in a single Parquet folder"
            )
        return self.folder.locate(layers[0])

    def companion(self, role: str) -> str:
        """Return the path of the current version's auxiliary subfolder for ``role``."""
        return self.folder.locate(self._required().companions[role])

    def overwrite(
        self,
        df: DataFrame,
        stamp: str | None = None,
        check: Callable[[], None] = no_check,
        **options,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``options`` go to the Spark writer.

        ``check`` is called after the write and can raise to abort the commit.
        """
        layer = self._write_layer(df, **options)
        check()
        self.commit([layer], df.schema, stamp=stamp)
        return self._read_layer(layer, df.schema.jsonValue())

    def new_subfolder(self) -> str:
        """Return an unused subfolder name for staging data before :meth:`commit`."""
        _WRITTEN_TABLES[self.folder.path] = self
        return self.folder.new_name("data-")

    def commit(
        self,
        layers: Sequence[str],
        schema: StructType,
        companions: Mapping[str, str] | None = None,
        stamp: str | None = None,
        after: Version | None = None,
    ) -> None:
        """Commit staged subfolders as a new version. Fails if ``after`` is no longer the latest."""
        previous = after or self.current()
        number = previous.number + 1 if previous else 1
        version = Version(
            number, schema.jsonValue(), list(layers), dict(companions or {}), stamp
        )
        self._versions.write(number, asdict(version))

    def superseded(self) -> list[str]:
        """List paths of old versions and uncommitted writes. Expire them only if no job is running."""
        version = self._required()
        in_use = {
            name.split("/")[0]
            for name in [*version.layers, *version.companions.values()]
        }
        unused = (
            n for n in self.folder.names() if n.startswith("data-") and n not in in_use
        )
        return sorted(self.folder.locate(name) for name in unused)

    def expire(self) -> list[str]:
        """Delete the superseded subfolders written by the current run and return their paths.

        DataFrames read from them become invalid. Subfolders from earlier runs are never deleted.
        """
        paths = self.superseded() if self.exists() else []
        return [
            path for path in paths if self.folder.remove_if_own(path.rpartition("/")[2])
        ]

    def _required(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been written at {self.folder.path}")
        return version

    def _write_layer(self, df: DataFrame, **options) -> str:
        name = self.new_subfolder()
        writer = df.write.options(**options).partitionBy(*self.partition_by)
        writer.parquet(self.folder.locate(name))
        return name

    def _read_layer(self, name: str, schema: dict) -> DataFrame:
        read_schema = StructType.fromJson(schema)
        df = self.spark.read.schema(read_schema).parquet(
            escape_glob(self.folder.locate(name))
        )
        return df if df.columns == read_schema.names else df.select(*read_schema.names)

    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) != 1:
            raise ValueError(
                f"{self.folder.path} is not held in a single Parquet folder"
            )
        return layers[0]


def expire_superseded_versions(spark: SparkSession, output_dir: str) -> list[str]:
    """Call :meth:`Table.expire` on every table the current run wrote under ``output_dir``."""
    root = f"{Folder(spark, output_dir).qualified()}/"
    tables = (
        t
        for t in _WRITTEN_TABLES.copy().values()
        if t.folder.qualified().startswith(root)
    )
    return sorted(path for table in tables for path in table.expire())
