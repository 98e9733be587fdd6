"""Fault-tolerant serving of an output directory's tables at fixed paths and as catalog views.

A *version* is a validated table in ``history/<name>``. It consists of data files that never move,
plus two copies for the serving paths ``<name>`` (Parquet) and ``<name>_csv``. A *switch* makes
versions live in three steps:

1. move the current copies back to the history and the new copies to the serving paths;
2. write a record of every table's live version to ``_switches``, which commits the switch;
3. atomically point the catalog views at those versions.

The journal is the source of truth. If a switch is interrupted at any point, the views still read
complete, mutually consistent versions, and :meth:`ServingLayer.restore` reconciles the serving
paths and views with the latest record.
"""

import hashlib
import json
import warnings
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shirestats.storage.csv_files import write_csv
from shirestats.storage.files import Folder
from shirestats.storage.journal import Journal
from shirestats.storage.names import ViewCatalog, ViewTarget
from shirestats.storage.tables import Table, Version

DATABASE_CONF_KEY = "spark.shirestats.database"
# Suffix appended to the table name to form its serving directory, by file format.
FORMAT_SUFFIXES = {"parquet": "", "csv": "_csv"}
HISTORY_DIR = "history"
# Marker file in every copy that records its version, size and subfolder in the history. Readers
# ignore it, as they do _SUCCESS.
_VERSION_MARKER_FILE = "_EDITION"
_SWITCH_LOCK = RLock()


class DroppedDownloadsWarning(UserWarning):
    """Issued when a table with merged downloads is replaced by one built only from load logs."""


@dataclass(frozen=True)
class TableVersion(Version):
    """A version of a served table.

    Attributes:
        columns: the column names; the files use the corresponding labels instead.
        copies: the subfolder that stores each format's copy while it is not being served.
        has_downloads: whether the data includes merged downloads.
    """

    columns: list[str]
    copies: dict[str, str]
    has_downloads: bool


@dataclass(frozen=True)
class VersionSwitch:
    """The journal record of a switch. ``live`` maps every table to its version after the switch."""

    number: int
    action: str
    release: int | None
    made_at: str
    live: dict[str, TableVersion]


def parse_table_versions(records: Mapping[str, dict]) -> dict[str, TableVersion]:
    return {name: TableVersion(**record) for name, record in records.items()}


class ServingLayer:
    """Manages the served tables of an output directory. Supports one writer process at a time.

    The database name comes from ``spark.shirestats.database``, defaulting to a hash of the path.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, output_dir)
        digest = hashlib.sha256(self.folder.qualified().encode()).hexdigest()
        self.database = spark.conf.get(DATABASE_CONF_KEY, f"shirestats_{digest[:12]}")
        self._journal = Journal(self.folder, "_switches")

    def table(self, name: str) -> "ServedTable":
        return ServedTable(self, name)

    def switches(self) -> list[VersionSwitch]:
        """Return the switch history, oldest first."""
        return [
            VersionSwitch(**record | {"live": parse_table_versions(record["live"])})
            for record in self._journal
        ]

    def n_switches(self) -> int:
        return len(self._journal)

    def live(self) -> dict[str, TableVersion]:
        record = self._journal.last()
        return parse_table_versions(record["live"]) if record else {}

    def restore(self) -> None:
        """Recover from an interrupted switch, and register the views in a new session."""
        with _SWITCH_LOCK:
            if live_versions := self.live():
                self._serve(live_versions)
                self._point_at(live_versions)

    def switch(
        self,
        versions: Mapping[str, TableVersion],
        action: str = "publish",
        release: int | None = None,
    ) -> VersionSwitch:
        """Atomically make the given versions live, leaving other tables unchanged."""
        with _SWITCH_LOCK:
            number = self.n_switches() + 1
            old_live = self.live()
            new_live = old_live | {
                n: _next_edition(old_live.get(n), v, n) for n, v in versions.items()
            }
            switch = VersionSwitch(
                number, action, release, datetime.now(UTC).isoformat(), new_live
            )
            # Views are created one at a time, so when adding several, create them empty first.
            if len(new_live) > len(old_live) + 1:
                empty_versions = {
                    name: replace(version, layers=[])
                    for name, version in versions.items()
                }
                self._point_at(empty_versions | old_live)
            try:
                self._serve(versions)
                self._journal.write(number, asdict(switch))
            except BaseException:
                # Best-effort rollback; if storage is still failing, the next startup recovers.
                with suppress(Exception):
                    self._serve(dict.fromkeys(versions) | self.live())
                raise
            self._point_at(new_live)
            return switch

    def _serve(self, versions: Mapping[str, TableVersion | None]) -> None:
        for name, version in versions.items():
            for fmt in FORMAT_SUFFIXES:
                self._serve_copy(name, version, fmt)

    def _serve_copy(self, name: str, version: TableVersion | None, fmt: str) -> None:
        """Move the version's copy to the serving path, whatever its state. Nothing is deleted."""
        serving_dir = name + FORMAT_SUFFIXES[fmt]
        history_dir = f"{HISTORY_DIR}/{name}"
        if version and self._is_whole(serving_dir, version, fmt):
            return
        if self.folder.exists(serving_dir):
            subfolder = self._mark_of(serving_dir).get("home")
            if not subfolder or self.folder.exists(f"{history_dir}/{subfolder}"):
                subfolder = f"data-{uuid4().hex}"
            self.folder.move(serving_dir, f"{history_dir}/{subfolder}")
        if version:
            subfolder = version.copies[fmt]
            if not self._is_whole(f"{history_dir}/{subfolder}", version, fmt):
                subfolder = self.table(name).write_copy(version, fmt)
            self.folder.move(f"{history_dir}/{subfolder}", serving_dir)

    def _is_whole(self, copy_dir: str, version: TableVersion, fmt: str) -> bool:
        """Check for a complete copy of the version; object store moves are not atomic."""
        marker = self._mark_of(copy_dir)
        return marker.get("of") == [*version.layers, fmt] and marker["size"] == (
            self.folder.size(copy_dir)
            - self.folder.size(f"{copy_dir}/{_VERSION_MARKER_FILE}")
        )

    def _mark_of(self, copy_dir: str) -> dict:
        marker_path = f"{copy_dir}/{_VERSION_MARKER_FILE}"
        return (
            json.loads(self.folder.read_text(marker_path))
            if self.folder.exists(marker_path)
            else {}
        )

    def _point_at(self, versions: Mapping[str, TableVersion]) -> None:
        root, targets = self.folder.qualified(), {}
        for name, version in versions.items():
            path = (
                f"{root}/{HISTORY_DIR}/{name}/{version.layers[0]}"
                if version.layers
                else None
            )
            targets[name] = ViewTarget(
                path, StructType.fromJson(version.schema), version.columns
            )
        ViewCatalog(self.spark, self.database, f"{root}/_database").point_at(targets)


class ServedTable(Table):
    """A versioned table whose current version is the one live in the serving layer."""

    def __init__(self, serving_layer: ServingLayer, name: str) -> None:
        super().__init__(
            serving_layer.spark, serving_layer.folder.locate(f"{HISTORY_DIR}/{name}")
        )
        self.outlet, self.name = serving_layer, name

    @property
    def catalog_name(self) -> str:
        """The qualified view name for querying the live version in SQL."""
        return f"{self.outlet.database}.{self.name}"

    def current(self) -> TableVersion | None:
        return self.outlet.live().get(self.name)

    def rows_of(self, version: TableVersion) -> DataFrame:
        """Read any retained version, with its labels as column names."""
        return self._read_layer(version.layers[0], version.schema)

    def write_copy(self, version: TableVersion, fmt: str) -> str:
        """Write a copy of the version in the given serving format and return its subfolder."""
        df = self.rows_of(version)
        subfolder = self.new_subfolder()
        if fmt == "csv":
            write_csv(df, self.folder.locate(subfolder))
        else:
            df.write.parquet(self.folder.locate(subfolder))
        marker = {
            "of": [*version.layers, fmt],
            "home": subfolder,
            "size": self.folder.size(subfolder),
        }
        self.folder.create_text(
            f"{subfolder}/{_VERSION_MARKER_FILE}", json.dumps(marker)
        )
        return subfolder

    def expire(self) -> list[str]:
        """Expire old versions, restoring paths and views first so none refers to deleted data."""
        self.outlet.restore()
        return super().expire()


def open_table(spark: SparkSession, path: str) -> Table:
    """Open ``path`` as a served table if it is the history of one, otherwise as a plain table."""
    output_dir, separator, name = (
        Folder(spark, path).qualified().rpartition(f"/{HISTORY_DIR}/")
    )
    served_table = ServingLayer(spark, output_dir).table(name) if separator else None
    return (
        served_table if served_table and served_table.exists() else Table(spark, path)
    )


def _next_edition(
    previous: TableVersion | None, version: TableVersion, name: str
) -> TableVersion:
    if previous and previous.has_downloads and not version.has_downloads:
        message = (
            f"{name} held merged downloads, and the table that replaces it has none"
        )
        warnings.warn(message, DroppedDownloadsWarning, stacklevel=3)
    return replace(version, number=previous.number + 1 if previous else 1)
