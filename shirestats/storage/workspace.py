"""The shared directory for checkpoints and default output locations."""

import io
import re
import tempfile
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from shirestats.storage.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LIBRARY_ARCHIVE = "shirestats-library.zip"
_SHIP_LIBRARY_LOCK = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    Only local mode falls back to a temporary directory: on a cluster, executors cannot read
    each other's local disks, and local data is lost when an executor fails.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shirestats-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/shirestats-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so Python workers can import it even where it is not installed.

    Does nothing if it was loaded from an archive, since ``--py-files`` has already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIP_LIBRARY_LOCK:
        if package_dir.is_dir() and not any(
            f.endswith(_LIBRARY_ARCHIVE) for f in sc.listFiles
        ):
            folder = Folder(spark, resolve_output_dir(spark, None))
            folder.create(_LIBRARY_ARCHIVE, _zip_package(package_dir))
            sc.addPyFile(folder.locate(_LIBRARY_ARCHIVE))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
