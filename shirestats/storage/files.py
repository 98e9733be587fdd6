"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_WRITTEN_IN_THIS_RUN: set[tuple[str, str]] = set()


class Folder:
    """A folder on shared storage. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(conf)

    def locate(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically in every session."""
        return self._fs.makeQualified(self._at("")).toString()

    def uri(self) -> str:
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._at(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the entries of a subfolder, or return an empty list if it does not exist."""
        entries = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        return [entry.getPath().getName() for entry in entries]

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(self.locate(name))

    def move(self, src: str, dst: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        if self.exists(dst) or not self._fs.rename(self._at(src), self._at(dst)):
            raise OSError(
                f"{self.locate(src)} could not be moved to {self.locate(dst)}"
            )

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it as written by this run."""
        name = f"{prefix}{uuid4().hex}"
        _WRITTEN_IN_THIS_RUN.add((self.path, name))
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete a file or folder only if this run generated its name with :meth:`new_name`."""
        return (self.path, name) in _WRITTEN_IN_THIS_RUN and self._fs.delete(
            self._at(name), True
        )

    def _at(self, name: str):
        return self._hadoop_path(self.locate(name))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def scan_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per non-empty file under the paths. ``content`` is read only if selected."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([escape_glob(path) for path in paths])


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest that changes when a file under the paths is added, removed or rewritten.

    Spark aggregates the file listing's metadata; no file is opened.
    """
    files_df = scan_files(spark, paths)
    summary_df = files_df.selectExpr(
        "count(1)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    )
    n_files, digest = summary_df.first()
    return f"{n_files}:{digest}"
