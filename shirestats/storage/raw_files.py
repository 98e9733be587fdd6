"""Distributed writes, byte-for-byte copies and reads of raw files.

Spark's writers choose their own file names and append a separator to every row, so tasks write
through PyArrow file systems instead. Executors must have access to the directory URIs.

Writes are atomic per file and existing files are skipped, so an interrupted job or a failed task
is safe to retry.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame

from shirestats.storage.files import Folder

BLOCK_BYTES = 8 << 20
_FILES_PER_BATCH = 4096
_URI_UNSAFE_CHARS = re.compile(r'[\x00-\x1f\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')
_FILE_SCHEMA = """
    file_path string, file_name string, file_modification_time timestamp, content binary"""


def write_files(files: DataFrame, folder: Folder) -> int:
    """Write each row's ``content`` to the relative path ``name`` and return the new file count."""
    contents_df = files.selectExpr("name", "binary(coalesce(content, ''))")
    return _write_new_files(contents_df, folder, lambda content: [content])


def copy_files(
    files: DataFrame, source_folder: Folder, target_folder: Folder, without: bytes = b""
) -> int:
    """Copy each row's ``source`` path to its ``name`` path and return the new file count.

    Both paths are relative to their respective folders. Files are streamed in blocks, so task
    memory does not depend on file size. The prefix ``without`` is stripped from files that have it.
    """
    uri = _to_arrow_uri(source_folder)
    block_bytes = BLOCK_BYTES

    def read_blocks(source: str) -> Iterator[bytes]:
        fs, root = FileSystem.from_uri(uri)
        with fs.open_input_stream(f"{root}/{source}", compression=None) as stream:
            yield stream.read(block_bytes).removeprefix(without)
            while block := stream.read(block_bytes):
                yield block

    return _write_new_files(files.select("name", "source"), target_folder, read_blocks)


def read_files(subfolders_df: DataFrame, folder: Folder) -> DataFrame:
    """Return one row per file in each row's relative ``subfolder``, keeping the other columns.

    Adds ``file_path``, ``file_name``, ``file_modification_time`` and ``content``. Spark's readers
    hold the full file listing on the driver; here each task lists and reads its own subfolders. As
    with Spark's readers, hidden and empty files are skipped and compressed files are decompressed.
    """
    uri = _to_arrow_uri(folder)
    base_path = folder.qualified().rstrip("/")
    block_bytes = BLOCK_BYTES
    passthrough_df = subfolders_df.drop("subfolder")
    arrow_types = pa.string(), pa.string(), pa.timestamp("us", "UTC"), pa.binary()
    column_names = [
        *passthrough_df.columns,
        *(column.split()[0] for column in _FILE_SCHEMA.split(",")),
    ]

    def encode_spark_path(path: str) -> str:
        return _URI_UNSAFE_CHARS.sub(lambda match: quote(match[0]), path)

    def is_data_file(file: FileInfo) -> bool:
        is_hidden = file.base_name.startswith((".", "_")) or file.base_name.endswith(
            "._COPYING_"
        )
        return file.is_file and file.size > 0 and not is_hidden

    def build_output_batch(batch: pa.RecordBatch, files: list[tuple]) -> pa.RecordBatch:
        row_indices, *file_columns = zip(*files)
        passthrough_columns = batch.take(list(row_indices)).columns[1:]
        return pa.record_batch(
            [*passthrough_columns, *map(pa.array, file_columns, arrow_types)],
            names=column_names,
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            files, n_bytes = [], 0
            for row_index, subfolder in enumerate(batch[0].to_pylist()):
                selector = FileSelector(f"{root}/{subfolder}", allow_not_found=True)
                for file in filter(is_data_file, fs.get_file_info(selector)):
                    with fs.open_input_stream(file.path) as stream:
                        content = stream.read()
                    path = encode_spark_path(
                        f"{base_path}/{subfolder}/{file.base_name}"
                    )
                    mtime_us = file.mtime_ns // 1_000_000 * 1_000
                    files.append((row_index, path, file.base_name, mtime_us, content))
                    n_bytes += len(content)
                    if n_bytes >= block_bytes or len(files) >= _FILES_PER_BATCH:
                        yield build_output_batch(batch, files)
                        files, n_bytes = [], 0
            if files:
                yield build_output_batch(batch, files)

    schema = f"{passthrough_df.schema.toNullable().toDDL()}, {_FILE_SCHEMA}"
    return subfolders_df.select("subfolder", *passthrough_df.columns).mapInArrow(
        read_partition, schema
    )


def _write_new_files(
    files: DataFrame, folder: Folder, get_blocks: Callable[..., Iterable[bytes]]
) -> int:
    """Write missing files from (name, value) rows; ``get_blocks`` maps a value to byte blocks."""
    folder.make("")
    uri = _to_arrow_uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), n_added = FileSystem.from_uri(uri), 0
        for batch in batches:
            for name, value in zip(batch[0].to_pylist(), batch[1]):
                path = f"{root}/{name}"
                if fs.get_file_info(path).is_file:
                    continue
                parent = path.rpartition("/")[0]
                temp_path = f"{parent}/.{uuid4().hex}.draft"
                fs.create_dir(parent)
                with fs.open_output_stream(temp_path) as stream:
                    for block in get_blocks(value.as_py()):
                        stream.write(block)
                fs.move(temp_path, path)
                n_added += 1
        yield pa.record_batch({"n_added": [n_added]})

    return (
        files.mapInArrow(write_partition, "n_added bigint").groupBy().sum().first()[0]
        or 0
    )


def _to_arrow_uri(folder: Folder) -> str:
    return re.sub("^s3[an]:", "s3:", folder.uri())
