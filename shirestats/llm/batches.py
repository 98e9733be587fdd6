"""Helpers for running NumPy code on text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shirestats.storage.workspace import ship_library

# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 512 << 10
# A batch is copied several times off-heap during the transfer from the JVM to Python.
MAX_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    df: DataFrame,
    map_fn: Callable[[pa.Array], Mapping[str, Iterable]],
    added_columns_ddl: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a text column with the columns that ``map_fn`` computes for each batch slice.

    ``added_columns_ddl`` is the schema of the new columns. Null texts are passed to ``map_fn`` as
    empty strings. All other columns pass through.
    """
    _prepare_workers(df.sparkSession)
    added_schema = StructType.fromDDL(added_columns_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_bytes):
            outputs = map_fn(batch[column].fill_null(""))
            for field in arrow_schema:
                batch = batch.append_column(
                    field, pa.array(outputs[field.name], field.type)
                )
            yield batch.drop_columns(column)

    return df.mapInArrow(
        map_batches, StructType([*df.drop(column).schema, *added_schema])
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose ``text`` satisfies ``predicate``, treating nulls as empty strings.

    Only the text column is transferred from the JVM to Python.
    """
    _prepare_workers(df.sparkSession)

    @F.arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts.fill_null("")})], "text"
        )
        return pa.array(
            [keep for batch in batches for keep in predicate(batch["text"])], pa.bool_()
        )

    return df.where(predicate_udf("text"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. A slice exceeds ``slice_bytes`` by at most one text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)
        _release_memory()


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the session's Arrow batch size."""
    ship_library(spark)
    if spark._jconf.arrowMaxBytesPerBatch() > MAX_BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory, which workers would otherwise retain across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
