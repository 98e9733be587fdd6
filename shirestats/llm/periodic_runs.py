"""Detect periodic runs (consecutive word-level repeats) using a dictionary of basic factors.

The dictionary (Karp, Miller and Rosenberg, 1972) assigns equal ids to equal factors (n-grams) of
1, 2, 4, ... words. Occurrences of a factor within twice its length form an arithmetic progression,
whose step is a candidate period. A candidate is extended over all adjacent factors with the same
step. Every longer factor of a run would yield the same candidate, so a period is only considered at
the first factor length that fully contains it.

Ids come from comparing words rather than hashes, so the result is exact. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.llm.batches import map_texts
from shirestats.operators.lookups import unique_column_name

_RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass(frozen=True)
class PeriodicRunConfig:
    """A run needs at least ``min_repeats`` repeats of its smallest period and ``min_words`` words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be at least 3")


def find_periodic_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Return ``doc_id``, the periodic ``runs`` in ``text`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace and compared case-sensitively. ``runs`` lists the ``start``
    (0-based), ``length`` and smallest ``period`` of every maximal run, all measured in words and
    sorted by start, then period. Runs may overlap or be nested. ``collapsed`` drops every word that
    falls in a run after its first period and joins the remaining words with single spaces.

    A null or blank text has no runs and collapses to an empty string. Duplicate rows and null ids
    are preserved, and empty input returns no rows. Periods can be of any length, so each text is
    loaded in full, using under 100 bytes of memory per word.
    """

    def process_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return dict(zip(("runs", "collapsed"), _find_and_collapse_runs(texts, config)))

    return map_texts(
        docs.select("doc_id", "text"),
        process_batch,
        f"runs {_RUNS_TYPE}, collapsed string",
    )


def collapse_periodic_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Collapse periodic runs in ``text``, leaving other columns and texts without runs unchanged."""
    copy_col = unique_column_name("copy", docs)
    collapsed_col = unique_column_name("collapsed", docs)

    def process_batch(texts: pa.Array) -> dict[str, pa.Array]:
        runs, collapsed = _find_and_collapse_runs(texts, config)
        return {
            collapsed_col: pc.if_else(
                pc.greater(runs.value_lengths(), 0), collapsed, None
            )
        }

    mapped_df = map_texts(
        docs.withColumn(copy_col, F.col("text")),
        process_batch,
        f"{collapsed_col} string",
        copy_col,
    )
    return mapped_df.withColumn("text", F.coalesce(collapsed_col, "text")).drop(
        collapsed_col
    )


def _find_and_collapse_runs(
    texts: pa.Array, config: PeriodicRunConfig
) -> tuple[pa.ListArray, pa.Array]:
    """Return the runs and the collapsed form of each text."""
    tokens = pc.ascii_split_whitespace(texts.cast("string"))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = (
        tokens.value_parent_indices().filter(is_word).cast("int32").to_numpy()
    )

    def group_by_text(positions: np.ndarray, values: pa.Array) -> pa.ListArray:
        offsets = np.searchsorted(
            text_indices[positions], np.arange(len(texts) + 1, dtype=np.int32)
        )
        return pa.ListArray.from_arrays(offsets, values)

    run_chunks = [np.empty((0, 3), np.int64)]
    for length, positions, steps in _iter_successors(words, text_indices):
        runs = _extend_runs(length, positions, steps)
        run_chunks.append(
            runs[
                runs[:, 1]
                >= np.maximum(config.min_repeats * runs[:, 2], config.min_words)
            ]
        )
    runs = np.concatenate(run_chunks)
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T

    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
    text_start = np.searchsorted(text_indices, text_indices[start])
    run_structs = pa.StructArray.from_arrays(
        [start - text_start, length, period], ["start", "length", "period"]
    )
    return group_by_text(start, run_structs), pc.binary_join(
        group_by_text(keep_mask, words.filter(keep_mask)), " "
    )


def _iter_successors(
    words: pa.Array, text_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each power-of-two length, yield the factors that next occur within (length / 2, length].

    Each item holds the length, the factor positions and the distances to their next occurrences.
    A factor that is unique in its text cannot be part of a longer repeated factor, so it is pruned.
    """
    positions = np.arange(len(words), dtype=np.int32)
    length = 1
    factor_keys = _pack_pairs(
        text_indices, words.dictionary_encode().indices.to_numpy()
    )
    while len(positions):
        order = np.argsort(factor_keys, kind="stable")
        positions = positions[order]
        equals_next = np.diff(factor_keys[order]) == 0
        steps = np.diff(positions)
        is_candidate = equals_next & (length // 2 < steps) & (steps <= length)
        yield length, positions[:-1][is_candidate], steps[is_candidate]

        equals_previous = np.append(False, equals_next)
        is_repeated = equals_previous | np.append(equals_next, False)
        factor_ids = np.zeros(len(words) + 1, np.int32)
        positions = positions[is_repeated]
        factor_ids[positions] = np.cumsum(~equals_previous, dtype=np.int32)[is_repeated]
        positions = positions[factor_ids[positions + length] > 0]
        factor_keys = _pack_pairs(factor_ids[positions], factor_ids[positions + length])
        length = 2 * length


def _extend_runs(length: int, positions: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Merge adjacent factors with the same step into maximal (start, length, period) runs."""
    if not len(positions):
        return np.empty((0, 3), np.int64)
    order = np.argsort(positions)
    positions, steps = positions[order], steps[order]
    breaks = np.flatnonzero((np.diff(positions) != 1) | (np.diff(steps) != 0))
    first = np.append(0, breaks + 1)
    last = np.append(breaks, -1)
    start = positions[first].astype(np.int64)
    period = steps[first]
    return np.column_stack([start, positions[last] - start + period + length, period])


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
