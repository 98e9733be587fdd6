"""Language identification by kernel ridge regression on a character n-gram presence kernel.

The kernel of two texts is the number of distinct n-grams they share, of every length up to
``longest``, divided by the geometric mean of their n-gram counts. The kernel is approximated with a
few hundred *landmark* passages (the Nystroem method), and a one-vs-rest ridge regression is fitted
for each language.

A text's scores are ``presence @ landmarks @ coefficients``. The last two factors are multiplied
once after fitting, so scoring a batch of texts takes a single narrow matrix product.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shirestats.llm.batches import (
    distinct,
    find_sorted,
    map_texts,
    find_run_starts,
    slice_batches,
)
from shirestats.llm.examples import MAX_LABELS, sample_examples
from shirestats.llm.words import to_code_points, in_categories, mix, chunk_texts
from shirestats.storage.workspace import ship_library

UNDETERMINED = "und"

_MIN_PASSAGE_LENGTH = 16
_MAX_LANDMARK_LENGTH = 512
_ROW_BITS = 20
_CELLS_PER_TILE = 1 << 22
_LETTER_PATTERN = r"\p{L}"


class _NgramMatrix:
    """A sparse text-by-n-gram presence matrix with L2-normalised rows.

    Text is lowercased, and characters other than letters and combining marks count as spaces.
    N-grams never contain two consecutive spaces, so they never cross text boundaries.
    """

    def __init__(self, texts: pa.Array, longest: int) -> None:
        self.has_letter, entries = np.zeros(len(texts), dtype=bool), None
        for chunk in chunk_texts(texts, overlap=4 * longest):
            code_points, offsets = to_code_points(pc.utf8_lower(chunk))
            self.has_letter |= np.logical_or.reduceat(
                in_categories("L")[code_points], offsets[:-1]
            )
            new_entries = list(self._cells(code_points, offsets, longest))
            entries = (
                [distinct(np.append(*pair)) for pair in zip(entries, new_entries)]
                if entries
                else new_entries
            )
        entries = np.concatenate(entries)
        starts = find_run_starts(entries >> _ROW_BITS)
        self.ngrams = entries[starts] >> _ROW_BITS
        self.n_holders = np.diff(starts, append=len(entries))
        self.rows = (entries & np.uint64((1 << _ROW_BITS) - 1)).astype(np.intp)
        self.scale = 1 / np.sqrt(np.bincount(self.rows, minlength=len(texts)))

    @staticmethod
    def _cells(
        code_points: np.ndarray, offsets: np.ndarray, longest: int
    ) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct, bit-packed (n-gram hash, row) pairs for each n-gram length."""
        in_word = in_categories("L", "M")[code_points]
        symbols = np.where(in_word, code_points, ord(" ")).astype(np.uint64)
        row_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
        )
        is_valid_bigram = in_word[:-1] | in_word[1:]
        hashes = mix(symbols)
        is_valid = np.ones(len(symbols), dtype=bool)
        for length in range(1, longest + 1):
            if length > 1:
                hashes = mix(hashes[:-1] + symbols[length - 1 :])
                is_valid = is_valid[:-1] & is_valid_bigram[length - 2 :]
            yield distinct((hashes << _ROW_BITS | row_ids[: len(hashes)])[is_valid])

    def tiles(
        self, vocabulary: np.ndarray, output_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield dense, unscaled tiles of the in-vocabulary columns with their vocabulary indices.

        The tile size bounds both the tile and the ``output_width``-column matrix it multiplies.
        """
        vocab_indices = find_sorted(vocabulary, self.ngrams)
        in_vocab = vocab_indices >= 0
        rows = self.rows[np.repeat(in_vocab, self.n_holders)]
        vocab_indices = vocab_indices[in_vocab]
        columns = np.repeat(np.arange(len(vocab_indices)), self.n_holders[in_vocab])
        tile_width = max(_CELLS_PER_TILE // max(len(self.scale), output_width), 1)
        for start in range(0, len(vocab_indices), tile_width):
            tile_indices = vocab_indices[start : start + tile_width]
            entry_slice = slice(*np.searchsorted(columns, [start, start + tile_width]))
            tile = np.zeros((len(tile_indices), len(self.scale)), dtype=np.float32)
            tile[columns[entry_slice] - start, rows[entry_slice]] = 1
            yield tile.T, tile_indices


class _LandmarkIndex:
    """The n-gram vocabulary of the landmark passages, with one bit per n-gram and landmark."""

    def __init__(self, passages: list[str], longest: int) -> None:
        presence = _NgramMatrix(pa.array(passages), longest)
        self.longest, self.scale = longest, presence.scale
        self.vocabulary = np.sort(presence.ngrams)
        self.bits = np.zeros(
            (len(self.vocabulary), -(-len(passages) // 8)), dtype=np.uint8
        )
        for tile, vocab_indices in presence.tiles(self.vocabulary, 1):
            self.bits[vocab_indices] = np.packbits(tile.T > 0, axis=1)

    def columns(self, vocab_indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self.bits[vocab_indices], axis=1, count=len(self.scale)
        ).astype(np.float32)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        presence = _NgramMatrix(texts, self.longest)
        shared_counts = np.zeros((len(texts), len(self.scale)))
        for tile, vocab_indices in presence.tiles(self.vocabulary, len(self.scale)):
            shared_counts += tile @ self.columns(vocab_indices)
        return shared_counts * np.outer(presence.scale, self.scale)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights."""
        scaled = coefficients * self.scale[:, None]
        starts = range(0, len(self.vocabulary), 4096)
        return np.concatenate(
            [self.columns(slice(i, i + 4096)) @ scaled for i in starts]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier with a weight per language and n-gram hash in the sorted ``vocabulary``."""

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    longest: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full ``text``.

        The score is the predicted language's share of the sum of positive regression outputs, with
        that sum floored at 1. Ties are broken by language name. Texts that are null or contain no
        letters get ``und`` and a score of 0, as do all texts if there was no training data. Long
        texts are processed in overlapping chunks, keeping only their distinct n-grams in memory.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return map_texts(
            docs.select("doc_id", "text"),
            lambda texts: broadcast_model.value._classify(texts),
            schema,
        )

    def _classify(self, texts: pa.Array) -> dict[str, Iterable]:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        presence = _NgramMatrix(texts, self.longest)
        raw_scores = np.zeros((len(texts), len(self.languages)))
        for tile, vocab_indices in presence.tiles(self.vocabulary, len(self.languages)):
            raw_scores += tile @ self.weights[vocab_indices]
        scores = np.maximum(raw_scores * presence.scale[:, None], 0)
        predictions = np.array(self.languages, dtype=object)[raw_scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(presence.has_letter, predictions, UNDETERMINED),
            "score": presence.has_letter
            * scores.max(axis=1)
            / np.maximum(scores.sum(axis=1), 1),
        }


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 2_000,
    n_landmarks: int = 384,
    longest: int = 4,
    ridge: float = 0.1,
    max_languages: int = MAX_LABELS,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, using up to ``max_examples`` documents.

    ``doc_id`` is used only for sampling. Rows with a null in any of the three columns and texts
    without letters are ignored. Examples are split into non-overlapping passages that double in
    length, so the model sees both short and long texts and each character once. Allow about 50
    landmarks per language. More than ``max_languages`` distinct values of ``lang`` raise
    ``ValueError``.
    """
    ship_library(docs.sparkSession)
    labels = docs.selectExpr("doc_id", "CAST(lang AS STRING) AS label")
    passages = _extract_passages(
        sample_examples(docs, labels, max_examples, max_languages).rows
    )
    languages = sorted(
        label for (label,) in passages.select("label").distinct().collect()
    )
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)), longest)

    landmark_texts = _select_landmark_passages(
        passages, max(n_landmarks // len(languages), 1)
    )
    landmarks = _LandmarkIndex(landmark_texts, longest)
    gram, targets = np.hsplit(
        _build_normal_equations(passages, landmarks, languages), [len(landmark_texts)]
    )
    penalty = ridge * landmarks.kernel(pa.array(landmark_texts)) + 1e-8 * np.eye(
        len(landmark_texts)
    )
    weights = landmarks.fold(np.linalg.solve(gram + penalty, targets))
    return LanguageModel(languages, landmarks.vocabulary, weights, longest)


def _extract_passages(examples: DataFrame) -> DataFrame:
    max_step_expr = f"CAST(log2(length(text) / {_MIN_PASSAGE_LENGTH} + 1) AS INT)"
    length_expr = f"shiftleft({_MIN_PASSAGE_LENGTH}, step)"
    return (
        examples.selectExpr(
            "label", "text", f"explode(sequence(0, {max_step_expr})) AS step"
        )
        .selectExpr(
            "label",
            f"substr(text, {length_expr} - {_MIN_PASSAGE_LENGTH - 1}, {length_expr}) AS text",
        )
        .where(F.col("text").rlike(_LETTER_PATTERN))
    )


def _select_landmark_passages(passages: DataFrame, max_per_language: int) -> list[str]:
    """Select each language's longest passages that are within the landmark length limit."""
    eligible = passages.where(F.length("text") <= _MAX_LANDMARK_LENGTH).distinct()
    window = Window.partitionBy("label").orderBy(
        F.length("text").desc(), F.xxhash64("text")
    )
    ranked = eligible.withColumn("place", F.row_number().over(window))
    return sorted(
        {row.text for row in ranked.where(F.col("place") <= max_per_language).collect()}
    )


def _build_normal_equations(
    passages: DataFrame, landmarks: _LandmarkIndex, languages: list[str]
) -> np.ndarray:
    """Compute ``K.T @ [K, Y]`` for the passage-landmark kernel ``K`` and one-hot labels ``Y``."""
    broadcast_landmarks = passages.sparkSession.sparkContext.broadcast(landmarks)
    shape = len(landmarks.scale), len(landmarks.scale) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, "text"):
            kernel = broadcast_landmarks.value.kernel(batch["text"])
            label_indices = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            total += kernel.T @ np.hstack(
                [kernel, np.eye(len(languages))[label_indices]]
            )
        if total.any():
            yield pa.record_batch(
                {"row": np.arange(len(total)), "sums": list(map(bytes, total))}
            )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(packed) for packed in group["sums"].to_pylist())
        return pa.table({"row": group["row"][:1], "sums": [bytes(sums)]})

    schema = "row bigint, sums binary"
    n_partitions = min(passages.sparkSession.sparkContext.defaultParallelism, 64)
    partial_sums = passages.repartition(n_partitions).mapInArrow(
        compute_partial_sums, schema
    )
    rows = sorted(
        partial_sums.groupBy("row").applyInArrow(merge_partial_sums, schema).collect()
    )
    return np.stack([np.frombuffer(sums) for _, sums in rows])
