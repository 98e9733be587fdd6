"""Toxicity scoring with k-nearest-neighbour voting over labelled examples, by TF-IDF cosine.

Abuse is a few words in a long text, so with a full vocabulary the nearest neighbours would merely
share its topic. The vocabulary is therefore limited to words and stems that are significantly more
frequent in toxic examples. Each word maps to its most discriminative term, and all other words map
to one out-of-vocabulary term. A term's weight is the square root of its count times its inverse
document frequency in the whole corpus.

A block-max inverted index finds the exact nearest neighbours. Their votes are weighted by inverse
distance, then calibrated to probabilities by a logistic regression fitted on leave-one-out votes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns
from shirestats.llm.batches import (
    find_sorted,
    filter_texts,
    map_texts,
    find_run_starts,
    slice_batches,
)
from shirestats.llm.block_max_index import BlockMaxIndex, SparseVector
from shirestats.llm.examples import sample_examples
from shirestats.llm.shingles import shingle_sets
from shirestats.llm.words import (
    to_code_points,
    hash_spans,
    in_categories,
    mix,
    chunk_texts,
    find_true_runs,
)
from shirestats.operators.lookups import lookup
from shirestats.storage.workspace import checkpoint

STEM_LENGTHS = range(3, 8)
# Term selection thresholds: the minimum likelihood-ratio statistic (p = 0.0001), and the minimum
# ratio of a term's frequency in toxic texts to its frequency in clean texts.
MIN_STATISTIC = 15.1
MIN_LIFT = 4
# A stem with several endings in one text is stronger evidence than with one, which matters for
# languages with few toxic examples. These limits stop a single text from getting a term selected.
MAX_FORMS_PER_TEXT = 4
MIN_TOXIC_TEXTS = 2
# Minimum Jaccard similarity (percent) of five-word shingle sets for examples to be near-duplicates.
COPY_PERCENT = 80
# Added to a neighbour's distance, so that an identical example does not outvote all others.
_NEARNESS = 0.05
_ROW_BITS = 20
_ROW_MASK = np.uint64((1 << _ROW_BITS) - 1)
_EVIDENCE_TYPE = (
    "array<struct<doc_id: bigint, cosine: double, n_toxic: int, n_clean: int>>"
)
_INDEX_TOO_LARGE_MESSAGE = (
    "the examples exceed max_index_bytes; raise it or lower max_examples"
)


class Vocabulary:
    """Hashes of the selected terms, most significant first. The last ID is out-of-vocabulary."""

    def __init__(self, hashes: Iterable[int]) -> None:
        hashes = np.array(list(hashes), dtype=np.uint64)
        self.n_terms = len(hashes) + 1
        self._sorted = np.sort(hashes)
        self._numbers = np.append(np.argsort(hashes), len(hashes))
        self._may_hold = np.zeros(1 << _ROW_BITS, dtype=bool)
        self._may_hold[hashes & _ROW_MASK] = True

    def count(self, texts: pa.Array) -> list[bytes]:
        """Return each text's (term ID, count) pairs, packed as bytes so they can serve as keys."""
        chunk_keys, counts = map(
            np.concatenate, zip(*map(self._cells, chunk_texts(texts)))
        )
        keys, inverse = np.unique(chunk_keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
        pairs = np.stack([keys % self.n_terms, counts], axis=1).astype(np.int32)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * self.n_terms)
        # Cosine is scale-invariant; dividing by the GCD makes all out-of-vocabulary texts equal.
        lengths = np.diff(offsets)
        divisors = np.gcd.reduceat(pairs[:, 1], offsets[:-1][lengths > 0])
        pairs[:, 1] //= np.repeat(divisors, lengths[lengths > 0])
        return [pairs[start:end].tobytes() for start, end in pairwise(offsets.tolist())]

    def _cells(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct packed (text index, term ID) keys and their counts."""
        text_idx, forms = _hash_word_forms(texts)
        term_ids = np.full(len(text_idx), self.n_terms - 1)
        for word_idx, hashes in forms:
            is_candidate = self._may_hold[hashes & _ROW_MASK]
            form_ids = self._numbers[find_sorted(self._sorted, hashes[is_candidate])]
            term_ids[word_idx[is_candidate]] = np.minimum(
                term_ids[word_idx[is_candidate]], form_ids
            )
        return np.unique(text_idx * self.n_terms + term_ids, return_counts=True)


class NeighbourIndex:
    """Nearest-neighbour index. Examples with equal vectors share an entry and vote pro rata."""

    def __init__(
        self, examples: Iterable[tuple[int, bool, bytes]], idf: np.ndarray, k: int
    ) -> None:
        self.idf, self.k = idf, k
        groups = defaultdict(list)
        for doc_id, toxic, counts in examples:
            groups[bytes(counts)].append((doc_id, toxic))
        self.counts = sorted(groups, key=self._heaviest_terms)
        self.first_id = [min(groups[counts])[0] for counts in self.counts]
        label_counts = [
            np.bincount([toxic for _, toxic in groups[c]], minlength=2)
            for c in self.counts
        ]
        self.tallies = np.array(label_counts, dtype=int).reshape(-1, 2)
        self.index = BlockMaxIndex(
            [self.vector(counts) for counts in self.counts], len(idf)
        )

    def vector(self, counts: bytes) -> SparseVector:
        """Return the L2-normalised TF-IDF vector for packed term counts."""
        terms, frequencies = np.frombuffer(counts, np.int32).reshape(-1, 2).T
        weights = np.sqrt(frequencies) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def vote(self, cosines: np.ndarray, label_counts: np.ndarray) -> tuple[float, int]:
        """Return the weighted toxic share of the ``k`` nearest examples and their entry count."""
        sizes = label_counts.sum(axis=1)
        n_voters = np.clip(self.k - np.cumsum(sizes) + sizes, 0, sizes)
        weights = n_voters / (1 - cosines + _NEARNESS)
        toxic_weight = weights @ (label_counts[:, 1] / np.maximum(sizes, 1))
        return (
            toxic_weight / weights.sum() if toxic_weight else 0.0
        ), np.count_nonzero(n_voters)

    def votes_of_others(self) -> Iterator[tuple[float, int, int]]:
        """Yield (leave-one-out vote, label, example count) for each label of each entry."""
        for entry, counts in enumerate(self.counts):
            entries, cosines = self.index.nearest(self.vector(counts), self.k + 1)
            for label in np.flatnonzero(self.tallies[entry]):
                label_counts = self.tallies[entries]
                label_counts[entries == entry, label] -= 1
                yield self.vote(cosines, label_counts)[0], label, self.tallies[
                    entry, label
                ]

    def _heaviest_terms(self, counts: bytes) -> tuple[list[int], bytes]:
        terms, weights = self.vector(counts)
        return terms[np.argsort(-weights, kind="stable")].tolist(), counts


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. A row's score depends only on its full ``text``.

    A text that is null or has no words has no neighbours, and scores as if all of them were clean.
    Duplicate rows get the same score, and empty input gives empty output. Long texts are processed
    in chunks.
    """

    vocabulary: Vocabulary
    neighbours: NeighbourIndex
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the probability ``score``, ``vote`` and ``evidence`` for each row.

        ``evidence`` lists the index entries that voted, nearest first. Each has the smallest
        ``doc_id`` of its examples, their ``cosine`` with the text, and toxic and clean counts.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        schema = f"score double, vote double, evidence {_EVIDENCE_TYPE}"
        return map_texts(
            docs.select("doc_id", "text"), lambda t: model.value._judge(t), schema
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with all their columns."""
        model = docs.sparkSession.sparkContext.broadcast(self)
        return filter_texts(
            docs, lambda texts: model.value._judge(texts)["score"] < threshold
        )

    def _judge(self, texts: pa.Array) -> dict[str, Iterable]:
        term_counts = self.vocabulary.count(texts)
        results = {counts: self._poll(counts) for counts in set(term_counts)}
        votes = np.array([results[counts][0] for counts in term_counts])
        return {
            "score": _sigmoid(self.intercept + self.slope * votes),
            "vote": votes,
            "evidence": [results[counts][1] for counts in term_counts],
        }

    def _poll(self, counts: bytes) -> tuple[float, list[tuple]]:
        knn = self.neighbours
        entries, cosines = knn.index.nearest(knn.vector(counts), knn.k)
        vote, n_entries = knn.vote(cosines, knn.tallies[entries])
        doc_ids = (knn.first_id[entry] for entry in entries[:n_entries])
        n_clean, n_toxic = knn.tallies[entries].T.tolist()
        return vote, list(zip(doc_ids, cosines.tolist(), n_toxic, n_clean))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 7,
    max_examples: int = 20_000,
    max_index_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_examples`` labelled ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); nulls and unknown IDs are ignored. Every
    sampled example is indexed. Verified near-duplicates are removed for term selection only, so
    that their incidental words do not appear significant. Document frequencies come from all of
    ``docs``. Without toxic examples every text scores near 0.

    The index is broadcast, so terms or vectors exceeding ``max_index_bytes`` raise ``ValueError``.
    """
    docs = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    labels_df = labels.selectExpr("doc_id", "CAST(toxic AS BOOLEAN) AS label")
    sample = sample_examples(
        docs, labels_df.join(docs, "doc_id", "left_semi"), max_examples
    )
    examples = sample.rows
    sample_sizes = defaultdict(int, examples.groupBy("label").count().collect())

    vocabulary = _select_terms(_deduplicate_examples(examples), max_index_bytes // 8)
    counts_df = map_texts(
        examples, lambda t: {"counts": vocabulary.count(t)}, "counts binary"
    )
    counts_df = checkpoint(counts_df)
    if (
        counts_df.selectExpr("sum(octet_length(counts))").first()[0] or 0
    ) > max_index_bytes:
        raise ValueError(_INDEX_TOO_LARGE_MESSAGE)
    neighbours = NeighbourIndex(counts_df.collect(), _compute_idf(docs, vocabulary), k)
    class_weights = [
        sample.population.get(label, 0) / max(sample_sizes[label], 1)
        for label in (False, True)
    ]
    return ToxicityModel(
        vocabulary, neighbours, *_calibrate(neighbours, np.array(class_weights))
    )


def _hash_word_forms(
    texts: pa.Array,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's text index, and (word indices, hashes) for words and each stem length.

    A word is a lowercased run of letters, marks and digits. Hashes leave ``_ROW_BITS`` bits free
    for packing in a row index.
    """
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    starts, ends = find_true_runs(in_categories("L", "M", "N")[code_points])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    word_idx = np.arange(len(starts))
    lengths = ends - starts
    forms = [
        (
            word_idx,
            hash_spans(code_points.view(np.uint8), 4 * starts, 4 * ends) >> _ROW_BITS,
        )
    ]
    stem_hashes = np.zeros(len(word_idx), dtype=np.uint64)
    for length in range(1, STEM_LENGTHS.stop):
        long_enough = lengths[word_idx] >= length
        word_idx = word_idx[long_enough]
        stem_hashes = mix(
            stem_hashes[long_enough] + code_points[starts[word_idx] + length - 1]
        )
        if length in STEM_LENGTHS:
            forms.append((word_idx, stem_hashes >> _ROW_BITS))
    return text_idx, forms


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop verified near-duplicates of the first example in each (label, min shingle) group."""

    def compute_shingles(texts: pa.Array) -> dict[str, Iterable]:
        return {
            "shingles": [shingles.view(np.int64) for shingles in shingle_sets(texts, 5)]
        }

    shingles_df = map_texts(examples, compute_shingles, "shingles array<bigint>").where(
        "size(shingles) > 0"
    )
    shingles_df = checkpoint(shingles_df.selectExpr("*", "shingles[0] AS least"))
    group_keys = ["label", "least"]
    first_ids_df = (
        shingles_df.groupBy(*group_keys)
        .agg(*named_columns(doc_id="min(doc_id)", n="count(1)"))
        .where("n > 1")
    )
    canonical_df = shingles_df.join(
        F.broadcast(first_ids_df), [*group_keys, "doc_id"], "left_semi"
    )
    canonical_df = checkpoint(
        canonical_df.selectExpr(*group_keys, "doc_id AS first_id", "shingles AS first")
    )
    n_shared = "size(array_intersect(shingles, first))"
    n_total = "size(shingles) + size(first)"
    is_duplicate = (
        f"{100 + COPY_PERCENT}L * {n_shared} >= {COPY_PERCENT}L * ({n_total})"
    )
    duplicates_df = lookup(shingles_df, canonical_df, group_keys, ["doc_id"]).where(
        f"doc_id > first_id AND {is_duplicate}"
    )
    duplicates_df = checkpoint(duplicates_df.select("doc_id", "label"))
    return examples.join(F.broadcast(duplicates_df), ["doc_id", "label"], "left_anti")


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count the distinct words matching each ``term`` per text, summed over the ``toxic`` and
    ``clean`` examples. ``toxic_texts`` is the number of toxic examples containing the term.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            text_idx, forms = _hash_word_forms(
                _deduplicate_words(batch["text"].fill_null(""))
            )
            keys = [
                hashes << _ROW_BITS | text_idx[word_idx].astype(np.uint64)
                for word_idx, hashes in forms
            ]
            is_new_word = np.zeros(len(text_idx), dtype=bool)
            is_new_word[np.unique(keys[0], return_index=True)[1]] = True
            new_word_keys = [
                form_keys[is_new_word[word_idx]]
                for form_keys, (word_idx, _) in zip(keys, forms)
            ]
            keys, n_forms = np.unique(np.concatenate(new_word_keys), return_counts=True)
            n_forms = np.minimum(n_forms, MAX_FORMS_PER_TEXT)
            starts = find_run_starts(keys >> _ROW_BITS)
            is_toxic = batch["label"].to_numpy(zero_copy_only=False)[keys & _ROW_MASK]
            yield pa.record_batch(
                {
                    "term": (keys[starts] >> _ROW_BITS).astype(np.int64),
                    "toxic": np.add.reduceat(n_forms * is_toxic, starts),
                    "clean": np.add.reduceat(n_forms * ~is_toxic, starts),
                    "toxic_texts": np.add.reduceat(is_toxic, starts, dtype=np.int64),
                }
            )

    schema = "term bigint, toxic bigint, clean bigint, toxic_texts bigint"
    sums = named_columns(
        toxic="sum(toxic)", clean="sum(clean)", toxic_texts="sum(toxic_texts)"
    )
    return checkpoint(
        examples.mapInArrow(count_partition, schema).groupBy("term").agg(*sums)
    )


def _deduplicate_words(texts: pa.Array) -> pa.Array:
    """Reduce each text to its distinct words, which is all that term counting needs."""
    distinct_words = (
        words.values.unique().to_pylist() for words in pc.ascii_split_whitespace(texts)
    )
    return pa.array(map(" ".join, distinct_words), pa.string())


def _select_terms(examples: DataFrame, max_terms: int) -> Vocabulary:
    """Select the terms significantly associated with the toxic label, most significant first."""
    term_counts_df = _count_terms(examples)
    n_toxic, n_clean = term_counts_df.selectExpr("sum(toxic)", "sum(clean)").first()
    if not (n_toxic and n_clean):
        return Vocabulary([])

    def entropy(a: object, b: object) -> str:
        parts = (f"({n}) * ln(greatest({n}, 1))" for n in (f"bigint({a}) + {b}", a, b))
        return f"({' - '.join(parts)})"

    absent_entropy = entropy(f"{n_toxic} - toxic", f"{n_clean} - clean")
    statistic = f"2 * ({entropy(n_toxic, n_clean)} - {entropy('toxic', 'clean')} - {absent_entropy})"
    selected_df = (
        term_counts_df.where(f"toxic_texts >= {MIN_TOXIC_TEXTS}")
        .where(f"toxic / {n_toxic} >= {MIN_LIFT} * clean / {n_clean}")
        .select("term", *named_columns(statistic=statistic))
        .where(f"statistic >= {MIN_STATISTIC}")
        .orderBy(F.desc("statistic"), "term")
    )
    if selected_df.count() > max_terms:
        raise ValueError(_INDEX_TOO_LARGE_MESSAGE)
    return Vocabulary(row.term for row in selected_df.collect())


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each term's smoothed IDF. An extra term ID carries the total document count."""
    n_terms = vocabulary.n_terms

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(n_terms + 1, dtype=np.int64)
        for batch in slice_batches(batches, "text"):
            pairs = np.frombuffer(
                b"".join(vocabulary.count(batch["text"].fill_null(""))), np.int32
            )
            doc_freqs += np.append(
                np.bincount(pairs[::2], minlength=n_terms), len(batch)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    doc_freqs = np.zeros(n_terms + 1)
    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "term bigint, n bigint"
    )
    for term, n in partial_counts_df.groupBy("term").sum("n").collect():
        doc_freqs[term] = n
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _calibrate(
    neighbours: NeighbourIndex, class_weights: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of a logistic regression of labels on votes (Platt, 1999).

    Examples are weighted by their label's inverse sampling rate. Two pseudo-observations (votes 0
    and 1, with targets 0.1 and 0.9) keep the coefficients finite when there are few examples.
    """
    votes, labels, counts = np.array([*neighbours.votes_of_others()]).reshape(-1, 3).T
    weights = counts * class_weights[labels.astype(int)]
    weights = np.append(weights * counts.sum() / max(weights.sum(), 1), [1, 1])
    targets = np.append(labels, [0.1, 0.9])
    design = np.stack([np.ones(len(targets)), np.append(votes, [0, 1])], axis=1)
    coefficients = np.zeros(2)
    for _ in range(25):
        fitted = _sigmoid(design @ coefficients)
        hessian = design.T * (weights * fitted * (1 - fitted)) @ design + 1e-9 * np.eye(
            2
        )
        coefficients += np.linalg.solve(
            hessian, design.T @ (weights * (targets - fitted))
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
