"""Near-duplicate removal by min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both halves the hashing cost of a signature.
Because the two are sampled without replacement, the estimate is unbiased and has lower variance.

Signatures are split into LSH bands, and sets that match in any band are candidates. Only band keys
are shuffled for the full corpus. Candidate texts are then re-read and every link is verified on the
full sets, so there are no false positives. Bucket sizes are not capped; see :mod:`.linking`.

All functions read ``doc_id`` (an integer) and ``text``. A text that is null or has no words has an
empty set and no links, and a row with a null id has no links and no component. Rows that share an
id are treated as one document with the links of all their texts. Texts are never truncated and need
less than ten times their size in memory. Empty input yields no rows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shirestats.functions.expressions import named_columns
from shirestats.llm.batches import map_texts, lengths_to_offsets
from shirestats.llm.components import connected_components
from shirestats.llm.linking import SHINGLES_PER_TILE, JaccardLinker
from shirestats.llm.shingles import compute_set_digest, shingle_sets
from shirestats.llm.words import mix
from shirestats.operators.lookups import lookup
from shirestats.operators.sizes import prefilter_by_keys
from shirestats.storage.workspace import checkpoint

_DIGEST_COLUMNS = ["digest", "digest_rest"]


@dataclass(frozen=True)
class MinMaxHashing:
    """Min-max hashing parameters and signature computation.

    Two texts are linked if their word shingle sets have a Jaccard similarity of at least
    ``percent`` percent. Every ``band_width`` permutations produce one band of minima and one of
    maxima. With the defaults, the false negative rate for a pair at the threshold is one in two
    million; see :meth:`miss_chance`.
    """

    percent: int = 80
    shingle_words: int = 5
    n_permutations: int = 144
    band_width: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )
        if (
            not 0 < self.band_width <= self.n_permutations
            or self.n_permutations % self.band_width
        ):
            raise ValueError("n_permutations must be a multiple of band_width")

    def miss_chance(self, similarity: float) -> float:
        """Return an upper bound on the false negative rate at the given Jaccard similarity."""
        return (1 - similarity**self.band_width) ** (
            2 * self.n_permutations // self.band_width
        )

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's minima under all permutations, then its maxima (zeros if empty)."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        values = np.concatenate(sets).astype(np.uint32)
        permutation_ids = np.arange(self.n_permutations, dtype=np.uint64)
        random_bits = mix(
            mix(np.full_like(permutation_ids, self.seed)) + permutation_ids
        )
        # An affine map with an odd multiplier is a permutation of the 32-bit integers.
        multipliers = (random_bits | 1).astype(np.uint32)
        increments = (random_bits >> 32).astype(np.uint32)
        extrema = np.empty((2, self.n_permutations, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for minima, maxima, multiplier, increment in zip(
            *extrema, multipliers, increments
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        signatures = np.zeros((len(sets), 2 * self.n_permutations), np.uint32)
        signatures[sizes > 0] = np.concatenate(extrema).T
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one key per band of each signature, hashed from the band's index and values."""
        bands = signatures.reshape(len(signatures), -1, self.band_width)
        keys = mix(np.arange(bands.shape[1], dtype=np.uint64))
        for i in range(self.band_width):
            keys = mix(keys + bands[:, :, i])
        return keys.view(np.int64)


def find_min_max_groups(
    docs: DataFrame,
    hashing: MinMaxHashing = MinMaxHashing(),
    tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. Rows with a null id are always kept.
    """
    hashed = checkpoint(_compute_signatures(docs, hashing))
    # Deduplicate identical sets first; only the smallest id of each goes on to candidate search.
    distinct_sets = checkpoint(
        hashed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*_DIGEST_COLUMNS, "n_shingles", "band_keys")
        .agg(*named_columns(class_id="min(doc_id)", n_rows="count(1)"))
    )
    duplicated_sets = distinct_sets.where("n_rows > 1").select(
        *_DIGEST_COLUMNS, "class_id"
    )
    doc_digests = hashed.drop("band_keys")
    duplicates = lookup(
        doc_digests, duplicated_sets, _DIGEST_COLUMNS, ["doc_id"]
    ).where("doc_id <> class_id")

    groups = checkpoint(_find_candidate_groups(distinct_sets))
    links = JaccardLinker(
        _get_member_shingles(groups, docs, hashing), hashing.percent, tile
    ).spanning_links(groups)
    roots = connected_components(links.union(duplicates.select("doc_id", "class_id")))
    return lookup(
        doc_digests, roots.toDF("doc_id", "root"), ["doc_id"], _DIGEST_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL OR root = doc_id AS kept",
    )


def deduplicate_min_max(
    docs: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return the rows that :func:`find_min_max_groups` keeps, with all their columns."""
    duplicate_ids = checkpoint(
        find_min_max_groups(docs, hashing).where("NOT kept").select("doc_id")
    )
    return lookup(docs, duplicate_ids, ["doc_id"], ["text"], "left_anti")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")


def _compute_signatures(docs: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    """Compute the size, digest and band keys of each row's shingle set."""

    def hash_texts(texts: pa.Array) -> dict[str, Iterable]:
        sets = shingle_sets(texts, hashing.shingle_words)
        return {
            "n_shingles": list(map(len, sets)),
            **dict(
                zip(
                    _DIGEST_COLUMNS,
                    np.stack([compute_set_digest(shingles) for shingles in sets]).T,
                )
            ),
            "band_keys": list(hashing.band_keys(hashing.signatures(sets))),
        }

    schema = (
        "n_shingles bigint, digest bigint, digest_rest bigint, band_keys array<bigint>"
    )
    return map_texts(_select_texts(docs), hash_texts, schema)


def _find_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Group the sets that share an LSH bucket, using the bucket's smallest id as ``leader``.

    Near-duplicates share many buckets with the same leader, and these collapse into one group.
    """
    banded = distinct_sets.selectExpr(
        "class_id AS doc_id", "n_shingles AS size", "explode(band_keys) AS bucket"
    )
    buckets = banded.groupBy("bucket").agg(
        *named_columns(n_members="count(1)", leader="min(doc_id)")
    )
    shared_buckets = checkpoint(buckets.where("n_members > 1").drop("n_members"))
    members = lookup(
        prefilter_by_keys(banded, shared_buckets, ["bucket"]),
        shared_buckets,
        ["bucket"],
        ["doc_id"],
    )
    return members.drop("bucket").distinct()


def _get_member_shingles(
    groups: DataFrame, docs: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    """Return ``doc_id`` and serialized ``shingles`` for the members of the groups."""

    def serialize_shingles(texts: pa.Array) -> dict[str, Iterable]:
        sets = shingle_sets(texts, hashing.shingle_words)
        return {"shingles": [shingles.tobytes() for shingles in sets]}

    member_ids = checkpoint(groups.select("doc_id").distinct())
    prefiltered = prefilter_by_keys(_select_texts(docs), member_ids, ["doc_id"])
    member_texts = lookup(
        prefiltered, member_ids, ["doc_id"], ["text"], "left_semi"
    ).distinct()
    return checkpoint(
        map_texts(member_texts, serialize_shingles, "shingles binary").where(
            "shingles <> X''"
        )
    )
