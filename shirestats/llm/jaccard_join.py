"""Exact Jaccard self-join on word shingles using parity sketches, and near-duplicate removal.

1. Texts with identical shingle sets form a *class*. Only its representative, the smallest id, is
   passed to the later stages.
2. A prefilter on each set's fullest sketch blocks keeps the few sets that may have a match.
3. These candidates are joined on their rarest blocks within each size band (prefix filtering).
   Blocks from a passage shared by many texts sort last, so they generate no candidate pairs.
4. Each candidate is shuffled to its *group* once, however many blocks it shares. Groups are split
   into tiles of bounded size, where pairs are filtered by Hamming distance and then verified
   against the full sets.
5. When only connected components are needed, :mod:`.linking` completes the multi-tile groups, which
   avoids an all-pairs comparison of texts generated from the same template.

Shingles are compared by 64-bit hashes, and sets by 128-bit digests.

All functions read ``doc_id`` (an integer) and ``text``. A text that is null or has no words has an
empty set and no edges. Rows with a null id have no edges either. Rows that share an id are treated
as one document with the edges of all their texts. Texts are never truncated and need less than ten
times their size in memory. Empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shirestats.functions.expressions import named_columns
from shirestats.llm.batches import map_texts, find_run_starts, slice_batches
from shirestats.llm.components import connected_components
from shirestats.llm.linking import JaccardLinker
from shirestats.llm.parity_sketches import SimilarityConfig
from shirestats.llm.shingles import compute_set_digest
from shirestats.operators.lookups import lookup, salted_lookup, unique_column_name
from shirestats.storage.workspace import checkpoint

SHINGLES_PER_TILE = 1_000_000
# The first connected-components pass skips tile pairs, so smaller tiles add no row replication.
SHINGLES_PER_SPANNING_TILE = 250_000
# Smaller sets count as this many shingles, which also bounds the number of sets per tile.
_MIN_SET_WEIGHT = 1_000
_KEYS_PER_BATCH = 400_000
_KEYS_PER_BUCKET = 1_000_000
# Log base for bucketing block frequencies; blocks in the same bucket count as equally rare.
_RARITY_STEP = 32

_DIGEST_COLUMNS = ["digest", "digest_rest"]
_GROUP_KEYS = ["band", "leader"]
_TILE_PAIR_KEYS = [*_GROUP_KEYS, "low_tile", "high_tile"]
_EDGE_COLUMNS = ["left_id", "right_id", "n_shared", "n_union"]


@dataclass(frozen=True)
class SimilarPairs:
    """The similarity graph of a corpus, without expanding exact duplicates into pairs.

    Attributes:
        members: one row per input row with ``doc_id``, ``n_shingles`` and ``class_id``, the
            smallest id with the same non-empty set. All members of a class match each other.
        links: one row per matching pair of classes with ``left_id`` < ``right_id``, ``n_shared``
            and ``n_union``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile: int = SHINGLES_PER_TILE,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets and map each document to its class."""
    digests = _compute_digests(docs, similarity)
    classes = _group_exact_duplicates(digests)
    search = _CandidateSearch(docs, classes, similarity, tile)
    edges = search.compare(search.all_cells())
    members = lookup(
        digests,
        classes.select(*_DIGEST_COLUMNS, "class_id"),
        _DIGEST_COLUMNS,
        ["doc_id"],
        "left",
    )
    class_id_expr = "IF(doc_id IS NULL, NULL, coalesce(class_id, doc_id)) AS class_id"
    return SimilarPairs(
        members.selectExpr("doc_id", "n_shingles", class_id_expr), edges.distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile: int = SHINGLES_PER_SPANNING_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component. Sets already known
    to be connected are not compared, so a large cluster of near-duplicates takes linear rather
    than quadratic time.
    """
    digests = _compute_digests(docs, similarity)
    classes = _group_exact_duplicates(digests)
    duplicate_classes = classes.where("n_rows > 1").select(*_DIGEST_COLUMNS, "class_id")
    exact_duplicates = lookup(
        digests, duplicate_classes, _DIGEST_COLUMNS, ["doc_id"]
    ).where("doc_id <> class_id")
    spanning_edges = _CandidateSearch(docs, classes, similarity, tile).spanning_links()
    components = connected_components(
        spanning_edges.union(exact_duplicates.select("doc_id", "class_id"))
    )
    with_roots = lookup(
        digests, components.toDF("doc_id", "root"), ["doc_id"], _DIGEST_COLUMNS, "left"
    )
    return with_roots.selectExpr(
        "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    If several rows share that id, the one with the lexicographically smallest text is kept. Rows
    with a null id are always kept.
    """
    duplicates = checkpoint(
        find_near_duplicate_groups(docs, similarity)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
        .where("doc_id <> component_id OR count > 1")
    )
    unique_docs = lookup(
        docs, duplicates.select("doc_id"), ["doc_id"], ["text"], "left_anti"
    )
    repeated_ids = duplicates.where("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rank_col = unique_column_name("place", docs)
    window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    tied_rows = lookup(docs, repeated_ids, ["doc_id"], ["text"], "left_semi")
    first_rows = tied_rows.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) == 1
    )
    return unique_docs.union(first_rows.drop(rank_col))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")


def _compute_digests(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size and digest of each input row's shingle set."""

    def digest_batch(texts: pa.Array) -> dict[str, Iterable]:
        shingle_sets = similarity.shingle_sets(texts)
        digests = np.stack([compute_set_digest(shingles) for shingles in shingle_sets])
        return {
            "n_shingles": list(map(len, shingle_sets)),
            **dict(zip(_DIGEST_COLUMNS, digests.T)),
        }

    schema = "n_shingles bigint, digest bigint, digest_rest bigint"
    return checkpoint(map_texts(_select_texts(docs), digest_batch, schema))


def _group_exact_duplicates(digests: DataFrame) -> DataFrame:
    valid_digests = digests.where("n_shingles > 0 AND doc_id IS NOT NULL")
    aggregations = named_columns(class_id="min(doc_id)", n_rows="count(1)")
    return checkpoint(
        valid_digests.groupBy(*_DIGEST_COLUMNS, "n_shingles").agg(*aggregations)
    )


def _count_shared_blocks(
    docs: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Return, per ``digest``, an upper-bound ``count`` of its fullest blocks found in other sets.

    This is the only shuffle over the whole corpus, so keys are packed into binary arrays instead
    of one row each. Each task deduplicates the keys of a batch before the shuffle.
    """
    # Use several buckets per partition to reduce skew from hash partitioning.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        similarity.max_difference(n_shingles) // _KEYS_PER_BUCKET, 4 * n_partitions
    )

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_batch in _iter_key_batches(batches, similarity):
            keys, digests, matched_digests = _deduplicate_keys(*key_batch)
            bucket_ids = (keys >> 32) * np.uint64(n_buckets) >> 32
            starts = find_run_starts(bucket_ids)
            spans = list(pairwise([*starts, len(keys)]))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[starts].astype(np.int64),
                    "keys": [keys[start:end].tobytes() for start, end in spans],
                    "owners": [digests[start:end].tobytes() for start, end in spans],
                    "met": [
                        chunk.tobytes()
                        for chunk in np.array_split(matched_digests, len(spans))
                    ],
                }
            )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        keys, digests, matched_digests = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
            for name in ("keys", "owners", "met")
        )
        return pa.table(
            {"digest": np.append(matched_digests, _deduplicate_keys(keys, digests)[2])}
        )

    schema = "bucket bigint, keys binary, owners binary, met binary"
    packed_keys = docs.select("text").mapInArrow(pack_buckets, schema)
    return (
        packed_keys.groupBy("bucket")
        .applyInArrow(merge_bucket, "digest bigint")
        .groupBy("digest")
        .count()
    )


def _iter_key_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the keys of each set's fullest blocks, paired with its digest."""
    keys, digests, n_keys = [], [], 0
    for batch in slice_batches(batches, "text"):
        for shingles in similarity.shingle_sets(batch["text"].fill_null("")):
            for band in similarity.bands(len(shingles)):
                keys.append(similarity.fullest_blocks(shingles, band))
                digests.append(np.full(len(keys[-1]), compute_set_digest(shingles)[0]))
                n_keys += len(keys[-1])
        if n_keys >= _KEYS_PER_BATCH:
            yield np.concatenate(keys), np.concatenate(digests)
            keys, digests, n_keys = [], [], 0
    if keys:
        yield np.concatenate(keys), np.concatenate(digests)


def _deduplicate_keys(
    keys: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, one digest per key, and the digests that share a key."""
    order = np.argsort(keys)
    keys, digests = keys[order], digests[order]
    is_shared = (keys[1:] == keys[:-1]) & (digests[1:] != digests[:-1])
    starts = find_run_starts(keys)
    return (
        keys[starts],
        digests[starts],
        digests[np.append(is_shared, False) | np.append(False, is_shared)],
    )


class _CandidateSearch:
    """The sets that passed the prefilter, grouped so that every similar pair shares a group."""

    def __init__(
        self,
        docs: DataFrame,
        classes: DataFrame,
        similarity: SimilarityConfig,
        tile: int,
    ) -> None:
        self.similarity, self.tile = similarity, tile
        self.sets = self._screened_sets(docs, classes)
        self.groups = self._with_tile_counts(self._pigeonhole_join())

    def spanning_links(self) -> DataFrame:
        """Return edges that have the same connected components as the full similarity graph.

        Each member of a large group is first assigned to two of its tiles, which connects most
        near-duplicates. Only groups that still span several components are processed further.
        """
        tile_ids = F.array_distinct(
            F.array(_assign_tile("n_tiles", 1), _assign_tile("n_tiles", 2))
        )
        assignments = self.groups.withColumn("tile", F.explode(tile_ids))
        diagonal_pairs = assignments.selectExpr(
            "*", "tile AS low_tile", "tile AS high_tile"
        )
        edges = self.compare(diagonal_pairs, spanning=True).select(
            "left_id", "right_id"
        )
        large_groups = self.groups.where("n_tiles > 1")
        return JaccardLinker(
            self.sets, self.similarity.percent, 2 * self.tile
        ).with_links_in_crowds(edges, large_groups)

    def all_cells(self) -> DataFrame:
        """Replicate members across tile pairs so that any two in a group share a tile pair."""
        return (
            self.groups.withColumn("tile", _assign_tile("n_tiles", 0))
            .selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS other")
            .select(
                "*",
                *named_columns(
                    low_tile="least(tile, other)", high_tile="greatest(tile, other)"
                ),
            )
        )

    def compare(self, tile_pairs: DataFrame, spanning: bool = False) -> DataFrame:
        """Return the verified edges within each tile, or between the two tiles of each pair."""
        similarity = self.similarity

        def iter_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, int, int]]:
            rows = (
                row
                for batch in slice_batches(batches, "shingles")
                for row in batch.to_pylist()
            )
            for (band, _, _, high_tile), members in groupby(
                rows, itemgetter(*_TILE_PAIR_KEYS)
            ):
                members = list(members)
                shingle_sets = [
                    np.frombuffer(row["shingles"], np.uint64) for row in members
                ]
                split_index = sum(row["tile"] < high_tile for row in members)
                for i, j, n_shared in similarity.links(
                    shingle_sets, band, split_index, spanning
                ):
                    ids = sorted([members[i]["doc_id"], members[j]["doc_id"]])
                    yield *ids, n_shared, len(shingle_sets[i]) + len(
                        shingle_sets[j]
                    ) - n_shared

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for edges in batched(iter_edges(batches), 100_000):
                yield pa.record_batch(
                    dict(zip(_EDGE_COLUMNS, np.array(edges, dtype=np.int64).T))
                )

        return (
            tile_pairs.select(*_TILE_PAIR_KEYS, "tile", "doc_id")
            .join(self.sets.hint("merge"), "doc_id")
            .repartition(*_TILE_PAIR_KEYS)
            .sortWithinPartitions(*_TILE_PAIR_KEYS, "tile")
            .mapInArrow(
                verify_partition, ", ".join(f"{name} bigint" for name in _EDGE_COLUMNS)
            )
            .where("left_id < right_id")
        )

    def _screened_sets(self, docs: DataFrame, classes: DataFrame) -> DataFrame:
        """Return ``doc_id`` and packed ``shingles`` for representatives that may have a match."""
        similarity = self.similarity
        shared_counts = _count_shared_blocks(
            docs, similarity, classes.agg(F.sum("n_shingles")).first()[0] or 0
        )
        meets_threshold = f"count >= {similarity.least_common_blocks('n_shingles')}"
        candidates = classes.join(shared_counts, "digest").where(meets_threshold)
        candidate_ids = checkpoint(candidates.selectExpr("class_id AS doc_id"))
        candidate_docs = lookup(
            _select_texts(docs), candidate_ids, ["doc_id"], ["doc_id"], "left_semi"
        ).distinct()

        def pack_shingles(texts: pa.Array) -> dict[str, Iterable]:
            return {
                "shingles": [
                    shingles.tobytes() for shingles in similarity.shingle_sets(texts)
                ]
            }

        return checkpoint(
            map_texts(candidate_docs, pack_shingles, "shingles binary").where(
                "shingles <> X''"
            )
        )

    def _pigeonhole_join(self) -> DataFrame:
        """Assign each set to the groups of its rarest blocks (prefix filtering).

        The prefix has one more block than the number allowed to differ. Similar sets use the same
        block order, so their first common block is in both prefixes. A block's group is keyed by
        its ``leader``, the smallest id containing it. Near-duplicates have the same leader for most
        blocks, so ordering by leader keeps them in few groups.
        """
        blocks = self._blocks()
        aggregations = named_columns(
            count="count(1)", leader="min(doc_id)", at_home="max(at_home)"
        )
        shared_blocks = checkpoint(
            blocks.groupBy("key").agg(*aggregations).where("count > 1")
        )
        rarity_expr = f"floor(log({_RARITY_STEP}, count)) AS rarity"
        block_order = (
            shared_blocks.where("at_home")
            .selectExpr("key", "leader", rarity_expr)
            .hint("merge")
        )
        most_frequent_first = (
            "PARTITION BY doc_id, band ORDER BY rarity DESC, leader DESC"
        )
        return (
            salted_lookup(
                blocks.drop("at_home"),
                block_order,
                ["key"],
                ["doc_id"],
                sizes=shared_blocks,
            )
            .groupBy("doc_id", "band", "rarity", "leader")
            .agg(
                *named_columns(
                    n_blocks="count(1)", n_spare="min(n_spare)", size="max(size)"
                )
            )
            .selectExpr(
                "*", f"sum(n_blocks) OVER ({most_frequent_first}) > n_spare AS needed"
            )
            .where("needed")
            .select(*_GROUP_KEYS, "doc_id", "size")
            .distinct()
        )

    def _blocks(self) -> DataFrame:
        """Return one row per set, band and used block. ``n_spare`` blocks lie outside the prefix."""
        similarity = self.similarity
        metadata_ddl = "doc_id bigint, band int, at_home boolean, size int, n_spare int"
        metadata_schema = to_arrow_schema(StructType.fromDDL(metadata_ddl))

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "shingles"):
                metadata, keys = [], []
                for doc_id, packed in zip(
                    batch["doc_id"].to_pylist(), batch["shingles"].to_pylist()
                ):
                    shingles = np.frombuffer(packed, np.uint64)
                    for band_index, band in enumerate(similarity.bands(len(shingles))):
                        keys.append(similarity.blocks(shingles, band)[0].view(np.int64))
                        n_spare = (
                            len(keys[-1]) - similarity.max_difference(len(shingles)) - 1
                        )
                        metadata.append(
                            (doc_id, band, band_index == 0, len(shingles), n_spare)
                        )
                metadata_batch = pa.RecordBatch.from_struct_array(
                    pa.array(metadata, pa.struct(metadata_schema))
                )
                yield metadata_batch.append_column(
                    "keys", pa.array(keys, pa.list_(pa.int64()))
                )

        sketches = self.sets.mapInArrow(
            compute_sketches, f"{metadata_ddl}, keys array<bigint>"
        )
        return sketches.select(*metadata_schema.names, F.explode("keys").alias("key"))

    def _with_tile_counts(self, members: DataFrame) -> DataFrame:
        """Drop single-member groups and add ``n_tiles``, the number of tiles each group needs."""
        members = checkpoint(members)
        n_tiles_expr = f"ceil(sum(greatest(size, {_MIN_SET_WEIGHT})) / {self.tile})"
        group_sizes = members.groupBy(*_GROUP_KEYS).agg(
            *named_columns(n_members="count(1)", n_tiles=n_tiles_expr)
        )
        tile_counts = checkpoint(group_sizes.where("n_members > 1").drop("n_members"))
        return lookup(members, tile_counts, _GROUP_KEYS, ["doc_id"])


def _assign_tile(n_tiles_col: str, seed: int) -> Column:
    return F.expr(f"pmod(xxhash64(doc_id, leader, {seed}), greatest({n_tiles_col}, 1))")
