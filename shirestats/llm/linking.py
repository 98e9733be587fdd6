"""Find the exact connected components of candidate sets without an all-pairs comparison.

Candidates arrive in *groups*, which are partitioned into *tiles* small enough for one task. A
single-tile group is resolved directly. A larger, *oversized* group usually consists of
near-duplicates or of texts that share a template, and is handled in three steps:

1. Replicate the group's leader to every tile, which connects near-duplicates in linear time.
2. If the group still has several components, regroup its members by their rarest shingles. These
   form a prefix that must contain the first shingle of any sufficient overlap (prefix filtering;
   Xiao, Wang, Lin and Yu, 2008), so a shared template alone no longer makes texts candidates.
   Repeat step 1 on the new groups.
3. Compare each member outside its group's largest component with all other members, tile by tile.

No step loses a link, so the components match those of an all-pairs comparison within each group.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shirestats.functions.expressions import named_columns
from shirestats.llm.batches import lengths_to_offsets, slice_batches
from shirestats.llm.components import connected_components
from shirestats.llm.words import flatten_to_bytes
from shirestats.operators.lookups import lookup, salted_lookup
from shirestats.operators.sizes import prefilter_by_keys
from shirestats.storage.workspace import checkpoint

SHINGLES_PER_TILE = 500_000
# Every set counts as at least this many shingles, which also bounds the number of sets per tile.
_MIN_SET_WEIGHT = 2_000
_TILE_PAIR_KEYS = ["leader", "low_tile", "high_tile"]


class JaccardLinker:
    """Link sets whose Jaccard similarity is at least ``percent`` percent.

    ``sets_df`` is a materialized table of ``doc_id`` and ``shingles``, a non-empty sorted hash
    array serialized as bytes. Groups are rows of ``leader``, ``doc_id`` and the set's ``size``,
    and each leader is a member of its own group. The returned links are id pairs that produce the
    same connected components as the full set of links.
    """

    def __init__(
        self, sets_df: DataFrame, percent: int, tile: int = SHINGLES_PER_TILE
    ) -> None:
        self.sets = sets_df
        self.percent = percent
        self.tile = tile

    def spanning_links(self, groups: DataFrame) -> DataFrame:
        """Return links that span the connected components within each group."""
        links, oversized_groups = self._around_leaders(groups)
        return self.with_links_in_crowds(links, oversized_groups)

    def with_links_in_crowds(
        self, links: DataFrame, oversized_groups: DataFrame
    ) -> DataFrame:
        """Extend the known links with those still missing within the oversized groups."""
        links, unresolved = self._divided(links, oversized_groups)
        if unresolved is None:
            return links
        new_links, oversized_groups = self._around_leaders(
            self._by_rare_shingles(unresolved)
        )
        links, unresolved = self._divided(links.union(new_links), oversized_groups)
        return (
            links
            if unresolved is None
            else links.union(self.compare(self._open_cells(unresolved)))
        )

    def compare(self, tile_pairs: DataFrame) -> DataFrame:
        """Return the links within each tile or between paired tiles, verified on the full sets."""
        percent = self.percent

        def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
            rows = (
                row
                for batch in slice_batches(batches, "shingles")
                for row in batch.to_pylist()
            )
            for (_, _, high_tile), tile_rows in groupby(
                rows, itemgetter(*_TILE_PAIR_KEYS)
            ):
                tile_rows = list(tile_rows)
                sets = [np.frombuffer(row["shingles"], np.uint64) for row in tile_rows]
                split = sum(row["tile"] < high_tile for row in tile_rows)
                for left, right in _find_spanning_pairs(sets, split, percent):
                    yield tile_rows[left]["doc_id"], tile_rows[right]["doc_id"]

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pairs in batched(find_links(batches), 100_000):
                yield pa.record_batch(list(zip(*pairs)), ["left_id", "right_id"])

        assignments = checkpoint(tile_pairs.select(*_TILE_PAIR_KEYS, "tile", "doc_id"))
        sets_df = prefilter_by_keys(self.sets, assignments, ["doc_id"])
        return (
            salted_lookup(
                assignments, sets_df.hint("merge"), ["doc_id"], _TILE_PAIR_KEYS
            )
            .repartition(*_TILE_PAIR_KEYS)
            .sortWithinPartitions(*_TILE_PAIR_KEYS, "tile")
            .mapInArrow(verify_partition, "left_id bigint, right_id bigint")
        )

    def _around_leaders(self, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links within each tile (leader included) and the oversized groups' members."""
        members = self._with_tile_counts(groups, n_tiles="true")
        tiles_expr = f"IF(doc_id = leader, sequence(0L, n_tiles - 1), array({_assign_tile('n_tiles')}))"
        assignments = members.selectExpr("*", f"explode({tiles_expr}) AS tile")
        tile_pairs = assignments.selectExpr(
            "*", "tile AS low_tile", "tile AS high_tile"
        )
        return self.compare(tile_pairs), members.where("n_tiles > 1")

    def _divided(
        self, links: DataFrame, oversized_groups: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the links and the members, with ``root``, of multi-component groups (or None)."""
        if oversized_groups.isEmpty():
            return links, None
        roots = connected_components(links)
        with_roots = lookup(
            oversized_groups,
            roots.toDF("doc_id", "root"),
            ["doc_id"],
            ["leader"],
            "left",
        )
        members = with_roots.selectExpr(
            "leader", "doc_id", "size", "coalesce(root, doc_id) AS root"
        )
        group_flags = members.groupBy("leader").agg(
            *named_columns(divided="min(root) < max(root)")
        )
        unresolved_leaders = checkpoint(group_flags.where("divided").select("leader"))
        if unresolved_leaders.isEmpty():
            return roots, None
        return roots, lookup(
            members, unresolved_leaders, ["leader"], ["doc_id"], "left_semi"
        )

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Regroup by prefix shingles so that linked members of different components share a group.

        Shingles are ordered from rare to common, and ``rest`` is the length of a set's suffix
        starting at a given shingle. The overlap of two sets is at most the smaller ``rest`` at
        their first common shingle, so a set matched there can be no larger than ``reach``.
        """
        shingles = self._shingles(
            checkpoint(members.select("doc_id", "root").distinct())
        )
        frequency_aggs = named_columns(
            count="count(1)", bridges="min(root) < max(root)"
        )
        shared_shingles = checkpoint(
            shingles.groupBy("shingle").agg(*frequency_aggs).where("bridges")
        )
        set_window = "PARTITION BY doc_id, digest"
        rank_columns = named_columns(
            rest=f"row_number() OVER ({set_window} ORDER BY count DESC, shingle)",
            n_own=f"size - count(1) OVER ({set_window})",
        )
        prefixes = checkpoint(
            lookup(shingles, shared_shingles.drop("bridges"), ["shingle"], ["doc_id"])
            .select("shingle", "doc_id", "root", "size", *rank_columns)
            .where(f"100L * rest >= {self.percent} * size")
            .selectExpr(
                "*", f"{100 + self.percent}L * rest DIV {self.percent} - size AS reach"
            )
        )
        bucket_aggs = named_columns(
            leader="min(struct(n_own, doc_id)).doc_id",
            least_size="min(size)",
            most_reach="max(reach)",
            bridges="min(root) < max(root)",
        )
        buckets = checkpoint(
            prefixes.groupBy("shingle").agg(*bucket_aggs).where("bridges")
        )
        return (
            lookup(prefixes, buckets, ["shingle"], ["doc_id"])
            .where("least_size <= reach AND size <= most_reach")
            .select("leader", "doc_id", "size")
            .distinct()
        )

    def _shingles(self, members: DataFrame) -> DataFrame:
        """Explode the members' sets into shingles; ``digest`` distinguishes sets sharing an id."""

        def deserialize_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "shingles"):
                data, offsets = flatten_to_bytes(batch["shingles"])
                hashes = pa.ListArray.from_arrays(offsets // 8, data.view(np.int64))
                yield batch.drop_columns("shingles").append_column("shingles", hashes)

        prefiltered = prefilter_by_keys(self.sets, members, ["doc_id"]).hint("merge")
        sets_df = prefiltered.join(members, "doc_id").select(
            "doc_id", "root", *named_columns(digest="xxhash64(shingles)"), "shingles"
        )
        schema = "doc_id bigint, root bigint, digest bigint, shingles array<bigint>"
        return sets_df.mapInArrow(deserialize_shingles, schema).selectExpr(
            *sets_df.columns[:-1],
            "bigint(size(shingles)) AS size",
            "explode(shingles) AS shingle",
        )

    def _open_cells(self, members: DataFrame) -> DataFrame:
        """Assign tile pairs covering each group's member pairs, except within its largest component."""
        sizes = members.groupBy("leader", "root").count()
        largest_components = checkpoint(
            sizes.groupBy("leader").agg(*named_columns(core="max_by(root, count)"))
        )
        with_core = lookup(members, largest_components, ["leader"], ["doc_id"])
        tile_expr = f"IF(root = core, n_open + {_assign_tile('n_core')}, {_assign_tile('n_open')}) AS tile"
        other_tiles_expr = (
            "explode(sequence(0, n_open + IF(root = core, 0, n_core) - 1)) AS other"
        )
        return (
            self._with_tile_counts(
                with_core, n_open="root <> core", n_core="root = core"
            )
            .selectExpr("*", tile_expr, other_tiles_expr)
            .select(
                "*",
                *named_columns(
                    low_tile="least(tile, other)", high_tile="greatest(tile, other)"
                ),
            )
        )

    def _with_tile_counts(self, members: DataFrame, **conditions: str) -> DataFrame:
        """Drop singleton groups and add, per condition, the tile count for the matching members."""
        members = checkpoint(members)
        tile_counts = {
            name: f"ceil(sum(IF({condition}, greatest(size, {_MIN_SET_WEIGHT}), 0)) / {self.tile})"
            for name, condition in conditions.items()
        }
        groups = members.groupBy("leader").agg(
            *named_columns(n_members="count(1)", **tile_counts)
        )
        return lookup(
            members, checkpoint(groups.where("n_members > 1")), ["leader"], ["doc_id"]
        )


def _assign_tile(n_tiles: str) -> str:
    return f"pmod(xxhash64(doc_id, leader), {n_tiles})"


def _find_spanning_pairs(
    sets: Sequence[np.ndarray], split: int, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of linked sets, skipping sets that earlier pairs already connect.

    If ``split`` is nonzero, only compare ``sets[:split]`` against ``sets[split:]``.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    in_left = np.zeros(len(unique_shingles), bool)
    component = np.arange(len(sets))
    for left in range(split or len(sets) - 1):
        start = max(left + 1, split)
        is_disconnected = component[start:] != component[left]
        if not is_disconnected.any():
            continue
        left_shingle_ids = shingle_ids[offsets[left] : offsets[left + 1]]
        in_left[left_shingle_ids] = True
        matches = in_left[shingle_ids[offsets[start] :]]
        in_left[left_shingle_ids] = False
        n_shared = np.add.reduceat(
            matches, offsets[start:-1] - offsets[start], dtype=np.int64
        )
        is_linked = 100 * n_shared >= percent * (sizes[left] + sizes[start:] - n_shared)
        for right in (start + np.flatnonzero(is_linked & is_disconnected)).tolist():
            if component[right] != component[left]:
                component[component == component[right]] = component[left]
                yield left, right
