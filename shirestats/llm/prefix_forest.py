"""Approximate maximum inner product search with LSH forests (Bawa, Condie and Ganesan, 2005).

Vectors with similar norms form a *band* that is indexed separately, so that a few large-norm vectors
do not degrade the hashes of the rest (Yan, Li, Dai, Chen and Cheng, 2018). Bands are packed into
shards of bounded size in descending order of norm. Within a band, vectors are partitioned by id, so
duplicate vectors do not cause skew. Each task builds the forests for one shard once and streams a
block of queries through them.

Shards are searched in waves of increasing size. A query's k-th best score so far is its *floor*, the
lower bound on scores in the next wave. The query is only sent to shards whose norms are large enough
to reach that floor. There, the floor lets the search stop at longer prefixes and filters out rows
that cannot enter the top k.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, groupby, pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns
from shirestats.llm.batches import distinct, find_sorted, concat_ranges, find_run_starts
from shirestats.operators.sizes import split_skewed_groups
from shirestats.storage.workspace import checkpoint, ship_library

HASH_BITS = 32
_HASH_BATCH_SIZE = 2048
_SCORE_BATCH_SIZE = 512
_MIN_SHARDS = 3
_WAVE_GROWTH = 8
# Doubles span about 2,100 powers of two, which bounds the number of bands.
_BANDS_PER_DOUBLING = 2
# Prevents rounding error in a norm from pruning a vector that ties with the floor.
_NORM_MARGIN = 1 + 1e-9
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestConfig:
    """Settings that trade search time for recall.

    Attributes:
        n_trees: trees per forest. More trees use more memory and let a search stop at longer prefixes.
        recall: a search continues until each true neighbour is found with at least this probability.
        values_per_task: approximate total number of vector components per shard.
        queries_per_task: approximate number of queries per block. This bounds task duration and
            therefore the cost of losing an executor; a block is never loaded into memory at once.
        seed: random seed for the hyperplanes.
    """

    n_trees: int = 96
    recall: float = 0.93
    values_per_task: int = 1 << 21
    queries_per_task: int = 1 << 20
    seed: int = 0


class PrefixForest:
    """An LSH forest in which each tree sorts the vectors by their random-hyperplane hash.

    Vectors are augmented with an extra component that equalizes their norms. A larger inner product
    with a query then means a smaller angle, and a smaller angle a longer common hash prefix.
    """

    def __init__(self, vectors: np.ndarray, shape: ForestConfig) -> None:
        self.vectors, self.shape = vectors, shape
        self.planes = _generate_hyperplanes(vectors.shape[1] + 1, shape)
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self.longest = norms.max()
        extra_component = np.sqrt(1 - (norms / self.longest) ** 2)
        self.scaled = (vectors / self.longest).astype(np.float32)
        hashes = np.concatenate(
            list(self._strings(self.scaled, extra_component))
        ).T.copy()
        self.rows = np.concatenate(
            [np.argsort(tree).astype(np.int32) for tree in hashes]
        )
        hashes.sort(axis=1)
        self.strings = hashes.ravel()

    def search(
        self,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
        floors: Iterable[float] = repeat(-np.inf),
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top ``k`` rows and inner products, skipping its excluded row (-1 for none).

        The search starts at the longest prefix matched in any tree and shortens it across all trees
        until a row scoring as high as the k-th would have been seen with the target recall. Rows
        that score below the query's floor are neither searched for nor returned.
        """
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        hash_batches = self._strings(queries / norms[:, None], np.zeros(len(queries)))
        hashes = (query_hashes for batch in hash_batches for query_hashes in batch)
        for query, norm, probes, excluded_row, floor in zip(
            queries, norms, hashes, excluded_rows, floors
        ):
            unvisited = np.arange(len(self.vectors)) != excluded_row
            rows, scores = np.zeros(0, dtype=int), np.zeros(0)
            for depth, candidates in self._ascend(probes):
                if len(new_rows := distinct(candidates[unvisited[candidates]])):
                    unvisited[new_rows] = False
                    rows = self._contenders(np.append(rows, new_rows), query / norm, k)
                    scores = np.einsum("ij,j->i", self.vectors[rows], query)
                    top_k = np.lexsort((rows, -scores))[:k]
                    top_k = top_k[scores[top_k] >= floor]
                    rows, scores = rows[top_k], scores[top_k]
                    floor = scores[-1] if len(rows) == k else floor
                if self._is_enough(floor / norm / self.longest, depth):
                    break
            yield rows, scores

    def _contenders(
        self, rows: np.ndarray, direction: np.ndarray, k: int
    ) -> np.ndarray:
        """Prefilter to rows that may be in the top k, using float32 scores with an error margin."""
        if len(rows) <= k:
            return rows
        direction = direction.astype(np.float32)
        batches = (
            rows[i : i + _SCORE_BATCH_SIZE]
            for i in range(0, len(rows), _SCORE_BATCH_SIZE)
        )
        approx_scores = np.concatenate(
            [self.scaled.take(batch, axis=0) @ direction for batch in batches]
        )
        margin = 2 * (len(direction) + 2) * np.finfo(np.float32).eps
        return rows[approx_scores >= np.partition(approx_scores, -k)[-k] - margin]

    def _ascend(self, probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield decreasing prefix lengths with the rows that newly match a probe in any tree."""
        low = high = np.searchsorted(self.strings, probes)
        adjacent_hashes = self.strings.take([low - 1, low], mode="clip")
        suffix_bits = int((adjacent_hashes ^ probes).min()).bit_length()
        while True:
            range_start = probes >> suffix_bits << suffix_bits
            bounds = np.searchsorted(
                self.strings, [range_start, range_start + (1 << suffix_bits)]
            )
            added_counts = np.append(low - bounds[0], bounds[1] - high)
            yield HASH_BITS - suffix_bits, self.rows[
                concat_ranges(np.append(bounds[0], high), added_counts)
            ]
            if suffix_bits == HASH_BITS:
                return
            low, high = bounds
            # Each dropped bit roughly doubles the matches, so drop several while there are few.
            step = max(len(probes) // int((high - low).sum()), 1).bit_length()
            suffix_bits = min(suffix_bits + step, HASH_BITS)

    def _is_enough(self, cosine: float, depth: int) -> bool:
        collision_prob = 1 - np.arccos(max(min(cosine, 1), -1)) / np.pi
        return (
            1 - collision_prob**depth
        ) ** self.shape.n_trees <= 1 - self.shape.recall

    def _strings(
        self, directions: np.ndarray, extra_component: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of hashes, one per vector and tree, with the tree index in the high bits."""
        tree_prefixes = np.arange(self.shape.n_trees) << HASH_BITS
        augmented = np.column_stack([directions, extra_component]).astype(np.float32)
        for start in range(0, len(augmented), _HASH_BATCH_SIZE):
            sign_bits = augmented[start : start + _HASH_BATCH_SIZE] @ self.planes > 0
            yield np.packbits(sign_bits, axis=1).view(">u4") | tree_prefixes


class Shard:
    """Holds one forest per ``band``. Rows have ``vec_id`` and ``embedding`` and must be sorted by id."""

    def __init__(self, batch: pa.RecordBatch, shape: ForestConfig) -> None:
        ids = batch["vec_id"].to_numpy()
        bands = batch["band"].to_numpy()
        vectors = _to_embedding_matrix(batch)
        band_masks = (bands == band for band in distinct(bands)[::-1])
        self.forests = [
            (ids[mask], PrefixForest(vectors[mask], shape)) for mask in band_masks
        ]

    def search(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return a superset of each query's top ``k``. Larger-norm bands raise the floor for the rest."""
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(queries)
        norm_bounds = queries["length"].to_numpy() * _NORM_MARGIN
        floors = np.array(queries["floor"].fill_null(-np.inf).to_numpy())
        top_scores = [np.zeros(0)] * len(queries)
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for ids, forest in self.forests:
            active_queries = np.flatnonzero(floors <= norm_bounds * forest.longest)
            excluded_rows = find_sorted(ids, query_ids[active_queries])
            results = forest.search(
                vectors[active_queries], excluded_rows, k, floors[active_queries]
            )
            for query_idx, (rows, scores) in zip(active_queries, results):
                matches.append(
                    (np.full(len(rows), query_ids[query_idx]), ids[rows], scores)
                )
                top_scores[query_idx] = np.sort(
                    np.append(top_scores[query_idx], scores)
                )[-k:]
                if len(top_scores[query_idx]) == k:
                    floors[query_idx] = top_scores[query_idx][0]
        columns = list(map(np.concatenate, zip(*matches)))
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


class _ShardLayout:
    """Maps bands to shards by concatenating them in descending norm order and splitting evenly."""

    def __init__(self, vectors: DataFrame, shape: ForestConfig) -> None:
        # Even a low-dimensional vector takes up one entry in every tree.
        size_cols = named_columns(n_values=f"sum(greatest(width, {shape.n_trees}))")
        self._sizes = dict(
            sorted(vectors.groupBy("band").agg(*size_cols).collect(), reverse=True)
        )
        self._ends = dict(zip(self._sizes, accumulate(self._sizes.values())))
        total = sum(self._sizes.values())
        self.n_shards = max(ceil(total / shape.values_per_task), _MIN_SHARDS)
        self._per_shard = max(ceil(total / self.n_shards), 1)

    def own_shard(self) -> str:
        """Return a SQL expression for the shard a vector is assigned to."""
        offset_from_end = (
            f"pmod(xxhash64(vec_id), {_band_map_literal(self._sizes)}[band])"
        )
        return f"int(({_band_map_literal(self._ends)}[band] - 1 - {offset_from_end}) DIV {self._per_shard})"

    def last_shard(self) -> str:
        """Return a SQL expression for the last shard that could reach a query's floor, or null."""
        min_band = _get_norm_band(f"floor / length / {_NORM_MARGIN}D")
        band_ends = f"map_filter({_band_map_literal(self._ends)}, (b, unused) -> nvl(b >= {min_band}, true))"
        return f"int((array_max(map_values({band_ends})) - 1) DIV {self._per_shard})"


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, shape: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Every vector is indexed, and a query never matches
    its own id. ``score`` is the exact inner product in double precision. Ranks start at 1, and ties
    are broken by the smaller id. A query with fewer than ``k`` candidates returns all of them.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or
    non-finite component. A query is only compared with vectors of the same dimension. Rows with the
    same id and dimension are deduplicated by keeping the lexicographically smallest vector. Empty
    inputs return no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(vectors.sparkSession)
    vectors = _prepare_vectors(vectors)
    queries = checkpoint(_prepare_vectors(queries))
    layout = _ShardLayout(vectors, shape)
    n_blocks = queries.count() // shape.queries_per_task + 1
    sharded_df = vectors.select(
        "*", *named_columns(shard=layout.own_shard(), asks="false")
    )
    block_expr = f"int(pmod(xxhash64(vec_id), {n_blocks}))"

    def search_wave(wave: range, queries_with_floor: DataFrame) -> DataFrame:
        index_df = sharded_df.where(F.col("shard").between(wave[0], wave[-1]))
        routed_queries = (
            queries_with_floor.select(
                "*",
                *named_columns(block=block_expr, asks="true", last=layout.last_shard()),
            )
            .where(f"last >= {wave[0]}")
            .selectExpr(
                "*", f"explode(sequence({wave[0]}, least(last, {wave[-1]}))) AS shard"
            )
        )
        return (
            index_df.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block")
            .unionByName(routed_queries.drop("last"), allowMissingColumns=True)
            .repartitionById(
                len(wave) * n_blocks,
                F.expr(f"(shard - {wave[0]}) * {n_blocks} + block"),
            )
            .sortWithinPartitions("width", "asks", "vec_id")
            .mapInArrow(
                lambda batches: _search_shard(batches, k, shape), _RESULT_SCHEMA
            )
        )

    wave = range(min(_WAVE_GROWTH, layout.n_shards))
    top_k_df = _select_top_k(
        search_wave(wave, queries.withColumn("floor", F.lit(None).cast("double"))), k
    )
    while wave := range(wave.stop, min(wave.stop * _WAVE_GROWTH, layout.n_shards)):
        top_k_df = checkpoint(top_k_df)
        floors = top_k_df.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        matches_df = search_wave(
            wave, queries.join(floors.hint("merge"), "vec_id", "left")
        )
        top_k_df = _select_top_k(top_k_df.drop("rank").unionByName(matches_df), k)
    return top_k_df


def _search_shard(
    batches: Iterable[pa.RecordBatch], k: int, shape: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Search one shard. Rows must be grouped by width, with the vectors before the queries."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = 2 * batch["width"].to_numpy() + batch["asks"].to_numpy(
                zero_copy_only=False
            )
            for start, end in pairwise([*find_run_starts(group_keys), len(batch)]):
                yield batch.slice(start, end - start)

    for _, width_chunks in groupby(
        split_batches(), lambda chunk: chunk["width"][0].as_py()
    ):
        shard = None
        for is_query, chunks in groupby(
            width_chunks, lambda chunk: chunk["asks"][0].as_py()
        ):
            if not is_query:
                shard = Shard(pa.concat_batches(list(chunks)), shape)
            elif shard:
                yield from (shard.search(queries, k) for queries in chunks)


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches_df.selectExpr("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid vectors, deduplicate by id and ``width``, and add ``length`` (the norm) and ``band``."""
    # Spark orders NaN above all other values, so the min and max expose any non-finite component.
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    has_no_nulls = "NOT exists(embedding, x -> x IS NULL)"
    df = df.select(
        *named_columns(vec_id="bigint(vec_id)", width="size(embedding)"), "embedding"
    ).where(
        f"vec_id IS NOT NULL AND {max_abs} > 0 AND {max_abs} < double('inf') AND {has_no_nulls}"
    )
    df, duplicates_df = split_skewed_groups(df, ["vec_id"], limit=1)
    if duplicates_df is not None:
        deduplicated_df = duplicates_df.groupBy("vec_id", "width").agg(
            *named_columns(embedding="min(embedding)")
        )
        df = df.unionByName(deduplicated_df)
    with_norm_df = df.select(
        "*", *named_columns(length="aggregate(embedding, 0D, (a, x) -> hypot(a, x))")
    )
    return with_norm_df.select("*", *named_columns(band=_get_norm_band("length")))


def _get_norm_band(norm: str) -> str:
    """Return SQL for a norm's band. Norm 1 is mid-band, so rounding error cannot split unit vectors."""
    return f"floor({_BANDS_PER_DOUBLING} * log2({norm}) + 0.5D)"


def _band_map_literal(values_by_band: dict[int, int]) -> str:
    entries = ", ".join(f"{band}L, {value}L" for band, value in values_by_band.items())
    return f"CAST(map({entries}) AS MAP<BIGINT, BIGINT>)"


@lru_cache(maxsize=1)
def _generate_hyperplanes(width: int, shape: ForestConfig) -> np.ndarray:
    size = width, shape.n_trees * HASH_BITS
    return np.random.default_rng(shape.seed).standard_normal(size, dtype=np.float32)


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
