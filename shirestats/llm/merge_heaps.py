"""Apply byte pair encoding (BPE) merges using a heap over a linked list of each piece's bytes.

Most pieces are short words, so their heaps are packed into one array and updated with vectorized
operations. A long piece would stall the whole batch, so it is merged separately with its own heap.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shirestats.llm.batches import lengths_to_offsets, concat_ranges
from shirestats.llm.words import flatten_to_bytes

# Slots per vectorized heap. The first and last slots are padding and stay empty.
_HEAP_WIDTHS = (8, 16, 32)
_HEAPS_PER_BATCH = 4096
# Sentinel for the token id of an empty slot and the rank of a pair that is not in the vocabulary.
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeHeaps:
    """Apply the BPE merges of a vocabulary that has a token for every byte."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        merges = {_NO_MERGE_RANK << 32 | _NO_MERGE_RANK: _NO_MERGE_RANK}
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[ranks[token[:split]] << 32 | ranks[token[split:]]] = rank
        self._pairs = np.array(sorted(merges))
        self._pair_ranks = np.array([merges[pair] for pair in self._pairs.tolist()])
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._byte_pair_ranks = self._rank_of(self._byte_ids[:, None], self._byte_ids)

    def merge(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the count per piece. Pieces must be non-empty."""
        size_buckets = np.searchsorted(
            _HEAP_WIDTHS, pc.binary_length(pieces).to_numpy() + 2
        )
        results = []
        for bucket, width in enumerate(_HEAP_WIDTHS):
            bucket_pieces = pieces.filter(size_buckets == bucket)
            for start in range(0, len(bucket_pieces), _HEAPS_PER_BATCH):
                results.append(
                    self._side_by_side(
                        bucket_pieces.slice(start, _HEAPS_PER_BATCH), width
                    )
                )
        results.append(
            self._one_by_one(pieces.filter(size_buckets == len(_HEAP_WIDTHS)))
        )

        ids, counts = map(np.concatenate, zip(*results))
        input_order = np.argsort(np.argsort(size_buckets, kind="stable"))
        return (
            ids[
                concat_ranges(
                    lengths_to_offsets(counts)[input_order], counts[input_order]
                )
            ],
            counts[input_order],
        )

    def _one_by_one(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        merged = [merge_bytes(self._ranks, piece) for piece in pieces.to_pylist()]
        return np.fromiter(chain(*merged), np.int32), np.fromiter(
            map(len, merged), np.int64
        )

    def _side_by_side(
        self, pieces: pa.BinaryArray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized :func:`merge_bytes`. A slot's key is the rank of the pair that starts there."""
        data, offsets = flatten_to_bytes(pieces)
        slots = np.arange(len(pieces) * width)
        byte_slots = concat_ranges(slots[1::width], np.diff(offsets))
        ids, ranks = np.full((2, len(slots)), _NO_MERGE_RANK)
        ids[byte_slots] = self._byte_ids[data]
        ranks[byte_slots[:-1]] = self._byte_pair_ranks[data[:-1], data[1:]]
        ranks[byte_slots[offsets[1:] - 1]] = _NO_MERGE_RANK
        prev_pos = slots - 1
        next_pos = slots + 1
        heaps = _TournamentHeaps(ranks, width)

        rank, start = heaps.least()
        while len(start):
            previous = prev_pos[start]
            middle = next_pos[start]
            end = next_pos[middle]
            ids[start], ids[middle], next_pos[start], prev_pos[end] = (
                rank,
                _NO_MERGE_RANK,
                end,
                start,
            )
            heaps.change(middle, _NO_MERGE_RANK)
            heaps.change(previous, self._rank_of(ids[previous], rank))
            heaps.change(start, self._rank_of(rank, ids[end]))
            rank, start = heaps.least()
        is_token = ids != _NO_MERGE_RANK
        return ids[is_token].astype(np.int32), is_token.reshape(-1, width).sum(axis=1)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE_RANK
        )


class _TournamentHeaps:
    """One tournament tree per ``width`` slots, where each node is the minimum of its two children.

    Slots are the leaves and never move, so a rank can be updated without a search. Each entry
    packs the rank above the slot index, so ties go to the leftmost slot.
    """

    def __init__(self, ranks: np.ndarray, width: int) -> None:
        levels = [ranks << 32 | np.arange(len(ranks))]
        for _ in range(width.bit_length() - 1):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        *self._levels, self._roots = levels

    def least(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its slot for every heap that still has a pair to merge."""
        entries = self._roots[self._roots < _NO_MERGE_RANK << 32]
        return entries >> 32, entries & 0xFFFFFFFF

    def change(self, slots: np.ndarray, ranks: np.ndarray | int) -> None:
        """Update the ranks of the given slots, at most one per heap."""
        nodes, entries = slots, ranks << 32 | slots
        for level in self._levels:
            level[nodes] = entries
            nodes, entries = nodes >> 1, np.minimum(entries, level[nodes ^ 1])
        self._roots[nodes] = entries


def merge_bytes(ranks: Mapping[bytes, int], piece: bytes) -> list[int]:
    """Return a piece's token ids by repeatedly merging the adjacent pair with the lowest rank.

    Tokens form a doubly linked list indexed by the position of their first byte. The heap holds
    (rank, start, end) for each pair; entries invalidated by an earlier merge are skipped.
    """
    get_rank, size = ranks.get, len(piece)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    heap = [
        (r, i, i + 2)
        for i in range(size - 1)
        if (r := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if middle < 0 or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    return [ranks[piece[i : next_pos[i]]] for i in range(size) if next_pos[i] > 0]
