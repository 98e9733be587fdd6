"""Parity sketches of shingle sets, and the Jaccard similarity bounds they guarantee.

A set is a sorted array of 64-bit shingle hashes. Each hash is XORed into one block of the sketch,
so shared shingles cancel out when two sketches are compared. For sets whose symmetric difference
has ``d`` shingles, it follows that:

* their sketches differ in at most ``d`` blocks, so at least one of any ``d + 1`` blocks matches;
* with one flipped bit per shingle, the Hamming distance of the sketches is at most ``d``.

The first property generates candidates and the second prunes most false positives. Neither
introduces false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from shirestats.llm.batches import find_run_starts
from shirestats.llm.shingles import shingle_sets
from shirestats.llm.words import mix

# Maximum set size in band 0. The limit doubles with each subsequent band.
_FIRST_BAND_SIZE = 64
# Sketch bits per shingle of a band's largest set. Fewer bits would let more differences cancel out.
_BITS_PER_SHINGLE = 4
_SHINGLES_PER_SURPLUS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Link texts whose word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Below 70 percent most blocks may differ, so the join remains exact but prunes fewer candidates.
    """

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 50 to 100, and shingle_words at least 1"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        return shingle_sets(texts, self.shingle_words)

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a linked set."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return a set's own size band, plus the next one if a linked set could fall into it.

        A pair is matched in the band of its larger set. A set too small to be linked to any
        non-identical set has no bands.
        """
        if not self.max_difference(size):
            return range(0)
        return range(
            _get_size_band(size), _get_size_band(size * 100 // self.percent) + 1
        )

    def blocks(
        self, shingles: np.ndarray, band: int, overlap: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and shingle count of every non-empty block in the band's sketch.

        Empty blocks are omitted because they would match across too many sets. A set with too few
        non-empty blocks is padded with fixed keys, so linked sets still share ``overlap`` keys.
        """
        n_blocks = ceil(
            2 * (_FIRST_BAND_SIZE << band) * (100 - self.percent) / self.percent
        )
        block_ids = (shingles >> 32) * np.uint64(n_blocks) >> 32
        starts = find_run_starts(block_ids)
        block_salts = block_ids[starts] << 8 | np.uint64(band)
        keys = np.bitwise_xor.reduceat(shingles, starts) ^ mix(block_salts)
        counts = np.append(starts[1:], len(shingles)) - starts
        if (n_missing := self.max_difference(len(shingles)) + overlap - len(keys)) > 0:
            padding_keys = np.arange(n_missing, dtype=np.uint64) << 8 | np.uint64(band)
            return np.append(keys, padding_keys), np.pad(counts, (0, n_missing))
        return keys, counts

    def fullest_blocks(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the keys of the largest blocks: as many as may differ, plus a minimum overlap.

        The minimum overlap grows with set size. Two linked sets share at least as many keys as
        the minimum overlap of the smaller set.
        """
        min_overlap = 1 + len(shingles) // _SHINGLES_PER_SURPLUS
        keys, counts = self.blocks(shingles, band, min_overlap)
        descending_order = np.argsort(-counts, kind="stable")
        return keys[
            descending_order[: self.max_difference(len(shingles)) + min_overlap]
        ]

    def least_common_blocks(self, size: str) -> str:
        """Return SQL for the minimum number of its largest blocks a set shares with a linked set."""
        return f"1 + {size} * {self.percent} DIV {100 * _SHINGLES_PER_SURPLUS}"

    def links(
        self, sets: Sequence[np.ndarray], band: int, split: int, spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the indices of each pair of linked sets and the size of their intersection.

        If ``split`` is nonzero, only compare ``sets[:split]`` against ``sets[split:]``. If
        ``spanning`` is true, skip sets that earlier links already connect.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = np.stack([bit_sketch(shingles, band) for shingles in sets])
        component = np.arange(len(sets))
        for left in range(split or len(sets) - 1):
            start = max(left + 1, split)
            candidates = start + np.flatnonzero(component[start:] != component[left])
            max_hamming = (
                (sizes[left] + sizes[candidates])
                * (100 - self.percent)
                // (100 + self.percent)
            )
            hamming = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
                axis=1, dtype=int
            )
            for right in candidates[hamming <= max_hamming].tolist():
                if component[right] == component[left]:
                    continue
                n_shared = _count_shared(sets[left], sets[right])
                if 100 * n_shared >= self.percent * (
                    sizes[left] + sizes[right] - n_shared
                ):
                    yield left, right, n_shared
                    if spanning:
                        component[component == component[right]] = component[left]


def bit_sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """Return the band's bit sketch as 64-bit words, with each shingle flipping one bit."""
    n_bits = _BITS_PER_SHINGLE * _FIRST_BAND_SIZE << band
    flip_counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def _get_size_band(size: int) -> int:
    return ((size - 1) // _FIRST_BAND_SIZE).bit_length()


def _count_shared(left: np.ndarray, right: np.ndarray) -> int:
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
