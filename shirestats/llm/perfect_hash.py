"""A minimal perfect hash of 64-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

import numpy as np

from shirestats.llm.batches import distinct, lengths_to_offsets
from shirestats.llm.words import mix

_BITS_PER_KEY = 2


class MinimalPerfectHash:
    """Maps ``n`` distinct keys onto ``0 .. n - 1`` using a few bits per key.

    Each level hashes the remaining keys into a bit array and sets the bits hit by exactly one key.
    Colliding keys move to the next level. A key's slot is the rank of its bit, i.e. the number of
    set bits before it. An unknown key maps to an arbitrary slot or -1, so callers must verify the
    key stored in the returned slot.
    """

    def __init__(self, keys: np.ndarray) -> None:
        if len(distinct(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must all differ")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        n_placed = 0
        while len(keys):
            n_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            bits = _bit_positions(keys, len(self._levels), n_bits).astype(np.intp)
            is_single_hit = np.bincount(bits, minlength=n_bits) == 1
            words = np.packbits(is_single_hit, bitorder="little").view("<u8")
            word_ranks = n_placed + lengths_to_offsets(np.bitwise_count(words))
            self._levels.append((words, word_ranks))
            keys = keys[~is_single_hit[bits]]
            n_placed = word_ranks[-1]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (words, word_ranks) in enumerate(self._levels):
            bits = _bit_positions(keys[pending], level, 64 * len(words))
            # Shift out the higher bits so that the key's bit becomes the most significant.
            shifted = words[bits >> 6] << (63 - (bits & 63))
            hit = shifted >> 63 == 1
            slots[pending[hit]] = (
                word_ranks[bits[hit] >> 6] + np.bitwise_count(shifted[hit]) - 1
            )
            pending = pending[~hit]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return mix(keys + np.uint64(level)) % np.uint64(n_bits)
