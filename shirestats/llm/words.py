"""Vectorised tokenisation and 64-bit hashing of text batches, with no per-word Python loop."""

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shirestats.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"
# Large enough that a batch slice of short texts fits in a single chunk.
PIECE_BYTES = 2 * SLICE_BYTES

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_IS_WORD_BYTE = np.array([byte not in WHITE_SPACE for byte in range(256)])
_WORD_END_PATTERN = re.compile(rb"[\x20\x09-\x0D]|\Z")
_WORDS_PER_PIECE = 1 << 17


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words.

    Attributes:
        data: the UTF-8 bytes of all texts, each followed by a line feed.
        text_offsets: each text's start offset in ``data``, followed by the end of the last text.
        starts, ends: each word's start and end offset in ``data``.
        word_offsets: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast("string"), "", "\n")
        )
        starts, ends = find_true_runs(_IS_WORD_BYTE[data])
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``size``-word window at each word, and a mask of full windows."""
        hashes = hash_spans(self.data, self.starts, self.ends)
        words_left = np.repeat(self.word_offsets[1:], self.counts) - np.arange(
            len(hashes)
        )
        return hash_windows(hashes, self.word_offsets, size), words_left >= size


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, and each text's offset into the hashes."""
    data, text_offsets = flatten_to_bytes(
        pc.binary_join_element_wise(texts.cast("string"), "", "\n")
    )
    hashes, offsets = [], np.zeros_like(text_offsets)
    for start, end in _iter_chunk_spans(data):
        chunk = data[start:end]
        starts, ends = find_true_runs(_IS_WORD_BYTE[chunk])
        hashes.append(hash_spans(chunk, starts, ends))
        offsets += np.searchsorted(starts, text_offsets - start)
    return np.concatenate(hashes), offsets


def chunk_texts(texts: pa.Array, overlap: int = 0) -> Iterator[pa.Array]:
    """Split texts into bounded-size chunks at word boundaries, so that long texts fit in memory.

    Each chunk has one row per text, which is empty for texts outside the chunk. A chunk extends at
    least ``overlap`` bytes into the next one.
    """
    data, offsets = flatten_to_bytes(texts)
    for start, end in _iter_chunk_spans(data, overlap):
        buffers = map(pa.py_buffer, (offsets.clip(start, end) - start, data[start:end]))
        yield pa.LargeStringArray.from_buffers(len(texts), *buffers)


def _iter_chunk_spans(data: np.ndarray, overlap: int = 0) -> Iterator[tuple[int, int]]:
    start = 0
    while True:
        end = _WORD_END_PATTERN.search(data, start + PIECE_BYTES).start()
        yield start, _WORD_END_PATTERN.search(data, end + overlap).start()
        if (start := end) == len(data):
            return


def hash_windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-word window starting at each word, truncated at the end of its text."""
    windows = np.empty_like(hashes)
    for start in range(0, len(hashes), _WORDS_PER_PIECE):
        end = min(start + _WORDS_PER_PIECE, len(hashes))
        chunk = np.pad(hashes[start : end + size], (0, size))
        text_ends = np.repeat(offsets[1:], np.diff(offsets.clip(start, end)))
        words_left = text_ends - np.arange(start, end)
        acc = np.zeros(end - start, dtype=np.uint64)
        for step in range(size):
            acc = mix(acc + chunk[step : step + end - start] * (words_left > step))
        windows[start:end] = acc
    return windows


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time.

    The spans must be non-empty and sorted. The data is processed one chunk at a time.
    """
    hashes = np.empty(len(starts), np.uint64)
    for first, last in pairwise([*find_run_starts(starts // PIECE_BYTES), len(starts)]):
        batch = slice(first, last)
        chunk_start = starts[first]
        chunk = data[chunk_start : ends[last - 1]]
        hashes[batch] = _hash_span_batch(
            chunk, starts[batch] - chunk_start, ends[batch] - chunk_start
        )
    return hashes


def _hash_span_batch(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    lengths = ends - starts
    n_blocks = (lengths + 7) >> 3
    block_idx = concat_ranges(np.zeros_like(n_blocks), n_blocks)
    block_starts = np.repeat(starts, n_blocks) + 8 * block_idx
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    blocks = (
        uint64_view[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends, n_blocks) - block_starts, 8)]
    )
    block_hashes = mix(blocks + block_idx.astype(np.uint64) * _GOLDEN_GAMMA)
    return mix(
        np.add.reduceat(block_hashes, lengths_to_offsets(n_blocks)[:-1])
        + lengths.astype(np.uint64)
    )


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and each string's offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each padded with a space on both sides, and offsets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) for text in padded])


@cache
def in_categories(*prefixes: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with any of ``prefixes``."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (category.startswith(prefixes) for category in categories), dtype=bool
    )
