"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shirestats.llm.batches import distinct
from shirestats.llm.words import hash_words, hash_windows


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the shingle set of each text after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words forms a single shingle. Long texts are hashed in
    chunks and need less than ten times their size in memory.
    """
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    n_windows = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    window_hashes = hash_windows(hashes, offsets, shingle_size)
    spans = zip(offsets.tolist(), n_windows.tolist())
    return [distinct(window_hashes[start : start + count]) for start, count in spans]


def compute_set_digest(shingles: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of a shingle set as two int64 values."""
    return np.frombuffer(blake2b(shingles, digest_size=16).digest(), np.int64)
