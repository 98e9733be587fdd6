"""Shuffle-free byte-level BPE encoding and decoding with a given vocabulary.

A regex pre-tokenizes each text into *pieces*, and each distinct piece in a batch slice is encoded
once. Pieces that are already tokens are looked up with a minimal perfect hash. The rest are merged
using a heap over a linked list of their bytes, in ``O(n log n)`` time for a piece of any length.
"""

import base64
from collections.abc import Iterable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.llm.batches import map_texts, lengths_to_offsets, concat_ranges
from shirestats.llm.merge_heaps import MergeHeaps
from shirestats.llm.perfect_hash import MinimalPerfectHash
from shirestats.llm.pieces import PreTokenizer
from shirestats.llm.words import flatten_to_bytes, hash_spans
from shirestats.storage.workspace import ship_library

# Pre-tokenization pattern of the public 50,000-token byte-level vocabularies (GPT-2 style).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits of the per-worker cache from piece to token ids, which uses 59 MB.
_MAX_CACHED_PIECES = 1 << 20
_MAX_CACHED_PIECE_BYTES = 20
_MAX_CACHED_PIECE_IDS = 9
_SLICE_BYTES = 1 << 20
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class BytePairCodec:
    """Byte-level BPE tokenizer. Each token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.ranks = dict(ranks)
        self.splitter = PreTokenizer(pattern)
        if b"" in ranks or any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a vocabulary needs a token for every byte, and no empty one"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The extra entry after the last id is the fallback for out-of-vocabulary ids.
        self._tokens = pa.array(
            [
                id_to_token.get(i, _REPLACEMENT_BYTES)
                for i in range(max(id_to_token) + 2)
            ]
        )

        hashes = _hash_pieces(pa.array(list(ranks)))
        self._perfect_hash = MinimalPerfectHash(hashes)
        self._id_in_slot = np.zeros(len(ranks), dtype=np.int32)
        self._id_in_slot[self._perfect_hash.slots(hashes)] = list(ranks.values())

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a vocabulary from a local file with a Base64 token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __reduce__(self) -> tuple:
        return BytePairCodec, (self.ranks, self.splitter.pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        pieces = [
            pa.array(text_pieces, pa.binary())
            for text_pieces in self.splitter.split(texts)
        ]
        dict_array = (
            pa.chunked_array(pieces, pa.binary()).combine_chunks().dictionary_encode()
        )
        vocab_ids = self.whole_tokens(dict_array.dictionary)
        misses = np.flatnonzero(vocab_ids < 0)
        merged_ids, merged_starts, merged_lengths = self._merger.merge(
            dict_array.dictionary.take(misses)
        )

        all_ids = np.append(vocab_ids, merged_ids)
        starts = np.arange(len(vocab_ids))
        lengths = np.ones(len(vocab_ids), dtype=np.int64)
        starts[misses], lengths[misses] = len(vocab_ids) + merged_starts, merged_lengths
        indices = dict_array.indices.to_numpy()
        offsets = lengths_to_offsets(lengths[indices])[
            lengths_to_offsets(list(map(len, pieces)))
        ]
        return pa.ListArray.from_arrays(
            offsets, all_ids[concat_ranges(starts[indices], lengths[indices])]
        )

    def whole_tokens(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Look up the token id of each piece, returning -1 for pieces not in the vocabulary."""
        ids = self._id_in_slot[self._perfect_hash.slots(_hash_pieces(pieces))]
        is_match = pc.equal(self._tokens.take(ids), pieces).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, ids, -1)

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Null and unknown ids become a replacement character."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        data, token_offsets = flatten_to_bytes(tokens)
        buffers = [
            None,
            pa.py_buffer(token_offsets[offsets].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(token_ids), buffers)

    @cached_property
    def _merger(self) -> "_Merger":
        return _Merger(self.ranks)


class _Merger:
    """Applies BPE merges, storing the results for short pieces in a direct-mapped cache."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._heaps = MergeHeaps(ranks)
        self._pieces = np.zeros(
            (_MAX_CACHED_PIECES, _MAX_CACHED_PIECE_BYTES), dtype=np.uint8
        )
        self._ids = np.zeros(
            (_MAX_CACHED_PIECES, _MAX_CACHED_PIECE_IDS), dtype=np.int32
        )

    def merge(
        self, pieces: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, plus each piece's start offset and token count."""
        data, offsets = flatten_to_bytes(pieces)
        slots = (_hash_pieces(pieces) % _MAX_CACHED_PIECES).astype(np.intp)
        keys, key_fits = _to_padded_rows(
            data, np.diff(offsets), _MAX_CACHED_PIECE_BYTES
        )
        is_hit = key_fits & (self._pieces.take(slots, axis=0) == keys).all(axis=1)
        cached_ids = self._ids.take(slots[is_hit], axis=0)

        misses = np.flatnonzero(~is_hit)
        new_ids, new_lengths = self._heaps.merge(pieces.take(misses))
        padded_ids, ids_fit = _to_padded_rows(
            new_ids, new_lengths, _MAX_CACHED_PIECE_IDS
        )
        cacheable = np.flatnonzero(ids_fit & key_fits[misses])
        write_slots, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._pieces[write_slots], self._ids[write_slots] = (
            keys[misses[cacheable[first]]],
            padded_ids[cacheable[first]],
        )

        lengths = np.append(np.count_nonzero(cached_ids, axis=1), new_lengths)
        position = (
            np.where(is_hit, is_hit.cumsum(), len(cached_ids) + (~is_hit).cumsum()) - 1
        )
        ids = np.append(cached_ids[cached_ids > 0] - 1, new_ids)
        return ids, lengths_to_offsets(lengths)[position], lengths[position]


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    With ``round_trip``, a ``decoded`` column holds the bytes decoded from those ids. Null and
    empty texts have no tokens, and special token strings are encoded as ordinary text. Equal pairs
    merge leftmost first. Duplicate rows are preserved, and an empty table returns no rows.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> dict[str, Iterable]:
        ids = broadcast_codec.value.encode(texts)
        return {
            "token_ids": ids,
            "decoded": broadcast_codec.value.decode(ids) if round_trip else None,
        }

    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    encoded_df = map_texts(
        docs.select("doc_id", "text"), encode_batch, schema, slice_bytes=_SLICE_BYTES
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``decoded``.

    ``decoded`` is binary because a truncated list of ids may end inside a character. A null list
    decodes to empty bytes, and a null or unknown id to a replacement character.
    """
    ship_library(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(token_ids)

    return df.select("doc_id", decode_udf("token_ids").alias("decoded"))


def _hash_pieces(pieces: pa.BinaryArray) -> np.ndarray:
    data, offsets = flatten_to_bytes(pieces)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _to_padded_rows(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack consecutive segments into zero-padded rows, and return a mask of the segments that fit.

    Values are incremented by 1 to reserve 0 for padding. UTF-8 never contains the byte 255, so
    incrementing a byte cannot overflow.
    """
    fits = lengths <= width
    rows = np.zeros((len(lengths), width), dtype=values.dtype)
    rows[np.arange(width) < (lengths * fits)[:, None]] = (
        values[np.repeat(fits, lengths)] + 1
    )
    return rows, fits
