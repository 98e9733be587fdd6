import os
import random
import unicodedata
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shirestats.llm.byte_pairs import BytePairCodec, decode_tokens, encode_texts
from shirestats.llm.merge_heaps import MergeHeaps, merge_bytes
from shirestats.llm.perfect_hash import MinimalPerfectHash
from shirestats.llm.queries import load_training_codec
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    table,
)

CHARACTERS = st.sampled_from(" \n'stel1") | st.characters(exclude_categories=["Cs"])


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return load_training_codec()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def codec_and_library(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BytePairCodec.from_rank_file(path), build_tiktoken_encoding(request.param)


def test_encode_texts_matches_tiktoken_and_round_trips(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<|endoftext|> I'll  go\n\n 's'S ",
        " " * 5_000 + "\x1c\x1f",
    ]
    texts.append(generate_text(random.Random(1), 200_000))
    reference = build_tiktoken_encoding()
    encoded_df = encode_texts(create_documents_df(spark, texts), codec, True)
    assert "Exchange" not in get_executed_plan(encoded_df)
    for text, row in zip(texts, sorted(encoded_df.collect()), strict=True):
        ids = reference.encode_ordinary(text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            (text or "").encode(),
        )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(CHARACTERS)))
def test_arbitrary_text_matches_tiktoken(codec_and_library, texts):
    codec, reference = codec_and_library
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_newer_unicode_letters_and_numbers_match_tiktoken(codec):
    # The apostrophe starts a contraction token only if it follows a letter or a number.
    unassigned_chars = (
        c for c in map(chr, range(0x40000)) if unicodedata.category(c) == "Cn"
    )
    texts = [
        "".join(f"a{c}'s 1{c}2 " for c in chunk)
        for chunk in batched(unassigned_chars, 500)
    ]
    reference = build_tiktoken_encoding()
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]


def test_vectorised_merge_matches_scalar_merge_at_every_length(codec):
    rng = random.Random(2)
    alphabets = rng.choices(
        [b"a", b"ab", b"0-", b"etaoinsr", "éß漢".encode()], k=20_000
    )
    pieces = [
        bytes(rng.choices(alphabet, k=rng.randint(1, 40))) for alphabet in alphabets
    ]
    ids, counts = MergeHeaps(codec.ranks).merge(pa.array(pieces))
    merged = [piece_ids.tolist() for piece_ids in np.split(ids, counts.cumsum()[:-1])]
    assert merged == [merge_bytes(codec.ranks, piece) for piece in pieces]


def test_vocabulary_without_merges_encodes_single_bytes():
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)})
    assert codec.encode(pa.array(["ab é"])).to_pylist() == [list("ab é".encode())]


def test_decode_handles_nulls_and_unknown_ids(spark, codec):
    token_id_lists = [[15496, 995], None, [], [None, -5, 10**9, 0]]
    tokens_df = table(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = decode_tokens(tokens_df, codec)
    texts = [row.decoded.decode() for row in sorted(decoded_df.collect())]
    assert texts == ["Hello world", "", "", "���!"]


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        decode_tokens(
            encode_texts(create_documents_df(spark, []), codec), codec
        ).collect()
        == []
    )


def test_whole_token_lookup_matches_exactly_the_vocabulary(codec):
    ids = codec.whole_tokens(pa.array([*codec.ranks, b"no such token"]))
    assert ids.tolist() == [*codec.ranks.values(), -1]


@pytest.mark.parametrize("n_keys", [1, 64, 20_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * 977
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(n_keys))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
