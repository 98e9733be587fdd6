"""Test that processing long texts in chunks bounds memory usage without changing results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shirestats.llm import language, quality, toxicity, words
from shirestats.llm.shingles import shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, measure_peak_memory, generate_text

SAMPLE_TEXT = generate_text(random.Random(1), 300, "ba dö ki Lu 😀 #,\n")
TOXICITY_VOCABULARY = toxicity.Vocabulary(
    np.unique(toxicity._hash_word_forms(pa.array(["ba ki dö"]))[1][0][1])
)
WORKLOADS = {
    "shingles": lambda texts: shingle_sets(texts, 5),
    "quality": quality._compute_counts,
    "language": language._LandmarkIndex([SAMPLE_TEXT[:200], SAMPLE_TEXT], 4).kernel,
    "toxicity": TOXICITY_VOCABULARY.count,
}


@pytest.mark.parametrize("name", WORKLOADS)
def test_results_are_independent_of_chunk_size(monkeypatch, name):
    texts = pa.array(
        [SAMPLE_TEXT, *EDGE_CASE_TEXTS, "a b c d e f g " * 9, f"{SAMPLE_TEXT}\n" * 3]
    ).fill_null("")
    expected = WORKLOADS[name](texts)
    monkeypatch.setattr(words, "PIECE_BYTES", 7)
    monkeypatch.setattr(words, "_WORDS_PER_PIECE", 3)
    np.testing.assert_equal(WORKLOADS[name](texts), expected)


@pytest.mark.parametrize(
    "name, times_its_size",
    [("shingles", 10), ("quality", 16), ("language", 6), ("toxicity", 4)],
)
def test_peak_memory_is_a_small_multiple_of_input_size(name, times_its_size):
    texts = pa.array([f"{generate_text(random.Random(2), 20_000)}\n" * 150])
    assert (
        measure_peak_memory(lambda: WORKLOADS[name](texts))
        < times_its_size * texts.nbytes
    )
