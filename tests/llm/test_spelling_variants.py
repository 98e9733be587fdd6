"""Tests for spelling variant grouping. All words are synthetic, many deliberately misspelt."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shirestats.llm import spelling_variants
from shirestats.llm.spelling_variants import (
    SortedWords,
    VariantConfig,
    group_spellings,
    extract_words,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, table

WORDS = st.text("ab\U0010ffff", max_size=7)


def create_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = table(spark, counts.items(), "word string, n int")
    return counts_df.selectExpr("*", "explode(sequence(1, n)) AS form")


def test_groups_match_hand_computed_result(spark):
    counts = {
        "harbour": 125,
        "harbor": 25,
        "harbur": 26,
        "harber": 5,
        "harbir": 4,
        "habor": 99,
    }
    counts |= {
        "tissue": 5,
        "tassue": 25,
        "tàssue": 25,
        "lonely": 7,
        "loenly": 70,
        None: 9,
    }
    assert_same_rows(
        group_spellings(create_occurrences_df(spark, counts)),
        [
            ("harbour", None, "harbour", 125, 2, None),
            ("harbor", "harbour", "harbour", 25, 3, 125),
            ("harbur", None, "harbur", 26, 3, None),
            ("harber", "harbur", "harbur", 5, 2, 26),
            ("tissue", "tassue", "tassue", 5, 2, 25),
            ("tassue", None, "tassue", 25, 2, None),
            ("tàssue", None, "tàssue", 25, 2, None),
            ("lonely", None, "lonely", 7, 0, None),
            ("loenly", None, "loenly", 70, 0, None),
        ],
    )


@pytest.mark.parametrize("words_per_list", [10_000, 12])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, like_a_cluster, words_per_list
):
    rng = random.Random(1)
    stems = ["".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(400)]
    words = {
        *stems,
        *(f"inter{stem}ation" for stem in stems),
        "a" * 3_000,
        "a" * 3_001,
        "😀b",
    }
    counts = {word: rng.choice([1, 1, 2, 4, 9, 20]) for word in sorted(words) if word}
    counts |= {"z" * (9 + step): 2**step for step in range(10)}
    neighbours = {
        a: [b for b in counts if brute_force.is_one_edit_apart(a, b)] for a in counts
    }
    groups_df = group_spellings(
        create_occurrences_df(spark, counts), VariantConfig(1, 1, 2), words_per_list
    )
    assert_same_rows(
        groups_df, brute_force.group_spelling_variants(counts, neighbours, ratio=2)
    )


@settings(deadline=None, max_examples=500)
@given(st.sets(WORDS, max_size=60), WORDS)
def test_scan_returns_exactly_the_words_at_edit_distance_one(words, query):
    expected = [
        word for word in sorted(words) if brute_force.is_one_edit_apart(word, query)
    ]
    assert list(SortedWords(words).near(query)) == expected


def test_scan_prunes_ranges_beyond_edit_distance_one():
    visited = []

    class AccessTrackingStr(str):
        def __getitem__(self, key):
            visited.append(self)
            return str(self)[key]

    words = SortedWords(
        AccessTrackingStr("".join(letters)) for letters in product("abcd", repeat=7)
    )
    visited.clear()
    assert len(list(words.near("abcdabc"))) == 21
    assert len(visited) < 4**7 / 30


def test_words_with_shared_prefix_and_suffix_are_split_into_small_blocks(spark):
    infixes = ("".join(letters) for letters in product("abcdef", repeat=4))
    rows = [(f"www{infix}dotexample", 1) for infix in infixes]
    vocabulary_df = spark.createDataFrame(rows, "word string, n long")
    block_sizes = (
        spelling_variants._build_candidate_blocks(vocabulary_df, 50)
        .groupBy("list")
        .count()
        .collect()
    )
    assert max(row["count"] for row in block_sizes) <= 50
    assert sum(row["count"] for row in block_sizes) <= 12 * len(rows)


def test_extract_words_lowercases_only_ascii(spark):
    words_df = extract_words(
        create_documents_df(spark, [*EDGE_CASE_TEXTS[:5], "ÉCOLE d'Été2x×Y", "İZMİR"])
    )
    assert_same_rows(
        words_df.select("word"),
        zip(["x", "two", "words", "École", "d", "Été", "x×y", "zm", "r"]),
    )


def test_counts_words_in_edge_case_and_duplicate_texts(spark):
    groups_df = group_spellings(
        extract_words(create_documents_df(spark, EDGE_CASE_TEXTS * 5))
    )
    assert_same_rows(
        groups_df.select("word", "n"),
        [("spaces", 5), ("stanbul", 5), ("a" * 70_000, 5)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spellings(extract_words(create_documents_df(spark, []))).collect() == []
    )


def test_config_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="min_ratio"):
        VariantConfig(min_ratio=1)
