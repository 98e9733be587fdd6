import random

import numpy as np
import pyarrow as pa
import pytest

from shirestats.llm.linking import JaccardLinker
from shirestats.llm.minmax_hashing import (
    MinMaxHashing,
    deduplicate_min_max,
    find_min_max_groups,
)
from shirestats.llm.shingles import shingle_sets
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_near_duplicates,
    measure_peak_memory,
    generate_text,
    table,
)

FOUR_WORD_HASHING = MinMaxHashing(shingle_words=4)


def expected_groups(texts: list[str | None]) -> list[tuple]:
    shingles_by_doc = {
        doc_id: brute_force.shingles(text, 4) for doc_id, text in enumerate(texts)
    }
    component_ids = brute_force.find_connected_components(
        shingles_by_doc, brute_force.links(shingles_by_doc)
    )
    return [
        (doc_id, len(shingles_by_doc[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in component_ids.items()
    ]


def generate_overlapping_sets(
    n_pairs: int, n_shared: int, n_union: int
) -> tuple[list, list]:
    unions = np.random.default_rng(1).integers(0, 2**64, (n_pairs, n_union), np.uint64)
    n_left_only = (n_union - n_shared) // 2
    return list(unions[:, : n_left_only + n_shared]), list(unions[:, n_left_only:])


def test_components_match_brute_force(spark):
    texts = generate_near_duplicates()
    assert_same_rows(
        find_min_max_groups(create_documents_df(spark, texts), FOUR_WORD_HASHING),
        expected_groups(texts),
    )


def test_large_buckets_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, like_a_cluster
):
    rng = random.Random(2)
    # Three edits each put these below the similarity threshold, unless their edits overlap.
    base_text = generate_text(rng, 120)
    texts = [
        *generate_near_duplicates(),
        *(apply_random_edits(rng, base_text, 3) for _ in range(200)),
    ]
    groups_df = find_min_max_groups(
        create_documents_df(spark, texts), FOUR_WORD_HASHING, tile=8_000
    )
    assert_same_rows(groups_df, expected_groups(texts))


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_shared_template_avoids_all_pairs_comparison(
    spark, monkeypatch, with_bare_template
):
    rng = random.Random(3)
    original_compare = JaccardLinker.compare
    cross_tile_counts = []
    template = generate_text(rng, 160)
    texts = [f"{template} own{i} {generate_text(rng, 29)}" for i in range(600)]
    texts += [template] * with_bare_template

    def spy_compare(linker, cells_df):
        cross_tile_counts.append(cells_df.where("low_tile < high_tile").count())
        return original_compare(linker, cells_df)

    monkeypatch.setattr(JaccardLinker, "compare", spy_compare)
    groups_df = find_min_max_groups(create_documents_df(spark, texts), tile=40_000)
    assert groups_df.where("kept").count() == (1 if with_bare_template else 600)
    assert not any(cross_tile_counts)


def test_estimates_are_unbiased_with_lower_variance_than_same_length_minhash():
    hashing = MinMaxHashing()
    minhash_baseline = MinMaxHashing(n_permutations=288)
    left, right = generate_overlapping_sets(4_000, n_shared=2, n_union=4)
    estimates = (hashing.signatures(left) == hashing.signatures(right)).mean(axis=1)
    minhash_estimates = (
        minhash_baseline.signatures(left) == minhash_baseline.signatures(right)
    )[:, :288].mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.002)
    assert estimates.var() < 0.8 * minhash_estimates.var()


@pytest.mark.parametrize("n_shared, n_union", [(4, 5), (80, 100), (50, 100)])
def test_lsh_false_negative_rate_is_within_predicted_bound(n_shared, n_union):
    hashing = MinMaxHashing()
    paired_sets = generate_overlapping_sets(5_000, n_shared, n_union)
    left_keys, right_keys = (
        hashing.band_keys(hashing.signatures(sets)) for sets in paired_sets
    )
    false_negative_rate = 1 - (left_keys == right_keys).any(axis=1).mean()
    assert false_negative_rate <= 1.05 * hashing.miss_chance(n_shared / n_union)
    assert (left_keys == right_keys).mean() == pytest.approx(
        (n_shared / n_union) ** 6, rel=0.05
    )


def test_deduplication_preserves_columns(spark):
    rng = random.Random(4)
    text_a = generate_text(rng, 80)
    text_b = generate_text(rng, 80)
    expected_rows = [(1, text_a), (1, text_a), (None, text_a), (4, None), (5, "")]
    duplicate_rows = [(2, f"{text_a} more"), (2, text_b), (3, text_b)]
    docs_df = table(spark, expected_rows + duplicate_rows, "doc_id int, text string")
    deduplicated_df = deduplicate_min_max(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_has_no_duplicates(spark, texts):
    assert_same_rows(
        find_min_max_groups(create_documents_df(spark, texts)), expected_groups(texts)
    )


def test_long_text_is_hashed_without_truncation_within_memory_limit():
    long_text = generate_text(random.Random(5), 1_000_000)
    hashed_sets = []
    texts = pa.array(["short one", long_text, "", long_text[-100:].partition(" ")[2]])

    def compute_signatures() -> None:
        hashed_sets.extend(shingle_sets(texts, 4))
        FOUR_WORD_HASHING.signatures(hashed_sets)

    assert measure_peak_memory(compute_signatures) < 10 * len(long_text)
    assert list(map(len, hashed_sets)) == [
        len(brute_force.shingles(t, 4)) for t in texts.to_pylist()
    ]
    assert np.isin(hashed_sets[3], hashed_sets[1]).all()
