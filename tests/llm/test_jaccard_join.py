import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shirestats.llm import parity_sketches
from shirestats.llm.components import connected_components
from shirestats.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from shirestats.llm.linking import JaccardLinker
from shirestats.llm.parity_sketches import SimilarityConfig, bit_sketch
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_near_duplicates,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return generate_near_duplicates()


def expected_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = dict(enumerate(map(brute_force.shingles, texts)))
    component_ids = brute_force.find_connected_components(
        shingle_sets, brute_force.links(shingle_sets)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in component_ids.items()
    ]


def test_components_match_brute_force(spark, texts):
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, texts)),
        expected_groups(texts),
    )


def test_components_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, texts, like_a_cluster
):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), tile=8_000
    )
    assert_same_rows(groups_df, expected_groups(texts))


@pytest.mark.parametrize("percent, size", [(80, 5), (55, 2)])
def test_pairs_and_members_match_brute_force(spark, texts, percent, size):
    shingle_sets = {
        doc_id: brute_force.shingles(text, size) for doc_id, text in enumerate(texts)
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    pairs = find_similar_pairs(
        create_documents_df(spark, texts), SimilarityConfig(percent, size), tile=30_000
    )
    assert_same_rows(
        pairs.links,
        brute_force.links({i: s for s, i in canonical_ids.items()}, percent),
    )
    assert_same_rows(
        pairs.members,
        [(i, len(s), canonical_ids.get(s, i)) for i, s in shingle_sets.items()],
    )


def test_texts_sharing_a_template_are_not_compared_across_tiles(spark, monkeypatch):
    rng = random.Random(5)
    template = generate_text(rng, 160)
    texts = [f"{template} own{i} {generate_text(rng, 39)}" for i in range(2_000)]
    original_compare = JaccardLinker.compare
    cell_counts = []
    monkeypatch.setattr(
        JaccardLinker,
        "compare",
        lambda linker, cells_df: cell_counts.append(cells_df.count())
        or original_compare(linker, cells_df),
    )
    assert (
        find_near_duplicate_groups(create_documents_df(spark, texts))
        .where("doc_id <> component_id")
        .isEmpty()
    )
    assert cell_counts == [0]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(2)
    text_a = generate_text(rng, 80)
    text_b = generate_text(rng, 80)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_a} more"),
        (2, text_b),
        (3, text_b),
        (None, text_a),
    ]
    docs_df = table(
        spark, [*rows, (None, text_a), (4, None), (5, "")], "doc_id long, text string"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, text_a), (None, text_a), (None, text_a), (4, None), (5, "")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_components_of_chain_and_star_graphs_with_bounded_task_size(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(700, 1000)]
    edges += [(rng.randint(-200, -1), rng.randint(-200, -1)) for _ in range(120)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    components_df = connected_components(edges_df, edges_per_piece=120)
    nodes = {node for edge in edges for node in edge}
    assert dict(components_df.collect()) == brute_force.find_connected_components(
        nodes, edges
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), min_size=9, max_size=300, unique=True),
    st.data(),
)
def test_candidate_filters_have_no_false_negatives_for_any_hashes(hashes, data):
    n_left_only = data.draw(st.integers(0, len(hashes) // 5))
    n_right_only = len(hashes) // 5 - n_left_only
    subsets = hashes[n_right_only:], hashes[: len(hashes) - n_left_only]
    smaller_set, larger_set = sorted(
        (np.sort(np.array(subset, np.uint64)) for subset in subsets), key=len
    )
    config = SimilarityConfig()
    band = config.bands(len(larger_set))[0]
    assert band in config.bands(len(smaller_set))
    is_shared_block = np.isin(
        *(
            config.fullest_blocks(shingles, band)
            for shingles in (smaller_set, larger_set)
        )
    )
    assert is_shared_block.sum() > len(smaller_set) // 32
    hamming_distance = np.bitwise_count(
        bit_sketch(smaller_set, band) ^ bit_sketch(larger_set, band)
    ).sum()
    assert hamming_distance <= len(hashes) // 5


def test_near_duplicate_cluster_is_connected_with_minimal_comparisons(monkeypatch):
    rng = random.Random(4)
    calls = []
    original_count_shared = parity_sketches._count_shared
    base_text = generate_text(rng, 400)
    shingle_sets = SimilarityConfig().shingle_sets(
        pa.array([apply_random_edits(rng, base_text, 2) for _ in range(300)])
    )
    monkeypatch.setattr(
        parity_sketches,
        "_count_shared",
        lambda *args: calls.append(1) or original_count_shared(*args),
    )
    assert (
        len(
            list(SimilarityConfig().links(shingle_sets, band=3, split=0, spanning=True))
        )
        == len(calls)
        == 299
    )
