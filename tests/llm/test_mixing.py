import random
from collections import Counter
from itertools import accumulate

import pytest

from shirestats.llm.mixing import CorpusMix, MixConfig, assign_cyclic_weights
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, table

SCHEMA = "doc_id long, source string, text string"
RECIPE = MixConfig(budget=1.5, max_copies=2)
# Document count per source, with sources sorted by code point.
SOURCES = {"B": 20, "a": 1_500, "b": 300, "c": 500, "wordless": 0, "é": 400, None: 900}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, n in SOURCES.items() for _ in range(n)]
    texts = [(source, "w " * int(rng.lognormvariate(3, 1.2))) for source in sources]
    texts += [("a", text) for text in [*EDGE_CASE_TEXTS, "w " * 9_000]] + [
        ("wordless", " ")
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def mix(spark, rows) -> CorpusMix:
    docs_df = table(spark, rows, SCHEMA)
    return CorpusMix(docs_df, assign_cyclic_weights(docs_df, [3, 1, 2]), RECIPE)


@pytest.fixture(scope="module")
def by_source(mix) -> dict:
    allocation = sorted(mix.allocation().collect())
    return {
        source: [row for row in allocation if row.source == source]
        for source in SOURCES
    }


def test_sizes_and_targets_match_brute_force(rows, by_source):
    doc_sizes = {doc_id: len(brute_force.split_words(text)) for doc_id, _, text in rows}
    source_sizes = {
        s: sum(doc_sizes[doc_id] for doc_id, source, _ in rows if source == s)
        for s in SOURCES
    }
    weights, targets = {s: (3, 1, 2)[i % 3] for i, s in enumerate(SOURCES)}, {}
    while len(targets) < len(SOURCES):
        remaining = {s: weight for s, weight in weights.items() if s not in targets}
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(remaining.values())
        capped_targets = {
            s: 2 * source_sizes[s]
            for s in remaining
            if remaining[s] * budget_per_weight > 2 * source_sizes[s]
        }
        targets |= capped_targets or {
            s: weight * budget_per_weight for s, weight in remaining.items()
        }
    assert sum(map(len, by_source.values())) == len(rows)
    for source, source_rows in by_source.items():
        for row in source_rows:
            expected = (
                doc_sizes[row.doc_id],
                source_sizes[source],
                pytest.approx(targets[source]),
            )
            assert (row.size, row.source_size, row.target) == expected


def test_sample_is_a_prefix_of_the_pareto_ranking(spark, rows, by_source):
    draws_df = spark.range(len(rows)).selectExpr(
        "id", "shiftrightunsigned(xxhash64(id, 0), 12)"
    )
    odds = {doc_id: (n + 0.5) / (2**52 - n - 0.5) for doc_id, n in draws_df.collect()}
    for source_rows in by_source.values():
        full_copies, remainder = divmod(
            source_rows[0].target, max(source_rows[0].source_size, 1)
        )
        assert sum(row.chance * row.size for row in source_rows) == pytest.approx(
            remainder, abs=1e-6
        )
        candidates = [row for row in source_rows if row.chance]
        candidates.sort(
            key=lambda row: odds[row.doc_id] * (1 - row.chance) / row.chance
        )
        running_totals = accumulate(row.size for row in candidates)
        sampled_ids = {
            row.doc_id
            for row, total in zip(candidates, running_totals)
            if total - row.size / 2 <= remainder
        }
        assert [row.copies for row in source_rows] == [
            full_copies + (r.doc_id in sampled_ids) for r in source_rows
        ]


def test_sources_approximate_targets_with_unequal_inclusion_probabilities(by_source):
    for source_rows in by_source.values():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.01
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2
            for row in source_rows
        )
    probabilities = {row.chance for row in by_source["a"]}
    assert len(probabilities) > 20 and max(probabilities) == 1


def test_replicates_rows_and_preserves_columns(spark, mix, by_source):
    mixed_df = mix.rows()
    assert mixed_df.columns == table(spark, [], SCHEMA).columns
    expected_copies = Counter(
        {row.doc_id: row.copies for rows in by_source.values() for row in rows}
    )
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == expected_copies
    )


def test_allocation_is_independent_of_partitioning_and_broadcast(
    spark, rows, mix, like_a_cluster
):
    docs_df = table(spark, rows[::-1], SCHEMA).repartition(5)
    repartitioned_mix = CorpusMix(
        docs_df, assign_cyclic_weights(docs_df, [3, 1, 2]), RECIPE
    )
    expected, actual = (
        m.allocation().select("doc_id", "taken").collect()
        for m in (mix, repartitioned_mix)
    )
    assert sorted(expected) == sorted(actual)


def test_duplicate_rows_are_sampled_together_and_null_weight_sources_are_excluded(
    spark,
):
    rows = [(i, "a", "one two") for i in range(20)] * 2 + [
        (None, "a", "x y"),
        (99, "b", "x"),
    ]
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", None)], "source string, weight double"
    )
    allocation = (
        CorpusMix(table(spark, rows, SCHEMA), weights_df, MixConfig(budget=0.5))
        .allocation()
        .collect()
    )
    assert (
        len(allocation) == len(rows)
        and len({(r.doc_id, r.copies) for r in allocation}) == 22
    )
    assert sum(row.taken for row in allocation) == pytest.approx(41.5, abs=2)
    assert [row.taken for row in allocation if row.source == "b"] == [0]


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], SCHEMA)
    assert (
        CorpusMix(docs_df, assign_cyclic_weights(docs_df, [1])).allocation().collect()
        == []
    )
