import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shirestats.llm import periodic_runs
from shirestats.llm.periodic_runs import (
    PeriodicRunConfig,
    collapse_periodic_runs,
    find_periodic_runs,
)
from shirestats.llm.queries import summarise_runs
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    measure_peak_memory,
    get_executed_plan,
    generate_text,
    table,
)

REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.sampled_from("ab"), min_size=1, max_size=4),
    lambda children: st.lists(
        st.tuples(children, st.integers(1, 6)), min_size=1, max_size=3
    ).map(
        lambda repeats: [
            word for sequence, n_repeats in repeats for word in sequence * n_repeats
        ][:400]
    ),
)


def expected(
    text: str | None, rule: PeriodicRunConfig = PeriodicRunConfig()
) -> tuple[list[tuple], str]:
    words = brute_force.split_words(text)
    runs = brute_force.runs(words, rule.min_repeats, rule.min_words)
    return runs, brute_force.collapsed(words, runs)


def collect_periodic_runs(docs_df) -> list[tuple[list[tuple], str]]:
    rows = sorted(find_periodic_runs(docs_df).collect())
    return [(list(map(tuple, row.runs)), row.collapsed) for row in rows]


def fibonacci_word(n_steps: int) -> str:
    previous, current = "a", "ab"
    for _ in range(n_steps):
        previous, current = current, current + previous
    return " ".join(current)


def test_runs_match_hand_computed_examples(spark):
    cases = {
        "go go go go go": ([], "go go go go go"),
        "go go\tgo\ngo  go go on": ([(0, 6, 1)], "go on"),
        "x a b a b a b a b a y": ([(1, 9, 2)], "x a b y"),
        "a b a b a b a B": ([], "a b a b a b a B"),
        "a a a a a a b a b a b a b": ([(0, 6, 1), (5, 8, 2)], "a b"),
        "a a a a a a b "
        * 4: ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "a b"),
    }
    assert collect_periodic_runs(create_documents_df(spark, cases)) == list(
        cases.values()
    )


def test_runs_match_brute_force_and_never_cross_document_boundaries(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b",
        "a b a b",
        "a a a",
        "a a a",
        fibonacci_word(14),
    ]
    for period in (1, 2, 3, 4, 5, 7, 8, 9, 31, 32, 33, 257, 1024):
        repeat_unit = generate_text(rng, period).split()
        for length in (4 * period - 1, 4 * period, 9 * period + 2):
            periodic_text = " ".join((repeat_unit * 12)[:length])
            texts += [
                periodic_text,
                f"{generate_text(rng, 9)} {periodic_text} {generate_text(rng, 30)} {periodic_text}",
            ]
    assert collect_periodic_runs(create_documents_df(spark, texts)) == list(
        map(expected, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(REPETITIVE_SEQUENCES, min_size=1, max_size=3),
    st.integers(3, 5),
    st.integers(1, 8),
)
def test_nested_and_overlapping_runs_match_brute_force(texts, min_repeats, min_words):
    texts, config = [" ".join(words) for words in texts], PeriodicRunConfig(
        min_repeats, min_words
    )
    runs, collapsed = periodic_runs._find_and_collapse_runs(pa.array(texts), config)
    run_tuples = [
        [tuple(run.values()) for run in text_runs] for text_runs in runs.to_pylist()
    ]
    assert list(zip(run_tuples, collapsed.to_pylist())) == [
        expected(text, config) for text in texts
    ]


def test_summary_breaks_longest_run_ties_by_earliest_start(spark):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = ["c " * 6 + "a b " * 4 + "a " + "d " * 9, None]
    assert sorted(summarise_runs(create_documents_df(spark, texts)).collect()) == [
        (0, 3, 6, 9, 2, 4500, sha256("0,6,1\n6,9,2\n15,9,1\n"), sha256("c a b d")),
        (1, 0, None, None, None, None, sha256(""), sha256("")),
    ]


def test_collapse_preserves_columns_and_texts_without_runs(spark):
    rows = [(1, "la " * 7), (1, "la " * 7), (None, "one\n two"), (2, None)]
    docs_df = table(spark, rows, "doc_id long, text string").withColumnRenamed(
        "kept", "_collapsed"
    )
    collapsed_df = collapse_periodic_runs(docs_df)
    assert (
        collapsed_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(collapsed_df)
    )
    assert [row[:2] for row in collapsed_df.collect()] == [
        (1, "la"),
        (1, "la"),
        *rows[2:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert summarise_runs(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("period", [1, 100_000])
def test_long_text_stays_within_memory_limit(period):
    text = pa.array(
        [f"{generate_text(random.Random(2), period)} " * (400_000 // period)]
    )
    results = []
    assert (
        measure_peak_memory(
            lambda: results.extend(
                periodic_runs._find_and_collapse_runs(text, PeriodicRunConfig())
            )
        )
        < 40e6
    )
    assert {"start": 0, "length": 400_000, "period": period} in results[0][0].as_py()


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="min_repeats"):
        PeriodicRunConfig(min_repeats=2)
