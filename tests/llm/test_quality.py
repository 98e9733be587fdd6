import random
from itertools import combinations

import numpy as np
import pytest

from shirestats.llm.quality import BASE_COUNTS, evaluate_quality
from shirestats.llm.robust_covariance import (
    ConvergenceWarning,
    chi_square_quantile,
    fit_cohorts,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

SCHEMA = "doc_id long, lang string, source string, text string"
LONG_SYLLABLES = "schaft ungen keiten lichst"


@pytest.fixture(scope="module")
def corpus() -> dict[str, list[tuple]]:
    rng = random.Random(1)

    def generate_docs(
        n: int, lang="a", source="s", transform=str, **kwargs
    ) -> list[tuple]:
        return [
            (
                lang,
                source,
                transform(generate_text(rng, rng.randint(60, 300), **kwargs)),
            )
            for _ in range(n)
        ]

    def add_pipe_delimiters(text: str) -> str:
        return text.replace(" ", "| ")

    edge_cases = [
        "a b c d\n\na b c d\n \na b c d \n \n#$%&|<>* a b",
        "é é é é",
        "x\r\nx\nx",
    ]
    edge_cases.append("a b a b a")
    return {
        "clean": generate_docs(150)
        + generate_docs(70, lang="b", syllables=LONG_SYLLABLES),
        "usual in its source": generate_docs(
            70, source="tables", transform=add_pipe_delimiters
        ),
        "junk": generate_docs(10, transform=str.upper)
        + generate_docs(10, transform=add_pipe_delimiters),
        "another language's norm": generate_docs(3, syllables=LONG_SYLLABLES),
        "copied junk": generate_docs(
            1, transform=lambda text: text.replace(" ", "### ")
        )
        * 400,
        "small source": generate_docs(3, source=None),
        "small language": generate_docs(3, lang=None),
        "odd": [
            (None, None, text)
            for text in [*EDGE_CASE_TEXTS, *edge_cases, generate_text(rng, 40) * 3]
        ],
        "long": [("a", "s", generate_text(rng, 150_000))],
    }


@pytest.fixture(scope="module")
def judged(spark, corpus) -> dict[str, list]:
    kinds = [kind for kind, rows in corpus.items() for _ in rows]
    rows = [
        (i, *row)
        for i, row in enumerate(row for rows in corpus.values() for row in rows)
    ]
    results = sorted(evaluate_quality(table(spark, rows, SCHEMA)).collect())
    return {
        kind: [row for row in results if kinds[row.doc_id] == kind] for kind in corpus
    }


def test_counts_and_base_rules_match_brute_force(corpus, judged):
    for kind, rows in corpus.items():
        for (*_, text), row in zip(rows, judged[kind], strict=True):
            assert tuple(
                row[name] for name in BASE_COUNTS
            ) == brute_force.compute_text_counts(text)
            assert row.base_failed == (
                row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
            )


@pytest.mark.parametrize(
    "kind, kept, compared_with",
    [
        ("clean", True, "source"),
        ("long", True, "source"),
        ("usual in its source", True, "source"),
        ("small source", True, "language"),
        ("small language", True, "corpus"),
        ("junk", False, "source"),
        ("another language's norm", False, "source"),
        ("copied junk", False, "source"),
        ("odd", False, None),
    ],
)
def test_filter_decision_and_reference_cohort(judged, kind, kept, compared_with):
    assert {(row.kept, row.compared_with) for row in judged[kind]} == {
        (kept, compared_with)
    }


def test_rejects_duplicate_line_ratio_of_one_half_but_not_one_third(spark):
    rng = random.Random(3)

    def generate_repetitive_text(n_duplicates: int, n_words: int) -> str:
        """Generate twelve synthetic lines, `n_duplicates` of which repeat an earlier line."""
        lines = [generate_text(rng, 30) for _ in range(11 - n_duplicates)]
        return "\n".join(lines + [generate_text(rng, n_words)] * (n_duplicates + 1))

    texts = [
        generate_repetitive_text(6, 1),
        generate_repetitive_text(6, 20),
        generate_repetitive_text(4, 1),
        generate_repetitive_text(4, 30),
    ]
    texts += [generate_text(rng, rng.randint(60, 300)) for _ in range(100)]
    rows = [(i, "a", "s", text) for i, text in enumerate(texts)]
    results = sorted(evaluate_quality(table(spark, rows, SCHEMA)).collect())
    assert not any(row.base_failed for row in results)
    assert [row.doc_id for row in results if not row.kept] == [0, 1]


@pytest.mark.parametrize("n_texts", [6, 49])
def test_rejects_junk_in_small_corpus(spark, n_texts):
    rng = random.Random(4)
    junk = " ".join(f"#{rng.getrandbits(20)}$%" for _ in range(80))
    texts = [
        junk,
        *(generate_text(rng, rng.randint(60, 300)) for _ in range(n_texts - 1)),
    ]
    rows = [(i, "a", "own" if i == 0 else "s", text) for i, text in enumerate(texts)]
    results = evaluate_quality(table(spark, rows, SCHEMA)).collect()
    assert [row.doc_id for row in results if not row.kept] == [0]


def test_single_distinct_text_is_kept_with_zero_distance(spark):
    rows = [(None, "a", "s", generate_text(random.Random(2), 60))] * 2
    result_df = evaluate_quality(table(spark, rows, SCHEMA)).select(
        "doc_id", "kept", "distance"
    )
    assert result_df.collect() == [(None, True, pytest.approx(0, abs=1e-6))] * 2


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [], SCHEMA)).collect() == []


def test_estimate_is_robust_to_25_percent_outliers(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 80], [80, 100]])
    inliers = rng.multivariate_normal([5, -5], covariance, 3000)
    points = np.vstack([inliers, rng.normal([40, -40], 2, (1000, 2))]).tolist()
    df = spark.createDataFrame(
        [(7, x, y) for x, y in points], "cohort long, x double, y double"
    )
    (model,) = fit_cohorts(df, ["x", "y"], support=0.5).collect()
    scatter = np.linalg.inv(np.reshape(model.precision, (2, 2)))
    assert model.center == pytest.approx([5, -5], abs=1.5)
    assert scatter[0, 1] / np.sqrt(scatter.diagonal().prod()) == pytest.approx(
        0.8, abs=0.07
    )


def test_estimate_matches_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(0, 10, (9, 2)), rng.normal(70, 25, (3, 2))])
    subsets = (points[list(indices)] for indices in combinations(range(12), 9))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    df = spark.createDataFrame(points.tolist(), "x double, y double").selectExpr(
        "*", "7L cohort"
    )
    (model,) = fit_cohorts(df, ["x", "y"], support=0.75).collect()
    ratios = (np.linalg.inv(np.reshape(model.precision, (2, 2))) - np.eye(2)) / np.cov(
        best_subset.T
    )
    assert (
        model.center == pytest.approx(best_subset.mean(axis=0))
        and np.ptp(ratios) < 1e-9
    )
    with pytest.warns(ConvergenceWarning):
        fit_cohorts(df, ["x", "y"], support=0.75, max_steps=1)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)
