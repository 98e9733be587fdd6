import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shirestats.llm.examples import sample_examples
from shirestats.llm.language import _LandmarkIndex, fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    table,
)

SCHEMA = "doc_id long, lang string, text string"
# Synthetic languages. The first two share an alphabet, so only longer n-grams distinguish them.
SYLLABLES = {"aa": "ba do ki lu me", "bb": "bo da ku le mi", "cc": "жи ва го ру ны"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 10
    rows = [
        (i, lang, generate_text(rng, 90, SYLLABLES[lang]))
        for i, lang in enumerate(languages)
    ]
    rows += [
        (None, "aa", "ba"),
        (-1, None, "zz"),
        (-2, "digits", "123"),
        (-3, "aa", None),
        rows[0],
    ]
    return fit_language_model(
        table(spark, rows, SCHEMA), max_examples=120, n_landmarks=60
    )


def test_predicts_language_of_held_out_texts_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [
        (lang, n_words)
        for lang in SYLLABLES
        for n_words in [3, 10, 200] * 10 + [100_000]
    ]
    docs_df = create_documents_df(
        spark, (generate_text(rng, n, SYLLABLES[lang]).title() for lang, n in cases)
    )
    predictions_df = model.predict(docs_df)
    assert "Exchange" not in get_executed_plan(predictions_df)
    rows = sorted(predictions_df.collect())
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert all(0 < row.score <= 1 for row in rows)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(SYLLABLES)
    texts = EDGE_CASE_TEXTS * 2
    for text, row in zip(
        texts, sorted(model.predict(create_documents_df(spark, texts)).collect())
    ):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_df = table(spark, [], SCHEMA)
    assert model.predict(empty_df).collect() == []
    assert fit_language_model(empty_df).predict(
        create_documents_df(spark, ["ba"])
    ).collect() == [(0, "und", 0)]


def compute_reference_kernel(texts: list[str], landmarks: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        normalised = re.sub(r"[\W\d]", " ", f" {text.lower()} ")
        ngrams = {
            normalised[i : i + n] for n in (1, 2, 3, 4) for i in range(len(normalised))
        }
        return {ngram for ngram in ngrams if "  " not in ngram}

    text_ngrams = list(map(extract_ngrams, texts))
    landmark_ngrams = list(map(extract_ngrams, landmarks))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in landmark_ngrams]
            for a in text_ngrams
        ]
    )


def test_kernel_matches_ngram_cosine_similarity():
    landmarks = ["banana band", "Süße 42 Nüsse"]
    texts = ["bandana, NÜSSE!", "", "an an an"]
    kernel = _LandmarkIndex(landmarks, 4).kernel(pa.array(texts))
    assert kernel == pytest.approx(compute_reference_kernel(texts, landmarks))


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rng = random.Random(3)
    languages = list(SYLLABLES) * 8
    # Texts shorter than 16 characters each form a single passage.
    examples = [generate_text(rng, 6, SYLLABLES[lang])[:15] for lang in languages]
    train_df = table(spark, zip(range(24), languages, examples), SCHEMA)
    fitted_model = fit_language_model(train_df, n_landmarks=24, ridge=0.3)

    texts = [
        generate_text(rng, 4, " ".join(rng.sample(list(SYLLABLES.values()), 2)))
        for _ in range(30)
    ]
    targets = np.tile(np.eye(3), (8, 1))
    weights = np.linalg.solve(
        compute_reference_kernel(examples, examples) + 0.3 * np.eye(24), targets
    )
    outputs = (compute_reference_kernel(texts, examples) @ weights).clip(0)
    _, predicted_languages, scores = zip(
        *sorted(fitted_model.predict(create_documents_df(spark, texts)).collect())
    )
    assert list(predicted_languages) == [
        languages[class_index] for class_index in outputs.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        outputs.max(axis=1) / outputs.sum(axis=1).clip(1), abs=1e-5
    )


def test_sampled_examples_are_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "'x' AS text", "id % 500 = 0 AS label"
    )
    sample, repartitioned_sample = (
        sample_examples(df, df, max_examples=40)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert sample.population == {True: 10, False: 4_990}
    assert dict(sample.rows.groupBy("label").count().collect()) == {True: 10, False: 20}
    assert sorted(sample.rows.collect()) == sorted(repartitioned_sample.rows.collect())
