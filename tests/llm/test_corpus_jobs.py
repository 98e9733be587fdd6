"""Test the operators on the sample tables, individually and as an end-to-end pipeline."""

import hashlib
import html
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from shirestats.llm import queries
from shirestats.session import run_concurrently
from shirestats.storage.tables import Table
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table
from tests.test_lost_executors import simulate_executor_loss

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict[str, pd.DataFrame]:
    """Run each job and left-join its output onto its input rows."""

    def make_join_task(job, table_name: str = "documents", join_key: str = "doc_id"):
        input_pdf = pd.read_parquet(f"{sample_dir}/{table_name}.parquet")
        return lambda: input_pdf.merge(
            job(spark, sample_dir).toPandas(), "left", join_key, validate="1:1"
        )

    jobs = {
        "components": make_join_task(queries.jaccard_components),
        "quality": make_join_task(queries.quality_verdicts, "labels"),
        "language": make_join_task(queries.language_predictions),
        "mix": make_join_task(queries.source_mix),
        "toxicity": make_join_task(queries.toxicity_scores, "labels"),
        "pages": make_join_task(queries.page_texts, "pages", "page_id"),
        "personal": make_join_task(queries.personal_data_spans),
        "tokens": make_join_task(queries.token_round_trip),
    }
    return run_concurrently(spark, jobs)


def test_components_match_brute_force(results):
    pdf = results["components"].set_index("doc_id")
    shingle_sets = pdf.text.map(brute_force.shingles).to_dict()
    assert pdf.component_id.to_dict() == brute_force.find_connected_components(
        shingle_sets, brute_force.links(shingle_sets)
    )


def test_quality_predictions_match_labels(results):
    pdf = results["quality"].query("not base_failed")
    assert (pdf.kept == pdf.quality.astype(bool)).mean() > 0.98


def test_language_accuracy_on_held_out_documents(results):
    pdf = results["language"]
    assert pdf.held_out.tolist() == [zlib.crc32(b"%d" % i) % 3 == 1 for i in pdf.doc_id]
    assert pdf[pdf.held_out].eval("lang == lang_pred").mean() > 0.98


def test_mix_upsamples_corpus_by_50_percent(results):
    assert results["mix"].taken.sum() == pytest.approx(
        1.5 * results["mix"]["size"].sum(), rel=0.02
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(results):
    pdf = results["toxicity"].query("held_out")
    assert pdf.query("toxic == 1").predicted.mean() >= 0.6
    assert pdf.query("toxic == 0").predicted.mean() <= 0.02


def test_extracts_article_text_from_pages(results):
    for row in results["pages"].itertuples():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_personal_data_digests(results):
    for row in results["personal"].itertuples():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.seed_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_token_digests(results):
    encoding = brute_force.build_tiktoken_encoding()
    for row in results["tokens"].itertuples():
        assert row.ids_sha256 == sha256(
            " ".join(map(str, encoding.encode_ordinary(row.text)))
        )
        assert row.decoded_sha256 == sha256(row.text)


def test_recall_of_embedding_neighbours(spark, sample_dir):
    embeddings_pdf = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    dot_products = pd.DataFrame(
        vectors @ vectors.T, embeddings_pdf.vec_id, embeddings_pdf.vec_id
    )
    query_ids = embeddings_pdf.vec_id[embeddings_pdf.vec_id % 20 == 0]
    expected = {
        (i, j) for i in query_ids for j in dot_products[i].drop(i).nlargest(20).index
    }
    actual = (
        queries.embedding_neighbours(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def write_corpus(spark, data_dir, texts: list, labels: list[tuple]) -> str:
    rows = [
        (i, text, None, ["a", "b", None][i % 3], None) for i, text in enumerate(texts)
    ]
    edge_case_rows = [*rows[:1], (None, "nameless", None, None, None)] if rows else []
    table(spark, rows + edge_case_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_rerun_skips_unchanged_stages(
    spark, tmp_path, output_dir, monkeypatch
):
    # The toxic word and the email address are synthetic test data.
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(200)] + [
        "mail me at jo@example.org",
        *EDGE_CASE_TEXTS,
    ]
    toxic_texts = [f"grawlix {generate_text(rng, 50)} grawlix" for _ in range(40)]
    texts = [
        *clean_texts,
        *toxic_texts,
        clean_texts[1],
        apply_random_edits(rng, clean_texts[2], 1),
    ]
    labels = [(i, int(text in toxic_texts)) for i, text in enumerate(texts)]
    data_dir = write_corpus(spark, tmp_path, texts, labels)
    token_rows = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    tables = [
        Table(spark, f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        t.read().columns == table(spark, [], DOCUMENTS_SCHEMA).columns
        for t in tables[:-1]
    )
    non_toxic, deduplicated, redacted, mixed = (
        stage.read().collect() for stage in tables[:-1]
    )
    assert {row.doc_id for row in non_toxic} == {
        None,
        *(i for i, is_toxic in labels if not is_toxic),
    }
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        *range(len(clean_texts)),
    ]
    changed = [
        (row.text, row.n_chars)
        for row in redacted
        if row.text not in [*clean_texts, "nameless"]
    ]
    assert len(redacted) == len(deduplicated) and changed == [
        ("mail me at [EMAIL]", 18)
    ]
    assert set(mixed) <= set(redacted) and len(mixed) == pytest.approx(
        1.5 * len(deduplicated), rel=0.05
    )
    decode = brute_force.build_tiktoken_encoding().decode
    assert sorted(decode(row.token_ids) for row in token_rows) == sorted(
        r.text or "" for r in mixed
    )

    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == len(token_rows)
    assert [stage.current().number for stage in tables] == [1] * 5

    vocabulary_lines = queries.get_vocabulary_path().read_text().splitlines()
    (tmp_path / queries.VOCABULARY_FILE).write_text("\n".join(vocabulary_lines[:1_000]))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    corpus_pipeline.run(spark, data_dir, output_dir)
    assert [stage.current().number for stage in tables] == [1, 1, 1, 1, 2]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_mix_is_recomputed_identically_after_executor_loss(
    spark, sample_dir, like_a_cluster
):
    mix_df = queries.source_mix(spark, sample_dir)
    expected = sorted(mix_df.collect())
    simulate_executor_loss(spark)
    assert sorted(mix_df.collect()) == expected
