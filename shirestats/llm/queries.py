"""Queries that run each operator on an input directory and return a compact result per row.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<table>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns
from shirestats.llm.byte_pairs import BytePairCodec, encode_texts
from shirestats.llm.jaccard_join import find_near_duplicate_groups
from shirestats.llm.language import fit_language_model
from shirestats.llm.main_text import fit_block_tree, load_labelled_pages
from shirestats.llm.minmax_hashing import MinMaxHashing, find_min_max_groups
from shirestats.llm.mixing import CorpusMix, MixConfig, assign_cyclic_weights
from shirestats.llm.periodic_runs import find_periodic_runs
from shirestats.llm.personal_data import IDENTIFIER, SEED_KINDS, find_personal_data
from shirestats.llm.prefix_forest import find_nearest_neighbours
from shirestats.llm.quality import evaluate_quality
from shirestats.llm.tables import read_table
from shirestats.llm.toxicity import ToxicityModel, fit_toxicity_model

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(budget=1.5, max_copies=2)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 0.8 Jaccard similarity over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it is an inlier for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third is ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions_df = fit_language_model(docs.where(~held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, data_dir, "documents")).allocation()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled example.

    One fifth of the labels is ``held_out`` from training for evaluation.
    """
    docs = read_table(spark, data_dir, "documents")
    nearest_cols = named_columns(
        nearest_id="get(evidence, 0).doc_id", cosine="get(evidence, 0).cosine"
    )
    return (
        build_toxicity_model(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            _in_fold(0, of=5).alias("held_out"),
            "score",
            *named_columns(predicted="int(score >= 0.5)"),
            *nearest_cols,
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return fit_block_tree(load_labelled_pages(spark)).extract(
        read_table(spark, data_dir, "pages")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, queries=vectors.where("vec_id % 20 = 0"), k=20
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the high-confidence ones."""

    def serialise_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in SEED_KINDS
    }
    seed_spans = serialise_spans(f"filter(spans, s -> s.kind <> '{IDENTIFIER}')")
    summary_cols = named_columns(
        **count_exprs,
        base_sha256=f"sha2({seed_spans}, 256)",
        spans=serialise_spans("spans"),
    )
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *summary_cols
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    digest_cols = named_columns(
        ids_sha256="sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    encoded_df = encode_texts(docs, load_training_codec(tokenizer_dir), round_trip=True)
    return encoded_df.select("doc_id", "n_tokens", *digest_cols)


def min_max_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 0.8 Jaccard similarity over four-word shingles."""
    return find_min_max_groups(
        read_table(spark, data_dir, "documents"), MinMaxHashing(shingle_words=4)
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run and digests of all runs and collapsed text."""
    longest_run = "array_min(transform(runs, r -> struct(-r.length, r.start, r.period, r.length)))"
    run_lines = (
        r"transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"
    )
    summary_cols = named_columns(
        n_runs="bigint(size(runs))",
        start="longest.start",
        length="longest.length",
        period="longest.period",
        exponent_milli="1000 * longest.length DIV longest.period",
        runs_sha256=f"sha2(array_join({run_lines}, ''), 256)",
        collapsed_sha256="sha2(collapsed, 256)",
    )
    return (
        find_periodic_runs(docs)
        .select("*", *named_columns(longest=longest_run))
        .select("doc_id", *summary_cols)
    )


def build_training_mix(docs: DataFrame) -> CorpusMix:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 3, 1 and 2."""
    return CorpusMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the held-out fifth."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.where(~_in_fold(0, of=5)))


def load_training_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_rank_file(get_vocabulary_path(tokenizer_dir))


def get_vocabulary_path(tokenizer_dir: str | None = None) -> Path:
    """Return the 50,000-token vocabulary's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
