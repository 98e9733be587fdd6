"""Five-stage pipeline from raw documents to the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output, and the input directory. All but
the last preserve the columns of ``documents``, including extra columns with any name. Every stage
processes texts of any length without truncation, and returns no rows for an empty table.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.llm.byte_pairs import encode_texts
from shirestats.llm.jaccard_join import drop_near_duplicates
from shirestats.llm.personal_data import redact_personal_data
from shirestats.llm.queries import (
    MIX_CONFIG,
    SOURCE_WEIGHTS,
    build_toxicity_model,
    load_training_codec,
    build_training_mix,
    get_vocabulary_path,
)
from shirestats.llm.tables import read_table
from shirestats.storage.files import fingerprint
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5.

    The prediction depends only on the text, so duplicate rows are kept or dropped together. Null
    and empty texts are kept.
    """
    return build_toxicity_model(docs, data_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Among rows sharing an id, the one with the minimum text is kept. Null and empty texts never
    match as duplicates, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and gets a null ``n_chars``.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their id.

    A null source is treated as a separate source. A null or empty text gets only the integer part
    of its source's sampling rate, and duplicate rows are kept or dropped together.
    """
    return build_training_mix(docs).rows()


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row of the mix, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    Null and empty texts have no tokens. Duplicate rows are preserved and other columns are dropped.
    """
    return encode_texts(docs, load_training_codec())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written as a Parquet table under ``output_dir`` and read back for the next. A
    rerun with the same directory and unchanged input files skips completed stages, up to the first
    one whose mix config or vocabulary has changed.
    """
    output_root = resolve_output_dir(spark, output_dir)
    cache_key = fingerprint(
        spark, [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    )
    stage_configs = {
        "mixing": f"{MIX_CONFIG} {SOURCE_WEIGHTS}",
        "tokens": sha256(get_vocabulary_path().read_bytes()).hexdigest(),
    }
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{output_root}/{name}")
        cache_key = f"{cache_key} {name} {stage_configs.get(name, '')}"
        if not table.was_built_from(cache_key):
            table.overwrite(stage(spark, docs, sf_dir), cache_key)
        docs = table.read()
    return docs
