"""Small synthetic corpora and shared test helpers."""

import random
import tracemalloc
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMN_NAMES = """count size score label root digest value kind start end row rank page side blocks
    weight bin chance copies kept distance cohort cuts _salt _place _doc_id_looked_up""".split()

SYLLABLES = "ba do ki lu me no pa ri so tu"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Two WORDS",
    "no break spaces\u0085here",
    "﻿École İstanbul ß 😀 漢字 é\x00",
    "12345 !!! ???",
    "a" * 70_000,
]
# Keep references to the pools: a memory pool must outlive every buffer allocated from it.
_MEMORY_POOLS = []


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns that expose name collisions in the operators."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMN_NAMES if name not in schema}
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def generate_text(rng: random.Random, n_words: int, syllables: str = SYLLABLES) -> str:
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.getrandbits(40)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates() -> list[str | None]:
    """Generate a corpus for testing near-duplicate detection.

    Includes variants close to the similarity threshold at many document lengths, one large
    cluster, a transitive chain of overlapping documents, and documents with a shared prefix.
    """
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\nwords",
        "ÉCOLE a",
        "École A",
        "école a",
    ]
    for n_words in (5, 8, 9, 12, 30, 60, 68, 75, 130, 140, 600, 20_000):
        base = generate_text(rng, n_words)
        edit_counts = (rng.randint(1, 2 + n_words // 25) for _ in range(4))
        texts += [
            base,
            base.upper(),
            *(apply_random_edits(rng, base, n) for n in edit_counts),
        ]
        texts += [
            " ".join(base.split()[: 4 + (n_words - 4) * pct // 100])
            for pct in (79, 80, 82)
        ]
    cluster_text = generate_text(rng, 150)
    chain_words = generate_text(rng, 700).split()
    prefix = generate_text(rng, 90)
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(1, 5)) for _ in range(150)
    ] + [cluster_text] * 300
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 20)]
    texts += [f"{prefix} {generate_text(rng, rng.randint(5, 60))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Run ``func`` and return its peak Python and NumPy memory plus peak Arrow memory, in bytes."""
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(pa.default_memory_pool())
    _MEMORY_POOLS.append(tracking_pool)
    pa.set_memory_pool(tracking_pool)
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] + tracking_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
