"""Stratified sampling of a bounded number of labelled texts, without shuffling the corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shirestats.storage.workspace import checkpoint

MAX_LABELS = 2_000


@dataclass(frozen=True)
class TrainingExamples:
    """Sampled ``rows`` (``doc_id``, ``label``, ``text``) and the total document count per label."""

    rows: DataFrame
    population: dict


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_labels: int = MAX_LABELS
) -> TrainingExamples:
    """Sample up to ``max_examples`` documents, with an equal quota (at least one) per label.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Sampling uses
    a hash of the id, so it does not depend on row order or partitioning. If several texts share an
    id, the lexicographically smallest is used. A document with two labels is eligible for both.
    Label counts are collected to the driver, so more than ``max_labels`` distinct labels raise
    ``ValueError``.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = dict(
        valid_labels.groupBy("label").count().limit(max_labels + 1).collect()
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"a classifier can learn at most {max_labels} different labels"
        )
    quota = max(max_examples // max(len(label_counts), 1), 1)

    # Downsample to about twice the quota first, so one task does not sort all of a skewed label.
    id_hash = F.xxhash64("doc_id")
    strides = [
        F.lit(x)
        for label, n in label_counts.items()
        for x in (label, n // (2 * quota + 50) or 1)
    ]
    candidates = (
        valid_labels.where(id_hash % F.create_map(*strides)[F.col("label")] == 0)
        if label_counts
        else valid_labels
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(id_hash, "doc_id")
    )
    sampled = (
        candidates.withColumn("place", row_number)
        .where(F.col("place") <= quota)
        .drop("place")
    )

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return TrainingExamples(checkpoint(examples), label_counts)
