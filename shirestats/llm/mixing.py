"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target word count is met in two parts. First, every document is repeated as many times
as the whole source fits into the target. For the remainder, each document has an inclusion
probability for one extra copy, and is always selected if that probability reaches 1. The other
documents are ranked by the odds of a random number divided by the odds of their inclusion
probability, and selected in that order until the sample reaches its fixed word count.

No source is ever fully sorted: its ``n`` documents are aggregated into about ``sqrt(n)`` bins by
rank, and only the bin in which the sample ends is sorted. The result is one cutoff per source,
which any task can apply to any document, so texts are not shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import literal, named_columns
from shirestats.llm.words import WORD_PATTERN
from shirestats.operators.lookups import lookup
from shirestats.operators.ordering import with_row_number
from shirestats.storage.workspace import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Sampling parameters for a corpus mix.

    Attributes:
        budget: the word count of the mix, as a multiple of the word count of the corpus.
        max_copies: the maximum number of copies of a document. Any shortfall this causes in a
            source is redistributed to the other sources by weight.
        length_bias: a document's inclusion probability is proportional to its word count raised
            to this power, so 0 samples uniformly and 1 samples in proportion to size.
        seed: the random seed for sampling.
    """

    budget: float = 1.0
    max_copies: int = 2
    length_bias: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.budget, self.length_bias) < 0 or self.max_copies < 1:
            raise ValueError(
                "budget and length_bias must not be negative, nor max_copies below 1"
            )


class CorpusMix:
    """Resample documents (``doc_id``, ``source``, ``text``) using a ``weight`` per ``source``.

    A null source is treated like any other. A source without a positive weight contributes no
    rows, and multiple weights for a source are summed. A null or empty text has no words and never
    gets the extra copy. The random number is a hash of the id, or of the text if the id is null,
    so reruns are deterministic. Rows that tie in rank, such as duplicates, are included or excluded
    together. A source deviates from its target by at most half of the words at its cutoff rank.
    Empty input yields no rows.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
    ) -> None:
        self._docs, self._recipe = docs, config
        self._sized = checkpoint(docs.select(*self._measures()))
        self._sources = self._with_cuts(self._with_scales(self._targets(weights)))

    def allocation(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` in words, its source's ``source_size`` and
        ``target``, the words ``taken``, its ``copies`` and the ``chance`` of an extra copy.
        """
        columns = "doc_id", "size", "source_size", "target", "size * copies AS taken"
        return self._with_copies(self._sized).selectExpr(
            *columns, "copies", "chance", "source"
        )

    def rows(self) -> DataFrame:
        """Return the input rows with all their columns, repeated once per allocated copy."""
        sized_docs = self._docs.select(*self._measures(), F.struct("*").alias("row"))
        repeated = self._with_copies(sized_docs).selectExpr(
            "row", "explode(array_repeat(0, copies))"
        )
        return repeated.select("row.*")

    def _measures(self) -> list:
        seed = self._recipe.seed
        hash_expr = (
            f"IF(doc_id IS NULL, xxhash64(text, {seed}), xxhash64(doc_id, {seed}))"
        )
        sampling_columns = named_columns(
            size=f"CAST(regexp_count(coalesce(text, ''), {literal(WORD_PATTERN)}) AS BIGINT)",
            draw=f"(shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}",
        )
        return ["doc_id", "source", *sampling_columns]

    def _targets(self, weights: DataFrame) -> DataFrame:
        """Compute each source's ``target``, split into ``whole`` copies and ``rest`` in words."""
        sizes = self._sized.groupBy("source").agg(
            *named_columns(source_size="sum(size)", n="count(1)")
        )
        valid_weights = weights.where("weight > 0 AND weight < double('inf')")
        source_weights = valid_weights.groupBy(F.col("source").alias("weighed")).agg(
            F.sum("weight").alias("w")
        )
        sources = checkpoint(
            sizes.join(source_weights, F.expr("source <=> weighed"), "left").selectExpr(
                *sizes.columns,
                "coalesce(CAST(w AS DOUBLE), 0D) AS weight",
                f"source_size * {self._recipe.max_copies} AS capacity",
            )
        )
        target_expr = (
            f"least(CAST(capacity AS DOUBLE), weight * {literal(self._level(sources))})"
        )
        return (
            sources.select(
                "*", *named_columns(target=target_expr, n_bins="ceil(sqrt(n))")
            )
            .selectExpr("*", "CAST(target / greatest(source_size, 1) AS INT) AS whole")
            .selectExpr("*", "target - whole * source_size AS rest")
            .drop("n", "weight", "capacity")
        )

    def _level(self, sources: DataFrame) -> float:
        """Find the words per unit of weight, redistributing capped sources' shortfall (water-filling)."""
        level = 0.0
        while True:
            is_capped = f"weight * {literal(level)} >= capacity"
            total_words, capped_words, uncapped_weight = sources.selectExpr(
                "sum(source_size)",
                f"sum(IF({is_capped}, capacity, 0))",
                f"sum(IF({is_capped}, 0, weight))",
            ).first()
            next_level = (
                (self._recipe.budget * total_words - capped_words) / uncapped_weight
                if uncapped_weight
                else 0
            )
            if next_level <= level * (1 + 1e-12):
                return level
            level = next_level

    def _with_scales(self, sources: DataFrame) -> DataFrame:
        """Add the ``scale`` at which probabilities, capped at 1, yield ``rest`` words in expectation.

        Each candidate scale assumes that documents above some size have probability 1. A wrong
        assumption underestimates the scale, so the largest candidate is the correct one.
        """
        size_counts = self._sized.where("size > 0").groupBy("source", "size").count()
        weighted_words = (
            f"count * size * pow(size, {literal(float(self._recipe.length_bias))})"
        )
        longer_doc_words = "sum(count * size) OVER (PARTITION BY source ORDER BY size DESC) - count * size"
        cumulative_weighted_words = (
            f"sum({weighted_words}) OVER (PARTITION BY source ORDER BY size)"
        )
        scales = (
            lookup(size_counts, sources.select("source", "rest"), ["source"], ["size"])
            .selectExpr(
                "source",
                f"(rest - ({longer_doc_words})) / {cumulative_weighted_words} AS scale",
            )
            .groupBy("source")
            .agg(*named_columns(scale="max(scale)"))
        )
        return _join_on_source(sources, scales)

    def _with_cuts(self, sources: DataFrame) -> DataFrame:
        """Add each source's cutoff: the sample's ``last_bin`` and the ``last_rank`` selected in it."""
        ranked = self._ranked(self._sized, sources).where("chance > 0")
        preceding_words = "sum(words) OVER (PARTITION BY source ORDER BY {}) - words"
        last_bins = checkpoint(
            ranked.groupBy("source", "rest", "bin")
            .agg(*named_columns(words="sum(size)"))
            .selectExpr(
                "source", "bin", f"rest - ({preceding_words.format('bin')}) AS room"
            )
            .where("bin >= 0 AND room > 0")
            .groupBy("source")
            .agg(*named_columns(bin="max(bin)", room="min(room)"))
        )
        cutoffs = (
            lookup(ranked, last_bins, ["source", "bin"], ["draw"])
            .groupBy("source", "bin", "room", "rank")
            .agg(*named_columns(words="sum(size)"))
            .selectExpr(
                "*", f"{preceding_words.format('rank')} + words / 2 <= room AS fits"
            )
            .groupBy("source")
            .agg(
                *named_columns(
                    last_bin="max(bin)", last_rank="max(rank) FILTER (WHERE fits)"
                )
            )
        )
        return _join_on_source(sources, cutoffs)

    def _ranked(self, sized_docs: DataFrame, sources: DataFrame) -> DataFrame:
        """Rank by the odds ratio ``q``, stored as ``q / (1 + q)`` to keep its order within [0, 1]."""
        bias = literal(float(self._recipe.length_bias))
        numerator = "draw * (1 - chance)"
        return (
            lookup(sized_docs, sources, ["source"], ["draw"])
            .selectExpr(
                "*", f"IF(size > 0, least(scale * pow(size, {bias}), 1D), 0D) AS chance"
            )
            .selectExpr(
                "*", f"{numerator} / ({numerator} + (1 - draw) * chance) AS rank"
            )
            .selectExpr("*", "IF(chance = 1, -1, floor(rank * n_bins)) AS bin")
        )

    def _with_copies(self, sized_docs: DataFrame) -> DataFrame:
        is_sampled = (
            "chance = 1 OR chance > 0 AND (bin < last_bin OR rank <= last_rank)"
        )
        copies_expr = f"whole + IF({is_sampled}, 1, 0) AS copies"
        return self._ranked(sized_docs, self._sources).selectExpr("*", copies_expr)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the pattern's weights round-robin to sources, ordered by code point with nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    weight_index = ((F.col("place") - 1) % len(pattern)).cast("int")
    return numbered.select("source", weights[weight_index].alias("weight"))


def _join_on_source(sources: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Left join a table with at most one row per source, using a null-safe key comparison."""
    renamed_stats = source_stats.withColumnRenamed("source", "other")
    return checkpoint(
        sources.join(renamed_stats, F.expr("source <=> other"), "left").drop("other")
    )
