"""Quality filtering: heuristic rules, then robust outlier detection per language and source."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import literal, named_columns
from shirestats.llm.batches import map_texts
from shirestats.llm.robust_covariance import (
    MAX_STEPS,
    chi_square_quantile,
    fit_cohorts,
    squared_mahalanobis_distance,
)
from shirestats.llm.words import (
    WHITE_SPACE,
    Words,
    to_code_points,
    hash_spans,
    in_categories,
    chunk_texts,
    find_true_runs,
)
from shirestats.operators.lookups import lookup
from shirestats.storage.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA_COUNTS = ["n_lines", "n_letters", "n_capitals"]

# Log and square-root transforms make the ratios approximately normal. Each divisor is the feature's
# noise floor: a difference that is insignificant even among otherwise similar documents.
# Repeated lines skip the square root, which would put 1/3 (normal) too close to 1/2 (low quality).
FEATURES = {
    "word_length": "ln(word_chars / n_words) / 0.08D",
    "symbols": "sqrt(n_symbols / word_chars) / 0.03D",
    "non_letters": "sqrt(1 - n_letters / word_chars) / 0.06D",
    "capitals": "sqrt(n_capitals / word_chars) / 0.05D",
    "repeated_lines": "n_dup_lines / n_lines / 0.067D",
    "repeated_words": "sqrt(n_repeat_words / n_words) / 0.15D",
}

# Keys of the cohorts a document is compared with, most specific first. xxhash64 skips nulls, so
# the isnull flag distinguishes a null language from a null source.
_COHORT_HASHES = (
    "array(xxhash64(0, isnull(lang), lang, source), xxhash64(1, lang), xxhash64(2))"
)
_COHORT_NAMES = "array('source', 'language', 'corpus')"


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over the full ``text`` (all 0 if null).

    * ``n_words``: tokens delimited by ASCII whitespace; ``word_chars``: code points in them;
    * ``n_symbols``, ``n_letters``, ``n_capitals``: code points in each character class;
    * ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.

    Repeats can be any distance apart, so a text needs up to 100 bytes of memory per word.
    """
    counts_schema = ", ".join(
        f"{name} bigint" for name in [*BASE_COUNTS, *EXTRA_COUNTS]
    )
    return map_texts(
        docs.select("doc_id", "lang", "source", "text"), _compute_counts, counts_schema
    )


def evaluate_quality(
    docs: DataFrame,
    false_alarms: float = 1e-8,
    support: float = 0.7,
    half_weight_size: int = 20,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return ``doc_id``, counts, ``base_failed``, ``kept`` and diagnostics for each input row.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with
    more than half of their words repeated. The remaining texts of each language and source are used
    to fit a robust mean and covariance of :data:`FEATURES`. Such a text is ``kept`` unless its
    Mahalanobis ``distance`` exceeds the threshold that gives a false positive rate of
    ``false_alarms`` under a normal distribution.

    A null language or source is treated as a regular value. Feature vectors are deduplicated so
    that copies cannot skew the fit. Small cohorts are shrunk toward their parent: an estimate from
    ``n`` points has weight ``n^2 / (n^2 + half_weight_size^2)``, and the remaining weight goes to
    the language estimate, which is shrunk toward the corpus estimate in the same way.
    ``compared_with`` names the level with the highest weight. Every passing text therefore has a
    distance, which is 0 if it is the only one. Empty input returns no rows.

    ``support`` is the fraction of each cohort assumed to be inliers, in [0.5, 1).
    Estimates that have not converged after ``max_steps`` are used as is, with a warning.
    """
    if not (0.5 <= support < 1 and 0 < false_alarms < 1):
        raise ValueError(
            "support must be from 0.5 to below 1, and false_alarms between 0 and 1"
        )
    fails_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    stats_df = compute_text_statistics(docs).select(
        "*", *named_columns(base_failed=fails_rules, cohorts=_COHORT_HASHES)
    )
    feature_exprs = {
        name: f"IF(base_failed, NULL, {expr})" for name, expr in FEATURES.items()
    }
    features_df = checkpoint(stats_df.drop("lang", "source")).select(
        "*", *named_columns(**feature_exprs)
    )

    passing_df = features_df.where("NOT base_failed")
    points_df = checkpoint(
        passing_df.select(F.explode("cohorts").alias("cohort"), *FEATURES).distinct()
    )
    weight_agg = named_columns(trust=f"1 / (1 + pow({half_weight_size} / count(1), 2))")
    models_df = fit_cohorts(points_df, list(FEATURES), support, max_steps)
    models_df = checkpoint(
        models_df.join(points_df.groupBy("cohort").agg(*weight_agg), "cohort")
    )

    keyed_df = features_df.select("*", *named_columns(narrowest="cohorts[0]"))
    joined_df = lookup(
        keyed_df,
        _blend_cohort_models(passing_df, models_df),
        ["narrowest"],
        ["doc_id"],
        "left",
    )
    threshold = literal(chi_square_quantile(1 - false_alarms, len(FEATURES)) ** 0.5)
    return joined_df.select(
        "*", *named_columns(distance=f"sqrt({squared_mahalanobis_distance(FEATURES)})")
    ).select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        *named_columns(kept=f"NOT base_failed AND distance <= {threshold}"),
        "distance",
        *named_columns(compared_with=f"IF(base_failed, NULL, {_COHORT_NAMES}[width])"),
    )


def _blend_cohort_models(passing_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return the weighted average of the three cohort models for each language and source."""
    cohort_levels_df = (
        passing_df.select("cohorts")
        .distinct()
        .selectExpr("cohorts[0] AS narrowest", "posexplode(cohorts) AS (width, cohort)")
    )
    fits_agg = named_columns(
        fits="sort_array(collect_list(struct(width, trust, center, precision)))"
    )
    source_weight = "fits[0].trust"
    lang_weight = "fits[1].trust"
    weights = f"array({source_weight}, (1 - {source_weight}) * {lang_weight}, (1 - {source_weight}) * (1 - {lang_weight}))"

    def build_weighted_sum(field: str) -> str:
        terms = " + ".join(
            f"weights[{level}] * fits[{level}].{field}[i]" for level in range(3)
        )
        return f"transform(fits[0].{field}, (unused, i) -> {terms})"

    blended_cols = named_columns(
        width="int(array_position(weights, array_max(weights))) - 1",
        center=build_weighted_sum("center"),
        precision=build_weighted_sum("precision"),
    )
    fits_df = (
        lookup(cohort_levels_df, models_df, ["cohort"], ["narrowest"])
        .groupBy("narrowest")
        .agg(*fits_agg)
    )
    return checkpoint(
        fits_df.select("*", *named_columns(weights=weights)).select(
            "narrowest", *blended_cols
        )
    )


def _compute_counts(texts: pa.Array) -> dict[str, Iterable]:
    words = Words.of(texts)
    n_code_points, n_spaces, n_symbols, n_letters, n_capitals = sum(
        map(_count_char_classes, chunk_texts(texts))
    )
    n_lines, n_dup_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": n_code_points - n_spaces,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_letters": n_letters,
        "n_capitals": n_capitals,
    }


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Count the total, whitespace, symbol, letter and uppercase code points in each text."""
    code_points, offsets = to_code_points(texts)
    ascii_codes = np.minimum(code_points, 128)
    class_masks = [
        np.isin(np.arange(129), list(chars))[ascii_codes]
        for chars in (WHITE_SPACE, SYMBOLS)
    ]
    class_masks += [
        in_categories("L", "M")[code_points],
        in_categories("Lu")[code_points],
    ]
    counts = (
        np.add.reduceat(mask, offsets[:-1], dtype=np.int64) for mask in class_masks
    )
    return np.stack([np.diff(offsets), *counts])


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_true_runs(words.data != ord("\n"))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    text_ids = np.searchsorted(words.text_offsets, starts, side="right") - 1
    order, equals_next = _sort_within_text(
        hash_spans(words.data, starts, ends), text_ids
    )
    duplicates = order[1:][equals_next]
    n_texts = len(words.counts)
    return np.bincount(text_ids, minlength=n_texts), np.bincount(
        text_ids[duplicates], minlength=n_texts
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    trigram_hashes, is_complete = words.windows(3)
    text_ids = np.repeat(np.arange(len(words.counts), dtype=np.int32), words.counts)
    order, equals_next = _sort_within_text(trigram_hashes, text_ids)
    is_repeated = np.zeros(len(text_ids), dtype=bool)
    is_repeated[order[1:]] = equals_next
    is_repeated[order[:-1]] |= equals_next
    starts_repeat = np.pad(is_repeated & is_complete, (2, 0))
    in_repeat = starts_repeat[2:] | starts_repeat[1:-1] | starts_repeat[:-2]
    return np.bincount(text_ids[in_repeat], minlength=len(words.counts))


def _sort_within_text(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices grouping each text's equal hashes, and whether each equals the next."""
    keys = hashes + text_ids.astype(np.uint32)
    order = np.argsort(keys)
    keys.sort()
    return order, keys[1:] == keys[:-1]
