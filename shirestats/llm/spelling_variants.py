"""Group misspelled words in a corpus with their more frequent canonical forms.

Two words are *neighbours* if their Levenshtein distance over code points is 1. Each word is matched
against a sorted word list using a banded edit-distance matrix. Matrix rows are reused for the
prefix a candidate shares with the previous one, and once a prefix exceeds one edit, all candidates
with that prefix are skipped.

The vocabulary is never collected in one place. Words are grouped into blocks covering two adjacent
lengths, and oversized blocks are split recursively without losing any neighbour pair: a single edit
leaves either the first or the second half of a word unchanged.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame

from shirestats.functions.expressions import literal, named_columns, rows_of
from shirestats.llm.batches import slice_batches
from shirestats.operators.lookups import lookup
from shirestats.operators.panels import union_by_name
from shirestats.operators.sizes import split_skewed_groups
from shirestats.storage.workspace import checkpoint, ship_library

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
WORDS_PER_BLOCK = 500
_PAIRS_PER_BATCH = 50_000


@dataclass(frozen=True)
class VariantConfig:
    """Minimum word length, word count, and frequency ratio of a canonical form to its variant."""

    min_letters: int = 6
    min_count: int = 5
    min_ratio: int = 5

    def __post_init__(self) -> None:
        if self.min_ratio < 2:
            raise ValueError(
                "min_ratio must be at least 2, or forms could run in a circle"
            )


def extract_words(
    docs: DataFrame, min_letters: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of letters in ``text``, ASCII-lowercased.

    A null text produces no rows. Duplicate input rows are not deduplicated.
    """
    matches_expr = f"regexp_extract_all(text, {literal(f'{letter_pattern}{{{min_letters},}}+')}, 0)"
    lowercase_expr = f"""IF(octet_length(run) = length(run), lower(run),
        translate(run, '{ascii_uppercase}', '{ascii_lowercase}'))"""
    matches_df = docs.selectExpr("doc_id", f"explode({matches_expr}) AS run")
    return matches_df.select("doc_id", *named_columns(word=lowercase_expr))


def group_spellings(
    occurrences_df: DataFrame,
    config: VariantConfig = VariantConfig(),
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the length and count thresholds.

    ``n`` is the word's count and ``n_near`` its number of neighbours. ``form`` is the most frequent
    neighbour (ties go to the first in code-point order) if it is at least ``min_ratio`` times as
    frequent as the word; otherwise ``form`` and its count ``form_n`` are null. ``root`` is the end
    of the chain of ``form`` links, or the word itself if it has no form. Null words are ignored,
    and empty input returns no rows.
    """
    eligible_df = occurrences_df.select("word").where(
        f"length(word) >= {config.min_letters}"
    )
    counts_df = eligible_df.groupBy("word").agg(*named_columns(n="count(1)"))
    vocabulary_df = checkpoint(counts_df.where(f"n >= {config.min_count}"))

    directions = ("word", "other"), ("other", "word")
    edges_expr = rows_of(
        {"word": src, "near": dst, "near_n": f"{dst}_n"} for src, dst in directions
    )
    neighbours_df = (
        find_similar_word_pairs(vocabulary_df, words_per_block)
        .selectExpr(f"inline({edges_expr})")
        .groupBy("word")
        .agg(
            *named_columns(n_near="count(1)", best="min(struct(-near_n, near, near_n))")
        )
    )
    meets_ratio = f"best.near_n >= {config.min_ratio} * n"
    form_cols = named_columns(
        form=f"IF({meets_ratio}, best.near, NULL)",
        n_near="coalesce(n_near, 0)",
        form_n=f"IF({meets_ratio}, best.near_n, NULL)",
    )
    words = checkpoint(
        vocabulary_df.join(neighbours_df, "word", "left").select(
            "word", "n", *form_cols
        )
    )
    return words.join(_roots(words), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    vocabulary_df: DataFrame, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Return the unique pairs at edit distance 1 in a vocabulary of distinct (``word``, ``n``).

    ``word`` is the shorter of the pair, or the lexicographically smaller on a tie, and ``other`` is
    its neighbour. Their counts are ``word_n`` and ``other_n``.
    """
    spark = vocabulary_df.sparkSession
    ship_library(spark)
    # Set the partition count explicitly, or Spark would coalesce the small blocks into few tasks.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        _build_candidate_blocks(vocabulary_df, words_per_block)
        .selectExpr("list", "word", "n", "length(rest) = width AS scans")
        .repartition(n_partitions, "list")
        .sortWithinPartitions("list")
        .mapInArrow(
            _scan_candidate_blocks,
            "word string, word_n bigint, other string, other_n bigint",
        )
        .distinct()
    )


class SortedWords:
    """Words sorted in code-point order, with skip pointers for pruning by shared prefix."""

    def __init__(self, words: Iterable[str]) -> None:
        self._words = sorted(words)
        # Longest common prefix (LCP) array, and the index of the next smaller value for each entry.
        self._common = [
            0,
            *(len(commonprefix(pair)) for pair in pairwise(self._words)),
            -1,
        ]
        self._falls_at = list(range(1, len(self._words) + 1))
        for index in reversed(range(len(self._words))):
            while self._common[self._falls_at[index]] >= self._common[index]:
                self._falls_at[index] = self._falls_at[self._falls_at[index]]

    def near(self, query: str) -> Iterator[str]:
        """Yield the words at edit distance exactly 1 from the query.

        Row ``d`` holds the distances between a word's prefix of length ``d`` and the query's
        prefixes of length ``d - 1``, ``d`` and ``d + 1``. All cells outside this band exceed 1.
        """
        words = self._words
        lcp = self._common
        next_smaller = self._falls_at
        padded_query = [None, *query, None, None, None]
        rows, index = [(2, 0, 1)], 0
        while index < len(words):
            word, depth = words[index], lcp[index]
            del rows[depth + 1 :]
            left, diagonal, right = rows[depth]
            index += 1
            for char in word[depth:]:
                left = min(left + (char != padded_query[depth]), diagonal + 1)
                diagonal = min(
                    diagonal + (char != padded_query[depth + 1]), left + 1, right + 1
                )
                right = min(right + (char != padded_query[depth + 2]), diagonal + 1)
                if left > 1 and diagonal > 1 and right > 1 or depth > len(query):
                    while lcp[index] > depth:
                        index = next_smaller[index]
                    break
                rows.append((left, diagonal, right))
                depth += 1
            else:
                if (band_index := len(query) - depth + 1) <= 2 and rows[depth][
                    band_index
                ] == 1:
                    yield word


def _build_candidate_blocks(
    vocabulary_df: DataFrame, words_per_block: int
) -> DataFrame:
    """Assign words to blocks, keyed by ``list``, so that every neighbour pair shares a block.

    Words in a block differ only in the ``rest`` substring, of length ``width`` or ``width + 1``. A
    block of width 1 cannot be split, but its size is bounded by the square of the alphabet size.
    """
    prefix_len = "CAST(width DIV 2 AS INT)"
    suffix_len = "CAST(width - width DIV 2 AS INT)"
    sub_blocks_expr = rows_of(
        {
            "list": f"xxhash64(list, {side}, {shared_affix})",
            "rest": remainder,
            "width": width,
        }
        for side, shared_affix, remainder, width in (
            (
                0,
                f"left(rest, {prefix_len})",
                f"substr(rest, {prefix_len} + 1)",
                suffix_len,
            ),
            (
                1,
                f"right(rest, {suffix_len})",
                f"left(rest, length(rest) - {suffix_len})",
                prefix_len,
            ),
        )
    )
    widths_expr = "explode(array(length(word) - 1, length(word))) AS width"
    entries_df = vocabulary_df.selectExpr("word", "n", "word AS rest", widths_expr)
    entries_df = entries_df.selectExpr("*", "xxhash64(width) AS list")
    final_blocks = []
    while True:
        small_df, oversized_df = split_skewed_groups(
            entries_df.where("width > 1"), ["list"], words_per_block
        )
        final_blocks += [small_df, entries_df.where("width <= 1")]
        if oversized_df is None:
            return union_by_name(final_blocks)
        entries_df = checkpoint(
            oversized_df.selectExpr("word", "n", f"inline({sub_blocks_expr})")
        )


def _scan_candidate_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def generate_pairs() -> Iterator[tuple[str, int, str, int]]:
        rows = (
            row for batch in slice_batches(batches, "word") for row in batch.to_pylist()
        )
        for _, entries in groupby(rows, itemgetter("list")):
            entries = list(entries)
            counts = {entry["word"]: entry["n"] for entry in entries}
            words = SortedWords(counts)
            for word in (entry["word"] for entry in entries if entry["scans"]):
                for other in words.near(word):
                    if (len(word), word) < (len(other), other):
                        yield word, counts[word], other, counts[other]

    for pairs in batched(generate_pairs(), _PAIRS_PER_BATCH):
        yield pa.record_batch(list(zip(*pairs)), ["word", "word_n", "other", "other_n"])


def _roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form``, using pointer jumping.

    Each iteration doubles the number of links followed. Counts at least double along each link, so
    no more than six iterations are needed.
    """
    roots_df = words.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hop_df = lookup(
            roots_df, roots_df.toDF("root", "next"), ["root"], ["word"], "left"
        )
        next_hop_df = checkpoint(next_hop_df)
        roots_df = next_hop_df.selectExpr("word", "coalesce(next, root) AS root")
        if next_hop_df.where("next IS NOT NULL").isEmpty():
            return roots_df
