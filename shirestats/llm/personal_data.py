"""Detect personal data (PII) by bootstrapping from validated matches, using only Spark expressions.

Email addresses, IP addresses, card numbers and phone numbers that pass validation are *seeds*.
Any other token that looks like an identifier is a *candidate*. Every mention of either has
lexical *patterns*: the preceding words, the following word, and its own prefix and length.

Patterns and values form a bipartite graph that is scored iteratively. A pattern's confidence
reflects how many of its values are known to be PII, and a candidate takes the score of its most
confident pattern. Accepted candidates support further patterns in the next round, with a weight
that decays each time. Dates, versions and quantities are counterexamples and penalize a pattern.

A small corpus has too few seeds to learn any pattern, so one is trusted from the start: a value
assigned to a secret-like name such as ``password`` or ``api_key``. The value extends to its closing
quote or to whitespace, and must be quoted, contain a digit or directly follow the ``=``.

The texts are scanned once, and only the mentions are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import (
    code_to_label,
    literal,
    named_columns,
    is_in,
    rows_of,
)
from shirestats.llm.arrays import let, prefix_sums
from shirestats.operators.lookups import lookup
from shirestats.storage.workspace import checkpoint

IDENTIFIER = "identifier"

_EMAIL_LOCAL_CHARS = "A-Za-z0-9._%+-"
_LETTER_CHARS = r"A-Za-zÀ-ɏ"
# Symbols allowed inside an identifier. They cannot end one or form one on their own.
_SYMBOL_CHARS = r"/&!#$%*^~.+\-"
_SECRET_ASSIGNMENT_PATTERN = (
    r"(?i:token|secret|pass(?:word|wd|phrase)|(?:api|access|secret|private)[\x20_-]?key)"
    r"""["']?+\h*+[:=]\h*+["']?+"""
)
# Lookbehinds and possessive quantifiers do not change the matches, but keep matching linear and
# avoid deep recursion on long runs of letters or digits.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_EMAIL_LOCAL_CHARS}]))[{_EMAIL_LOCAL_CHARS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    IDENTIFIER: (
        rf"(?<![{_LETTER_CHARS}0-9_@{_SYMBOL_CHARS}])[{_LETTER_CHARS}{_SYMBOL_CHARS}]*+[0-9_@][{_LETTER_CHARS}0-9_@{_SYMBOL_CHARS}]*"
        rf"(?<![{_SYMBOL_CHARS}])(?:==?(?![^\s,.;]))?"
    ),
}
PII_KINDS = list(PATTERNS)
SEED_KINDS = PII_KINDS[:-1]
_ASSIGNED_KIND = "assigned"
_ASSIGNED_VALUE_PATTERN = (
    r"""(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"'=]\S*+)"""
)

# Dates, year ranges, decimals, versions, counts, quantities with a unit, and separator lines.
NON_PII_PATTERN = (
    r"\d{4}-\d\d-\d\d(T.*)?|\d\d?[./-]\d\d?[./-](\d\d){1,2}|(19|20)\d\d-(\d\d){1,2}"
    rf"|[+$-]?\d+\.\d+|v?\d{{1,2}}\.\d+\.\d+|[#$]?\d{{1,4}}[A-Za-z-]*|[_@{_SYMBOL_CHARS}]+"
)
# These words are too common to form a pattern alone, so they are only used in bigrams.
STOP_WORDS = (
    "a an and are as at be but by for from in is it now of on or the to was with"
    " am das der die ein im ist mit und von zu à de des du est et la le les un con el en es por y"
).split()
_SECRET_PATTERN = "<secret name> = _"
_SECRET_CONFIDENCE = 0.9
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DOCUMENT_KEYS = ["doc_id", "digest"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for accepting candidate identifiers.

    Attributes:
        rounds: number of scoring iterations; 0 finds only the seeds.
        min_confidence: minimum confidence for a pattern to accept its candidates.
        min_support: minimum number of distinct accepted values for a learned pattern.
        unknown_weight, counter_weight: penalty on a pattern for each unaccepted candidate and each
            counterexample, relative to a weight of 1 for an accepted value. The count of unaccepted
            candidates is capped at the pattern's number of accepted values: they may all be
            secrets, so their number alone must not prevent the pattern from being trusted.
        context_chars: size of the context window on each side of a mention, in characters.
    """

    rounds: int = 3
    min_confidence: float = 0.7
    min_support: int = 3
    unknown_weight: float = 0.1
    counter_weight: float = 2.0
    context_chars: int = 60


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in the full ``text`` of each input row.

    A span has a ``kind`` from :data:`PII_KINDS`, ``start`` and ``end`` offsets in code points
    (0-based, end exclusive), and a ``confidence``. Spans are sorted by start, then kind. Seeds of
    different kinds may overlap, but a discovered identifier is never nested in another span. A match
    that fails validation is not reconsidered, although a longer token containing it is. A null or
    empty text has no spans. Rows with a null or duplicate id each get the spans of their own text,
    and empty input returns no rows.
    """
    kind_order = code_to_label(
        "kind", {kind: position for position, kind in enumerate(PII_KINDS)}
    )
    sorted_spans = f"sort_array(collect_list(struct(start, {kind_order} AS place, kind, end, confidence)))"
    spans_expr = (
        f"transform({sorted_spans}, s -> struct(s.kind, s.start, s.end, s.confidence))"
    )
    spans_df = (
        _find_spans(docs, config)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(*named_columns(spans=spans_expr))
    )
    keys_df = docs.selectExpr("doc_id AS row_id", "xxhash64(text) AS row_digest")
    join_condition = F.expr("row_id <=> doc_id AND row_digest = digest")
    joined_df = keys_df.join(spans_df.hint("merge"), join_condition, "left")
    return joined_df.selectExpr("row_id AS doc_id", "coalesce(spans, array()) AS spans")


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. A span nested in another gets no placeholder of its own.
    Texts without spans, including nulls, are unchanged.
    """
    preceding_window = f"""PARTITION BY {', '.join(_DOCUMENT_KEYS)} ORDER BY start, end DESC, kind
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    redactions_df = (
        _find_spans(docs, config)
        .selectExpr("*", f"coalesce(max(end) OVER ({preceding_window}), 0) AS resume")
        .where("end > resume")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            *named_columns(
                cuts="sort_array(collect_list(struct(resume, start, kind)))",
                tail="max(end)",
            )
        )
    )

    # UTF-32 is fixed-width, so an offset can be located without scanning the text. Prepending a
    # byte order mark stops the decoder from stripping one that belongs to the text.
    def substring_expr(start: str, end: str) -> str:
        byte_slice = f"substr(wide, 4 * {start} + 1, 4 * greatest({end} - {start}, 0))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    segment = f"{substring_expr('c.resume', 'c.start')} || '[' || upper(c.kind) || ']'"
    last_segment = substring_expr("tail", "length(row.text)")
    concatenated = f"array_join(transform(cuts, c -> {segment}), '') || {last_segment}"
    redacted = let("wide", "encode(row.text, 'UTF-32')", concatenated)
    keyed_df = docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), F.struct("*").alias("row")
    )
    text = F.expr(f"IF(cuts IS NULL, row.text, {redacted})")
    joined_df = lookup(
        keyed_df, checkpoint(redactions_df), _DOCUMENT_KEYS, _DOCUMENT_KEYS, "left"
    )
    return joined_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def get_learned_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each ``pattern`` trusted after the last round, with its ``confidence`` and
    ``support``, for manual review.
    """
    edges = _build_edges(checkpoint(_extract_mentions(docs, config)))
    return _get_trusted_patterns(edges, _accept_candidates(edges, config), config)


def _find_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the mentions of seeds and accepted candidates."""
    mentions = checkpoint(_extract_mentions(docs, config))
    accepted_df = _accept_candidates(_build_edges(mentions), config)
    scored_df = lookup(
        mentions.drop("patterns"), accepted_df, ["value"], _DOCUMENT_KEYS, "left"
    )
    confidence = "IF(standing = 'seed', 1D, score) AS confidence"
    return scored_df.where("standing = 'seed' OR score IS NOT NULL").selectExpr(
        *_DOCUMENT_KEYS, "kind", "start", "end", confidence
    )


def _find_matches(docs: DataFrame, context_chars: int) -> DataFrame:
    """Return the regex matches of every kind, with their offsets and left and right context.

    Offsets and context are derived from the gaps between matches, which avoids a second search.
    """
    scans = rows_of(
        {
            "kind": literal(kind),
            "found": f"regexp_extract_all(text, {literal(pattern)}, 0)",
            "gaps": f"split(text, {literal(pattern)}, -1)",
        }
        for kind, pattern in (
            PATTERNS
            | {_ASSIGNED_KIND: _SECRET_ASSIGNMENT_PATTERN + _ASSIGNED_VALUE_PATTERN}
        ).items()
    )
    end_offsets = prefix_sums(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    )
    assigned_value = (
        f"regexp_replace(value, {literal(f'^{_SECRET_ASSIGNMENT_PATTERN}')}, '')"
    )
    quoted_or_unspaced = literal(rf"""^{_SECRET_ASSIGNMENT_PATTERN}(?<=["'=])""")
    matches = f"""transform(found, (value, i) -> named_struct(
        'value', IF(kind = '{_ASSIGNED_KIND}', {assigned_value}, value), 'end', ends[i],
        'before', right(gaps[i], {context_chars}), 'after', left(gaps[i + 1], {context_chars}),
        'quoted_or_tight', kind = '{_ASSIGNED_KIND}' AND value RLIKE {quoted_or_unspaced}))"""
    return (
        docs.where(F.col("text").rlike("[0-9_@:=]"))
        .selectExpr("doc_id", "xxhash64(text) AS digest", "text")
        .selectExpr(*_DOCUMENT_KEYS, f"inline({scans})")
        .where("size(found) > 0")
        .selectExpr(
            *_DOCUMENT_KEYS, "kind", f"inline({let('ends', end_offsets, matches)})"
        )
        .selectExpr("*", "end - length(value) AS start")
    )


def _classify_match() -> str:
    """Return SQL that classifies a match. ``failed`` is an invalid seed; null means ignore it."""
    digits = "regexp_replace(value, '[^0-9]', '')"
    luhn_weight = "(d, i) -> IF(i % 2 = 0, int(d), int(d) * 2 - IF(int(d) > 4, 9, 0))"
    weighted_digits = (
        f"transform(reverse(regexp_extract_all(value, '[0-9]', 0)), {luhn_weight})"
    )
    passes_luhn = f"aggregate({weighted_digits}, 0, (total, d) -> total + d) % 10 = 0"
    ipv4_pattern = literal(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$")
    return f"""CASE
        WHEN kind = 'email' THEN 'seed'
        WHEN kind = 'ip' THEN IF(value RLIKE {ipv4_pattern}, 'seed', 'failed')
        WHEN kind = 'phone' THEN IF(length({digits}) BETWEEN 10 AND 15, 'seed', 'failed')
        WHEN kind = 'card' THEN
            IF(length({digits}) BETWEEN 14 AND 19, IF({passes_luhn}, 'seed', 'failed'), NULL)
        WHEN quoted_or_tight THEN 'candidate'
        WHEN value RLIKE {literal(f"^({NON_PII_PATTERN})$")} THEN
            IF(kind = '{IDENTIFIER}', 'counterexample', NULL)
        WHEN kind = '{IDENTIFIER}' OR value RLIKE '[0-9]' THEN 'candidate'
    END"""


def _extract_mentions(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return seeds and other matches not nested in a higher-priority one, with their ``patterns``."""

    def word_at(side: str, position: int) -> str:
        return rf"try_element_at(regexp_extract_all(lower({side}), '\\p{{L}}+', 0), {position})"

    def null_if_stop_word(word: str) -> str:
        return f"IF({is_in(word, STOP_WORDS)}, NULL, {word})"

    left_patterns = f"""{null_if_stop_word(word_at('before', -1))} || ' _',
        {word_at('before', -2)} || ' ' || {word_at('before', -1)} || ' _'"""
    patterns = f"""array_compact(concat(
        IF(kind = '{_ASSIGNED_KIND}', array({literal(_SECRET_PATTERN)}), array({left_patterns})),
        array('_ ' || {null_if_stop_word(word_at('after', 1))}, left(value, 4) || '* of ' || length(value))))"""
    mention_cols = named_columns(
        standing=_classify_match(), patterns=patterns, value="xxhash64(value)"
    )

    def is_nested_in(condition: str) -> str:
        window = f"PARTITION BY {', '.join(_DOCUMENT_KEYS)} ORDER BY start"
        return f"max(IF({condition}, end, -1)) OVER ({window}) >= end"

    is_failed_or_assigned = f"standing = 'failed' OR kind = '{_ASSIGNED_KIND}'"
    is_covered = f"""{is_nested_in("standing = 'seed'")}
        OR kind <> '{_ASSIGNED_KIND}' AND {is_nested_in(is_failed_or_assigned)}"""
    return (
        _find_matches(docs, config.context_chars)
        .select(*_DOCUMENT_KEYS, "kind", "start", "end", *mention_cols)
        .where("standing IS NOT NULL")
        .distinct()
        .selectExpr("*", f"{is_covered} AS covered")
        .where("standing = 'seed' OR NOT covered")
        .drop("covered")
        .replace(_ASSIGNED_KIND, IDENTIFIER, "kind")
    )


def _build_edges(mentions: DataFrame) -> DataFrame:
    """Build the pattern-value edges, deduplicated so that a value counts once per pattern."""
    pairs = mentions.selectExpr("explode(patterns) AS pattern", "value", "standing")
    return checkpoint(pairs.distinct())


def _accept_candidates(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``value`` and ``score`` of each candidate accepted after the last round."""
    candidates = edges.where("standing = 'candidate'")
    accepted_df = candidates.selectExpr("value", "0D AS score").where("false")
    for _ in range(config.rounds):
        trusted_df = checkpoint(_get_trusted_patterns(edges, accepted_df, config))
        matched_df = lookup(candidates, trusted_df, ["pattern"], spread_by=["value"])
        accepted_df = checkpoint(
            matched_df.groupBy("value").agg(*named_columns(score="max(confidence)"))
        )
    return accepted_df


def _get_trusted_patterns(
    edges: DataFrame, accepted_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    n_unknown = (
        "least(count_if(standing = 'candidate' AND score IS NULL), count(score))"
    )
    # Smooth the denominator by 0.5 so that a pattern with low support cannot reach full confidence.
    learned_confidence = f"""round(sum(score) / (count(score) + 0.5D
        + {literal(config.unknown_weight)} * {n_unknown}
        + {literal(config.counter_weight)} * count_if(standing = 'counterexample')), 6)"""
    is_secret_pattern = f"pattern = {literal(_SECRET_PATTERN)}"
    confidence = f"greatest({learned_confidence}, IF({is_secret_pattern}, {literal(_SECRET_CONFIDENCE)}, NULL))"
    return (
        lookup(edges, accepted_df, ["value"], ["pattern"], "left")
        .withColumn("score", F.expr("IF(standing = 'seed', 1D, score)"))
        .groupBy("pattern")
        .agg(*named_columns(confidence=confidence, support="count(score)"))
        .where(F.col("confidence") >= config.min_confidence)
        .where(F.expr(is_secret_pattern) | (F.col("support") >= config.min_support))
    )
