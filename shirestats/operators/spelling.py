"""Fuzzy matching of names within an edit distance of two, without comparing all pairs.

Each known name is split into eight segments. Two edits affect at most two of them, so a fuzzy
match contains the other six unchanged and shifted by at most two positions. Hashing those six
gives 28 signatures (blocking keys) per known name, regardless of its length. Each covers three
quarters of the name, so few unrelated names share one.

Names with a long common prefix or suffix do produce oversized blocks. For those, the join key also
includes the deletion variants of the two edited segments (up to two characters deleted), of which
any two matching names share at least one. There are no false negatives, and candidates are
verified against the full names.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns
from shirestats.operators.joins import salted_join

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 8
# A block is oversized if more known names than this share its signature.
_MAX_BLOCK_SIZE = 8
# Possible length changes, in characters, of the first and second edited segments.
_SEGMENT_LENGTH_DELTAS = [
    (first, second)
    for first, second in product(
        range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2
    )
    if abs(first) + abs(second) <= MAX_EDIT_DISTANCE
]


def fuzzy_match_names(
    typed_df: DataFrame,
    known_df: DataFrame,
    scope: Sequence[str],
    typed_name: str,
    known_name: str,
) -> DataFrame:
    """Return pairs of typed and known rows in the same scope whose names are within two edits.

    Both inputs must be distinct on scope and name. ``distance`` is the Levenshtein distance: the
    number of insertions, deletions and substitutions of code points.
    """
    return (
        generate_candidate_pairs(typed_df, known_df, scope, typed_name, known_name)
        .select(
            "*",
            *named_columns(
                distance=f"levenshtein({typed_name}, {known_name}, {MAX_EDIT_DISTANCE})"
            ),
        )
        .where("distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(
    typed_df: DataFrame,
    known_df: DataFrame,
    scope: Sequence[str],
    typed_name: str,
    known_name: str,
) -> DataFrame:
    """Return the candidate pairs for :func:`fuzzy_match_names` to verify, including duplicates."""
    blocking_keys = [*scope, "_signature"]
    probe_df = _with_signatures(typed_df, typed_name, _SEGMENT_LENGTH_DELTAS)
    index_df = _with_signatures(known_df, known_name, [(0, 0)])
    oversized_blocks_df = (
        index_df.groupBy(*blocking_keys)
        .agg(*named_columns(_crowd="count(1)"))
        .where(f"_crowd > {_MAX_BLOCK_SIZE}")
    )

    # Deleting at position 0 is a no-op.
    deletion_variants_expr = """array_distinct(flatten(transform(sequence(0, length(_touched)), i ->
        transform(sequence(i, length(_touched)), j -> concat(
            left(_touched, i - 1), substr(_touched, i + 1, j - i - 1), substr(_touched, j + 1)
        )))))"""

    def with_variant_key(df: DataFrame, name_col: str) -> DataFrame:
        variant_key_expr = (
            f"explode(IF(_crowd IS NULL, array(''), {deletion_variants_expr})) AS _rest"
        )
        flagged_df = salted_join(
            df, oversized_blocks_df, blocking_keys, spread_by=[name_col]
        )
        return flagged_df.selectExpr("*", variant_key_expr).drop("_crowd", "_touched")

    pairs_df = with_variant_key(probe_df, typed_name).join(
        with_variant_key(index_df, known_name), [*blocking_keys, "_rest"]
    )
    return pairs_df.drop("_signature", "_rest")


def _with_signatures(
    df: DataFrame, name_col: str, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode each name into one signature per pair of edited segments and their length changes.

    The partition count is explicit because the names look tiny to Spark until they are exploded.
    """

    def inline_pairs(pairs: Sequence[tuple[int, int]]) -> str:
        return f"inline(array({', '.join(f'struct({a}, {b})' for a, b in pairs)}))"

    def segment_offset(segment: str) -> str:
        return f"CAST(({segment}) * _length DIV {_NUM_SEGMENTS} AS INT)"

    prefix = f"substr({name_col}, 1, {segment_offset('_i')})"
    middle = f"substr({name_col}, {segment_offset('_i + 1')} + _di + 1, {segment_offset('_j')} - {segment_offset('_i + 1')})"
    suffix = f"substr({name_col}, {segment_offset('_j + 1')} + _di + _dj + 1)"
    first_edited = f"substr({name_col}, {segment_offset('_i')} + 1, {segment_offset('_i + 1')} - {segment_offset('_i')} + _di)"
    second_edited = f"substr({name_col}, {segment_offset('_j')} + _di + 1, {segment_offset('_j + 1')} - {segment_offset('_j')} + _dj)"
    signature_cols = named_columns(
        _signature=f"xxhash64(_length, _i, _j, {prefix}, {middle}, {suffix})",
        _touched=f"concat({first_edited}, {second_edited})",
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, F.xxhash64(*df.columns))
        .selectExpr("*", f"{inline_pairs(length_deltas)} AS (_di, _dj)")
        .selectExpr("*", f"length({name_col}) - _di - _dj AS _length")
        .selectExpr(
            "*",
            f"{inline_pairs(list(combinations(range(_NUM_SEGMENTS), 2)))} AS (_i, _j)",
        )
        .select(*df.columns, *signature_cols)
    )
