"""Scan-time Bloom filtering by the keys of a table that is too large to broadcast.

Spark only injects a runtime Bloom filter when the other table is estimated at a few megabytes. This
one is always applied. It is a blocked Bloom filter: all bits for a key lie in one 64-bit word, so
each row costs one hash and one lookup.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.functions.expressions import named_columns

# Caps the filter at 16 MB. The false positive rate is 1 in 10,000 with one word per key,
# and 1 in 25 with 16 million keys.
MAX_WORDS = 1 << 21
_BITS_PER_KEY = 6


def apply_bloom_filter(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str], expected_num_keys: int
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``wanted``, plus false positives. ``df`` is not shuffled.

    ``expected_num_keys`` estimates the distinct keys in ``wanted``, and only sizes the filter.
    """
    n_words = min(max(expected_num_keys, 1), MAX_WORDS)
    dtypes = dict(df.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
    )
    word_idx = f"int(pmod({key_hash}, {n_words}))"
    bit_positions = (
        f"int(shiftright({key_hash}, {58 - 6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )

    zero_words_df = df.sparkSession.range(n_words).selectExpr("int(id)", "0L")
    bitset_df = (
        wanted.select(*named_columns(word=word_idx), bitmask.alias("bits"))
        .union(zero_words_df)
        .groupBy("word")
        .agg(*named_columns(bits="bit_or(bits)"))
        .selectExpr("sort_array(collect_list(struct(word, bits))).bits")
    )
    return df.where(
        F.get(bitset_df.scalar(), F.expr(word_idx)).bitwiseAND(bitmask) == bitmask
    )
