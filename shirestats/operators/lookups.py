"""Skew-resistant joins to a lookup table with one row per key.

A table that is measured to be small is broadcast. Otherwise only the skewed keys are salted,
each in proportion to its row count, so the table is not replicated at all when there is no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirestats.operators.sizes import fits_broadcast

ROWS_PER_SALT = 256
MAX_SALTS = 4096
# Cap the number of salted keys to bound the size of their broadcast. A key beyond the cap is
# joined unsalted and holds less than 1 / MAX_SKEWED_KEYS of the rows.
MAX_SKEWED_KEYS = 4096


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a stored table, by broadcast if it fits or else with :func:`salted_lookup`.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The join is null-safe.
    """
    if fits_broadcast(table):
        return _join_on_keys(rows, F.broadcast(table), keys, how)
    return salted_lookup(rows, table, keys, spread_by, how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts skewed keys by ``spread_by`` to spread them across tasks.

    ``sizes`` optionally provides the keys and their precomputed row ``count``. Without it, the
    key columns of ``rows`` are scanned an extra time.
    """
    salt_col = unique_column_name("salt", rows, table)
    skewed_keys_df = _find_skewed_keys(
        rows.groupBy(*keys).count() if sizes is None else sizes, keys
    )
    replicated_df = _with_salt_count(table, skewed_keys_df, keys, salt_col).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
    )
    salted_df = _with_salt_count(rows, skewed_keys_df, keys, salt_col).withColumn(
        salt_col, _assign_salt(spread_by, salt_col)
    )
    return _join_on_keys(salted_df, replicated_df, [*keys, salt_col], how).drop(
        salt_col
    )


def with_salt(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], salt_col: str
) -> DataFrame:
    """Add a salt column that splits the rows of each skewed key and is 0 for all other keys."""
    skewed_keys_df = _find_skewed_keys(rows.groupBy(*keys).count(), keys)
    return _with_salt_count(rows, skewed_keys_df, keys, salt_col).withColumn(
        salt_col, _assign_salt(spread_by, salt_col)
    )


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def _find_skewed_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each of the most frequent keys."""
    return (
        sizes.where(F.col("count") > ROWS_PER_SALT)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg(F.sum("count").alias("n_rows"))
        .orderBy(F.desc("n_rows"), "key_hash")
        .limit(MAX_SKEWED_KEYS)
        .selectExpr("key_hash", f"least(ceil(n_rows / {ROWS_PER_SALT}), {MAX_SALTS})")
    )


def _with_salt_count(
    rows: DataFrame, skewed_keys_df: DataFrame, keys: Sequence[str], salt_count_col: str
) -> DataFrame:
    key_hash_col = unique_column_name("key_hash", rows)
    salt_counts_df = F.broadcast(skewed_keys_df.toDF(key_hash_col, salt_count_col))
    joined_df = rows.join(
        salt_counts_df, F.xxhash64(*keys) == F.col(key_hash_col), "left"
    )
    return joined_df.withColumn(
        salt_count_col, F.coalesce(salt_count_col, F.lit(1))
    ).drop(key_hash_col)


def _assign_salt(spread_by: Sequence[str], salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64(*spread_by), F.col(salt_count_col))


def _join_on_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {
        key: unique_column_name(f"{key}_looked_up", rows, table) for key in keys
    }
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
