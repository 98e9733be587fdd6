import random

import pytest

from shirestats.functions.expressions import named_columns
from shirestats.operators import sizes
from shirestats.operators.joins import (
    outer_join_on_shared_columns,
    range_join,
    repeat_rows,
    salted_join,
    used_salts_bitmask,
)
from shirestats.operators.lookups import lookup, salted_lookup, with_salt
from tests.compare import assert_same_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def largest_partition_share(df) -> float:
    counts = df.selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()
    return max(n for _, n in counts) / sum(n for _, n in counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    members_df = spark.range(500).selectExpr("nullif(least(id % 50, 4), 0) AS g", "id")
    groups_df = spark.createDataFrame(
        [(1, "a"), (4, "b"), (9, "c"), (None, "d")], "g long, v string"
    )
    expected_df = members_df.join(groups_df, "g", how)
    assert_same_rows(
        salted_join(members_df, groups_df, ["g"], ["id"], how), expected_df
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    members_df = spark.range(4_000).selectExpr("id DIV 9999 AS g", "id")
    group_df = spark.range(1).toDF("g")
    assert (
        largest_partition_share(
            salted_join(members_df, group_df, ["g"], ["id"], "inner")
        )
        < 0.4
    )


def test_salted_join_replicates_rows_only_for_used_salts(spark):
    members_df = spark.range(300).selectExpr("least(id, 100) AS g", "id")
    groups_df = members_df.groupBy("g").agg(
        *named_columns(salts=used_salts_bitmask(["id"]))
    )
    # A full outer join exposes any replica with an unused salt as an extra unmatched row.
    assert_same_rows(
        salted_join(members_df, groups_df, ["g"], ["id"], "full", used="salts"),
        members_df,
    )
    assert (
        salted_join(members_df, groups_df, ["g"], ["id"], "inner", used="salts").count()
        == 300
    )


def test_range_join_matches_brute_force(spark):
    rng = random.Random(3)
    lower_bounds = [rng.randint(-300, 300) for _ in range(60)]
    ranges = [
        (low, low + rng.choice([-1, 0, 6, 7, 8, 63, 64, 500, 10**12]))
        for low in lower_bounds
    ]
    ranges += [(-(2**63), 2**63 - 1), (2**63 - 1, 2**63 - 1)]
    points = [*range(-310, 400, 3), 2**63 - 1, -(2**63), 10**12]
    joined_df = range_join(
        spark.createDataFrame([(p,) for p in [*points, None]], "p long"),
        spark.createDataFrame(ranges, "lo long, hi long"),
        point="p",
        low="lo",
        high="hi",
    )
    assert_same_rows(
        joined_df, [(p, lo, hi) for p in points for lo, hi in ranges if lo <= p <= hi]
    )


def test_outer_join_is_null_safe_and_fans_out_duplicate_keys(spark):
    left_df = spark.createDataFrame(
        [(1, None, "l")] * 2 + [(2, 2, "only")], "a int, b int, x string"
    )
    right_df = spark.createDataFrame(
        [(1, None, "r")] * 3 + [(3, None, None)], "a int, b int, y string"
    )
    assert_same_rows(
        outer_join_on_shared_columns(left_df, right_df),
        [(1, None, "l", "r")] * 6 + [(2, 2, "only", None), (3, None, None, None)],
    )


def test_outer_join_requires_a_shared_column(spark):
    with pytest.raises(ValueError, match="share no column"):
        outer_join_on_shared_columns(spark.range(1), spark.range(1).toDF("other"))


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.createDataFrame([("a", 1001)], "k string, n long"), "n", chunk=10
    )
    assert repeated_df.count() == 1001
    assert largest_partition_share(repeated_df) < 0.3


@pytest.mark.parametrize("broadcasts", [False, True])
def test_skew_split_and_prefilter_preserve_required_rows(
    spark, settings_of, broadcasts
):
    with settings_of({BROADCAST_THRESHOLD_KEY: "1m" if broadcasts else "-1"}):
        df = spark.range(10).selectExpr("least(id, 3) AS k")
        non_skewed_df, skewed_df = sizes.split_skewed_groups(df, ["k"], limit=6)
        assert (non_skewed_df.count(), skewed_df.count()) == (3, 7)
        assert sizes.split_skewed_groups(df, ["k"], limit=7)[1] is None
        assert sizes.prefilter_by_keys(df, skewed_df, ["k"]).count() == (
            7 if broadcasts else 10
        )


def test_fits_broadcast_respects_byte_limit_and_disabled_threshold(spark, settings_of):
    small_df, large_df = (
        spark.range(10).selectExpr(f"repeat('x', {n}) AS k") for n in (1, 1000)
    )
    assert not sizes.fits_broadcast(small_df)
    with settings_of({BROADCAST_THRESHOLD_KEY: "1m"}):
        assert sizes.fits_broadcast(small_df, limit=1000)
        assert not sizes.fits_broadcast(large_df, limit=1000)


@pytest.mark.parametrize("threshold", ["-1", "1m"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(spark, settings_of, how, threshold):
    df = spark.range(3_000).selectExpr(
        "nullif(least(id % 50, 4), 0) AS g", "id", "1 AS _salt"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (4, "b"), (9, "c"), (None, "d")], "g long, v string"
    )
    expected_df = df.join(lookup_df, df.g.eqNullSafe(lookup_df.g), how).drop(
        lookup_df.g
    )
    with settings_of({BROADCAST_THRESHOLD_KEY: threshold}):
        assert_same_rows(lookup(df, lookup_df, ["g"], ["id"], how), expected_df)


def test_only_skewed_keys_are_salted(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id DIV 10) AS g", "id")
    salted_df = with_salt(df, ["g"], ["id"], "salt")
    assert salted_df.where("g >= 0 AND salt > 0").isEmpty()
    assert salted_df.where("g < 0").select("salt").distinct().count() == 40
    joined_df = salted_lookup(df, spark.range(-1, 3_000).toDF("g"), ["g"], ["id"])
    assert largest_partition_share(joined_df) < 0.2
