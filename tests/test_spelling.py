import random

import pytest

from shirestats.operators.spelling import (
    _with_signatures,
    generate_candidate_pairs,
    fuzzy_match_names,
)
from tests.compare import assert_same_rows


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def add_typo(name: str, alphabet: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize(
    "letters, longest", [("ab", 7), ("abé😀 ", 14), ("abcdefgh", 45)]
)
def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark, letters, longest):
    rng = random.Random(longest)
    reference_names = {
        "".join(rng.choices(letters, k=rng.randint(0, longest))) for _ in range(70)
    }
    input_names = {
        add_typo(name, letters, rng)
        for name in sorted(reference_names)
        for _ in range(6)
    }
    matches_df = fuzzy_match_names(
        spark.createDataFrame(
            [(1, name) for name in input_names], "scope int, typed string"
        ),
        spark.createDataFrame(
            [(s, k) for k in reference_names for s in (1, 2)], "scope int, known string"
        ),
        scope=["scope"],
        typed_name="typed",
        known_name="known",
    )
    candidate_pairs = (
        (a, b)
        for a in input_names
        for b in reference_names
        if abs(len(a) - len(b)) <= 2
    )
    expected = [
        (1, a, b, d) for a, b in candidate_pairs if (d := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(matches_df, expected)


def test_common_suffix_does_not_inflate_candidates_or_drop_matches(spark):
    rng = random.Random(1)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    reference_names = {
        "".join(rng.choices(alphabet, k=5)) + " charter township" for _ in range(500)
    }
    input_names = {
        add_typo(name, alphabet, rng) for name in sorted(reference_names)[::10]
    }
    input_dfs = (
        spark.createDataFrame(
            [(1, name) for name in input_names], "scope int, typed string"
        ),
        spark.createDataFrame(
            [(1, name) for name in reference_names], "scope int, known string"
        ),
    )
    candidates_df = generate_candidate_pairs(*input_dfs, ["scope"], "typed", "known")
    assert candidates_df.distinct().count() < 10 * len(input_names)
    expected = [
        (1, a, b, d)
        for a in input_names
        for b in reference_names
        if (d := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        fuzzy_match_names(*input_dfs, ["scope"], "typed", "known"), expected
    )


def test_signature_generation_uses_all_shuffle_partitions_for_small_input(spark):
    names_df = (
        spark.range(200).selectExpr("1 AS scope", "string(id) AS name").distinct()
    )
    partition_ids_df = _with_signatures(names_df, "name", [(0, 0)]).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(partition_ids_df.collect())) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
