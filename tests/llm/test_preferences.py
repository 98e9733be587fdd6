"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import accumulate, takewhile

import pytest

from shirestats.llm.arrays import prefix_sums
from shirestats.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import EDGE_CASE_TEXTS, get_executed_plan, table

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate(
    before_role="<", after_role=">", after_text="§", after_turn="\n"
)


def format_preference_pairs(spark, chosen, rejected):
    input_dfs = table(spark, chosen, SCHEMA), table(spark, rejected, SCHEMA)
    return format_preferences(*input_dfs, TEMPLATE)


def test_pair_matches_hand_computed_result(spark):
    prompt_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yes?"),
        (1, 2, "user", "2+2"),
    ]
    chosen = [
        *prompt_turns,
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "ok"),
        (1, 5, "assistant", ""),
    ]
    pairs_df = format_preference_pairs(
        spark, chosen, [*prompt_turns, (1, 3, "assistant", "5"), (1, 4, "user", "ok")]
    )
    assert pairs_df.collect() == [
        (
            *(1, 3, "<user>Hi§\n<assistant>Yes?§\n<user>2+2§\n"),
            *(
                "<assistant>4 😀§\n<user>ok§\n<assistant>§\n",
                "<assistant>5§\n<user>ok§\n",
            ),
            *([(11, 15), (37, 38)], [(11, 13)]),
        )
    ]
    assert not any(
        keyword in get_executed_plan(pairs_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("strides", [(1, 1), (500, 3_000)])
def test_pairs_match_brute_force_regardless_of_turn_numbering(
    spark, like_a_cluster, strides
):
    rng, pairs = random.Random(1), {}

    def generate_turns(n: int) -> list[tuple]:
        texts = [*EDGE_CASE_TEXTS, "<assistant>imitated§"]
        return [
            (rng.choice(["user", "assistant", None]), rng.choice(texts))
            for _ in range(n)
        ]

    for conv_id in range(40):
        prefix, suffix = generate_turns(rng.choice([0, 1, 4, 9, 150])), generate_turns(
            rng.choice([0, 6])
        )
        pairs[conv_id] = [
            prefix + generate_turns(rng.randint(0, 2)) + suffix for _ in range(2)
        ]
    pairs[40] = [[("user", "again")] * 2_000 + [("assistant", reply)] for reply in "ab"]
    rows_by_side = [
        [
            (c, i * stride, *turn)
            for c, pair in pairs.items()
            for i, turn in enumerate(pair[side])
        ]
        for side, stride in enumerate(strides)
    ]
    rows = format_preference_pairs(
        spark, rows_by_side[0] * 2, rows_by_side[1]
    ).collect()

    for conv_id, pair in pairs.items():
        chosen, rejected = (
            [(role or "unknown", text or "") for role, text in side] for side in pair
        )
        n = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(chosen, rejected)))
        )
        conv_rows = [row for row in rows if row.conv_id == conv_id]
        assert [row.n_prompt_turns for row in conv_rows] == [n] * bool(
            chosen or rejected
        )
        for column, expected in {
            "prompt": chosen[:n],
            "chosen": chosen[n:],
            "rejected": rejected[n:],
        }.items():
            assert "".join(row[column] for row in conv_rows) == "".join(
                f"<{r}>{t}§\n" for r, t in expected
            )
            if column != "prompt":
                loss_spans = [
                    row[column][start:end]
                    for row in conv_rows
                    for start, end in row[f"{column}_mask"]
                ]
                assert loss_spans == [
                    f"{text}§" for role, text in expected if role == "assistant"
                ]


def test_handles_ties_null_keys_and_unpaired_conversations(spark):
    tied_turns = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    chosen = [*tied_turns, (2, 0, "assistant", "alone"), (None, 0, "user", "stray")]
    assert sorted(
        format_preference_pairs(spark, chosen, tied_turns[::-1]).collect()
    ) == [
        (1, 3, "<user>a§\n<user>b§\n<user>last§\n", "", "", [], []),
        (2, 0, "", "<assistant>alone§\n", "", [(11, 17)], []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_preference_pairs(spark, [], []).collect() == []


def test_prefix_sums_across_block_boundaries(spark):
    arrays = [list(range(n)) for n in (0, 1, 63, 64, 65, 1_000)]
    df = spark.createDataFrame([(numbers,) for numbers in arrays], "numbers array<int>")
    for numbers, totals in df.selectExpr("numbers", prefix_sums("numbers")).collect():
        assert totals == list(accumulate(numbers))
