"""Test PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random
from collections import defaultdict

import pytest

from shirestats.llm.personal_data import (
    BootstrapConfig,
    _extract_mentions,
    find_personal_data,
    get_learned_patterns,
    redact_personal_data,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    table,
)

EDGE_CASES = [
    "a@b.c_d@e.f x@y é.j@h-1.org. 😀 q@1.2.3.4",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 99999999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 1 4111111111111111",
    "+1 (555) 010-0199. +12345 +36227206271667 +1.22.33.44 555",
    "1 " * 100_000,
    "x@" + "a." * 100_000,
    "10.0.0.1, " * 20_000,
]
# These contain no spans, but the brute-force regexes would take minutes to confirm that.
LONG_RUNS = ["7" * 200_000, "a" * 500_000 + "@"]


def build_bootstrap_texts() -> list[str]:
    """Build texts where usernames share a context with emails, and a badge ID only with usernames."""
    texts = [f"Please contact user{i}@example.org" for i in range(12)]
    texts += [
        f"Please contact {name}_1234" for name in ("ann", "bob", "cyd", "dee", "eli")
    ]
    texts += [f"Badge: {name}_1234" for name in ("ann", "bob", "cyd", "dee", "eli")]
    texts += [
        "Badge: QX77001",
        "Gate QX77001",
        "Part ZZ90210",
        "Please contact support",
    ]
    texts += [f"Sent from 2024-01-{day}" for day in range(10, 20)]
    texts += [f"Sent from 10.0.0.{i}" for i in range(4)] + ["Sent from room101"]
    return texts + ["Signed boss@example.org"] * 50 + ["Signed draft0007"]


def extract_identifiers(spark, texts: list[str]) -> list[list[str]]:
    rows = sorted(find_personal_data(create_documents_df(spark, texts)).collect())
    return [
        [text[span.start : span.end] for span in row.spans if span.kind == "identifier"]
        for text, row in zip(texts, rows, strict=True)
    ]


def test_seed_spans_match_brute_force_on_edge_case_long_and_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"0123456789" * 2,
        *"..  -+@()aé_\n",
        "255",
        "4111111111111111",
        "a@b.c",
        "1.2.3",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
        + EDGE_CASES
        + EDGE_CASE_TEXTS[:-1]
    )
    spans_df = find_personal_data(
        create_documents_df(spark, texts + LONG_RUNS), BootstrapConfig(rounds=0)
    )
    actual = [[span[:3] for span in row.spans] for row in sorted(spans_df.collect())]
    assert actual == [*map(brute_force.seed_spans, texts), [], []]


@pytest.mark.parametrize(
    "rounds, later", [(1, set()), (3, {"Badge: QX77001", "Gate QX77001"})]
)
def test_confidence_propagates_each_round_without_flagging_unrelated_values(
    spark, like_a_cluster, rounds, later
):
    texts = build_bootstrap_texts()
    rows = find_personal_data(
        create_documents_df(spark, texts), BootstrapConfig(rounds=rounds)
    ).collect()
    detections = [
        (texts[r.doc_id], span)
        for r in rows
        for span in r.spans
        if span.kind == "identifier"
    ]
    assert {text for text, _ in detections} == {
        text for text in texts if "_1234" in text
    } | later
    for text, span in detections:
        assert (
            text[span.start : span.end] == text.split()[-1]
            and 0.7 <= span.confidence < 1
        )


def compute_reference_bootstrap_scores(
    mentions: list[tuple[str, str]], seeds: set, dates: set
) -> dict[str, float]:
    """Return accepted identifiers' scores under the default config, for texts of one word and one value."""
    values_by_pattern = defaultdict(set)
    for word, value in mentions:
        values_by_pattern[word].add(value)
        values_by_pattern[value[:4], len(value)].add(value)
    accepted = {}
    for _ in range(3):
        scores, accepted = accepted | dict.fromkeys(seeds, 1), {}
        for values in values_by_pattern.values():
            positives, candidates = values & scores.keys(), values - seeds - dates
            penalty = (
                0.5
                + 0.1 * min(len(candidates - positives), len(positives))
                + 2 * len(values & dates)
            )
            confidence = round(
                sum(map(scores.get, positives)) / (len(positives) + penalty), 6
            )
            if confidence >= 0.7 and len(positives) >= 3:
                accepted |= {
                    candidate: max(confidence, accepted.get(candidate, 0))
                    for candidate in candidates
                }
    return accepted


def test_scores_match_reference_bootstrap_on_random_graph(spark):
    rng = random.Random(3)
    seeds = [f"u{i}@example.org" for i in range(40)]
    dates = [f"2024-01-{day}" for day in range(10, 14)]
    candidates = [f"{generate_text(rng, 1)}_{i}" for i in range(60)]
    context_words = [first + second for first in "pqrstuvw" for second in "bcdfghjk"]
    mentions = [
        (word, value)
        for word in context_words
        for value in rng.sample(seeds + dates + candidates, 4)
    ]
    texts = [" ".join(mention) for mention in mentions]
    rows = find_personal_data(create_documents_df(spark, texts)).collect()
    spans = ((texts[row.doc_id], span) for row in rows for span in row.spans)
    scores = {
        text[s.start : s.end]: s.confidence
        for text, s in spans
        if s.kind == "identifier"
    }
    assert scores == pytest.approx(
        compute_reference_bootstrap_scores(mentions, set(seeds), set(dates)), abs=1e-5
    )
    assert 5 < len(scores) < 50


def test_detects_every_secret_in_a_secret_heavy_corpus(spark):
    rng = random.Random(2)
    # Synthetic secrets that share only coincidental context words with the email addresses.
    secrets = ["k7" + "".join(rng.choices("abcdef", k=30)) for _ in range(2_000)]
    secret_texts = [
        f"{generate_text(rng, 5)} voucher {secret} {generate_text(rng, 5)}"
        for secret in secrets
    ]
    other_texts = [
        f"{generate_text(rng, 5)} user{i}@example.org {generate_text(rng, 5)}"
        for i in range(100)
    ]
    other_texts += [f"Part ZZ{90_000 + i} shipped" for i in range(500)]
    assert extract_identifiers(spark, secret_texts + other_texts) == [
        [s] for s in secrets
    ] + [[]] * len(other_texts)


def test_detects_credential_assignments_without_seeds(spark):
    # Synthetic credentials.
    cases = {
        'ba token = "0a1b2c3d4e5f" do': ["0a1b2c3d4e5f"],
        "PASSWORD=madeup123": ["madeup123"],
        '{"api_key": "zz-77-madeup"}': ["zz-77-madeup"],
        "password=ab12c": ["ab12c"],
        'password = "Tr0ub4dor&3xyz!Q" ba': ["Tr0ub4dor&3xyz!Q"],
        "password: 'correct horse battery'": ["correct horse battery"],
        "secret_key=bWFk/ZS11+cA== do": ["bWFk/ZS11+cA=="],
        "token: ab4111111111111111cdef0a9b8c": ["ab4111111111111111cdef0a9b8c"],
        'password = "jo@example.org"': [],
        'password = "" and "more"': [],
        "token = next_token": [],
        "secret: 2024-01-15": [],
        "a token ZZ90210": [],
        'part = "9f8e7d6c5b4a"': [],
    }
    assert extract_identifiers(spark, list(cases)) == list(cases.values())


def test_invalid_match_suppresses_only_candidates_within_its_span(spark):
    # Synthetic keys containing 14 digits that fail the Luhn check.
    digits = "12345678901234"
    keys = [f"ab{digits}cd", f"{digits}ef", f"fe{digits}"]
    non_identifiers = [digits, "256.1.1.1", "123456 78901234", "4111111111111111"]
    non_identifiers += [f"user{i}@example.org" for i in range(12)]
    actual = extract_identifiers(
        spark, [f"Please contact {value}" for value in keys + non_identifiers]
    )
    assert actual == [[key] for key in keys] + [[]] * len(non_identifiers)


def test_stop_word_alone_is_not_a_pattern_and_identifiers_are_matched_in_full(spark):
    cases = {f"write to user{i}@example.org now": [] for i in range(4)}
    cases |= {"conforms to ISO9001": [], "set it to max_value now": []}
    cases |= {"write to bWFk/ZS11+cA==.": ["bWFk/ZS11+cA=="], "write to jo7!": ["jo7"]}
    assert extract_identifiers(spark, list(cases)) == list(cases.values())


def test_learned_patterns_can_be_reviewed(spark):
    patterns = {
        row.pattern
        for row in get_learned_patterns(
            create_documents_df(spark, build_bootstrap_texts())
        ).collect()
    }
    assert {"contact _", "badge _"} <= patterns and not {
        "from _",
        "signed _",
    } & patterns


def test_redaction_replaces_only_detected_spans(spark):
    cases = [
        (1, "﻿😀 a@b.cd﻿ and 10.0.0.1!", "﻿😀 [EMAIL]﻿ and [IP]!"),
        (1, "call +36227206271667", "call [PHONE]"),
        (None, "x@1.2.3.4", "[EMAIL]"),
        (None, "x@1.2.3.4", "[EMAIL]"),
        (2, "1.1.1.1 é " * 20_000, "[IP] é " * 20_000),
        *((3, text, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = table(spark, [case[:2] for case in cases], "doc_id long, text string")
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [case[::2] for case in cases]
    )
    for df in (redacted_df, _extract_mentions(docs_df)):
        assert not any(
            udf_marker in get_executed_plan(df)
            for udf_marker in ("Python", "Arrow", "Pandas")
        )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
