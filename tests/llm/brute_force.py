"""Brute-force reference implementations used to verify the operators."""

import base64
import os
import re
import string
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = split_words((text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return frozenset(tuple(words[i : i + size]) for i in starts)


def links(
    sets: dict[int, frozenset], min_jaccard_pct: int = 80
) -> list[tuple[int, int, int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    pairs = ((a, b, n, len(sets[a]) + len(sets[b]) - n) for a, b, n in overlaps if n)
    return [pair for pair in pairs if 100 * pair[2] >= min_jaccard_pct * pair[3]]


def find_connected_components(nodes, edges) -> dict[int, int]:
    adjacency, roots = defaultdict(list), {}
    for a, b, *_ in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots


def runs(
    words: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each repeated run by exhaustive search."""
    word_ids = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_match = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(is_match)).reshape(-1, 2).T
        lengths = ends - starts + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, q) for span, q in period_by_span.items()), key=lambda run: run[::2]
    )


def collapsed(words: list[str], word_runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        i
        for start, length, period in word_runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def group_spelling_variants(
    counts: dict[str, int], neighbours: dict[str, list[str]], ratio: int = 5
) -> list:
    top_neighbour = {
        w: min(neighbours[w], key=lambda o: (-counts[o], o))
        for w in counts
        if neighbours[w]
    }
    parents = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def compute_text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: all(
                float(octet) <= 255 for octet in value.split(".")
            ),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def build_tiktoken_encoding(
    rank_file: str = "byte_bpe_50k.tiktoken",
) -> tiktoken.Encoding:
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    lines = Path(os.environ["TOKENIZER_DIR"], rank_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "check", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
