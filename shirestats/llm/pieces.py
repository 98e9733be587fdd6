"""Pre-tokenization: split texts into the pieces that a tokenizer encodes independently.

Which characters match as letters or numbers depends on the Unicode version. The ``regex`` package
uses a newer version than tiktoken. Both tiktoken and Arrow use Unicode 16, so Arrow's tables are
the reference here.
"""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shirestats.llm.words import find_true_runs

# A noncharacter: no version of Unicode will assign it.
_UNASSIGNED_CHAR = "\uffff"


class PreTokenizer:
    """Splits text into regex matches, treating letters and numbers unknown to Arrow as unassigned."""

    def __init__(self, pattern: str) -> None:
        self.pattern = pattern
        self._compiled = regex.compile(pattern)
        if self._compiled.groups:
            raise ValueError("the split pattern must have no capturing group")

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pieces of each text. ``texts`` must not contain nulls."""
        has_newer_chars = pc.match_substring_regex(
            texts, _build_newer_unicode_class()
        ).to_pylist()
        for i, text in enumerate(texts.to_pylist()):
            if has_newer_chars[i]:
                masked = pc.replace_substring_regex(
                    texts[i], _build_newer_unicode_class(), _UNASSIGNED_CHAR
                )
                yield [
                    text[m.start() : m.end()]
                    for m in self._compiled.finditer(masked.as_py())
                ]
            else:
                # Without concurrent=False, findall releases the GIL around every match.
                yield self._compiled.findall(text, concurrent=False)


@cache
def _build_newer_unicode_class() -> str:
    """Build a non-empty character class of the letters and numbers known to ``regex`` but not Arrow."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    alnum_chars = pa.array(
        regex.findall(
            r"[\p{L}\p{N}]", code_points.tobytes().decode("utf-32-le", "ignore")
        )
    )
    is_newer = np.zeros(len(code_points), dtype=bool)
    is_newer[
        list(
            map(
                ord,
                alnum_chars.filter(
                    pc.invert(pc.utf8_is_alnum(alnum_chars))
                ).to_pylist(),
            )
        )
    ] = True
    char_ranges = (
        f"{chr(start)}-{chr(end - 1)}" for start, end in zip(*find_true_runs(is_newer))
    )
    return f"[{_UNASSIGNED_CHAR}{''.join(char_ranges)}]"
