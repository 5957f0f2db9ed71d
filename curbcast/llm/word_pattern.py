"""The pre-tokenization regex that byte-level BPE uses to split text into separately encoded words."""

import re
import sys
from functools import cache

import numpy as np
import tiktoken

# Matches contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHAR_CLASS_PATTERN = re.compile(r"\[.*?\]|\\p\{\w+\}|\\[sS]")
_SURROGATES = slice(0xD800, 0xE000)


@cache
def word_pattern() -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` for ``re``, expanding each character class to code point ranges.

    Regex engines use different Unicode versions, so they disagree on what counts as a letter. Rank
    files target the ``tiktoken`` engine, so the character classes are derived from it.
    """
    all_code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_chars = all_code_points.tobytes().decode("utf-32-le")

    @cache
    def get_class_ranges(char_class: str) -> str:
        return _format_code_point_ranges(_concat_matches(char_class, all_chars))

    def expand_char_class(match: re.Match) -> str:
        char_class = r"[^\s]" if match[0] == r"\S" else match[0]
        return f"[{_CHAR_CLASS_PATTERN.sub(lambda inner: get_class_ranges(inner[0]), char_class.strip('[]'))}]"

    return re.compile(_CHAR_CLASS_PATTERN.sub(expand_char_class, SPLIT_PATTERN))


def _concat_matches(pattern: str, text: str) -> str:
    """Concatenate a pattern's matches, using a merge-free encoding that drops unmatched text."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(text)).decode()


def _format_code_point_ranges(sorted_chars: str) -> str:
    code_points = np.frombuffer(sorted_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
