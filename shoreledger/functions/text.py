"""Text matching and normalization for names and notes."""

import re
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper code point bound for the alphabetic scripts, including all their precomposed letters.
_ALPHABET_CODE_POINT_LIMIT = 0x2000


def contains_any(text: Column | str, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of `substrings`. Matching is case-insensitive but accent-sensitive."""
    pattern = "|".join(re.escape(substring.lower()) for substring in substrings)
    return F.lower(text).rlike(pattern) if substrings else F.lit(False)


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text and strip accents, handling both precomposed letters and combining marks."""
    return F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_translation()), r"\p{M}+", ""
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


@cache
def _build_accent_translation() -> tuple[str, str]:
    accented_to_base = {}
    for char in map(chr, range(0x80, _ALPHABET_CODE_POINT_LIMIT)):
        base_chars = [
            part
            for part in unicodedata.normalize("NFD", char)
            if unicodedata.category(part)[0] != "M"
        ]
        if len(base_chars) == 1 and base_chars[0] != char and char == char.lower():
            accented_to_base[char] = base_chars[0]
    return "".join(accented_to_base), "".join(accented_to_base.values())
