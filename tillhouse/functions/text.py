"""Text normalization and tokenization for name matching."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    translate,
)

# Maps the accented lowercase letters of European Latin alphabets to their base letters.
_ACCENT_MAP = {
    letter: found[1].lower()
    for letter in map(chr, range(0xC0, 0x250))
    if (found := re.match(r"LATIN SMALL LETTER (\w) WITH", unicodedata.name(letter)))
}


def distinct_words(text: Column | str) -> Column:
    """Split text on spaces into sorted, distinct lowercase tokens, preserving punctuation."""
    return sort_array(array_remove(array_distinct(split(lower(text), " ")), ""))


def tokenize_words(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens in any Unicode script, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def strip_accents(text: Column | str) -> Column:
    """Lowercase the text and replace accented Latin letters with their base letters."""
    return translate(lower(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values()))
