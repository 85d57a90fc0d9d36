"""Word rules for search keywords and plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A keyword word is a maximal run of Unicode letters and digits.
KEYWORD_PATTERN = r"[\p{L}\p{N}]+"


def keyword_words(phrase: Column) -> Column:
    """Words of a search phrase, lower-cased; punctuation, padding and full-width spaces separate."""
    words = F.regexp_extract_all(phrase, F.lit(KEYWORD_PATTERN), 0)
    return F.transform(words, lambda w: F.lower(w))


def space_words(text: Column) -> Column:
    """Words of one line: trailing spaces dropped, then split on every single space.

    Inner double spaces give an empty word and an empty line gives one empty word.
    """
    return F.split(F.regexp_replace(text, r" +\z", ""), " ", -1)
