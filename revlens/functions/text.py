"""Tokenizers, as Column expressions over Java regular expressions.

Three token kinds are used by the jobs:

* words  - maximal runs of non-white-space characters (case and punctuation
  kept); white space is any Unicode space, tab, CR, LF and U+001C-U+001F.
* terms  - the TF-IDF vocabulary: runs of two or more Unicode letters, digits
  or underscores in the lower-cased text.
* cloud tokens - for word counts: a Unicode word character followed by word
  characters or apostrophes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: anything but white space (Unicode spaces and U+001C-U+001F included).
WORD_PATTERN = r"[^\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+"
# A TF-IDF term: two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# A word-count token: a word character (letter, digit or underscore), then
# word characters or apostrophes.
CLOUD_TOKEN_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
# A token made only of decimal digits.
DIGITS_PATTERN = r"^\p{Nd}+$"
# A trailing possessive 's, in any case.
POSSESSIVE_PATTERN = r"(?i)'s$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c) -> Column:
    """Array of whitespace-separated words; never holds empty strings."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def terms(c) -> Column:
    """Array of lower-case TF-IDF terms, in text order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_PATTERN), 0)


def cloud_tokens(c) -> Column:
    """Array of word-count tokens, original case, possessive 's removed."""
    raw = F.regexp_extract_all(_col(c), F.lit(CLOUD_TOKEN_PATTERN), 0)
    return F.transform(raw, lambda t: F.regexp_replace(t, POSSESSIVE_PATTERN, ""))


def count_words(c) -> Column:
    return F.size(words(c))
