"""Star ratings: lenient parsing and the rating-to-sentiment recoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.missing import number_or_null

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent. Anything else is unreadable.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Outer white space, Unicode spaces included.
OUTER_SPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

NEGATIVE_RATINGS = (1.0, 2.0, 3.0)
POSITIVE_RATINGS = (4.0, 5.0)
# Class names by label: 0 is NEGATIVE, 1 is POSITIVE.
SENTIMENT_NAMES = {0: "NEGATIVE", 1: "POSITIVE"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c) -> Column:
    return F.regexp_replace(_col(c), OUTER_SPACE_PATTERN, "")


def parse_rating_lenient(c) -> Column:
    """Raw rating text to a double; unreadable, empty or NaN text gives NULL."""
    s = strip_outer_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def parse_rating_strict(c) -> Column:
    """Raw rating text to a double; a non-empty unreadable value fails the job."""
    raw = _col(c)
    s = strip_outer_space(raw)
    return (F.when(raw.isNull() | (s == ""), F.lit(None).cast("double"))
            .when(s.rlike(DECIMAL_PATTERN), s.cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit("unreadable rating: "), raw)).cast("double")))


def rating_value(c, raw_text: bool = False) -> Column:
    """A rating column as a double with NaN and unreadable values as NULL."""
    return parse_rating_lenient(c) if raw_text else number_or_null(_col(c).cast("double"))


def rating_label(c) -> Column:
    """0 for ratings 1-3, 1 for ratings 4-5, NULL for anything else."""
    c = _col(c)
    return (F.when(c.isin(*NEGATIVE_RATINGS), F.lit(0))
            .when(c.isin(*POSITIVE_RATINGS), F.lit(1))).cast("int")


def label_sentiment_name(label) -> Column:
    label = _col(label)
    return (F.when(label == 0, F.lit(SENTIMENT_NAMES[0]))
            .when(label == 1, F.lit(SENTIMENT_NAMES[1])))
