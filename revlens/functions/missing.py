"""What counts as a missing value in a review export.

Exports come from spreadsheet-style CSV files, where a missing cell is often
written as a placeholder word. A string value counts as missing when it is
NULL or exactly one of these placeholders; a number counts as missing when it
is NULL or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Placeholder cells read as missing: the empty string and pandas' default
# missing-value tokens.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c) -> Column:
    """True when a string is NULL or one of the placeholder tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_missing_number(c) -> Column:
    """True when a floating-point value is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def number_or_null(c) -> Column:
    """The number, or NULL when it is NULL or NaN (Spark keeps NaN apart)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing_value(c, data_type) -> Column:
    """Missing test for a column of any type, as the labelling job reads it."""
    c = _col(c)
    if data_type.simpleString() == "string":
        return is_missing_text(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return is_missing_number(c)
    return c.isNull()
