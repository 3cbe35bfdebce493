"""Seeded, portable hashes that replace random number generators.

Spark's ``rand``/``sample``/``randomSplit`` depend on how rows are split into
partitions. A hash of a seed, a purpose and a row key gives the same draw for
the same row on any cluster, after any retry, and in any SQL engine that has
MD5. ``unit_hash`` maps to [0, 1) from the first 32 bits of an MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(salt: str, *keys) -> Column:
    """Uniform value in [0, 1) from md5('<salt>' || key1 || ':' || key2 ...)."""
    parts = [_col(k).cast("string") for k in keys]
    key = parts[0] if len(parts) == 1 else F.concat_ws(":", *parts)
    digest = F.md5(F.concat(F.lit(salt), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def seeded_salt(seed: int, purpose: str) -> str:
    """The salt for one seed and one use, so different uses are independent."""
    return f"{seed}:{purpose}:"
