import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (id, text) pairs, with columns that share names of results."""
    fields = [StructField("doc_id", LongType()), StructField("text", StringType()),
              StructField("score", StringType()), StructField("key", StringType())]

    def make(rows):
        return spark.createDataFrame([(*row, "x", "y") for row in rows], StructType(fields))

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Invented texts: long, repeated, near copies, empty, null, and a null id."""
    words = [f"w{k * k % 997}" for k in range(400)]
    base = " ".join(words)
    near = " ".join([*words[:200], "changed", *words[201:]])
    part = " ".join(["other", "start", *words[100:180], "other", "end"])
    return [(5, base), (2, near), (2, near), (9, base), (7, part), (3, ""), (4, None), (None, base), (8, "one two"),
            (10, "One\tTWO"), (11, "ab" * 600), (12, " \n\t "), (13, "ünï çødé " * 3)]
