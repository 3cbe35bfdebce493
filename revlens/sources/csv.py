"""CSV exports: a distributed scan that survives awkward text, and a writer.

Review text holds commas, doubled quotes and line breaks, so records span
lines. A multi-line CSV file cannot be split between tasks; parallelism comes
from many files (or a repartition after the scan).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.missing import MISSING_TOKENS


def read_csv(spark: SparkSession, paths: str | Sequence[str], infer: bool = False,
             na_values: Iterable[str] | None = None) -> DataFrame:
    """Scan CSV files with a header; placeholder cells become NULL.

    Columns are read as strings unless ``infer``; cast them by name afterwards.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("quote", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("inferSchema", infer).option("mode", "FAILFAST"))
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    tokens = tuple(MISSING_TOKENS if na_values is None else na_values)
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string" and tokens:
            c = F.when(~c.isin(*tokens), c)
        out.append(c.alias(field.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV parts with a header; text round-trips exactly."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("quote", '"')
     .option("quoteAll", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", '""')
     .csv(path))
