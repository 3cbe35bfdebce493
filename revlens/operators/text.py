"""Word-level text statistics: word occurrences, the word-cloud table of the
most used words, and two-word collocations scored by a likelihood ratio.

All counting is grouped aggregation with map-side combine; stop words come
from a small table that Spark broadcasts by its size estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import DIGITS_PATTERN, cloud_tokens, words


def explode_words(df: DataFrame, col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per whitespace-separated word with its 1-based position."""
    return df.select(*keep, F.posexplode(words(col)).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "word")


def _not_stop(tokens: DataFrame, token_col: str, stopwords: DataFrame | None) -> DataFrame:
    """Drop tokens whose lower case is a stop word.

    A stop list is small, so Spark's size estimate broadcasts it; no hint
    is forced, so an unexpectedly large list falls back to a shuffled join.
    """
    if stopwords is None:
        return tokens
    stop = stopwords.select(F.lower(F.col(stopwords.columns[0])).alias("_stop")).distinct()
    return tokens.join(stop, F.lower(F.col(token_col)) == F.col("_stop"), "left_anti")


def cloud_token_rows(df: DataFrame, col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word-count token (possessive 's stripped, case kept)."""
    return df.select(*keep, F.explode(cloud_tokens(col)).alias("token"))


def singular_form(key: str) -> Column:
    """What a plural (ending in s but not ss) is without its s; else NULL."""
    plural = F.col(key).endswith("s") & ~F.col(key).endswith("ss")
    return F.when(plural, F.expr(f"substring({key}, 1, char_length({key}) - 1)"))


def word_counts(df: DataFrame, col: str = "text", stopwords: DataFrame | None = None,
                by: Sequence[str] = ()) -> DataFrame:
    """``key, n, word`` per group: how often each word is used.

    Tokens are grouped by lower case and shown in their most frequent
    spelling (ties to the smallest). A plural key (ending in s but not ss)
    whose singular also occurs is merged into it.
    """
    by = list(by)
    toks = cloud_token_rows(df, col, by).filter(~F.col("token").rlike(DIGITS_PATTERN))
    toks = _not_stop(toks, "token", stopwords)
    spellings = toks.groupBy(*by, F.lower("token").alias("key"), F.col("token").alias("spelling")).agg(
        F.count(F.lit(1)).alias("n"))
    keys = spellings.select(*[F.col(c).alias(f"_k_{c}") for c in by], F.col("key").alias("_singular")).distinct()
    cand = spellings.withColumn("_stem", singular_form("key"))
    cond = [F.col(c) == F.col(f"_k_{c}") for c in by] + [F.col("_stem") == F.col("_singular")]
    merged = cand.join(keys, cond, "left").drop(*[f"_k_{c}" for c in by])
    is_merged = F.col("_singular").isNotNull()
    merged = merged.select(
        *by, F.when(is_merged, F.col("_singular")).otherwise(F.col("key")).alias("key"),
        F.when(is_merged, F.expr("substring(spelling, 1, char_length(spelling) - 1)"))
        .otherwise(F.col("spelling")).alias("spelling"), "n")
    per_spelling = merged.groupBy(*by, "key", "spelling").agg(F.sum("n").alias("n"))
    return per_spelling.groupBy(*by, "key").agg(
        F.sum("n").alias("n"),
        F.min_by("spelling", F.struct((-F.col("n")).alias("m"), F.col("spelling").alias("s"))).alias("word"))


def word_frequencies(df: DataFrame, col: str = "text", top: int = 200, stopwords: DataFrame | None = None,
                     by: Sequence[str] = ()) -> DataFrame:
    """The ``top`` most used words per group, as a word cloud weighs them.

    Words are those of ``word_counts``, ranked by count, then key; weight is
    the count over the group's largest count.
    """
    by = list(by)
    per_key = word_counts(df, col, stopwords, by)
    order = [F.desc("n"), F.asc("key")]
    if by:
        ranked = per_key.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        ranked = ranked.filter(F.col("rank") <= top)
        top_n = F.max("n").over(Window.partitionBy(*by))
    else:
        limited = per_key.orderBy(*order).limit(top)
        ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        top_n = F.max("n").over(Window.partitionBy())
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "word", F.col("n").cast("bigint").alias("n"),
                         (F.col("n") / top_n).alias("weight"))


def _ll(k: Column, n: Column, x: Column) -> Column:
    """k ln x + (n - k) ln(1 - x), with log arguments floored at 1e-10."""
    return k * F.log(F.greatest(x, F.lit(1e-10))) + (n - k) * F.log(F.greatest(1 - x, F.lit(1e-10)))


def collocation_score(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio for a word pair (0 if a word is everything)."""
    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
    score = -2 * (_ll(c12, c1, p) + _ll(c2 - c12, n - c1, p) - _ll(c12, c1, p1) - _ll(c2 - c12, n - c1, p2))
    return F.when((c1 == n) | (c2 == n), F.lit(0.0)).otherwise(score)


def collocations(df: DataFrame, col: str = "text", threshold: float = 30.0,
                 stopwords: DataFrame | None = None) -> DataFrame:
    """Adjacent word pairs within a text that co-occur far above chance.

    Pairs are taken before stop words are removed and then dropped if either
    word is a stop word or all digits. The token total counts every token.
    """
    # One explode gives every token with its successor (NULL at the end), so
    # word counts (second IS NULL) and pair counts come from one aggregation.
    toks = df.select(F.transform(cloud_tokens(col), lambda t: F.lower(t)).alias("t"))
    nxt = F.concat(F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))), F.array(F.lit(None).cast("string")))
    at = toks.select(F.explode(F.arrays_zip(F.col("t").alias("token"), nxt.alias("next"))).alias("p"))
    at = at.select("p.token", "p.next").filter(~F.col("token").rlike(DIGITS_PATTERN))
    at = _not_stop(at, "token", stopwords)
    pair_ok = F.col("next").isNotNull() & ~F.col("next").rlike(DIGITS_PATTERN)
    if stopwords is not None:
        stop = stopwords.select(F.lower(F.col(stopwords.columns[0])).alias("_stop")).distinct()
        at = at.join(stop, F.lower(F.col("next")) == F.col("_stop"), "left").withColumn(
            "_pair", pair_ok & F.col("_stop").isNull()).drop("_stop")
    else:
        at = at.withColumn("_pair", pair_ok)
    entries = F.array(F.struct(F.col("token").alias("first"), F.lit(None).cast("string").alias("second")),
                      F.when(F.col("_pair"), F.struct(F.col("token").alias("first"), F.col("next").alias("second"))))
    counted = (at.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
               .groupBy(F.col("e.first").alias("first"), F.col("e.second").alias("second"))
               .agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK))
    word_counts = counted.filter(F.col("second").isNull()).select("first", F.col("n").alias("c"))
    pair_counts = counted.filter(F.col("second").isNotNull())
    total = toks.agg(F.sum(F.size("t"))).first()[0] or 0
    if total == 0:
        return pair_counts.select("first", "second", "n", F.lit(None).cast("double").alias("score")).limit(0)
    c1 = word_counts.select("first", F.col("c").alias("c1"))
    c2 = word_counts.select(F.col("first").alias("second"), F.col("c").alias("c2"))
    scored = pair_counts.join(c1, "first").join(c2, "second")
    score = collocation_score(F.col("n").cast("double"), F.col("c1").cast("double"), F.col("c2").cast("double"),
                              F.lit(float(total)))
    out = scored.withColumn("score", score).filter(F.col("score") > threshold)
    return out.select("first", "second", "n", "score")


def words_and_phrases(df: DataFrame, col: str = "text", top: int = 200, threshold: float = 30.0,
                      stopwords: DataFrame | None = None) -> DataFrame:
    """``rank, entry, n, weight``: the most used words and two-word phrases.

    Phrases are the collocations. What a phrase uses is taken off the counts
    of both its words, so no occurrence counts twice; entries with nothing
    left are dropped. Ranked by count, then lower-case entry.
    """
    counts = word_counts(df, col, stopwords)
    phrases = collocations(df, col, threshold, stopwords)
    parts = phrases.select(F.explode(F.array("first", "second")).alias("part"), "n")
    singulars = counts.select(F.col("key").alias("_singular"))
    used = (parts.groupBy("part").agg(F.sum("n").alias("n")).join(singulars, singular_form("part") == F.col("_singular"), "left")
            .groupBy(F.coalesce("_singular", "part").alias("key")).agg(F.sum("n").alias("_used")))
    left = counts.join(used, "key", "left").select(
        "key", F.col("word").alias("entry"), (F.col("n") - F.coalesce("_used", F.lit(0))).alias("n"))
    phrase = F.concat_ws(" ", "first", "second")
    entries = left.unionByName(phrases.select(phrase.alias("key"), phrase.alias("entry"), "n")).filter(F.col("n") > 0)
    order = [F.desc("n"), F.asc("key")]
    ranked = entries.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "entry", F.col("n").cast("bigint").alias("n"),
                         (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))
