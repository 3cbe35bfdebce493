"""Word statistics of the corpus: occurrences, word-cloud tables, collocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.text import collocations, explode_words, word_frequencies, words_and_phrases
from revlens.plans.corpus import corpus_rows
from revlens.plans.sqlparts import WITH_CORPUS_SQL
from revlens.sources.exports import table_path


def _stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "stop_terms"))


def review_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace-separated word of every corpus review, with its position."""
    return explode_words(corpus_rows(spark, data_dir), "text", keep=("review_id", "source"))


REVIEW_WORD_TOKENS_SQL = WITH_CORPUS_SQL + """
, w AS (SELECT review_id, source, regexp_extract_all(text, '[^\\s\\x{0B}\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+') AS ws FROM corpus)
SELECT review_id, source, CAST(unnest(range(1, len(ws) + 1)) AS INTEGER) AS position, unnest(ws) AS word
FROM w WHERE len(ws) > 0"""


def top_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most used words of the corpus, as the word cloud weighs them."""
    return word_frequencies(corpus_rows(spark, data_dir), "text", 200, _stop_terms(spark, data_dir))


def top_words_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most used words of each sentiment class."""
    labelled = corpus_rows(spark, data_dir).filter(F.col("sentiment").isNotNull())
    return word_frequencies(labelled, "text", 50, _stop_terms(spark, data_dir), by=("sentiment",))


# Word-count tokens of the corpus (possessive 's stripped), digits and stop words dropped.
_CLOUD_TOKENS_SQL = """
, toks AS (SELECT sentiment, regexp_replace(tok, '''[sS]$', '') AS token
           FROM (SELECT sentiment, unnest(regexp_extract_all(text, '[\\p{L}\\p{N}_][\\p{L}\\p{N}_'']*')) AS tok
                 FROM corpus))
, kept AS (SELECT * FROM toks WHERE NOT regexp_full_match(token, '\\p{Nd}+')
           AND lower(token) NOT IN (SELECT lower(term) FROM stop_terms))
"""


def _word_frequency_sql(group: str, top: int, where: str = "") -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    return WITH_CORPUS_SQL + _CLOUD_TOKENS_SQL + f"""
, sp AS (SELECT {g}lower(token) AS key, token AS spelling, COUNT(*) AS n FROM kept {where} GROUP BY ALL)
, ks AS (SELECT DISTINCT {g}key AS singular FROM sp)
, mg AS (SELECT {('sp.' + group + ', ') if group else ''}
                CASE WHEN ks.singular IS NOT NULL THEN ks.singular ELSE sp.key END AS key,
                CASE WHEN ks.singular IS NOT NULL THEN regexp_replace(sp.spelling, '.$', '') ELSE sp.spelling END AS spelling,
                sp.n
         FROM sp LEFT JOIN ks ON {('sp.' + group + ' = ks.' + group + ' AND ') if group else ''}
              sp.key LIKE '%s' AND sp.key NOT LIKE '%ss' AND regexp_replace(sp.key, 's$', '') = ks.singular)
, ps AS (SELECT {g}key, spelling, SUM(n) AS n FROM mg GROUP BY ALL)
, pk AS (SELECT {g}key, SUM(n) OVER (PARTITION BY {g}key) AS total, spelling,
                row_number() OVER (PARTITION BY {g}key ORDER BY n DESC, spelling) AS r FROM ps)
, ranked AS (SELECT {g}key, spelling AS word, total AS n,
                    row_number() OVER ({part} ORDER BY total DESC, key) AS rank FROM pk WHERE r = 1)
SELECT {g}CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n, n / MAX(n) OVER ({part}) AS weight
FROM ranked WHERE rank <= {top}"""


TOP_REVIEW_WORDS_SQL = _word_frequency_sql("", 200)
TOP_WORDS_BY_SENTIMENT_SQL = _word_frequency_sql("sentiment", 50, "WHERE sentiment IS NOT NULL")


def review_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs scoring above 30 on Dunning's likelihood ratio."""
    return collocations(corpus_rows(spark, data_dir), "text", 30.0, _stop_terms(spark, data_dir))


REVIEW_COLLOCATIONS_SQL = WITH_CORPUS_SQL + """
, rows AS (SELECT row_number() OVER () AS rid,
                  list_transform(regexp_extract_all(text, '[\\p{L}\\p{N}_][\\p{L}\\p{N}_'']*'),
                                 lambda x: lower(regexp_replace(x, '''[sS]$', ''))) AS t FROM corpus)
, toks AS (SELECT rid, unnest(t) AS tok, unnest(range(1, len(t) + 1)) AS pos FROM rows WHERE len(t) > 0)
, stop AS (SELECT lower(term) AS w FROM stop_terms)
, good AS (SELECT * FROM toks WHERE NOT regexp_full_match(tok, '\\p{Nd}+') AND tok NOT IN (SELECT w FROM stop))
, c AS (SELECT tok, COUNT(*) AS c FROM good GROUP BY tok)
, tot AS (SELECT CAST(COUNT(*) AS DOUBLE) AS total FROM toks)
, pairs AS (SELECT a.tok AS first, b.tok AS second, COUNT(*) AS n
            FROM good a JOIN good b ON a.rid = b.rid AND b.pos = a.pos + 1 GROUP BY 1, 2)
, sc AS (SELECT p.first, p.second, p.n, CAST(c1.c AS DOUBLE) AS c1, CAST(c2.c AS DOUBLE) AS c2, tot.total AS total
         FROM pairs p JOIN c c1 ON p.first = c1.tok JOIN c c2 ON p.second = c2.tok, tot)
, s2 AS (SELECT *, c2 / total AS p, n / c1 AS p1, (c2 - n) / (total - c1) AS p2 FROM sc)
, s3 AS (SELECT first, second, n, CASE WHEN c1 = total OR c2 = total THEN 0.0 ELSE -2 * (
           (n * ln(greatest(p, 1e-10)) + (c1 - n) * ln(greatest(1 - p, 1e-10)))
         + ((c2 - n) * ln(greatest(p, 1e-10)) + ((total - c1) - (c2 - n)) * ln(greatest(1 - p, 1e-10)))
         - (n * ln(greatest(p1, 1e-10)) + (c1 - n) * ln(greatest(1 - p1, 1e-10)))
         - ((c2 - n) * ln(greatest(p2, 1e-10)) + ((total - c1) - (c2 - n)) * ln(greatest(1 - p2, 1e-10)))) END AS score
         FROM s2)
SELECT first, second, n, score FROM s3 WHERE score > 30"""


def word_phrase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most used words and phrases, words inside a phrase not counted twice."""
    return words_and_phrases(corpus_rows(spark, data_dir), "text", 200, 30.0, _stop_terms(spark, data_dir))


WORD_PHRASE_RANKING_SQL = f"""
WITH keyed AS (SELECT lower(word) AS key, word, n FROM ({_word_frequency_sql("", 1 << 62)}))
, phrases AS ({REVIEW_COLLOCATIONS_SQL})
, parts AS (SELECT first AS part, n FROM phrases UNION ALL SELECT second, n FROM phrases)
, used AS (SELECT coalesce(k.key, p.part) AS key, SUM(p.n) AS n
           FROM parts p LEFT JOIN keyed k ON p.part LIKE '%s' AND p.part NOT LIKE '%ss' AND k.key = regexp_replace(p.part, 's$', '')
           GROUP BY 1)
, entries AS (SELECT keyed.key, word AS entry, keyed.n - coalesce(used.n, 0) AS n FROM keyed LEFT JOIN used ON keyed.key = used.key
              UNION ALL SELECT first || ' ' || second, first || ' ' || second, n FROM phrases)
SELECT CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS rank, entry, CAST(n AS BIGINT) AS n,
       n / MAX(n) OVER () AS weight
FROM entries WHERE n > 0 QUALIFY rank <= 200"""
