"""Shared pieces of the reference SQL (DuckDB dialect) used by the tests.

The views are named like the tables: reviews_main, reviews_extra_a,
reviews_extra_b, products, model_scores, stop_terms.
"""

from revlens.functions.missing import MISSING_TOKENS

MISSING_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# Standard rows of the three exports: ratings as doubles, NaN and unreadable
# text as NULL, text unchanged.
EXPORT_ROWS_SQL = f"""
export_rows AS (
  SELECT 'main' AS source, review_id, product_id, reviews_text AS text, reviews_title AS title,
         reviews_username AS username, reviews_date AS written, reviews_date_added AS added,
         CASE WHEN NOT isnan(reviews_rating) THEN reviews_rating END AS rating
  FROM reviews_main
  UNION ALL
  SELECT 'extra_a', review_id, product_id, reviews_text, reviews_title, reviews_username,
         reviews_date, reviews_date_added,
         CASE WHEN NOT isnan(reviews_rating) THEN reviews_rating END
  FROM reviews_extra_a
  UNION ALL
  SELECT 'extra_b', review_id, product_id, reviews_text, reviews_title, reviews_username,
         reviews_date, reviews_date_added,
         CASE WHEN regexp_full_match(regexp_replace(reviews_rating, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'),
                                     '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(reviews_rating, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS DOUBLE) END
  FROM reviews_extra_b
)"""

TEXT_PRESENT_SQL = f"(text IS NOT NULL AND text NOT IN ({MISSING_TOKENS_SQL}))"

# The augmented, labelled corpus, with product_id kept for product reports.
CORPUS_SQL = f"""
corpus AS (
  SELECT review_id, source, text, rating, product_id,
         CAST(CASE WHEN rating IN (1, 2, 3) THEN 0 WHEN rating IN (4, 5) THEN 1 END AS INTEGER) AS label,
         CASE WHEN rating IN (1, 2, 3) THEN 'NEGATIVE' WHEN rating IN (4, 5) THEN 'POSITIVE' END AS sentiment
  FROM export_rows
  WHERE {TEXT_PRESENT_SQL} AND rating IS NOT NULL AND (source = 'main' OR rating <= 3)
)"""

WITH_CORPUS_SQL = f"WITH {EXPORT_ROWS_SQL.strip()},\n{CORPUS_SQL.strip()}\n"
WITH_EXPORTS_SQL = f"WITH {EXPORT_ROWS_SQL.strip()}\n"


def pct_half_up_sql(n: str, total: str) -> str:
    """100 * n / total rounded half up to two decimals, in exact integers."""
    return f"CAST(({n} * 20000 + {total}) // (2 * {total}) AS DOUBLE) / 100"
