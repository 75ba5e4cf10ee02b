"""Reference SQL (DuckDB dialect) for the vocabulary and TF-IDF jobs."""


def _terms(table: str, max_n: int) -> str:
    bigrams = ""
    if max_n >= 2:
        bigrams = """
  UNION ALL
  SELECT d, unnest(list_transform(range(len(toks) - 1), lambda i: toks[i + 1] || ' ' || toks[i + 2])) FROM t"""
    return f"""
t AS (SELECT row_number() OVER () AS d, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS toks
      FROM {table}),
terms AS (SELECT d, unnest(toks) AS term FROM t{bigrams})"""


def _vocab(table: str, max_n: int, size: int) -> str:
    return f"""{_terms(table, max_n)},
stats AS (SELECT term, count(*) AS count, count(DISTINCT d) AS df FROM terms GROUP BY term),
vocab AS (SELECT term, count, df, ln((1 + (SELECT count(*) FROM {table})) / (1 + df)) + 1 AS idf
          FROM stats ORDER BY count DESC, term LIMIT {size})"""


TIP_NGRAM_VOCABULARY = f"WITH {_vocab('tips', 2, 60000)} SELECT * FROM vocab"
REVIEW_VOCABULARY = f"WITH {_vocab('reviews', 1, 40000)} SELECT * FROM vocab"

TIP_TFIDF = f"""WITH {_vocab('tips', 2, 60000)},
docs AS (SELECT DISTINCT user_id, business_id, date, text FROM tips),
dt AS (SELECT user_id, business_id, date, text, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS toks
       FROM docs),
dterms AS (SELECT user_id, business_id, date, text, unnest(toks) AS term FROM dt
           UNION ALL
           SELECT user_id, business_id, date, text,
                  unnest(list_transform(range(len(toks) - 1), lambda i: toks[i + 1] || ' ' || toks[i + 2])) FROM dt),
tf AS (SELECT user_id, business_id, date, text, term, count(*) * any_value(idf) AS raw
       FROM dterms JOIN vocab USING (term) GROUP BY ALL)
SELECT user_id, business_id, date, text, term,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY user_id, business_id, date, text)) AS weight FROM tf"""

REVIEW_TFIDF = f"""WITH {_vocab('reviews', 1, 40000)},
docs AS (SELECT DISTINCT ON (review_id) review_id, text FROM reviews),
dterms AS (SELECT review_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM docs),
tf AS (SELECT review_id, term, count(*) * any_value(idf) AS raw FROM dterms JOIN vocab USING (term) GROUP BY ALL)
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM tf"""
