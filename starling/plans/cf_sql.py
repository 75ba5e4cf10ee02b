"""Reference SQL (DuckDB dialect) for the rating and CF jobs, written by brute force.

Each constant is a complete query over views named after the stored tables (``ratings``,
``holdout``).  They state the results directly from the definitions (full self-joins, no
prefix filter, no default-weight split), so the tests can check the distributed jobs against
an independent formulation on small tables.
"""

# Training table: one row per pair, latest rated_at, ties to larger stars.
TRAIN_CTE = """
train AS (
  SELECT user_id, business_id, stars, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC, stars DESC) AS rn
    FROM ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rated_at IS NOT NULL
      AND stars IN (1, 2, 3, 4, 5)) WHERE rn = 1),
pairs AS (SELECT DISTINCT user_id, business_id FROM holdout),
um AS (SELECT user_id, avg(stars) AS mean_u FROM train GROUP BY 1),
bm AS (SELECT business_id, avg(stars) AS mean_i FROM train GROUP BY 1)"""


def _pearson(entity: str, group: str) -> str:
    return f"""
co_{entity} AS (
  SELECT a.{entity} AS e1, b.{entity} AS e2, count(*) AS n, sum(a.stars) AS sx, sum(b.stars) AS sy,
         sum(a.stars * b.stars) AS sxy, sum(a.stars * a.stars) AS sxx, sum(b.stars * b.stars) AS syy
  FROM train a JOIN train b ON a.{group} = b.{group} GROUP BY 1, 2),
w_{entity} AS (
  SELECT e1, e2, n, CASE WHEN n * sxy - sx * sy = 0 THEN 0.5
                         ELSE (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) END AS w,
         n * sxy - sx * sy AS c
  FROM co_{entity})"""


def _item_cf(pairs: str) -> str:
    return f"""
agg AS (
  SELECT p.user_id, p.business_id, sum(coalesce(w.w, 0.5) * (t.stars - bmj.mean_i)) AS num,
         sum(abs(coalesce(w.w, 0.5))) AS den
  FROM {pairs} p JOIN train t ON t.user_id = p.user_id JOIN bm bmj ON bmj.business_id = t.business_id
  LEFT JOIN w_business_id w ON w.e1 = p.business_id AND w.e2 = t.business_id
  GROUP BY 1, 2),
scored AS (
  SELECT p.user_id, p.business_id,
         CASE WHEN um.mean_u IS NULL AND bm.mean_i IS NULL THEN 3.75
              WHEN bm.mean_i IS NULL THEN um.mean_u
              WHEN um.mean_u IS NULL THEN bm.mean_i
              WHEN abs(agg.num) < 1e-9 THEN 3.75
              ELSE bm.mean_i + agg.num / agg.den END AS prediction
  FROM {pairs} p LEFT JOIN um USING (user_id) LEFT JOIN bm USING (business_id)
  LEFT JOIN agg USING (user_id, business_id))"""


def _user_cf(pairs: str) -> str:
    return f"""
agg AS (
  SELECT p.user_id, p.business_id, sum(coalesce(w.w, 0.5) * (t.stars - umv.mean_u)) AS num,
         sum(abs(coalesce(w.w, 0.5))) AS den
  FROM {pairs} p JOIN train t ON t.business_id = p.business_id JOIN um umv ON umv.user_id = t.user_id
  LEFT JOIN w_user_id w ON w.e1 = p.user_id AND w.e2 = t.user_id
  GROUP BY 1, 2),
scored AS (
  SELECT p.user_id, p.business_id,
         CASE WHEN um.mean_u IS NULL AND bm.mean_i IS NULL THEN 3.75
              WHEN bm.mean_i IS NULL THEN um.mean_u
              WHEN um.mean_u IS NULL THEN bm.mean_i
              WHEN abs(agg.num) < 1e-9 THEN 3.75
              ELSE um.mean_u + agg.num / agg.den END AS prediction
  FROM {pairs} p LEFT JOIN um USING (user_id) LEFT JOIN bm USING (business_id)
  LEFT JOIN agg USING (user_id, business_id))"""


_ERRORS = """
errors AS (
  SELECT h.user_id, h.business_id, h.stars AS truth, s.prediction, abs(s.prediction - h.stars) AS abs_error
  FROM holdout h JOIN scored s USING (user_id, business_id) WHERE h.stars IS NOT NULL)"""

_SUMMARY = """
SELECT count(*) AS rows, sqrt(avg(abs_error * abs_error)) AS rmse,
       count(*) FILTER (WHERE least(floor(abs_error + 1e-9), 4) = 0) AS err_0_1,
       count(*) FILTER (WHERE least(floor(abs_error + 1e-9), 4) = 1) AS err_1_2,
       count(*) FILTER (WHERE least(floor(abs_error + 1e-9), 4) = 2) AS err_2_3,
       count(*) FILTER (WHERE least(floor(abs_error + 1e-9), 4) = 3) AS err_3_4,
       count(*) FILTER (WHERE least(floor(abs_error + 1e-9), 4) = 4) AS err_4_up
FROM errors"""

_FEATURE_PAIRS = """
fpairs AS (
  SELECT user_id, business_id, true AS in_train FROM train
  UNION ALL
  SELECT user_id, business_id, false FROM pairs
  WHERE (user_id, business_id) NOT IN (SELECT (user_id, business_id) FROM train))"""

USER_MEAN_RATINGS = f"WITH {TRAIN_CTE} SELECT user_id, count(*) AS n, avg(stars) AS mean_stars FROM train GROUP BY 1"
BUSINESS_MEAN_RATINGS = (f"WITH {TRAIN_CTE} SELECT business_id, count(*) AS n, avg(stars) AS mean_stars "
                         "FROM train GROUP BY 1")
TRAINING_RATINGS = f"WITH {TRAIN_CTE} SELECT user_id, business_id, stars, rated_at FROM train"
SCORING_PAIRS = """
SELECT user_id, business_id, CASE WHEN min(stars) = max(stars) THEN min(stars) END AS label, count(*) AS copies
FROM holdout GROUP BY 1, 2"""

ITEM_SIMILARITY_WEIGHTS = f"""WITH {TRAIN_CTE}, {_pearson('business_id', 'user_id')}
SELECT e1 AS business_id_1, e2 AS business_id_2, n AS co_raters, w AS weight
FROM w_business_id WHERE e1 < e2 AND c <> 0"""

USER_SIMILARITY_WEIGHTS = f"""WITH {TRAIN_CTE}, {_pearson('user_id', 'business_id')}
SELECT e1 AS user_id_1, e2 AS user_id_2, n AS co_rated, w AS weight
FROM w_user_id WHERE e1 < e2 AND c <> 0"""

ITEM_CF_PREDICTIONS = f"""WITH {TRAIN_CTE}, {_pearson('business_id', 'user_id')}, {_item_cf('pairs')}
SELECT user_id, business_id, prediction FROM scored"""

ITEM_CF_PREDICTIONS_CLAMPED = f"""WITH {TRAIN_CTE}, {_pearson('business_id', 'user_id')}, {_item_cf('pairs')}
SELECT user_id, business_id, least(5, greatest(1, prediction)) AS prediction FROM scored"""

HOLDOUT_ERRORS = f"""WITH {TRAIN_CTE}, {_pearson('business_id', 'user_id')}, {_item_cf('pairs')}, {_ERRORS}
SELECT * FROM errors"""

ITEM_CF_EVALUATION = f"""WITH {TRAIN_CTE}, {_pearson('business_id', 'user_id')}, {_item_cf('pairs')}, {_ERRORS}
{_SUMMARY}"""

PREDICTION_ERROR_HISTOGRAM = f"""WITH {TRAIN_CTE}, {_pearson('business_id', 'user_id')}, {_item_cf('pairs')}, {_ERRORS},
b AS (SELECT CAST(least(floor(abs_error + 1e-9), 4) AS INT) AS k FROM errors),
names AS (SELECT * FROM (VALUES (0, '[0,1)'), (1, '[1,2)'), (2, '[2,3)'), (3, '[3,4)'), (4, '[4,inf)')) v(k, bucket))
SELECT bucket, count(b.k) AS rows,
       CASE WHEN (SELECT count(*) FROM b) = 0 THEN 0.0 ELSE count(b.k) / (SELECT count(*) FROM b) END AS share
FROM names LEFT JOIN b USING (k) GROUP BY bucket"""

COLD_START_PREDICTIONS = f"""WITH {TRAIN_CTE}
SELECT p.user_id, p.business_id,
       CASE WHEN um.mean_u IS NULL AND bm.mean_i IS NULL THEN 'neither'
            WHEN bm.mean_i IS NULL THEN 'user_only' ELSE 'business_only' END AS case_kind,
       CASE WHEN um.mean_u IS NULL AND bm.mean_i IS NULL THEN 3.75
            WHEN bm.mean_i IS NULL THEN um.mean_u ELSE bm.mean_i END AS prediction
FROM pairs p LEFT JOIN um USING (user_id) LEFT JOIN bm USING (business_id)
WHERE um.mean_u IS NULL OR bm.mean_i IS NULL"""

ITEM_CF_FEATURE_VALUES = f"""WITH {TRAIN_CTE}, {_FEATURE_PAIRS}, {_pearson('business_id', 'user_id')},
{_item_cf('fpairs')}
SELECT f.user_id, f.business_id, f.in_train, s.prediction AS cf FROM fpairs f JOIN scored s USING (user_id, business_id)"""

USER_CF_PREDICTIONS = f"""WITH {TRAIN_CTE}, {_pearson('user_id', 'business_id')}, {_user_cf('pairs')}
SELECT user_id, business_id, prediction FROM scored"""

USER_CF_EVALUATION = f"""WITH {TRAIN_CTE}, {_pearson('user_id', 'business_id')}, {_user_cf('pairs')}, {_ERRORS}
{_SUMMARY}"""

USER_CF_FEATURE_VALUES = f"""WITH {TRAIN_CTE}, {_FEATURE_PAIRS}, {_pearson('user_id', 'business_id')},
{_user_cf('fpairs')}
SELECT f.user_id, f.business_id, f.in_train, s.prediction AS cf FROM fpairs f JOIN scored s USING (user_id, business_id)"""

ID_UNIVERSE = """
SELECT 'user' AS kind, id, bool_or(t) AS in_train, bool_or(h) AS in_holdout FROM (
  SELECT user_id AS id, true AS t, false AS h FROM ratings UNION ALL SELECT user_id, false, true FROM holdout)
GROUP BY id
UNION ALL
SELECT 'business', id, bool_or(t), bool_or(h) FROM (
  SELECT business_id AS id, true AS t, false AS h FROM ratings UNION ALL SELECT business_id, false, true FROM holdout)
GROUP BY id"""

ID_DICTIONARY = """
WITH ids AS (
  SELECT DISTINCT 'user' AS kind, user_id AS id FROM (SELECT user_id FROM ratings UNION ALL SELECT user_id FROM holdout)
  UNION ALL
  SELECT DISTINCT 'business', business_id FROM (SELECT business_id FROM ratings UNION ALL SELECT business_id FROM holdout))
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx FROM ids"""

ENCODED_RATINGS = f"""WITH d AS ({ID_DICTIONARY})
SELECT u.idx AS user_idx, b.idx AS business_idx, r.stars, r.rated_at
FROM ratings r JOIN d u ON u.kind = 'user' AND u.id = r.user_id
JOIN d b ON b.kind = 'business' AND b.id = r.business_id"""

BUSINESS_RATER_SETS = """
SELECT business_id, list_sort(list(DISTINCT user_id)) AS raters, count(DISTINCT user_id) AS n_raters
FROM ratings GROUP BY 1"""
