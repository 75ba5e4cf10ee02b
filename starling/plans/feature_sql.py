"""Reference SQL (DuckDB dialect) for the profile, category, feature-row and tip jobs."""

from starling.functions import TOP_LEVEL_CATEGORIES
from starling.plans.cf_sql import TRAIN_CTE, _item_cf, _pearson


def _year(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(substr({col}, 3, 2), '[0-9]{{2}}') "
            f"THEN CAST(substr({col}, 3, 2) AS INTEGER) END")


def _quoted(name: str) -> str:
    return "'" + name.replace("'", "''") + "'"


_NAMES = "[" + ", ".join(_quoted(n) for n in TOP_LEVEL_CATEGORIES) + "]"
_SUBSTRING_FLAGS = "[" + ", ".join(
    f"CASE WHEN categories IS NULL THEN -1 WHEN contains(categories, {_quoted(n)}) THEN 1 ELSE 0 END"
    for n in TOP_LEVEL_CATEGORIES) + "]"
_TOKEN_FLAGS = "[" + ", ".join(
    f"CASE WHEN list_contains(string_split(categories, ', '), {_quoted(n)}) THEN 1 ELSE 0 END"
    for n in TOP_LEVEL_CATEGORIES) + "]"

_PROFILES = f"""
u AS (SELECT user_id, any_value(average_stars) AS average_stars, any_value(review_count) AS review_count,
             any_value({_year('member_since')}) AS since_year, any_value(useful) AS useful,
             any_value(funny) AS funny, any_value(cool) AS cool, any_value(fans) AS fans,
             any_value(length(friends)) AS friends_len, any_value(length(elite)) AS elite_len
      FROM reviewers GROUP BY user_id),
b AS (SELECT business_id, stars, review_count, is_open, latitude, longitude, categories,
             {_SUBSTRING_FLAGS} AS sflags FROM venues)"""

_ROWS = """
rows AS (
  SELECT user_id, business_id, 'train' AS role, stars AS label FROM train
  UNION ALL
  SELECT user_id, business_id, 'score', CASE WHEN min(stars) = max(stars) THEN min(stars) END
  FROM holdout GROUP BY 1, 2)"""

_CONTENT = """
[coalesce(u.average_stars, -1), coalesce(u.review_count, -1), coalesce(u.since_year, -1),
 coalesce(u.useful, -1), coalesce(u.funny, -1), coalesce(u.cool, -1), coalesce(b.stars, -1),
 coalesce(b.review_count, -1), coalesce(b.latitude, -1), coalesce(b.longitude, -1)]::DOUBLE[]
 || coalesce(b.sflags, list_transform(range(22), lambda x: -1))::DOUBLE[]"""

_KNOWN = """
ku AS (SELECT user_id FROM ratings UNION SELECT user_id FROM holdout),
kb AS (SELECT business_id FROM ratings UNION SELECT business_id FROM holdout)"""

REVIEWER_PROFILE_FEATURES = f"""WITH {_PROFILES}, {_KNOWN}
SELECT u.* FROM u WHERE user_id IN (SELECT user_id FROM ku)"""

VENUE_PROFILE_FEATURES = f"""WITH {_KNOWN}
SELECT business_id, stars, review_count, is_open, latitude, longitude FROM venues
WHERE business_id IN (SELECT business_id FROM kb)"""

VENUE_CATEGORY_TOKENS = f"""
SELECT business_id,
       CASE WHEN categories IS NULL THEN ' '
            ELSE array_to_string(list_filter(string_split(categories, ', '), lambda x: list_contains({_NAMES}, x)), ' ')
       END AS top_categories
FROM venues"""

CATEGORY_FLAGS_TOKEN = f"SELECT business_id, {_TOKEN_FLAGS.replace('CASE WHEN list', 'CASE WHEN categories IS NOT NULL AND list')} AS flags FROM venues"

CATEGORY_FLAGS_SUBSTRING = f"SELECT business_id, {_SUBSTRING_FLAGS} AS flags FROM venues"

CONTENT_FEATURE_ROWS = f"""WITH {TRAIN_CTE}, {_PROFILES}, {_ROWS}
SELECT r.user_id, r.business_id, r.role, r.label, {_CONTENT} AS features
FROM rows r LEFT JOIN u USING (user_id) LEFT JOIN b USING (business_id)"""

CF_FEATURE_ROWS = f"""WITH {TRAIN_CTE}, {_PROFILES}, {_ROWS},
dpairs AS (SELECT DISTINCT user_id, business_id FROM rows), {_pearson('business_id', 'user_id')}, {_item_cf('dpairs')}
SELECT r.user_id, r.business_id, r.role, r.label, ({_CONTENT}) || [s.prediction] AS features
FROM rows r LEFT JOIN u USING (user_id) LEFT JOIN b USING (business_id)
LEFT JOIN scored s ON s.user_id = r.user_id AND s.business_id = r.business_id"""

INTERACTION_TERMS = f"""WITH {_PROFILES}, p AS (SELECT DISTINCT user_id, business_id FROM holdout),
f AS (SELECT p.user_id, p.business_id, u.average_stars::DOUBLE AS a, u.review_count::DOUBLE AS b,
             u.since_year::DOUBLE AS c, u.elite_len::DOUBLE AS d, b.stars::DOUBLE AS e, b.review_count::DOUBLE AS f
      FROM p LEFT JOIN u USING (user_id) LEFT JOIN b USING (business_id))
SELECT user_id, business_id, [a*b, a*c, a*d, a*e, a*f, b*c, b*d, b*e, b*f, c*d, c*e, c*f, d*e, d*f, e*f] AS products
FROM f"""

POLYNOMIAL_FEATURES = f"""WITH {_PROFILES}, p AS (SELECT DISTINCT user_id, business_id FROM holdout),
f AS (SELECT p.user_id, p.business_id, coalesce(u.average_stars, 0)::DOUBLE AS x1,
             coalesce(u.review_count, 0)::DOUBLE AS x2, coalesce(u.fans, 0)::DOUBLE AS x3,
             coalesce(b.stars, 0)::DOUBLE AS x4, coalesce(b.review_count, 0)::DOUBLE AS x5,
             coalesce(b.is_open, 0)::DOUBLE AS x6
      FROM p LEFT JOIN u USING (user_id) LEFT JOIN b USING (business_id))
SELECT user_id, business_id,
       [1.0, x1, x2, x3, x4, x5, x6, x1*x1, x1*x2, x1*x3, x1*x4, x1*x5, x1*x6, x2*x2, x2*x3, x2*x4, x2*x5, x2*x6,
        x3*x3, x3*x4, x3*x5, x3*x6, x4*x4, x4*x5, x4*x6, x5*x5, x5*x6, x6*x6] AS values
FROM f"""

_STD_COLS = ["u.average_stars", "u.review_count", "u.useful", "u.funny", "u.cool", "u.fans",
             "b.stars", "b.review_count", "b.latitude", "b.longitude"]

STANDARDIZED_FEATURES = f"""WITH {TRAIN_CTE}, {_PROFILES}, {_ROWS},
w AS (SELECT r.user_id, r.business_id, r.role, {', '.join(f'{c}::DOUBLE AS x{i}' for i, c in enumerate(_STD_COLS))}
      FROM rows r LEFT JOIN u USING (user_id) LEFT JOIN b USING (business_id)),
s AS (SELECT {', '.join(f'avg(x{i}) AS m{i}, stddev_pop(x{i}) AS s{i}' for i in range(len(_STD_COLS)))}
      FROM w WHERE role = 'train')
SELECT user_id, business_id, role,
       [{', '.join(f'CASE WHEN x{i} IS NULL THEN NULL WHEN s{i} = 0 THEN 0.0 ELSE (x{i} - m{i}) / s{i} END'
                   for i in range(len(_STD_COLS)))}] AS values
FROM w, s"""

CLEAN_TIPS = "SELECT user_id, business_id, replace(text, chr(10), '') AS text, date FROM tips"

KNOWN_PAIR_TIPS = f"""WITH {_KNOWN}
SELECT * FROM tips WHERE user_id IN (SELECT user_id FROM ku) AND business_id IN (SELECT business_id FROM kb)"""

LAST_TIP_PER_PAIR = """
SELECT user_id, business_id, text, date FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY date DESC, text DESC) AS rn FROM tips)
WHERE rn = 1"""

TIP_PAIR_YEARS = f"""WITH {_KNOWN},
k AS (SELECT * FROM tips WHERE user_id IN (SELECT user_id FROM ku) AND business_id IN (SELECT business_id FROM kb)),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY date DESC, text DESC) AS rn FROM k)
SELECT user_id, business_id, {_year('date')} AS tip_year FROM l WHERE rn = 1"""

REVIEW_MEAN_YEARS = f"""WITH r AS (SELECT user_id, business_id, {_year('date')} AS year
                                 FROM (SELECT DISTINCT ON (review_id) * FROM reviews))
SELECT 'user' AS kind, user_id AS id, count(*) AS n, avg(year) AS mean_year FROM r WHERE year IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'business', business_id, count(*), avg(year) FROM r WHERE year IS NOT NULL GROUP BY 2"""
