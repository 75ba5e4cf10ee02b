"""Reference SQL (DuckDB dialect) for the similar-business jobs, by brute force."""

_RANKS = """
r AS (SELECT DISTINCT business_id, user_id FROM ratings),
ranks AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx FROM (SELECT DISTINCT user_id FROM r)),
m AS (SELECT count(*) AS m FROM ranks),
sig AS (SELECT business_id, k, min((idx * k) % m) AS v
        FROM r JOIN ranks USING (user_id), m, range(80) t(k) GROUP BY business_id, k)"""

MINHASH_SIGNATURES = f"""WITH {_RANKS}
SELECT business_id, list(v ORDER BY k) AS signature FROM sig GROUP BY business_id"""

LSH_BAND_KEYS = f"""WITH {_RANKS}
SELECT business_id, CAST(k // 2 AS INTEGER) AS band, list(v ORDER BY k) AS key FROM sig GROUP BY business_id, k // 2"""

_CANDIDATES = f"""{_RANKS},
bands AS (SELECT business_id, k // 2 AS band, list(v ORDER BY k) AS key FROM sig GROUP BY business_id, k // 2),
cand AS (SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS bands
         FROM bands a JOIN bands b ON a.band = b.band AND a.key = b.key AND a.business_id < b.business_id
         GROUP BY 1, 2)"""

LSH_CANDIDATE_PAIRS = f"""WITH {_CANDIDATES}
SELECT business_id_1, business_id_2, CAST(bands AS INTEGER) AS bands FROM cand"""

_JACCARD = """
sizes AS (SELECT business_id, count(*) AS n FROM r GROUP BY 1),
inter AS (SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS i
          FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2)"""

CANDIDATE_JACCARD = f"""WITH {_CANDIDATES}, {_JACCARD}
SELECT c.business_id_1, c.business_id_2, coalesce(i, 0) AS intersection,
       s1.n + s2.n - coalesce(i, 0) AS union_size, coalesce(i, 0) / (s1.n + s2.n - coalesce(i, 0)) AS similarity
FROM cand c LEFT JOIN inter USING (business_id_1, business_id_2)
JOIN sizes s1 ON s1.business_id = c.business_id_1 JOIN sizes s2 ON s2.business_id = c.business_id_2"""

SIMILAR_BUSINESS_PAIRS_PARITY = f"""WITH {_CANDIDATES}, {_JACCARD}
SELECT c.business_id_1, c.business_id_2, i / (s1.n + s2.n - i) AS similarity
FROM cand c JOIN inter USING (business_id_1, business_id_2)
JOIN sizes s1 ON s1.business_id = c.business_id_1 JOIN sizes s2 ON s2.business_id = c.business_id_2
WHERE i / (s1.n + s2.n - i) >= 0.5"""

SIMILAR_BUSINESS_PAIRS_EXACT = f"""WITH r AS (SELECT DISTINCT business_id, user_id FROM ratings), {_JACCARD}
SELECT business_id_1, business_id_2, i / (s1.n + s2.n - i) AS similarity
FROM inter JOIN sizes s1 ON s1.business_id = business_id_1 JOIN sizes s2 ON s2.business_id = business_id_2
WHERE i / (s1.n + s2.n - i) >= 0.5"""
