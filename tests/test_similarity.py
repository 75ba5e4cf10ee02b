"""Similar-business jobs: rank-family parity against SQL; hashed search against the exact answer."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, run_duckdb
from starling.plans import similarity_jobs, similarity_sql

CASES = [
    (similarity_jobs.minhash_signatures, similarity_sql.MINHASH_SIGNATURES),
    (similarity_jobs.lsh_band_keys, similarity_sql.LSH_BAND_KEYS),
    (similarity_jobs.lsh_candidate_pairs, similarity_sql.LSH_CANDIDATE_PAIRS),
    (similarity_jobs.candidate_jaccard, similarity_sql.CANDIDATE_JACCARD),
    (similarity_jobs.similar_business_pairs_parity, similarity_sql.SIMILAR_BUSINESS_PAIRS_PARITY),
    (similarity_jobs.similar_business_pairs_exact, similarity_sql.SIMILAR_BUSINESS_PAIRS_EXACT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), run_duckdb(sql, sf001))


def test_hashed_pairs_are_exact_and_nearly_complete(spark, sf001):
    found = similarity_jobs.similar_business_pairs(spark, sf001)
    exact = similarity_jobs.similar_business_pairs_exact(spark, sf001)
    keys = ["business_id_1", "business_id_2"]
    assert found.join(exact, keys, "left_anti").count() == 0
    assert found.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0
    n_exact = exact.count()
    assert n_exact > 0
    assert found.count() >= 0.99 * n_exact
    strong = exact.filter(F.col("similarity") >= 0.8)
    assert strong.join(found, keys, "left_anti").count() <= 0.001 * max(strong.count(), 1)


def test_hashed_pairs_ignore_row_order(spark, sf001):
    from starling.operators import minhash
    from starling.sources import read_ratings
    ratings = read_ratings(spark, sf001)
    shuffled = ratings.repartition(7, "stars").unionByName(ratings.limit(100))
    a_raters, b_raters = minhash.distinct_raters(ratings), minhash.distinct_raters(shuffled)
    a = minhash.similar_pairs_hashed(a_raters, minhash.universal_family_signatures(ratings))
    b = minhash.similar_pairs_hashed(b_raters, minhash.universal_family_signatures(shuffled))
    assert sorted(a.collect()) == sorted(b.collect())


def test_recall_counts_the_reported_pairs(spark, sf001):
    low, high = similarity_jobs.similar_business_pairs_recall(spark, sf001).orderBy("threshold").collect()
    exact = similarity_jobs.similar_business_pairs_exact(spark, sf001)
    assert (low["threshold"], low["exact_pairs"]) == (0.5, exact.count())
    assert (high["threshold"], high["exact_pairs"]) == (0.8, exact.filter("similarity >= 0.8").count())
    assert low["found_pairs"] == similarity_jobs.similar_business_pairs(spark, sf001).count()
    assert low["recall"] == low["found_pairs"] / low["exact_pairs"] >= 0.99
