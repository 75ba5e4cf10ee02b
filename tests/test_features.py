"""Profile, category, feature-row and tip jobs against SQL; noise and dropout by their laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, run_duckdb
from starling.operators.impute import impute
from starling.plans import feature_jobs, feature_sql

CASES = [
    (feature_jobs.reviewer_profile_features, feature_sql.REVIEWER_PROFILE_FEATURES),
    (feature_jobs.venue_profile_features, feature_sql.VENUE_PROFILE_FEATURES),
    (feature_jobs.venue_category_tokens, feature_sql.VENUE_CATEGORY_TOKENS),
    (feature_jobs.category_flags_token, feature_sql.CATEGORY_FLAGS_TOKEN),
    (feature_jobs.category_flags_substring, feature_sql.CATEGORY_FLAGS_SUBSTRING),
    (feature_jobs.content_feature_rows, feature_sql.CONTENT_FEATURE_ROWS),
    (feature_jobs.cf_feature_rows, feature_sql.CF_FEATURE_ROWS),
    (feature_jobs.interaction_terms, feature_sql.INTERACTION_TERMS),
    (feature_jobs.polynomial_features, feature_sql.POLYNOMIAL_FEATURES),
    (feature_jobs.standardized_features, feature_sql.STANDARDIZED_FEATURES),
    (feature_jobs.clean_tips, feature_sql.CLEAN_TIPS),
    (feature_jobs.known_pair_tips, feature_sql.KNOWN_PAIR_TIPS),
    (feature_jobs.last_tip_per_pair, feature_sql.LAST_TIP_PER_PAIR),
    (feature_jobs.tip_pair_years, feature_sql.TIP_PAIR_YEARS),
    (feature_jobs.review_mean_years, feature_sql.REVIEW_MEAN_YEARS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), run_duckdb(sql, sf001))


def test_category_match_modes_disagree_as_documented(spark):
    # Category strings made up for the test.
    from starling.operators.profiles import category_flags_by_substring, category_flags_by_token, top_category_text
    rows = [("a", "Restaurants, Fast Food"), ("b", "Real Estate Agents, Home Services"), ("c", None),
            ("d", "restaurants, food"), ("e", "Food,Shopping")]
    df = spark.createDataFrame(rows, "business_id string, categories string")
    out = {r.business_id: r for r in df.select(
        "business_id", top_category_text().alias("t"), category_flags_by_token().alias("tok"),
        category_flags_by_substring().alias("sub")).collect()}
    assert out["a"].t == "Restaurants" and out["c"].t == " " and out["d"].t == "" and out["e"].t == ""
    assert sum(out["a"].tok) == 1 and sum(out["a"].sub) == 2
    assert out["c"].tok == [0] * 22 and out["c"].sub == [-1] * 22
    assert sum(out["b"].tok) == 1 and sum(out["b"].sub) == 2


def test_noisy_training_features_laws(spark, sf001):
    out = feature_jobs.noisy_training_features(spark, sf001, epochs=2, seed=5)
    again = feature_jobs.noisy_training_features(spark, sf001, epochs=2, seed=5)
    a = out.orderBy("user_id", "business_id", "epoch").limit(50).collect()
    b = again.orderBy("user_id", "business_id", "epoch").limit(50).collect()
    assert a == b
    assert out.filter((F.col("user_mean") < 1) | (F.col("user_mean") > 5)).count() == 0
    clean = feature_jobs.clean_training_columns(spark, sf001)
    j = out.join(clean.select("user_id", "business_id", F.col("user_mean").alias("c")), ["user_id", "business_id"])
    s = j.filter((F.col("c") >= 2) & (F.col("c") <= 4)).agg(
        F.avg((F.col("user_mean") < F.col("c")).cast("double")).alias("below"),
        F.avg((F.abs(F.col("user_mean") - F.col("c")) < 1).cast("double")).alias("near"),
        F.count(F.lit(1)).alias("n")).first()
    tol = 5 * math.sqrt(0.25 / s.n)
    assert abs(s.below - 0.5) < tol and abs(s.near - 0.4323) < tol + 0.01


def test_multiplicative_noise_spread(spark, sf001):
    out = feature_jobs.multiplicative_cf_noise(spark, sf001)
    s = out.filter(F.col("cf") != 0).agg(F.avg(F.col("noisy_cf") / F.col("cf") - 1).alias("m"),
                                         F.stddev_pop(F.col("noisy_cf") / F.col("cf") - 1).alias("sd"),
                                         F.count(F.lit(1)).alias("n")).first()
    assert abs(s.m) < 4 * 0.33 / math.sqrt(s.n)
    assert abs(s.sd - 0.33) < 0.33 * 0.05


def test_feature_dropout_rate_and_repeatability(spark, sf001):
    out = feature_jobs.feature_dropout(spark, sf001, rate=0.2, seed=1)
    s = out.agg(F.avg(F.col("user_dropped").cast("double")).alias("u"),
                F.avg(F.col("business_dropped").cast("double")).alias("b"), F.count(F.lit(1)).alias("n")).first()
    tol = 5 * math.sqrt(0.2 * 0.8 / s.n)
    assert abs(s.u - 0.2) < tol and abs(s.b - 0.2) < tol
    assert out.filter(F.col("user_dropped") & F.col("average_stars").isNotNull()).count() == 0


def test_missing_values_follow_regressions_on_the_other_columns(spark):
    rng = np.random.default_rng(3)
    known = rng.normal(50, 20, (300, 4))
    known[:, 2] = 3 * known[:, 0] - known[:, 1] + 7 + rng.normal(0, 0.1, 300)
    values = np.where(rng.random(known.shape) < 0.1, np.nan, known)
    training = np.arange(300) < 240
    rows = [(i, *[None if np.isnan(v) else float(v) for v in row], None) for i, row in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, d double, never double")
    got = {r.id: r["values"] for r in impute(df, ["a", "b", "c", "d", "never"], F.col("id") < 240, rounds=4).collect()}

    filled = np.where(np.isnan(values), np.nanmean(values[training], 0), values)
    for _ in range(4):
        rows = np.column_stack([np.ones(300), filled])
        after = filled.copy()
        for i in range(4):
            others = np.delete(rows, i + 1, 1)
            use = training & ~np.isnan(values[:, i])
            fit = np.linalg.lstsq(others[use], filled[use, i], rcond=None)[0]
            after[:, i] = np.where(np.isnan(values[:, i]), others @ fit, values[:, i])
        filled = after
    for i in range(300):
        assert got[i] == pytest.approx([*filled[i], 0.0], abs=0.01)
    assert impute(df.limit(0), ["a", "b"], F.lit(True)).isEmpty()
