"""Profile, category and feature-row jobs, and training-time feature augmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import two_digit_year
from starling.operators import cf
from starling.operators.features import (content_vector, feature_dropout as dropout_blocks, interaction_products,
                                         multiplicative_noise, additive_noise, polynomial_values, standardize,
                                         with_profiles)
from starling.operators.profiles import (business_profiles, category_flags_by_substring, category_flags_by_token,
                                         known_ids, top_category_text, user_profiles)
from starling.operators.tips import delete_newlines, last_per_pair as last_text_per_pair, with_known_ids
from starling.plans.common import load_scoring, load_training, materialise, training_table
from starling.sources import read_holdout, read_ratings, read_reviewers, read_reviews, read_tips, read_venues


def known_user_profiles(spark: SparkSession, data_dir: str, reviewers: DataFrame) -> DataFrame:
    """Nine numeric values of each profile in ``reviewers`` whose user is in a training or scoring pair."""
    users = known_ids(read_ratings(spark, data_dir), read_holdout(spark, data_dir), "user_id")
    return user_profiles(reviewers).join(users, "user_id", "left_semi")


def reviewer_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine numeric user profile values for users seen in training or scoring pairs."""
    return known_user_profiles(spark, data_dir, read_reviewers(spark, data_dir))


def venue_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five numeric business profile values for businesses seen in training or scoring pairs."""
    businesses = known_ids(read_ratings(spark, data_dir), read_holdout(spark, data_dir), "business_id")
    return (business_profiles(read_venues(spark, data_dir)).join(businesses, "business_id", "left_semi")
            .drop("categories"))


def venue_category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_venues(spark, data_dir).select("business_id", top_category_text("categories").alias("top_categories"))


def category_flags_token(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_venues(spark, data_dir).select("business_id", category_flags_by_token("categories").alias("flags"))


def category_flags_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_venues(spark, data_dir).select("business_id", category_flags_by_substring("categories").alias("flags"))


def labelled_pairs(train: DataFrame, scoring: DataFrame) -> DataFrame:
    """``user_id, business_id, role, label``: training pairs and scoring pairs."""
    return (train.select("user_id", "business_id", F.lit("train").alias("role"), F.col("stars").alias("label"))
            .unionByName(scoring.select("user_id", "business_id", F.lit("score").alias("role"), "label")))


def _profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return user_profiles(read_reviewers(spark, data_dir)), business_profiles(read_venues(spark, data_dir))


def content_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32-wide profile row with label for every training pair and pair to score."""
    users, businesses = _profiles(spark, data_dir)
    rows = labelled_pairs(load_training(spark, data_dir), load_scoring(spark, data_dir))
    return with_profiles(rows, users, businesses).select(
        "user_id", "business_id", "role", "label", content_vector().alias("features"))


def cf_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33-wide row: the profile row plus the clean, unclamped item-CF value of the pair."""
    users, businesses = _profiles(spark, data_dir)
    train = training_table(spark, data_dir)
    rows = labelled_pairs(train, load_scoring(spark, data_dir))
    scores = cf.item_cf(train, rows.select("user_id", "business_id").distinct())
    # Scores come first: the rows are still narrow then.
    return (with_profiles(rows.join(scores, ["user_id", "business_id"], "left"), users, businesses)
            .select("user_id", "business_id", "role", "label",
                    F.concat(content_vector(), F.array(F.col("prediction"))).alias("features")))


def interaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen pairwise products of six profile values for every pair to score."""
    users, businesses = _profiles(spark, data_dir)
    pairs = load_scoring(spark, data_dir).select("user_id", "business_id")
    return with_profiles(pairs, users, businesses).select(
        "user_id", "business_id", F.array(*interaction_products()).alias("products"))


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two expansion with constant of six profile values for every pair to score."""
    users, businesses = _profiles(spark, data_dir)
    pairs = load_scoring(spark, data_dir).select("user_id", "business_id")
    cols = ["u_average_stars", "u_review_count", "u_fans", "b_stars", "b_review_count", "b_is_open"]
    return with_profiles(pairs, users, businesses).select("user_id", "business_id",
                                                          polynomial_values(cols).alias("values"))


STANDARDIZED = ["u_average_stars", "u_review_count", "u_useful", "u_funny", "u_cool", "u_fans",
                "b_stars", "b_review_count", "b_latitude", "b_longitude"]


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of ten profile values; statistics from the training rows only."""
    users, businesses = _profiles(spark, data_dir)
    rows = labelled_pairs(load_training(spark, data_dir), load_scoring(spark, data_dir))
    wide = materialise(with_profiles(rows, users, businesses).select("user_id", "business_id", "role", *STANDARDIZED))
    out = standardize(wide, STANDARDIZED, wide.filter(F.col("role") == "train"))
    return out.select("user_id", "business_id", "role", "values")


DROPOUT_COLUMNS = [
    ("u_average_stars", "average_stars"), ("u_review_count", "user_review_count"), ("u_useful", "useful"),
    ("u_funny", "funny"), ("u_cool", "cool"), ("u_fans", "fans"), ("b_stars", "stars"),
    ("b_review_count", "business_review_count"), ("b_is_open", "is_open"), ("b_latitude", "latitude"),
    ("b_longitude", "longitude"),
]


def feature_dropout(spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 11) -> DataFrame:
    """Training rows whose user block and business block are blanked at random with ``rate``."""
    users, businesses = _profiles(spark, data_dir)
    train = load_training(spark, data_dir).select("user_id", "business_id")
    wide = with_profiles(train, users, businesses).select(
        "user_id", "business_id", *[F.col(src).alias(dst) for src, dst in DROPOUT_COLUMNS])
    blocks = {"user": ["average_stars", "user_review_count", "useful", "funny", "cool", "fans"],
              "business": ["stars", "business_review_count", "is_open", "latitude", "longitude"]}
    out = dropout_blocks(wide, blocks, rate, seed, ["user_id", "business_id"])
    return out.select("user_id", "business_id", "user_dropped", "business_dropped",
                      *[dst for _, dst in DROPOUT_COLUMNS])


def clean_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training pair: means, the two profile star values and the clean item-CF value."""
    train = training_table(spark, data_dir)
    users, businesses = _profiles(spark, data_dir)
    um = train.groupBy("user_id").agg(F.avg("stars").alias("user_mean"))
    bm = train.groupBy("business_id").agg(F.avg("stars").alias("business_mean"))
    scores = cf.item_cf(train, train.select("user_id", "business_id"))
    by_user = um.join(users.select("user_id", F.col("average_stars").alias("avg_stars")), "user_id", "left")
    by_business = bm.join(businesses.select("business_id", F.col("stars").alias("venue_stars")), "business_id", "left")
    # There is a score for every training pair, so pairs are dealt out twice only: by user and by business.
    return (scores.withColumnRenamed("prediction", "cf").join(by_user, "user_id").join(by_business, "business_id")
            .select("user_id", "business_id", "user_mean", "business_mean", "avg_stars", "venue_stars", "cf"))


def noisy_training_features(spark: SparkSession, data_dir: str, epochs: int = 8, seed: int = 5) -> DataFrame:
    """Training rows per epoch with clamped Gaussian noise on means, profile stars and CF."""
    clean = materialise(clean_training_columns(spark, data_dir))
    keys = ["user_id", "business_id"]
    rows = clean.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))))
    sigmas = {"user_mean": 1.75, "business_mean": 1.75, "avg_stars": 0.033, "venue_stars": 0.033, "cf": 1.75}
    return rows.select("user_id", "business_id", "epoch",
                       *[additive_noise(c, s, seed, F.col("epoch"), keys).alias(c) for c, s in sigmas.items()])


def multiplicative_cf_noise(spark: SparkSession, data_dir: str, sigma: float = 0.33, seed: int = 3) -> DataFrame:
    """Training item-CF value times (1 + N(0, sigma)), unclamped."""
    train = training_table(spark, data_dir)
    scores = cf.item_cf(train, train.select("user_id", "business_id")).withColumnRenamed("prediction", "cf")
    return scores.select("user_id", "business_id", "cf",
                         multiplicative_noise("cf", sigma, seed, ["user_id", "business_id"]).alias("noisy_cf"))


def clean_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips with line feeds deleted from their text (read with the declared schema)."""
    return delete_newlines(read_tips(spark, data_dir)).select("user_id", "business_id", "text", "date")


def known_pair_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips whose user and business each occur in training or scoring pairs."""
    return with_known_ids(read_tips(spark, data_dir), read_ratings(spark, data_dir), read_holdout(spark, data_dir))


def last_tip_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tip per pair: the greatest date, ties to the greatest text."""
    return last_text_per_pair(read_tips(spark, data_dir))


def tip_pair_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit year of the last tip of each pair whose ids are known."""
    tips = with_known_ids(read_tips(spark, data_dir), read_ratings(spark, data_dir), read_holdout(spark, data_dir))
    return last_text_per_pair(tips).select("user_id", "business_id", two_digit_year("date").alias("tip_year"))


def review_mean_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean two-digit review year per user and per business over distinct reviews."""
    reviews = (read_reviews(spark, data_dir).dropDuplicates(["review_id"])
               .select("user_id", "business_id", two_digit_year("date").alias("year"))
               .filter(F.col("year").isNotNull()))

    def per(kind: str, col: str) -> DataFrame:
        return (reviews.groupBy(col).agg(F.count(F.lit(1)).alias("n"), F.avg("year").alias("mean_year"))
                .select(F.lit(kind).alias("kind"), F.col(col).alias("id"), "n", "mean_year"))
    return per("user", "user_id").unionByName(per("business", "business_id"))

