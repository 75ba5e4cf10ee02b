"""Jobs over the rating tables: loading, means, lists, maps, sets, samples and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators import ids
from starling.operators.ratings import (bernoulli_sample, mean_ratings, rater_sets, rating_lists, rating_maps,
                                        split_usable, latest_per_pair)
from starling.plans.common import load_scoring, load_training, write_table
from starling.sources import read_holdout, read_ratings

RATING = ("user_id", "business_id", "stars", "rated_at")


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ratings, write unusable rows with a reason to a quarantine table, and write
    the deduplicated training table (one rating per pair); returns the stored training table."""
    usable, bad = split_usable(read_ratings(spark, data_dir))
    write_table(spark, bad, "ratings-quarantine")
    return write_table(spark, latest_per_pair(usable), "training-ratings")


def scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs to score with their agreed label and number of copies."""
    return load_scoring(spark, data_dir)


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_ratings(load_training(spark, data_dir), "user_id")


def business_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_ratings(load_training(spark, data_dir), "business_id")


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_lists(read_ratings(spark, data_dir), "user_id", "business_id")


def business_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_lists(read_ratings(spark, data_dir), "business_id", "user_id")


def business_rating_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_maps(read_ratings(spark, data_dir), "business_id", "user_id")


def business_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return rater_sets(read_ratings(spark, data_dir), "business_id", "user_id")


def sampled_ratings(spark: SparkSession, data_dir: str, fraction: float = 0.00025, seed: int = 7) -> DataFrame:
    """Bernoulli sample keyed on each row's values, so it repeats however the rows are stored.

    Identical rows are numbered, so that each of them has a draw of its own.
    """
    ratings = read_ratings(spark, data_dir).select(*RATING)
    rows = ratings.withColumn("_copy", F.row_number().over(Window.partitionBy(*RATING).orderBy(F.lit(0))))
    return bernoulli_sample(rows, fraction, seed, [*RATING, "_copy"]).drop("_copy")


def decoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings stored with integer codes and their id dictionary, read back with the string ids."""
    ratings = read_ratings(spark, data_dir)
    dictionary = write_table(spark, ids.id_dictionary(ratings, read_holdout(spark, data_dir)), "id-dictionary")
    coded = ids.encode_ids(ratings, dictionary).select("user_idx", "business_idx", "stars", "rated_at")
    coded = write_table(spark, coded, "coded-ratings")
    return ids.decode_ids(coded, dictionary).select("user_idx", "business_idx", "user_id", "business_id", "stars", "rated_at")


def id_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.id_universe(read_ratings(spark, data_dir), read_holdout(spark, data_dir))


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.id_dictionary(read_ratings(spark, data_dir), read_holdout(spark, data_dir))


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_ratings(spark, data_dir)
    dictionary = ids.id_dictionary(ratings, read_holdout(spark, data_dir))
    return ids.encode_ids(ratings, dictionary).select("user_idx", "business_idx", "stars", "rated_at")
