"""Rating tables: validation, one rating per pair, means, lists, maps and samples.

All reductions are hash aggregates with map-side partial aggregation, so a hot business
(a tenth or more of all rows) is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions import keyed_uniform

VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def quarantine_reason(stars_valid: list[float] = VALID_STARS) -> Column:
    """NULL for a usable rating row, else the first reason it is unusable."""
    return (F.when(F.col("user_id").isNull(), F.lit("null user_id"))
            .when(F.col("business_id").isNull(), F.lit("null business_id"))
            .when(F.col("stars").isNull(), F.lit("null stars"))
            .when(F.col("rated_at").isNull(), F.lit("null rated_at"))
            .when(~F.col("stars").isin(*stars_valid), F.lit("stars outside 1..5")))


def split_usable(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (usable rows, unusable rows with a ``reason`` column)."""
    tagged = ratings.withColumn("reason", quarantine_reason())
    usable = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return usable, bad


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, business_id): the latest ``rated_at``, ties to the larger stars.

    ``max(struct(rated_at, stars))`` orders lexicographically, which is exactly that rule, and
    is a partial aggregate, so re-ratings are reduced before the shuffle.
    """
    best = F.max(F.struct("rated_at", "stars")).alias("_best")
    return (ratings.groupBy("user_id", "business_id").agg(best)
            .select("user_id", "business_id", F.col("_best.stars").alias("stars"),
                    F.col("_best.rated_at").alias("rated_at")))


def training_ratings(ratings: DataFrame) -> DataFrame:
    """Usable ratings reduced to one per pair; the model and CF training table."""
    usable, _ = split_usable(ratings)
    return latest_per_pair(usable)


def scoring_pairs(holdout: DataFrame) -> DataFrame:
    """One row per distinct holdout pair with ``label`` and ``copies``.

    label is the pair's stars when all its non-null copies agree, else NULL.
    """
    return (holdout.groupBy("user_id", "business_id")
            .agg(F.min("stars").alias("_lo"), F.max("stars").alias("_hi"), F.count(F.lit(1)).alias("copies"))
            .select("user_id", "business_id",
                    F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("label"), "copies"))


def mean_ratings(train: DataFrame, key: str) -> DataFrame:
    """``key, n, mean_stars`` over the training rows."""
    return train.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"))


def rating_lists(ratings: DataFrame, key: str, other: str) -> DataFrame:
    """Per ``key``, every (other, stars) of its rows sorted by other then stars, repeats kept."""
    return (ratings.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(other, "stars"))).alias("ratings")))


def rating_maps(ratings: DataFrame, key: str, other: str) -> DataFrame:
    """Per ``key``, map other -> stars, a later rating of the same pair replacing an earlier one."""
    latest = latest_per_pair(ratings)
    return (latest.groupBy(key)
            .agg(F.map_from_entries(F.collect_list(F.struct(other, "stars"))).alias("raters")))


def rater_sets(ratings: DataFrame, key: str = "business_id", member: str = "user_id") -> DataFrame:
    """Per ``key``, the sorted distinct ``member`` values and their number."""
    distinct_pairs = ratings.select(key, member).distinct()
    return (distinct_pairs.groupBy(key)
            .agg(F.sort_array(F.collect_list(member)).alias("raters"), F.count(F.lit(1)).alias("n_raters")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of (seed, key_cols); with keys that identify the stored row (file and
    row index) the sample repeats for any partitioning and any retry of a task.
    """
    return df.filter(keyed_uniform(seed, "sample", *key_cols) < F.lit(float(fraction)))
