"""Similar-business jobs: signatures, bands, candidates, verified pairs and the exact answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import broadcast_if_small, written
from starling.operators import minhash
from starling.operators.groups import connected_groups
from starling.operators.ratings import latest_per_pair
from starling.plans.common import materialise, write_table
from starling.session import output_path
from starling.sources import read_ratings, read_similar_pairs, write_similar_pairs


MOST_RENAMED = 500_000  # businesses in a broadcast table


def rater_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (business_id, user_id) pairs of the ratings, materialised once.

    Signatures, set sizes and the exact verification all read this table, so the ratings are
    scanned and deduplicated a single time per job.
    """
    return written(minhash.distinct_raters(read_ratings(spark, data_dir)), "rater-pairs")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """80-value rank-family MinHash signature per business."""
    return minhash.rank_family_signatures(read_ratings(spark, data_dir))


def lsh_band_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 bands of two consecutive signature values per business."""
    return minhash.band_keys(minhash.rank_family_signatures(read_ratings(spark, data_dir)))


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs sharing a band key in at least one band, with the number of agreeing bands."""
    return minhash.candidate_pairs(lsh_band_keys(spark, data_dir))


def candidate_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Jaccard of every rank-family candidate pair, before the threshold."""
    raters = rater_pairs(spark, data_dir)
    cands = materialise(minhash.candidate_pairs(minhash.band_keys(minhash.rank_family_signatures(raters))))
    return minhash.exact_jaccard(cands, raters)


def similar_business_pairs_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank-family job: 80 hashes, 40 bands of 2, exact Jaccard >= 0.5, written sorted."""
    raters = rater_pairs(spark, data_dir)
    sigs = materialise(minhash.rank_family_signatures(raters))
    pairs = minhash.similar_pairs_hashed(raters, sigs, size_filter=False)
    path = output_path(spark, "similar-pairs-parity")
    write_similar_pairs(pairs, path)
    return read_similar_pairs(spark, path)


def similar_business_pairs(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Universal-family MinHash + banded LSH, exact verification, Jaccard >= 0.5, written sorted."""
    raters = rater_pairs(spark, data_dir)
    sigs = materialise(minhash.universal_family_signatures(raters, seed=seed))
    pairs = minhash.similar_pairs_hashed(raters, sigs)
    path = output_path(spark, "similar-pairs")
    write_similar_pairs(pairs, path)
    return read_similar_pairs(spark, path)


def similar_business_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with exact Jaccard >= 0.5, found without hashing."""
    return minhash.similar_pairs_exact(rater_pairs(spark, data_dir))


def similar_business_pairs_recall(spark: SparkSession, data_dir: str, seed: int = 17,
                                  thresholds: tuple[float, ...] = (0.5, 0.8)) -> DataFrame:
    """How many of the truly similar pairs the hashed search reports, at each of ``thresholds``."""
    raters = rater_pairs(spark, data_dir)
    sigs = materialise(minhash.universal_family_signatures(raters, seed=seed))
    reported = minhash.similar_pairs_hashed(raters, sigs).select("business_id_1", "business_id_2", F.lit(True).alias("found"))
    pairs = minhash.similar_pairs_exact(raters).join(reported, ["business_id_1", "business_id_2"], "left")
    levels = [F.struct(F.lit(t).alias("threshold"), F.count_if(F.col("similarity") >= t).alias("exact_pairs"),
                       F.count_if((F.col("similarity") >= t) & F.col("found")).alias("found_pairs")) for t in thresholds]
    return (pairs.agg(F.array(*levels).alias("levels")).select(F.inline("levels"))
            .withColumn("recall", F.try_divide("found_pairs", "exact_pairs")))


def listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``business_id, group_id`` for every rated business, written as a table.

    Businesses that share at least half of their raters are listings of the same one, directly or
    over others; a group is named after its smallest id.
    """
    raters = rater_pairs(spark, data_dir)
    links = minhash.similar_pairs_exact(raters).select(F.col("business_id_1").alias("a"), F.col("business_id_2").alias("b"))
    roots = connected_groups(links, materialise).withColumnRenamed("member", "business_id")
    groups = raters.select("business_id").distinct().join(roots, "business_id", "left")
    return write_table(spark, groups.select("business_id", F.coalesce("root", "business_id").alias("group_id")), "listing-groups")


def merged_listing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating for all listings of a business together: each rater counts once, with their latest stars."""
    groups = listing_groups(spark, data_dir)
    # Most businesses are groups of their own: only ratings of the others get another id.
    renamed = broadcast_if_small(groups.filter("business_id <> group_id"), MOST_RENAMED)
    ratings = read_ratings(spark, data_dir).join(renamed, "business_id", "left")
    latest = latest_per_pair(ratings.withColumn("business_id", F.coalesce("group_id", "business_id")).drop("group_id"))
    merged = latest.groupBy(F.col("business_id").alias("group_id")).agg(F.count("*").alias("raters"), F.avg("stars").alias("mean_stars"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("businesses"))
    return sizes.join(merged, "group_id").select("group_id", "businesses", "raters", "mean_stars")
