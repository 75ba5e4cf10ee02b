"""Similar businesses by rater sets: MinHash signatures, LSH bands, candidates and exact Jaccard.

Two hash families are offered.  ``rank`` numbers the distinct users 0..m-1 in id order and
uses h_k(idx) = (idx * k) mod m, for results identical to that classic formulation (value 0 is
always 0, and a business rated by the first user gets an all-zero signature).  ``universal``
(the default) uses h_k(x) = (a_k * x + b_k) mod p over a 31-bit hash x of the user id, needs no
dictionary and has no degenerate values.

Candidate verification is exact, so no false positives are reported.  Pairs are only compared
when their set sizes allow Jaccard >= threshold (min/max size >= threshold), which loses nothing.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.blocks import pair_sums
from starling.operators.ids import dense_rank_ids
from starling.operators.tiles import join_in_tiles, parts

N_HASHES = 80
N_BANDS = 40
THRESHOLD = 0.5
MERSENNE_31 = 2 ** 31 - 1


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """Distinct (business_id, user_id) pairs: the rater sets, ignoring stars and repeats."""
    return ratings.select("business_id", "user_id").distinct()


def rank_family_signatures(raters: DataFrame, n_hash: int = N_HASHES) -> DataFrame:
    """``business_id, signature`` with value k = min over raters of (idx * k) mod m.

    ``raters`` has ``business_id, user_id`` rows; repeats do not change a minimum.
    """
    pairs = raters.select("business_id", "user_id")
    ranks = dense_rank_ids(pairs.select(F.col("user_id").alias("id")), "id")
    m = ranks.count()
    coded = pairs.join(ranks.withColumnRenamed("id", "user_id"), "user_id")
    mins = [F.min(F.pmod(F.col("idx") * F.lit(k), F.lit(m))).alias(f"h{k}") for k in range(n_hash)]
    return (coded.groupBy("business_id").agg(*mins)
            .select("business_id", F.array(*[F.col(f"h{k}") for k in range(n_hash)]).alias("signature")))


def universal_family_signatures(raters: DataFrame, n_hash: int = N_HASHES, seed: int = 17) -> DataFrame:
    """``business_id, signature`` with value k = min over raters of (a_k * x + b_k) mod p.

    ``raters`` has ``business_id, user_id`` rows; repeats do not change a minimum.
    """
    rng = random.Random(seed)
    coefficients = [(rng.randrange(1, MERSENNE_31), rng.randrange(0, MERSENNE_31)) for _ in range(n_hash)]
    pairs = raters.select("business_id", "user_id").withColumn("x", F.pmod(F.xxhash64("user_id"), F.lit(MERSENNE_31)))
    mins = [F.min(F.pmod(F.col("x") * F.lit(a) + F.lit(b), F.lit(MERSENNE_31))).alias(f"h{k}")
            for k, (a, b) in enumerate(coefficients)]
    return (pairs.groupBy("business_id").agg(*mins)
            .select("business_id", F.array(*[F.col(f"h{k}") for k in range(n_hash)]).alias("signature")))


def band_keys(signatures: DataFrame, n_band: int = N_BANDS, rows_per_band: int = 2) -> DataFrame:
    """``business_id, band, key``: band b holds signature values b*r .. b*r + r - 1."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(n_band - 1)),
                        lambda b: F.slice(F.col("signature"), b * rows_per_band + 1, rows_per_band))
    return (signatures.select("business_id", F.posexplode(bands).alias("band", "key"))
            .select("business_id", F.col("band").cast("int"), "key"))


def _numbered(members: DataFrame, number: int) -> DataFrame:
    """``members`` as one side of pairs: its business and rater columns get the side's number."""
    return members.withColumnsRenamed({c: f"{c}_{number}" for c in ("business_id", "n_raters")})


def candidate_pairs(bands: DataFrame, sizes: DataFrame | None = None, threshold: float | None = None) -> DataFrame:
    """``business_id_1 < business_id_2, bands``: pairs sharing a band key in some band.

    With ``sizes`` (business_id, n_raters) and a ``threshold`` the pairs whose size ratio
    rules out Jaccard >= threshold are dropped inside the join.
    """
    # Most buckets hold one business, so counting them first leaves few rows for the join.
    buckets = bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
    shared = bands.join(buckets, ["band", "key"]).withColumn("parts", parts(F.col("members"))).drop("members")
    cond = F.col("business_id_1") < F.col("business_id_2")
    if sizes is not None and threshold is not None:
        shared = shared.join(sizes.select("business_id", "n_raters"), "business_id")
        cond &= F.least("n_raters_1", "n_raters_2") >= F.lit(float(threshold)) * F.greatest("n_raters_1", "n_raters_2")
    joined = join_in_tiles(_numbered(shared, 1), _numbered(shared, 2), ["band", "key"], ("business_id_1", "business_id_2")).filter(cond)
    return joined.groupBy("business_id_1", "business_id_2").agg(F.count(F.lit(1)).cast("int").alias("bands"))


def exact_jaccard(pairs: DataFrame, raters: DataFrame) -> DataFrame:
    """Add ``intersection, union_size, similarity`` to (business_id_1, business_id_2) pairs.

    ``raters`` holds distinct ``business_id, user_id`` pairs (see :func:`distinct_raters`).
    The intersection is counted by expanding each pair along its smaller rater set and probing
    the other set, so the cost per pair is the smaller set's size.
    """
    sizes = raters.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    p = (pairs.select("business_id_1", "business_id_2")
         .join(sizes.select(F.col("business_id").alias("business_id_1"), F.col("n").alias("n1")), "business_id_1")
         .join(sizes.select(F.col("business_id").alias("business_id_2"), F.col("n").alias("n2")), "business_id_2"))
    small_first = F.col("n1") <= F.col("n2")
    oriented = p.select("business_id_1", "business_id_2", "n1", "n2",
                        F.when(small_first, F.col("business_id_1")).otherwise(F.col("business_id_2")).alias("s"),
                        F.when(small_first, F.col("business_id_2")).otherwise(F.col("business_id_1")).alias("l"))
    expanded = oriented.join(raters.select(F.col("business_id").alias("s"), "user_id"), "s")
    shared = expanded.join(raters.select(F.col("business_id").alias("l"), "user_id"), ["l", "user_id"], "left_semi")
    inter = shared.groupBy("business_id_1", "business_id_2").agg(F.count(F.lit(1)).alias("intersection"))
    return (p.join(inter, ["business_id_1", "business_id_2"], "left")
            .select("business_id_1", "business_id_2",
                    F.coalesce("intersection", F.lit(0)).cast("long").alias("intersection"),
                    (F.col("n1") + F.col("n2") - F.coalesce("intersection", F.lit(0))).cast("long").alias("union_size"))
            .withColumn("similarity", F.col("intersection") / F.col("union_size")))


def similar_pairs_hashed(raters: DataFrame, signatures: DataFrame, threshold: float = THRESHOLD,
                         n_band: int = N_BANDS, n_hash: int = N_HASHES, size_filter: bool = True) -> DataFrame:
    """Banded-LSH candidates verified by exact Jaccard, kept when similarity >= threshold.

    ``raters`` holds distinct ``business_id, user_id`` pairs (see :func:`distinct_raters`).
    """
    check_threshold(threshold)
    bands = band_keys(signatures, n_band, n_hash // n_band)
    sizes = raters.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_raters"))
    cands = candidate_pairs(bands, sizes if size_filter else None, threshold if size_filter else None)
    verified = exact_jaccard(cands, raters)
    return (verified.filter(F.col("similarity") >= F.lit(float(threshold)))
            .select("business_id_1", "business_id_2", "similarity"))


def check_threshold(threshold: float) -> None:
    """Below 1/3 the bands miss more than 1% of the pairs, and a pair can share a single rater."""
    if not 1 / 3 < threshold <= 1:
        raise ValueError(f"the similarity threshold must be above 1/3 and at most 1, not {threshold}")


def similar_pairs_exact(raters: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every business pair with Jaccard >= threshold (above 1/3), found without hashing.

    Common raters of all pairs are counted in blocks, which know the sizes of both rater sets; only
    similar pairs leave them.  ``raters`` holds distinct ``business_id, user_id`` pairs (see
    :func:`distinct_raters`).
    """
    check_threshold(threshold)

    def jaccard(sums: np.ndarray) -> np.ndarray:
        n, sizes_1, sizes_2 = sums[:3]  # a pair's sizes are summed over its n common raters
        similarity = n / (sizes_1 / n + sizes_2 / n - n)
        return np.where(similarity >= threshold, similarity, np.nan)

    pairs = pair_sums(raters, "business_id", "user_id", None, jaccard)
    return pairs.select(F.col("e1").alias("business_id_1"), F.col("e2").alias("business_id_2"), F.col("measure").alias("similarity"))
