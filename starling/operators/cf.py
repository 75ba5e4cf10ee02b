"""Collaborative filtering: item-based and user-based predictions with cold-start fallbacks.

Item-based CF for user u and business i, with means over all training ratings:

    N = sum_j w(i,j) * (r(u,j) - mean(j)),   D = sum_j |w(i,j)|   over every j that u rated
    p = 3.75 if |N| < 1e-9 else mean(i) + N/D

Unknown ids fall back to mean(u), mean(i) or 3.75.  User-based CF is the transpose.

Weights and sums are worked out block by block, so neither all weights nor a row for every rating of
every pair's user is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import DEFAULT_WEIGHT, PRIOR_STARS
from starling.llm.common import broadcast_if_small, written
from starling.operators.blocks import weighted_deviations
from starling.operators.ids import dense_rank_ids
from starling.operators.pearson import pearson_weights, self_weights, symmetric

ZERO_TOLERANCE = 1e-9
BUSY = 2_000_000  # raters of a business from which on its pairs are joined
MOST_SENT = 500_000  # businesses up to which their means go to all tasks, so that no join deals out pairs or ratings by business


def item_weights(train: DataFrame, businesses: DataFrame | None = None) -> DataFrame:
    """``business_id_1 < business_id_2, co_raters, weight`` for pairs with non-zero covariance.

    ``businesses`` (a ``business_id`` column) restricts the table to pairs with a member in it.
    """
    w = pearson_weights(train, entity="business_id", group="user_id", left_entities=businesses)
    return w.select(F.col("e1").alias("business_id_1"), F.col("e2").alias("business_id_2"),
                    F.col("n").alias("co_raters"), "weight")


def user_weights(train: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``user_id_1 < user_id_2, co_rated, weight`` for pairs with non-zero covariance.

    ``users`` (a ``user_id`` column) restricts the table to pairs with a member in it.
    """
    w = pearson_weights(train, entity="user_id", group="business_id", left_entities=users)
    return w.select(F.col("e1").alias("user_id_1"), F.col("e2").alias("user_id_2"),
                    F.col("n").alias("co_rated"), "weight")


def _means(train: DataFrame):
    users = train.groupBy("user_id").agg(F.avg("stars").alias("mean_u"))
    businesses = train.groupBy("business_id").agg(F.avg("stars").alias("mean_i"))
    return users, businesses


def _sums_by_joins(train: DataFrame, known: DataFrame, weights: DataFrame | None, route: str) -> DataFrame:
    """``known`` (``user_id, business_id, mean_i``) with N and D as ``num, den``.

    Each pair takes the cheaper of two exact routes, so neither a very active user nor a business
    with many stored neighbours is expanded for all of its pairs:

    * history: expand the pair along the user's ratings and look up w(i, j) (0.5 if absent);
    * neighbours: start from the user's totals with the default weight, 0.5 * sum(d) and
      0.5 * count, then correct by (w - 0.5) for the stored neighbours j of i that the user
      rated, and by (self weight - 0.5) when the user rated i itself.
    """
    if weights is None:
        # Only weights w(i, j) with i a requested business are ever looked up.
        weights = item_weights(train, businesses=known.select("business_id"))
    businesses = train.groupBy("business_id").agg(F.avg("stars").alias("mean_i"))
    selfw = self_weights(train, "business_id")
    dev = (train.join(businesses, "business_id")
           .select("user_id", F.col("business_id").alias("j"), (F.col("stars") - F.col("mean_i")).alias("d")))
    sym = symmetric(weights.select(F.col("business_id_1").alias("e1"), F.col("business_id_2").alias("e2"), "weight"))
    degree = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_deg"))
    fanout = sym.groupBy(F.col("a").alias("business_id")).agg(F.count(F.lit(1)).alias("_nbrs"))
    routed = (known.join(degree, "user_id").join(fanout, "business_id", "left")
              .withColumn("_by_history", F.col("_deg") <= F.coalesce(F.col("_nbrs"), F.lit(0))))
    if route != "cheaper":
        routed = routed.withColumn("_by_history", F.lit(route == "history"))

    by_history = routed.filter(F.col("_by_history")).select("user_id", "business_id")
    expanded = (by_history.join(dev, "user_id")
                .join(sym, (F.col("business_id") == F.col("a")) & (F.col("j") == F.col("b")), "left")
                .join(selfw, "business_id", "left"))
    w = (F.when(F.col("j") == F.col("business_id"), F.col("self_weight"))
         .otherwise(F.coalesce(F.col("weight"), F.lit(DEFAULT_WEIGHT))))
    history_sums = (expanded.groupBy("user_id", "business_id")
                    .agg(F.sum(w * F.col("d")).alias("num"), F.sum(F.abs(w)).alias("den")))

    by_neighbours = routed.filter(~F.col("_by_history")).select("user_id", "business_id")
    totals = dev.groupBy("user_id").agg(F.sum("d").alias("_sd"), F.count(F.lit(1)).alias("_cnt"))
    stored = (by_neighbours.join(sym, F.col("business_id") == F.col("a"))
              .select("user_id", "business_id", F.col("b").alias("j"), "weight")
              .join(dev, ["user_id", "j"])
              .select("user_id", "business_id", ((F.col("weight") - DEFAULT_WEIGHT) * F.col("d")).alias("_cn"),
                      (F.abs(F.col("weight")) - DEFAULT_WEIGHT).alias("_cd")))
    own = (by_neighbours.join(dev.withColumnRenamed("j", "business_id"), ["user_id", "business_id"])
           .join(selfw, "business_id")
           .select("user_id", "business_id", ((F.col("self_weight") - DEFAULT_WEIGHT) * F.col("d")).alias("_cn"),
                   (F.col("self_weight") - DEFAULT_WEIGHT).alias("_cd")))
    corrections = stored.unionByName(own).groupBy("user_id", "business_id").agg(
        F.sum("_cn").alias("_cn"), F.sum("_cd").alias("_cd"))
    neighbour_sums = (by_neighbours.join(totals, "user_id").join(corrections, ["user_id", "business_id"], "left")
                      .select("user_id", "business_id",
                              (F.lit(DEFAULT_WEIGHT) * F.col("_sd") + F.coalesce("_cn", F.lit(0.0))).alias("num"),
                              (F.lit(DEFAULT_WEIGHT) * F.col("_cnt") + F.coalesce("_cd", F.lit(0.0))).alias("den")))
    return known.join(history_sums.unionByName(neighbour_sums), ["user_id", "business_id"])


def _sums_in_blocks(train: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` (``user_id, business_id, mean_i``) with N and D as ``num, den``; weights never leave their block."""
    ids = dense_rank_ids(train.select(F.col("business_id").alias("id"))).select(F.col("id").alias("business_id"), F.col("idx").cast("int").alias("e"))
    means = train.groupBy("business_id").agg(F.avg("stars").alias("mean_i"))
    businesses = broadcast_if_small(written(means.join(ids, "business_id"), "numbered-means"), MOST_SENT)
    members = train.join(businesses, "business_id").select(F.col("user_id").alias("g"), "e", F.col("stars").cast("double").alias("v"), (F.col("stars") - F.col("mean_i")).alias("d"))
    asked = known.join(businesses.select("business_id", "e"), "business_id").select(F.col("user_id").alias("g"), "e")
    return weighted_deviations(members, train.select(F.col("user_id").alias("g")), asked).join(businesses, "e").select(F.col("g").alias("user_id"), "business_id", "mean_i", "num", "den")


def item_cf(train: DataFrame, pairs: DataFrame, weights: DataFrame | None = None, route: str = "cheaper") -> DataFrame:
    """Item-based CF prediction for every distinct (user_id, business_id) of ``pairs``.

    ``train`` has one row per pair (see ``latest_per_pair``); ``weights`` is the output of
    :func:`item_weights`, computed once and shared when several pair sets are scored.

    N and D are sums over every business j the user rated.  They are added up in blocks of businesses;
    one with more than BUSY raters would fill a task, so its pairs are joined with ratings and weights.
    ``route`` is ``cheaper``, or ``history`` / ``neighbours`` to force one way of joining for all pairs.
    """
    users = train.groupBy("user_id").agg(F.avg("stars").alias("mean_u"))
    means = train.groupBy("business_id").agg(F.avg("stars").alias("mean_i"), (F.count("*") > BUSY).alias("busy"))
    businesses = broadcast_if_small(written(means, "business-means"), MOST_SENT)
    p = pairs.select("user_id", "business_id").distinct().join(users, "user_id", "left").join(businesses, "business_id", "left")
    u_known, i_known = F.col("mean_u").isNotNull(), F.col("mean_i").isNotNull()
    known = p.filter(u_known & i_known).select("user_id", "business_id", "mean_i", "busy")
    if weights is not None or route != "cheaper":
        summed = _sums_by_joins(train, known.drop("busy"), weights, route)
    else:
        summed = _sums_in_blocks(train, known.filter(~F.col("busy")).drop("busy"))
        if not businesses.filter("busy").isEmpty():
            summed = summed.unionByName(_sums_by_joins(train, known.filter("busy").drop("busy"), None, route))
    n, d = F.col("num"), F.col("den")
    prediction = F.when(F.abs(n) < ZERO_TOLERANCE, F.lit(PRIOR_STARS)).otherwise(F.coalesce(F.col("mean_i") + n / d, F.lit(PRIOR_STARS)))
    fallback = F.coalesce("mean_u", "mean_i", F.lit(PRIOR_STARS))
    # Stored by a job of its own, so that the joins behind it take no space while predictions are used.
    others = written(p.filter(~(u_known & i_known)).select("user_id", "business_id", fallback.alias("prediction")), "fallbacks")
    return summed.select("user_id", "business_id", prediction.alias("prediction")).unionByName(others)


def _swapped(df: DataFrame, *others: str) -> DataFrame:
    return df.select(F.col("business_id").alias("user_id"), F.col("user_id").alias("business_id"), *others)


def user_cf(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """User-based CF prediction for every distinct pair of ``pairs``: item CF with both ids swapped.

    A block of users gets the rater lists of the businesses they rated or are scored for.
    """
    return _swapped(item_cf(_swapped(train, "stars"), _swapped(pairs)), "prediction")


def cold_start(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fallback predictions for the pairs whose user or business has no training rating."""
    users, businesses = _means(train)
    p = pairs.select("user_id", "business_id").distinct()
    p = p.join(users, "user_id", "left").join(businesses, "business_id", "left")
    u_known, i_known = F.col("mean_u").isNotNull(), F.col("mean_i").isNotNull()
    kind = (F.when(~u_known & ~i_known, F.lit("neither"))
            .when(~i_known, F.lit("user_only")).when(~u_known, F.lit("business_only")))
    pred = (F.when(~u_known & ~i_known, F.lit(PRIOR_STARS))
            .when(~i_known, F.col("mean_u")).otherwise(F.col("mean_i")))
    return (p.filter(~(u_known & i_known))
            .select("user_id", "business_id", kind.alias("case_kind"), pred.alias("prediction")))
