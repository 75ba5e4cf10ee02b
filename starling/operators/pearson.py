"""Pearson weights between entities (businesses or users) over their common co-raters.

For entities a and b with n common groups and values x (of a) and y (of b):

    c  = n*Sxy - Sx*Sy,   vx = n*Sxx - Sx^2,   vy = n*Syy - Sy^2,   w = c / sqrt(vx*vy)

and w = 0.5 by definition when n = 0 or c = 0.  Only pairs with c != 0 are stored.

The weights of all pairs are added up in blocks.  Those of a few entities in very many groups come from
a join instead.  Enumerating all pairs inside every group is quadratic in the largest group, and one business
can hold a tenth of all ratings.  Since c = 0 whenever n = 1, only pairs sharing at least two
groups matter, and those are found by a prefix filter: order the groups globally by size
(smallest first) and drop each entity's last (largest) group.  Two entities sharing two
groups g1 < g2 share g1 in both prefixes, so every pair with n >= 2 is still enumerated,
while the single largest group never is.  The statistics of the dropped groups are added
back by key lookups, so the sums are exact.  Other large groups are expanded in tiles, so that no
task holds all pairs of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.blocks import pair_sums
from starling.operators.tiles import join_in_tiles, parts

MEMBER = ("e", "v", "lg", "lv")  # an entity in a group: its value there, its last group and its value in that


def pair_statistics(train: DataFrame, entity: str, group: str, left_entities: DataFrame, value: str = "stars") -> DataFrame:
    """Co-rating sums for the entity pairs with a member in ``left_entities`` that share at least two groups.

    ``train`` holds one row per (entity, group).  Output columns: ``e1 < e2`` and
    ``n, sx, sy, sxy, sxx, syy`` where x are the values of e1 and y those of e2.  Pairs
    sharing only one group may also appear (their c is 0).  ``left_entities`` has one column, ``entity``.
    """
    t = train.select(F.col(entity).alias("e"), F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    sizes = t.groupBy("g").agg(F.count(F.lit(1)).alias("gsize"))
    ranked = t.join(sizes, "g")
    last = (ranked.groupBy("e").agg(F.max(F.struct("gsize", "g", "v")).alias("_last"))
            .select("e", F.col("_last.g").alias("lg"), F.col("_last.v").alias("lv")))
    prefix = ranked.join(last, "e").filter(F.col("g") != F.col("lg")).withColumn("parts", parts(F.col("gsize")))

    def side(rows: DataFrame, number: int, *others: str) -> DataFrame:
        return rows.select("g", "parts", *others, *[F.col(c).alias(f"{c}{number}") for c in MEMBER])

    # Ordered pairs with the first member in the requested set; a pair with both members in the
    # set is kept only in its e1 < e2 orientation, then ids are put in canonical order.
    keep = left_entities.select(F.col(entity).alias("e")).distinct().withColumn("_in", F.lit(True))
    flagged = prefix.join(keep, "e", "left").withColumn("_in", F.coalesce("_in", F.lit(False)))
    ordered = F.col("e1") < F.col("e2")
    joined = (join_in_tiles(side(flagged.filter("_in"), 1), side(flagged, 2, "_in"), ["g"], ("e1", "e2"))
              .filter((F.col("e1") != F.col("e2")) & (ordered | ~F.col("_in")))
              .select(*[F.when(ordered, F.col(f"{c}{i}")).otherwise(F.col(f"{c}{3 - i}")).alias(f"{c}{i}")
                        for i in (1, 2) for c in MEMBER]))
    x, y = F.col("v1"), F.col("v2")
    # Each member's last group comes along as a key, which saves looking it up for every pair.
    partial = joined.groupBy("e1", "e2", "lg1", "lv1", "lg2", "lv2").agg(
        F.count(F.lit(1)).alias("n0"), F.sum(x).alias("sx0"), F.sum(y).alias("sy0"),
        F.sum(x * y).alias("sxy0"), F.sum(x * x).alias("sxx0"), F.sum(y * y).alias("syy0"))

    # Add back the shared groups that were dropped as some member's last group.
    r2 = t.select(F.col("e").alias("e2"), F.col("g").alias("lg1"), F.col("v").alias("y1"))
    r1 = t.select(F.col("e").alias("e1"), F.col("g").alias("lg2"), F.col("v").alias("x2"))
    full = partial.join(r2, ["e2", "lg1"], "left").join(r1, ["e1", "lg2"], "left")
    has1 = F.col("y1").isNotNull()
    has2 = F.col("x2").isNotNull() & (F.col("lg2") != F.col("lg1"))
    x1 = F.when(has1, F.col("lv1")).otherwise(F.lit(0.0))
    y1 = F.when(has1, F.col("y1")).otherwise(F.lit(0.0))
    x2 = F.when(has2, F.col("x2")).otherwise(F.lit(0.0))
    y2 = F.when(has2, F.col("lv2")).otherwise(F.lit(0.0))
    return full.select(
        "e1", "e2",
        (F.col("n0") + has1.cast("long") + has2.cast("long")).alias("n"),
        (F.col("sx0") + x1 + x2).alias("sx"),
        (F.col("sy0") + y1 + y2).alias("sy"),
        (F.col("sxy0") + x1 * y1 + x2 * y2).alias("sxy"),
        (F.col("sxx0") + x1 * x1 + x2 * x2).alias("sxx"),
        (F.col("syy0") + y1 * y1 + y2 * y2).alias("syy"))


def pearson_weights(train: DataFrame, entity: str, group: str, value: str = "stars",
                    left_entities: DataFrame | None = None) -> DataFrame:
    """``e1 < e2, n, weight`` for every entity pair with non-zero covariance.

    With whole or half stars every sum is exact in double precision, so ``c != 0`` is an
    exact test.  c != 0 implies vx > 0 and vy > 0, so the weight is always defined.
    """
    if left_entities is None:
        return pair_sums(train, entity, group, value).withColumnRenamed("measure", "weight")
    s = pair_statistics(train, entity, group, left_entities, value)
    n = F.col("n").cast("double")
    c = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    return (s.select("e1", "e2", "n", c.alias("c"), vx.alias("vx"), vy.alias("vy"))
            .filter(F.col("c") != 0)
            .select("e1", "e2", "n", (F.col("c") / F.sqrt(F.col("vx") * F.col("vy"))).alias("weight")))


def symmetric(weights: DataFrame) -> DataFrame:
    """Both orientations of a weight table: ``a, b, weight``."""
    w = weights.select("e1", "e2", "weight")
    return (w.select(F.col("e1").alias("a"), F.col("e2").alias("b"), "weight")
            .unionByName(w.select(F.col("e2").alias("a"), F.col("e1").alias("b"), "weight")))


def self_weights(train: DataFrame, entity: str, value: str = "stars") -> DataFrame:
    """Weight of an entity with itself: 1 when its values vary, else 0.5 (zero covariance)."""
    v = F.col(value).cast("double")
    stats = train.groupBy(entity).agg(F.count(F.lit(1)).cast("double").alias("_n"), F.sum(v).alias("_s"),
                                      F.sum(v * v).alias("_ss"))
    var = F.col("_n") * F.col("_ss") - F.col("_s") * F.col("_s")
    return stats.select(entity, F.when(var != 0, F.lit(1.0)).otherwise(F.lit(0.5)).alias("self_weight"))
