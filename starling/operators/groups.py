"""Connected groups: everything that a chain of links reaches, however long."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, materialise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``member, root`` for both ends (``a``, ``b``) of all links; the root is a group's smallest member.

    Every member starts with itself as root.  In each round the smallest root next to a member is
    handed to it and to its root so far, then all move on to their root's own root.  That about halves
    the number of steps left on a chain.  ``materialise`` stores a round's result.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct())
    roots = both.select(F.col("a").alias("member")).distinct().withColumn("root", F.col("member"))
    while True:
        own = roots.select(F.col("member").alias("a"), F.col("root").alias("own"))
        near = roots.select(F.col("member").alias("b"), F.col("root").alias("near"))
        least = both.join(near, "b").groupBy("a").agg(F.min("near").alias("near")).join(own, "a")
        offers = least.select(F.col("a").alias("member"), F.col("near").alias("root")).union(least.select("own", "near"))
        lower = materialise(roots.union(offers).groupBy("member").agg(F.min("root").alias("root")))
        further = lower.select(F.col("member").alias("root"), F.col("root").alias("further"))
        moved = lower.join(further, "root").select("member", F.col("further").alias("root"))
        changed = moved.join(roots.withColumnRenamed("root", "before"), "member").withColumn("changed", F.col("root") != F.col("before"))
        changed = materialise(changed.select("member", "root", "changed"))
        roots = changed.select("member", "root")
        if changed.filter("changed").isEmpty():
            return roots
