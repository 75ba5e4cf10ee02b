"""Id universe and dense integer dictionaries.

Dense numbering in sort order is done without a single-partition window: ids are
range-partitioned and sorted, each partition numbers its rows, and a prefix sum over the
(tiny) table of partition sizes gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = (("user", "user_id"), ("business", "business_id"))


def id_universe(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """``kind, id, in_train, in_holdout`` for every distinct id of either table."""
    parts = []
    for kind, col in KINDS:
        t = train.select(F.col(col).alias("id")).distinct().withColumn("in_train", F.lit(True))
        h = pairs.select(F.col(col).alias("id")).distinct().withColumn("in_holdout", F.lit(True))
        parts.append(t.join(h, "id", "full")
                     .select(F.lit(kind).alias("kind"), "id",
                             F.coalesce("in_train", F.lit(False)).alias("in_train"),
                             F.coalesce("in_holdout", F.lit(False)).alias("in_holdout")))
    return parts[0].unionByName(parts[1])


def dense_rank_ids(ids: DataFrame, key: str = "id", partition_by: str | None = None) -> DataFrame:
    """Number distinct ``key`` values 0, 1, 2, ... in ascending order (per ``partition_by``).

    Works for any number of ids: a range shuffle sorts them across tasks, the per-partition
    counts (one row per task) are summed into offsets, and rows get offset + local position.
    """
    group = [partition_by] if partition_by else []
    distinct_ids = ids.select(*group, key).distinct()
    n_parts = distinct_ids.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sorted_ids = (distinct_ids.repartitionByRange(int(n_parts), *group, key)
                  .sortWithinPartitions(*group, key)
                  .select(*group, key, F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_mid")))
    # Materialise once so the counts and the numbering see the same partitioning.
    sorted_ids = sorted_ids.checkpoint(eager=True)
    # monotonically_increasing_id is (partition << 33) + position inside the partition.
    local = sorted_ids.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # One row per (task, group): at most partitions x groups rows, so broadcasting is bounded.
    counts = local.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_start"))
    order = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(order), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", *group, "_off", "_start")), ["_pid", *group])
            .select(*group, key, (F.col("_off") + F.col("_pos") - F.col("_start")).alias("idx")))


def id_dictionary(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """``kind, id, idx``: users and businesses of both tables numbered densely in id order."""
    ids = None
    for kind, col in KINDS:
        part = (train.select(F.lit(kind).alias("kind"), F.col(col).alias("id"))
                .unionByName(pairs.select(F.lit(kind).alias("kind"), F.col(col).alias("id"))))
        ids = part if ids is None else ids.unionByName(part)
    return dense_rank_ids(ids, "id", partition_by="kind")


def encode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``user_idx`` and ``business_idx`` by joining the dictionary."""
    users = dictionary.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    businesses = dictionary.filter(F.col("kind") == "business").select(F.col("id").alias("business_id"),
                                                                       F.col("idx").alias("business_idx"))
    return df.join(users, "user_id").join(businesses, "business_id")


def decode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Restore ``user_id`` and ``business_id`` from the codes."""
    users = dictionary.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    businesses = dictionary.filter(F.col("kind") == "business").select(F.col("id").alias("business_id"),
                                                                       F.col("idx").alias("business_idx"))
    return df.join(users, "user_idx").join(businesses, "business_idx")
