"""Business rating means kept current while ratings arrive as a stream.

Ratings arrive in load order, with late rows and repeated rows.  The counted rating of a
(user, business) pair is its latest one (largest ``rated_at``, ties to the larger stars),
whatever the order of arrival, and a business's result is the number of distinct raters and
the mean of their counted stars.

Plan of the streaming query:

1. A file-source stream of rating rows (``maxFilesPerTrigger`` bounds a micro-batch).
2. A built-in aggregation per ``(user_id, business_id)`` keeps the pair's distinct ratings, each with
   the time of the micro-batch that brought it (spread over partitions by the pair key, so a hot
   business does not concentrate in one task).  Its counted rating before the batch is the latest one
   of other batches.  If the batch changes that, the pair gives a change ``(business_id, dn, dsum)``:
   ``(1, stars)`` for a new pair, ``(0, new - old)`` for a replaced rating.
3. ``foreachBatch``: the changes are summed per business (a partial aggregate, so a hot
   business is pre-reduced in every task) and merged into the keyed table.

The keyed table is a folder of snapshots ``version=<batch id>``; batch b merges its changes
into the newest snapshot below b and writes snapshot b in overwrite mode.  A batch replayed
after a failure sees the same state-store version and the same older snapshot, so it writes
the same snapshot again: a restart from the checkpoint resumes without loss or double counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.operators.ratings import quarantine_reason
from starling.sources.tables import RATINGS

TABLE_COLUMNS = ["business_id", "n", "sum_stars"]


def read_rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating rows of ``source`` (a folder or a glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def rating_changes(ratings: DataFrame) -> DataFrame:
    """Per-business changes ``business_id, dn, dsum`` caused by arriving ratings (streaming)."""
    now = F.current_timestamp()  # the same throughout a micro-batch, also when it is run again
    usable = ratings.filter(quarantine_reason().isNull()).withColumn("arrived", now)
    pairs = usable.groupBy("user_id", "business_id").agg(F.collect_set(F.struct("rated_at", "stars", "arrived")).alias("ratings")).withColumn("now", now)
    before = F.array_max(F.filter("ratings", lambda rating: rating["arrived"] != F.col("now")))["stars"]
    changes = pairs.select("business_id", before.isNull().cast("long").alias("dn"),
                           (F.array_max("ratings")["stars"] - F.coalesce(before, F.lit(0.0))).alias("dsum"))
    return changes.filter((F.col("dn") != 0) | (F.col("dsum") != 0))


class KeyedMeansTable:
    """Business rating sums keyed by ``business_id``, stored as one snapshot per batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def latest_version(self, spark: SparkSession, before: int | None = None) -> int | None:
        all_versions = self._versions(spark)
        if all_versions is None:
            return None
        v = all_versions.select("version")
        if before is not None:
            v = v.filter(F.col("version") < F.lit(before))
        return v.agg(F.max("version")).first()[0]

    def snapshot(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """``business_id, n, sum_stars`` of a snapshot (the newest when ``version`` is None)."""
        if version is None:
            version = self.latest_version(spark)
        if version is None:
            return None
        return spark.read.parquet(f"{self.path}/version={version}").select(*TABLE_COLUMNS)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert summed changes into a new snapshot for ``batch_id`` (replay-safe)."""
        spark = changes.sparkSession
        summed = changes.groupBy("business_id").agg(F.sum("dn").alias("dn"), F.sum("dsum").alias("dsum"))
        previous = self.snapshot(spark, self.latest_version(spark, before=batch_id))
        if previous is None:
            merged = summed.select("business_id", F.col("dn").alias("n"), F.col("dsum").alias("sum_stars"))
        else:
            merged = (previous.join(summed, "business_id", "full_outer")
                      .select("business_id",
                              (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).alias("n"),
                              (F.coalesce("sum_stars", F.lit(0.0)) + F.coalesce("dsum", F.lit(0.0))).alias("sum_stars")))
        merged.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")

    def means(self, spark: SparkSession) -> DataFrame:
        """``business_id, n, mean_stars`` of the newest snapshot."""
        snap = self.snapshot(spark)
        if snap is None:
            return spark.createDataFrame([], "business_id string, n bigint, mean_stars double")
        return snap.filter(F.col("n") > 0).select(
            "business_id", F.col("n").cast("bigint").alias("n"), (F.col("sum_stars") / F.col("n")).alias("mean_stars"))


def start_rating_means(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming job that keeps ``table_path`` current with the ratings of ``source``.

    ``checkpoint`` holds the stream's offsets and pair state; starting again with the same
    checkpoint and table resumes where the last run stopped.
    """
    table = KeyedMeansTable(table_path)
    changes = rating_changes(read_rating_stream(spark, source, max_files_per_trigger))
    writer = (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: table.merge(df, batch_id)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
