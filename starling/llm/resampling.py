"""Draw documents so that the sample resembles a target corpus: importance resampling.

Words and pairs of words are hashed into BUCKETS.  A bucket's gain is the logarithm of how much more
frequent it is in the target; a document weighs the mean gain of its features.  Adding Gumbel noise to
the weights and taking the highest scores draws without replacement in proportion to the weights'
exponentials.

Scores are put in order by regular sampling: every part of the table is sorted on its own, rows at
regular places of these runs give the splitters, the rows between two splitters are merged in one task,
and the sizes of the segments before give each row its exact rank.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.common import UPPER, by_bytes, written

BUCKETS = 10_000
SCALE = 1000  # gains, weights and scores are whole thousandths
LEAST_WORDS = 20
SHARE = 25  # percent of the documents that are long enough
SEED = 7
MOST_SAMPLES = 50_000  # rows that the splitters are chosen from, and one for each run
# Digits, letters in lower case and all bytes of longer characters stay, everything else parts words.
WORD_BYTES = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else 32 for b in range(256))
TO_WORDS = bytes.maketrans(UPPER.encode(), UPPER.lower().encode()).translate(WORD_BYTES)


def feature_buckets(text: str) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every word and every two words in a row."""
    words = text.encode().translate(TO_WORDS).split()
    return len(words), [crc32(feature) % BUCKETS for feature in (*words, *map(b"%b %b".__mod__, zip(words, words[1:])))]


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, buckets`` with two bytes for each feature."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found = [feature_buckets(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array([n for n, _ in found], pa.int64()),
                                   "buckets": pa.array([np.array(buckets, np.uint16).tobytes() for _, buckets in found], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n_words long, buckets binary")


def _bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column("buckets"):
                total += np.bincount(np.frombuffer(buckets.as_py(), np.uint16), minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.arange(BUCKETS), "n": total})

    counts = np.zeros(BUCKETS)
    for bucket, n in features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's frequency in the target over that in the source."""
    ratio = (target + 1) * (source.sum() + BUCKETS) / ((source + 1) * (target.sum() + BUCKETS))
    return np.array([math.floor(SCALE * math.log(value)) for value in ratio.tolist()], np.int64)


def _weighted(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each document's features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pc.binary_length(batch.column("buckets")).to_numpy().astype(np.int64) // 2
            sums = [int(gains[np.frombuffer(buckets.as_py(), np.uint16)].sum()) for buckets in batch.column("buckets")]
            yield pa.record_batch([*[batch.column(name) for name in ("doc_id", "n_words")], pa.array(n), pa.array(np.array(sums, np.int64) // np.maximum(n, 1))],
                                  ["doc_id", "n_words", "n_features", "weight"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def with_ranks(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id, score`` and others) with ``rank``: 1, 2, ... by falling score, then rising id.

    Null ids come first; rows equal in both are ranked in any order.
    """
    spark = rows.sparkSession
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    step = rows.count() // MOST_SAMPLES + 1
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # of a row within its run
    samples = rows.select("score", "doc_id").sortWithinPartitions(*order).withColumn("place", place).filter(F.col("place") % step == step // 2)
    keys = sorted((-row.score, row.doc_id is not None, row.doc_id) for row in samples.collect())
    segments = min(int(spark.conf.get("spark.sql.shuffle.partitions")), len(keys) + 1)
    splitters = [keys[len(keys) * i // segments] for i in range(1, segments)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, scores = batch.column("doc_id").to_pylist(), batch.column("score").to_pylist()
            segment = [bisect_right(splitters, (-score, doc_id is not None, doc_id)) for doc_id, score in zip(ids, scores)]
            yield pa.record_batch([*batch.columns, pa.array(segment, pa.int32())], [*batch.schema.names, "segment"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields)
    dealt = written(rows.mapInArrow(deal, f"{columns}, segment int"), "score-segments")
    sizes = dict(dealt.groupBy("segment").count().collect())
    before = F.array(*[F.lit(sum(sizes.get(earlier, 0) for earlier in range(i))).cast("long") for i in range(segments)])
    own = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return dealt.withColumn("rank", F.get(before, F.col("segment")) + own).drop("segment")


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``share`` percent of the documents of ``least_words`` words or more, more of those like ``target``.

    Returns one row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the
    highest score; null if not drawn).  ``target`` needs a column ``text``.  Null texts have no words;
    texts without words weigh nothing and shorter ones are never drawn.  Repeated rows count each, and
    other columns are ignored.
    """
    features = written(_features(docs), "text-features")
    aims = _features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"))
    weighted = _weighted(features, bucket_gains(_bucket_counts(features), _bucket_counts(aims)))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-SCALE * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = written(weighted.withColumn("score", F.col("weight") + noise), "scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.filter(long_enough).count() * share // 100
    ranked = with_ranks(scored.filter(long_enough)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
