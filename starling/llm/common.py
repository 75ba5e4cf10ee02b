"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.session import output_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """The schema of ``df`` and one more column."""
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


@contextmanager
def _shuffle_files_go_early(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop a job's shuffle files as soon as its output is written."""
    before = spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder of this run and read again.

    This cuts the lineage: a lost executor later costs a re-read, not the jobs before it.
    """
    spark = df.sparkSession
    path = output_path(spark, name)
    with _shuffle_files_go_early(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_bytes(batches: Iterable[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds about ``most`` bytes (or numbers) of ``column``, one row at least."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df``, marked for broadcast if it has ``most_rows`` rows at most; count it only when it is cheap to."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def in_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with a column ``block`` that deals whole documents out into about equal amounts of text, and the number of blocks."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")), blocks
