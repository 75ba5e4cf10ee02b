"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the columns
they came with; the last one returns token ids instead.  Stage outputs are written as Parquet
and read again, so a stage that fails can be repeated on its own.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import byte_pairs, decontaminate, near_duplicates, quality_model, repeated_text
from starling.llm.common import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _among(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined by ``how`` with the ids and text keys of ``rows``, with the column ``_text_key``."""
    texts = docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = rows.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct()
    return texts.join(found, texts["doc_id"].eqNullSafe(found["found_id"]) & (texts["_text_key"] == found["found_key"]), how)


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from all labels, doesn't reject."""
    scores = quality_model.score_quality(docs, _table(spark, folder, "labels"))
    return _among(docs, scores.filter("score < 0.3"), "left_anti").drop("_text_key")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; ids may be null or shared by unlike texts."""
    groups = near_duplicates.near_duplicates(docs)
    first = groups.filter("doc_id <=> component_id and text_key = component_key")
    return _among(docs, first, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def _whole_characters(kept: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The texts of kept bytes without what cuts (places in the text before) have left of characters."""
    texts = []
    for data, *runs in zip(kept, starts, ends):
        parts, done, gone = [], 0, 0
        for start, end in zip(*runs):
            parts.append(data[done:start - gone])
            done, gone = start - gone, gone + end - start
        texts.append("".join(bytes(part).decode(errors="ignore") for part in [*parts, data[done:]]))
    return pd.Series(texts, dtype=object)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds; characters cut in half go as well."""
    cut = repeated_text.remove_repeats(docs)
    whole = F.pandas_udf(_whole_characters, "string")("kept", "removed.start", "removed.end")
    cut, text = cut.withColumn("whole", whole), F.col("whole")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[(new[name] if name in new else F.col("document")[name]).alias(name) for name in docs.columns])


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.without_contaminated(docs, _table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_pairs.encode_texts(docs, file.read())


STAGES = [
    ("quality classifier", good_texts),
    ("near-duplicate removal", distinct_texts),
    ("repeated-passage removal", unrepeated_passages),
    ("benchmark decontamination", uncontaminated),
    ("byte-pair encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
