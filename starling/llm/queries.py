"""Corpus jobs over a folder of tables: each applies one operator to whole tables.

Digest columns (SHA-256 in lower-case hex) stand for texts and lists, so that two runs can be
compared without keeping their outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (byte_pairs, chat_format, decontaminate, language_model, near_duplicates, quality_model,
                          quality_rules, repeated_text, resampling, token_counts, url_filter)

URL_RULES = (url_filter.Rule("net", "/", False), url_filter.Rule("example.net", "/en/", True),
             url_filter.Rule("example.com", "/de/", False), url_filter.Rule("org", "/fr/", True))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and how much of them."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", F.col("n_words").cast("long"), F.size("hits").cast("long").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"), _sha(items).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation as a training text, checked by reading turns and learned text back."""
    formatted = chat_format.format_conversations(turns)
    back = formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                            chat_format.learned_text(F.col("segments")).alias("learned"), F.length("formatted").alias("length"))
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _sha(told).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), _sha(F.col("learned")).alias("loss_sha256"),
                       F.col("length").cast("long").alias("formatted_chars"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is a good text; a fifth of the labels is held out for tests."""
    labels = _table(spark, folder, "labels").filter(_fold("doc_id", 5) != 0)
    scored = quality_model.score_quality(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json").decode())
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and back, with digests of both."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _sha(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def rule_judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by text rules with proven false-rejection bounds."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a word model; a tenth of the documents is held out."""
    scored = language_model.score_texts(_table(spark, folder, "documents"), _fold("doc_id", 10) != 0)
    return scored.withColumn("held_out", _fold("doc_id", 10) == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    cut = repeated_text.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("document.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document by four-word shingles; the smallest id of a group stays."""
    grouped = near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=4)
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn so that their words resemble the benchmark's."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
