"""Group spelling variants: words that differ in one letter hang on the most frequent one.

Every prefix and every suffix of a word is a node of a trie, forward or reversed, and has a
number.  Leaving out a word's letter at some place gives a pair of numbers, the prefix before it
and the suffix after it.  Words with the same pair differ in that letter at most; a word that
consists of just this prefix and suffix lacks it.  So all neighbours meet in small groups: a pair
has one word for each letter of the alphabet at most, and one without the letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import UPPER, by_bytes, written

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
FOLD = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
BATCH_BYTES = 4 << 20
LEAST_LENGTH = 5
LEAST_COUNT = 3
LEAD = 2  # a word's form is at least so many times as frequent


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in all texts, A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            counts = Counter(chain.from_iterable(RUNS.findall(text.encode().translate(FOLD).decode()) for text in batch.column("text").to_pylist() if text))
            yield pa.record_batch({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(parts: DataFrame, name: str) -> DataFrame:
    """Numbers of the distinct strings ``part``; written once, so that they never change."""
    return written(parts.distinct().withColumn("node", F.monotonically_increasing_id()), name)


def _join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` by sorting both: tables of words and nodes compress so well that Spark takes
    them for small ones, and sending them to every executor would fill the driver's memory."""
    return left.join(right.hint("merge"), key, how)


def _left_out(words: DataFrame) -> DataFrame:
    """``word, n, before, after, letter, first``: each place of each word, with and without its letter.

    ``before`` and ``after`` are trie nodes; ``letter`` is null where nothing is left out.  ``first``
    holds for the first of several equal letters in a row: leaving out another one gives the same word.
    """
    word, size = F.col("word"), F.length("word")

    def place(i: Column, letter: Column) -> Column:
        prefix, left_out = F.substr(word, F.lit(1), i), F.coalesce(F.length(letter), F.lit(0))
        return F.struct(prefix.alias("prefix"), F.substr(word, i + 1 + left_out).alias("suffix"), letter.alias("letter"),
                        F.coalesce(~F.endswith(prefix, letter), F.lit(False)).alias("first"))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: place(i, F.lit(None).cast("string")))
    skipped = F.transform(F.sequence(F.lit(0), size - 1), lambda i: place(i, F.substr(word, i + 1, F.lit(1))))
    # The table of words is small and gets about twenty times as large: deal it out before.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = words.repartition(parts, "word").select("word", "n", F.inline(F.concat(whole, skipped)))
    forward = _nodes(cut.select(F.col("prefix").alias("part")), "prefix-nodes")
    backward = _nodes(cut.select(F.col("suffix").alias("part")), "suffix-nodes")
    with_before = _join(cut, forward.select(F.col("part").alias("prefix"), F.col("node").alias("before")), "prefix")
    return _join(with_before, backward.select(F.col("part").alias("suffix"), F.col("node").alias("after")), "suffix").drop("prefix", "suffix")


def _best(members: Column, but: Column) -> Column:
    """The most frequent of ``members`` (sorted) that isn't the word ``but``."""
    first = F.try_element_at(members, F.lit(1))
    return F.when(first["word"] != but, first).otherwise(F.try_element_at(members, F.lit(2)))


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for distinct ``word, n``: how many words differ by one inserted, deleted
    or replaced letter, and the most frequent of them (ties: the smallest) as a struct ``rank, word``."""
    rank = F.struct((-F.col("n")).alias("rank"), "word", "first")
    groups = _left_out(words).groupBy("before", "after").agg(
        F.sort_array(F.collect_list(F.when(F.col("letter").isNotNull(), rank))).alias("with_letter"),
        F.min(F.when(F.col("letter").isNull(), rank)).alias("without"))
    longer = F.filter("with_letter", lambda member: member["first"])
    near_skipped = F.transform("with_letter", lambda member: F.struct(
        member["word"].alias("word"), (F.size("with_letter") - 1 + (member["first"] & F.col("without").isNotNull()).cast("int")).alias("n_near"),
        F.array_min(F.array_compact(F.array(_best(F.col("with_letter"), member["word"]), F.when(member["first"], F.col("without"))))).alias("best")))
    near_whole = F.array(F.struct(F.col("without.word").alias("word"), F.size(longer).alias("n_near"), F.try_element_at(longer, F.lit(1)).alias("best")))
    found = groups.filter((F.size("with_letter") > 1) | ((F.size("with_letter") > 0) & F.col("without").isNotNull()))
    members = found.select(F.inline(F.concat(near_skipped, F.when(F.col("without").isNotNull(), near_whole).otherwise(F.slice(near_skipped, 1, 0)))))
    return members.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word, form`` and others) with ``root``, the last word that forms lead to.

    Each round doubles the steps taken; forms get more frequent, so there are no cycles.
    """
    steps = forms.select("word", F.col("form").alias("to")).filter("to is not null")
    while True:
        ahead = steps.select(F.col("word").alias("to"), F.col("to").alias("further"))
        steps = written(_join(steps, ahead, "to", "left").select("word", F.coalesce("further", "to").alias("to"), F.col("further").isNotNull().alias("moved")), "word-forms")
        if steps.filter("moved").isEmpty():
            return _join(forms, steps.select("word", F.col("to").alias("root")), "word", "left").withColumn("root", F.coalesce("root", "word"))
        steps = steps.select("word", "to")


def spelling_forms(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per distinct word of the texts with its more frequent spelling.

    Words are runs of Latin letters, A-Z in lower case; those shorter than ``least_length`` or rarer
    than ``least_count`` are left out.  Null and empty texts have none; repeated rows count each, and
    other columns are ignored.

    Returns ``word``, ``form`` (the most frequent word that differs in one letter, if it is LEAD
    times as frequent; else null), ``root`` (where forms lead in the end, else the word itself), ``n``,
    ``n_near`` (words that differ in one letter) and ``form_n``.
    """
    counted = word_counts(docs).filter((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = written(counted, "words")
    near = _join(words, neighbours(words), "word", "left")
    leads = -F.col("best.rank") >= LEAD * F.col("n")
    forms = written(near.select("word", F.when(leads, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(leads, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
