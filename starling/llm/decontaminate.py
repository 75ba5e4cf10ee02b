"""Find and remove passages of benchmark items in training documents.

Items become a set of normalised word windows; documents are scanned window by window against
it, a match is verified by a second hash, and only matches leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import broadcast_if_small, lower_ascii, written

# After lower-casing A-Z, words are runs of a-z, 0-9 and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_WINDOWS = 1_000_000  # of about 60 bytes each; a larger set is joined by shuffling


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _windows(words: Column, size: int) -> Column:
    """Every run of ``size`` words as (at, size, key, check): its place and hashes of all and of three of its words."""
    def window(at: Column) -> Column:
        run = [F.get(words, at + i) for i in range(size)]
        return F.struct(at.alias("at"), F.lit(size).alias("size"), F.xxhash64(*run).alias("key"), F.xxhash64(F.lit(size), run[0], run[size // 2], run[-1]).alias("check"))
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))), window)


def item_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """Each distinct word window of ``items`` with the ids of the items that hold it.

    An item of fewer words than ``window``, but not none, is one window.
    """
    words = items.select("item_id", _words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    short = [F.when(F.size("words") == n, _windows(F.col("words"), n)) for n in range(1, window)]
    found = words.select("item_id", F.inline(F.coalesce(*short, _windows(F.col("words"), window))))
    return found.groupBy("size", "key", "check").agg(F.collect_set("item_id").alias("item_ids"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``hits`` and ``item_ids``.

    ``hits`` are the sorted positions of words inside any occurrence of an item's window,
    ``item_ids`` the items with occurring windows.  Null and empty texts have no words and no
    hits.  Rows are told apart by id and text, so rows that share an id are judged each on its
    own text and repeated rows alike.  Columns other than the ids and texts are ignored.
    """
    windows = written(item_windows(items, window), "item-windows")
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    windows = broadcast_if_small(windows, BROADCAST_WINDOWS)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
    runs = F.flatten(F.array(*[_windows(F.col("words"), n) for n in sizes or [window]]))
    placed = words.select("doc_id", "text_key", F.size("words").alias("n_words"), F.inline(runs))
    matches = placed.filter(F.col("at") + F.col("size") <= F.col("n_words")).join(windows, ["key", "check", "size"])
    hits = (matches.groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("at", "size")).alias("found"),
                 F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
            .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "item_ids",
                    F.array_sort(F.array_distinct(F.flatten(F.transform(
                        "found", lambda f: F.sequence(f["at"], f["at"] + f["size"] - 1))))).alias("hits")))
    base = words.select("doc_id", "text_key", F.size("words").alias("n_words"))
    same_row = base["doc_id"].eqNullSafe(hits["hit_id"]) & (base["text_key"] == hits["hit_key"])
    return base.join(hits, same_row, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("item_ids", F.array().cast(windows.schema["item_ids"].dataType)).alias("item_ids"))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no window of an item occurs, with all their columns."""
    found = contamination(docs, items, window).filter(F.size("hits") > 0)
    found = found.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs["text"]) == found["hit_key"]), "left_anti")
