"""Rule-based filtering whose cutoffs keep a bound on wrongly rejected documents.

Each rule rejects a document when its measure exceeds a cutoff, the same for all rules.  Cutoffs
are learned from labelled documents, apart for each stratum (such as a language): going from
lenient to strict, a cutoff stays admissible while an exact binomial test shows that all rules
together reject at most the allowed share of good documents.  As the order is fixed, each test
has the stratum's whole level; the level is shared out over the strata only, so the bounds hold
together with the given confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.common import broadcast_if_small, written

BLANKS = r"[\x20\x09-\x0D]+"
STEPS = 20  # cutoffs are multiples of 1 / STEPS
BROADCAST_STRATA = 10_000


def _without(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, characters, ""))


def text_statistics(docs: DataFrame, stratum: str) -> DataFrame:
    """Counts over every whole text, one row per document, with ``stratum`` as a string.

    Words are runs of characters other than ASCII blanks.  ``n_repeat_words`` counts the words
    inside three-word windows that occur twice or more in the text, ``n_dup_lines`` the lines
    with a word that equal an earlier line.  A null text has no words; null strata are ''.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                        F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select(
        "doc_id", "stratum", "text", F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    keyed = split.select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
        _without(F.col("text"), BLANKS).cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), "[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length("text") - _without(F.col("text"), "[A-Z]")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > 2, F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).alias("windows"))
    placed = keyed.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda key, i: F.struct(key.alias("key"), i.alias("at"))))))
    repeated = F.filter("windows", lambda w, i: F.coalesce(w["key"] == F.get("windows", i - 1)["key"], F.lit(False))
                        | F.coalesce(w["key"] == F.get("windows", i + 1)["key"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    return placed.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("windows")


def _step() -> Column:
    """The largest of the rules' measures, each from 0 (harmless) to 1, in steps rounded up."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.least(F.try_divide(F.col(part), F.col(whole)), F.lit(1.0)), F.lit(0.0))
    return F.ceil(STEPS * F.greatest(share("n_symbols", "n_words"), share("n_capitals", "word_chars"),
                                     share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")))


def _at_most(k: Column, n: Column, share: float) -> Column:
    """Exact probability of ``k`` or fewer successes in ``n`` trials of probability ``share``."""
    odds = F.lit(share / (1 - share))
    first = F.struct((n * F.log(F.lit(1 - share))).alias("log"), F.exp(n * F.log(F.lit(1 - share))).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        log = state["log"] + F.log((n - i + 1) / i * odds)
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    return F.when(k == 0, first["sum"]).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), first, add)["sum"])


def safe_cutoffs(statistics: DataFrame, labels: DataFrame, false_rejections: float = 0.04, error: float = 0.05) -> DataFrame:
    """``stratum`` and the ``cutoff`` of all its rules, for strata where one is proven safe.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  With probability 1 - ``error``, all
    rules together reject at most ``false_rejections`` of the good documents of each stratum.
    Among the admissible cutoffs the one with the most rejected bad less rejected good
    documents is taken.  Null labels are left out; of contradicting labels the lowest counts.
    """
    truth = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counted = (statistics.join(truth, "doc_id").groupBy("stratum", _step().alias("step"))
               .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")))
    above = Window.partitionBy("stratum").orderBy(F.desc("step"))
    stricter, all_steps = above.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("stratum")
    level = error / max(counted.select("stratum").distinct().count(), 1)
    lost = counted.select(
        "*", F.coalesce(F.sum("good").over(stricter), F.lit(0)).alias("good_out"),
        F.coalesce(F.sum("bad").over(stricter), F.lit(0)).alias("bad_out"), F.sum("good").over(all_steps).alias("n_good"))
    tested = lost.withColumn("safe", F.when(F.col("good_out") < false_rejections * F.col("n_good"),
                                            _at_most(F.col("good_out"), F.col("n_good"), false_rejections) <= level).otherwise(False))
    admissible = tested.withColumn("safe", F.min("safe").over(above)).filter("safe")
    best = F.max_by("step", F.struct(F.col("bad_out") - F.col("good_out"), "step"))
    return admissible.groupBy("stratum").agg((best / STEPS).alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", min_words: int = 50,
                  max_repeated_percent: int = 50) -> DataFrame:
    """``text_statistics`` of every document with ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than ``min_words`` words or with more than
    ``max_repeated_percent`` of their words in repeated windows.  All others are kept unless a
    rule exceeds its stratum's safe cutoff, which is learned from the labels of texts that
    haven't failed.  Repeated rows are judged each on its own, strata without a safe cutoff by
    the fixed rules only.
    """
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    statistics = written(text_statistics(docs, stratum).withColumn("base_failed", base_failed), "text-statistics")
    cutoffs = broadcast_if_small(written(safe_cutoffs(statistics.filter("not base_failed"), labels), "safe-cutoffs"), BROADCAST_STRATA)
    rejected = F.coalesce(_step() / STEPS > F.col("cutoff"), F.lit(False))
    return statistics.join(cutoffs, "stratum", "left").withColumn("kept", ~(F.col("base_failed") | rejected)).drop("cutoff")
