"""Allow or block URLs by rules, and the rest by two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected ones; a URL is
allowed if its log-likelihood ratio per character reaches a threshold set on URLs kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.common import lower_ascii, schema_with

# Characters of URLs as the models see them: letters, any digit, these signs, anything else,
# the start and the end.  So a model of four characters has at most SYMBOLS ** 4 cells.
SIGNS = "./-_?=&%#:"
OTHER, START, END, SYMBOLS = 37, 38, 39, 40
ORDER = 4
BINS = 400  # of the ratios from -RANGE to RANGE that the threshold is chosen from
RANGE = 10.0


class Rule(NamedTuple):
    """``allow`` or block a host with its subdomains, below a path."""

    host: str
    path: str
    allow: bool


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else ''."""
    return lower_ascii(F.regexp_extract(_rest(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as a struct (rule, allow), null if none does; equal lengths: the first given."""
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                   F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow")))
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,allow:boolean>")


def _symbol_table() -> np.ndarray:
    table = np.full(256, OTHER, np.int64)
    table[97:123] = np.arange(26)
    table[48:58] = 26
    for i, sign in enumerate(SIGNS):
        table[ord(sign)] = 27 + i
    return table


def _cells(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The model cells (context and character) of all URLs in a row, and where each URL's begin."""
    table, lead = _symbol_table(), np.full(ORDER - 1, START)
    codes = [np.concatenate([lead, table[np.frombuffer(url.encode(), np.uint8)], [END]]) for url in urls]
    starts = np.cumsum([0, *(len(code) - ORDER + 1 for code in codes)])[:-1]
    windows = [np.lib.stride_tricks.sliding_window_view(code, ORDER) for code in codes]
    return np.concatenate(windows) @ SYMBOLS ** np.arange(ORDER - 1, -1, -1), starts


def count_cells(urls: DataFrame) -> DataFrame:
    """How often each cell occurs among the accepted and the rejected ``url``s: ``allow``, ``cell``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            allow, texts = np.array(batch.column("allow").to_pylist(), bool), np.array(batch.column("url").to_pylist(), object)
            for side in (False, True):
                if (allow == side).any():
                    cells, n = np.unique(_cells(texts[allow == side].tolist())[0], return_counts=True)
                    yield pa.record_batch({"allow": pa.array([side] * len(cells)), "cell": cells, "n": n.astype(np.int64)})

    return urls.select("allow", "url").mapInArrow(count, "allow boolean, cell long, n long").groupBy("allow", "cell").agg(F.sum("n").alias("n"))


def log_probabilities(cells: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log-probability of each cell's last character after the others (Witten-Bell smoothing over all orders)."""
    counts = np.bincount(cells, n, SYMBOLS ** ORDER).reshape([SYMBOLS] * ORDER)
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        own = counts.sum(axis=tuple(range(ORDER - order)))
        total, kinds = own.sum(-1, keepdims=True), (own > 0).sum(-1, keepdims=True)
        p = np.where(total > 0, (own + kinds * p) / np.maximum(total + kinds, 1), p)
    return np.log(p).astype(np.float32).ravel()


def likelihood_ratios(urls: DataFrame, table: np.ndarray) -> DataFrame:
    """``urls`` with ``ratio``: the mean over the characters of ``url`` of the models' log-ratio."""
    shared = urls.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, starts = _cells(batch.column("url").to_pylist())
                lengths = np.diff([*starts, len(cells)])
                ratio = np.add.reduceat(shared.value[cells].astype(np.float64), starts) / lengths
                yield pa.record_batch([*batch.columns, pa.array(ratio)], [*batch.schema.names, "ratio"])

    return urls.mapInArrow(score, schema_with(urls, "ratio", T.DoubleType()))


def _threshold(apart: DataFrame) -> float:
    """The ratio that best separates accepted from rejected URLs, both sides weighing the same."""
    binned = F.floor((F.greatest(F.least("ratio", F.lit(RANGE - 1e-9)), F.lit(-RANGE)) + RANGE) * (BINS / (2 * RANGE)))
    rows = apart.groupBy(binned.cast("int").alias("bin"), "allow").count().collect()
    sides = np.zeros((2, BINS))
    for row in rows:
        sides[int(row["allow"]), row["bin"]] += row["count"]
    if not sides.sum(1).all():
        return 0.0
    blocked = np.concatenate([np.zeros((2, 1)), np.cumsum(sides, 1)], 1) / sides.sum(1, keepdims=True)
    gain = blocked[0] - blocked[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return (best[0] + best[-1]) / 2 * (2 * RANGE / BINS) - RANGE


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    URLs that a rule decides get its verdict and are the models' examples, with all that follows
    ``://``; a fifth of them is kept apart to set the threshold.  Without examples of both sides the rest is allowed.  Null
    URLs and those without ``://`` have an empty host and path and are judged as empty texts.
    Repeated rows and null ids are kept, other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         F.coalesce(lower_ascii(_rest(F.col("url"))), F.lit("")).alias("url"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    known = parts.filter("found is not null").select(F.col("found.allow").alias("allow"), "url")
    apart = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counts = count_cells(known.filter(~apart)).toPandas()
    sides = [counts[counts["allow"] == side] for side in (True, False)]
    if all(len(side) for side in sides):
        accepted, rejected = (log_probabilities(side["cell"].to_numpy(), side["n"].to_numpy()) for side in sides)
        table = accepted - rejected
        least = _threshold(likelihood_ratios(known.filter(apart), table))
    else:
        table, least = np.zeros(SYMBOLS ** ORDER, np.float32), -RANGE
    allow = F.coalesce(F.col("found.allow"), F.col("ratio") >= least)
    return likelihood_ratios(parts, table).select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        F.col("found.rule").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"), "ratio")
