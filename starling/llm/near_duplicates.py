"""Group documents whose word shingles overlap in a given share, exactly confirmed.

Each distinct shingle set gets a HyperMinHash sketch: for every bucket the smallest hash is kept
as its number of leading zeros and a few bits that follow.  Sets that agree in a band of buckets
are candidates.  All candidates of a band value share its smallest member as a leader, and the
sets of one leader are compared in cells of bounded size: first by the sketches' estimate,
corrected for chance agreement, then on the full sets.  A cell returns only the links that join
something new, never all pairs.  The leader sits in each of its cells, so sets of two cells meet
only if one of them isn't connected to the leader yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import UPPER, by_bytes, written

SHINGLE = 5  # words
SIMILAR = 80  # percent of the union that must be shared
BANDS, ROWS = 26, 4  # at a similarity of 0.8, one pair in a million agrees in no band
MANTISSA = 10  # bits kept after the first one of the smallest hash
MARGIN = 0.2  # five standard deviations of the estimate
CELL = 400  # documents of one leader that meet in a cell are at most about twice as many
SALTS = 16  # tasks that share the links of one document
SEED = 8
PRIME = np.uint64(0x9E3779B97F4A7C15)
FOLD = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * PRIME
    return value ^ (value >> np.uint64(29))


@lru_cache(maxsize=1)
def _bucket_factors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(SEED)
    return tuple(rng.integers(1, 2**63, (2, BANDS * ROWS), np.uint64) | np.uint64(1))


@lru_cache(maxsize=1 << 17)
def _word_hash(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def shingle_set(text: str, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text; a shorter text is one shingle."""
    words = np.array([_word_hash(word) for word in text.encode().translate(FOLD).split()], np.uint64)
    size = min(shingle, len(words))
    if not size:
        return words
    value = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        value = _mixed(value * PRIME + words[i:len(words) - size + 1 + i])
    return np.unique(value)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bucket leading zeros and mantissa of its smallest hash, as one 16-bit number."""
    factor, shift = _bucket_factors()
    smallest = np.full(len(factor), ~np.uint64(0))
    for start in range(0, len(shingles), 1000):
        hashes = shingles[start:start + 1000, None] * factor + shift
        smallest = np.minimum(smallest, (hashes ^ (hashes >> np.uint64(32))).min(0))
    zeros = 64 - np.frexp(smallest.astype(np.float64))[1]
    mantissa = (smallest << np.minimum(zeros + 1, 63).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    return (zeros.astype(np.uint16) << np.uint16(MANTISSA)) | mantissa.astype(np.uint16)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal buckets, less what different hashes agree in by chance."""
    chance = 0.7 / (1 << MANTISSA)
    return ((others == one).mean(-1) - chance) / (1 - chance)


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """Size, identity and band keys of every row's shingle set; empty sets have no bands."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            sets = [shingle_set(text, shingle) for text in batch.column("text").to_pylist()]
            bands = [np.frombuffer(sketch(s).tobytes(), np.uint64).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
            yield pa.record_batch([
                *[batch.column(name) for name in ("doc_id", "text_key")], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "shingles", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(measure, f"doc_id {kind}, text_key long, n_shingles long, shingles binary, bands array<long>")


def links_within(sets: list[np.ndarray]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links between similar sets, without cycles, and for each set the number of the group that they connect."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.array([sketch(s) for s in sets])
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets)):
        near = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= SIMILAR * np.maximum(sizes, sizes[i])) & (np.arange(len(sets)) > i)
        near = np.flatnonzero(near)
        near = near[estimated_similarity(sketches[i], sketches[near]) >= SIMILAR / 100 - MARGIN]
        if not len(near):
            continue
        together = np.concatenate([sets[j] for j in near])
        at = np.minimum(np.searchsorted(sets[i], together), sizes[i] - 1)
        shared = np.add.reduceat((sets[i][at] == together).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        for j in near[100 * shared >= SIMILAR * (sizes[i] + sizes[near] - shared)].tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links, group


def _compared(docs: DataFrame, cells: DataFrame, shingle: int) -> DataFrame:
    """Confirmed links ``a``, ``b`` between the texts of each cell (``member``, ``cell``); their ``part`` is null.

    A leader with several parts also gets one row for each other member ``a`` of the cell, with the
    leader as ``b``, its ``part`` and whether it is ``apart``, not connected to the leader here.
    """
    wanted = cells.groupBy("member").agg(F.collect_list("cell").alias("cells"))
    texts = docs.select(F.struct("doc_id", "text_key").alias("member"), "text").join(wanted, "member").dropDuplicates(["member"])

    def compare(table: pa.Table) -> pa.Table:
        members, cell = table["member"].combine_chunks(), table["cell"][0].as_py()
        links, group = links_within([shingle_set(text.as_py(), shingle) for text in table["text"]])
        parts, apart = [None] * len(links), [None] * len(links)
        if cell["parts"] > 1:
            leader = members.to_pylist().index(cell["leader"])
            others = [i for i in range(len(group)) if i != leader]
            links += [(i, leader) for i in others]
            parts += [cell["part"]] * len(others)
            apart += (group[others] != group[leader]).tolist()
        ends = [members.take(pa.array([link[end] for link in links], pa.int64())) for end in (0, 1)]
        return pa.table([*[end.field(name) for end in ends for name in ("doc_id", "text_key")], pa.array(parts, pa.int32()), pa.array(apart, pa.bool_())],
                        ["a_id", "a_key", "b_id", "b_key", "part", "apart"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = texts.select("member", "text", F.explode("cells").alias("cell")).groupBy("cell").applyInArrow(
        compare, f"a_id {kind}, a_key long, b_id {kind}, b_key long, part int, apart boolean")
    return found.select(*[F.struct(F.col(f"{end}_id").alias("doc_id"), F.col(f"{end}_key").alias("text_key")).alias(end) for end in "ab"], "part", "apart")


def _dealt(member: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(member), F.col(parts)).cast("int")


def _cells_between_parts(met: DataFrame) -> DataFrame:
    """Cells (``member``, ``cell``) in which members apart from their leader meet those of its other parts."""
    members = met.filter("part is not null").select(F.col("a").alias("member"), F.col("b").alias("leader"), "part", "apart")
    sizes = members.groupBy("leader").agg(F.ceil(F.count_if("apart") / CELL).cast("int").alias("rows"), (F.max("part") + 1).alias("parts"))
    placed = members.join(sizes.filter("rows > 0"), "leader").withColumn("row", _dealt("member", "rows"))

    def cell(row: Column, part: Column) -> Column:
        return F.struct("leader", part.alias("part"), F.lit(1).alias("parts"), row.alias("row"))

    own = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda row: cell(row, F.col("part")))
    others = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != F.col("part")), lambda part: cell(F.col("row"), part))
    return placed.select("member", F.explode(F.when(F.col("apart"), F.concat(own, others)).otherwise(own)).alias("cell"))


def _links(docs: DataFrame, representatives: DataFrame, shingle: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) between representatives of distinct shingle sets."""
    bands = representatives.select("member", F.posexplode("bands").alias("band", "key"))
    leaders = bands.groupBy("band", "key").agg(F.min("member").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    led = bands.join(leaders, ["band", "key"]).select("leader", "member").distinct()
    sizes = led.groupBy("leader").agg(F.ceil(F.count("*") / CELL).cast("int").alias("parts"))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = led.join(sizes, "leader").withColumn(
        "part", F.explode(F.when(F.col("member") == F.col("leader"), everywhere).otherwise(F.array(_dealt("member", "parts")))))
    met = written(_compared(docs, placed.select("member", F.struct("leader", "part", "parts").alias("cell")), shingle), "links")
    links = met.filter("part is null").select("a", "b")
    # Written, so that Spark knows its size: few such members don't move all texts again.
    between = written(_cells_between_parts(met), "cells-between-parts")
    if between.isEmpty():
        return links
    return links.union(written(_compared(docs, between, shingle), "links-between-parts").select("a", "b"))


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """``edges`` with the ``m`` of their ``u``; one vertex may have most edges, so both ends deal them out."""
    copies = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int")).join(copies, ["u", "salt"]).drop("salt")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every end of a link, the smallest vertex that a path of links reaches: ``member``, ``root``.

    Each round hangs the larger neighbours of every vertex, then the smaller ones, onto the
    smallest among them, until all vertices hang on their root.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = _with_least(both, least).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = _with_least(larger, least)
        edges = written(smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smaller.select("u", F.col("m").alias("v")))
                        .filter("u != v").distinct(), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("member"), F.col("v").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``component_key``.

    Documents are linked if they share at least SIMILAR percent of the union of their shingles
    of ``shingle`` words; ``component_id`` is the smallest id that links reach and
    ``component_key`` the key of its text.  Texts without words are linked with nothing.  Rows are told apart by id and text (``text_key`` is the
    text's hash); repeated rows stay, null ids come before all others, null texts are empty,
    other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    sketches = written(_sketches(texts, shingle), "sketches").withColumn("member", F.struct("doc_id", "text_key"))
    full = sketches.filter("n_shingles > 0")
    representatives = written(full.groupBy("shingles").agg(F.min(F.struct("member", "bands")).alias("least")).select("shingles", "least.*"), "distinct-sets")
    roots = smallest_reachable(_links(texts, representatives, shingle))
    rooted = representatives.join(roots, "member", "left").select("shingles", F.coalesce("root", "member").alias("root"))
    root = F.coalesce("root", "member")
    return (sketches.join(rooted, "shingles", "left")
            .select("doc_id", "text_key", "n_shingles", root["doc_id"].alias("component_id"), root["text_key"].alias("component_key")))
