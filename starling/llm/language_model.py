"""Log-probabilities of texts under a word model learned from the corpus itself.

The model is a backoff automaton.  Its states are the context of each word of the corpus and the
empty context; an arc carries the log-probability of a word that was seen after the context, and
where a state has no arc for it, a failure arc leads to the empty context at a price.  A text is
read once from left to right.  States and arcs grow with the corpus; therefore texts are scored
in blocks, each with the states and arcs of its own texts only.

Pairs of words are counted by 64-bit hashes.  Every block sends its distinct pairs, in order and
cut into ranges of hashes, and gets the totals back in the same order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import UPPER, in_blocks, written

LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
END = b""  # the token that ends a text, and the context in which one begins
DISCOUNT = 0.5  # taken off each count, for words and pairs that were not seen
BLOCK_BYTES = 8 << 20
PART = 100_000  # tokens held as Python objects at a time
PRIME = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str) -> list[bytes]:
    """Words between ASCII blanks, A-Z in lower case, then the end."""
    return [*text.encode().translate(LOWER).split(), END]


class _Block(NamedTuple):
    """The texts of a block, one after another, as numbers of distinct tokens and pairs."""
    kinds: pa.Array  # distinct tokens
    before: np.ndarray  # for each token read, the number of its context
    read: np.ndarray
    lengths: np.ndarray  # tokens per text
    pairs: np.ndarray  # sorted hashes of the distinct pairs
    pair: np.ndarray  # for each token read, the place in ``pairs`` of its context and itself


def _read_block(texts: pa.ChunkedArray) -> _Block:
    parts, words, lengths = [], [END], []
    for text in texts:
        own = tokens(text.as_py())
        words += own
        lengths.append(len(own))
        if len(words) >= PART:
            parts.append(pa.array(words, pa.binary()))
            words = []
    coded = pa.concat_arrays([*parts, pa.array(words, pa.binary())]).dictionary_encode()
    del parts, words
    ids = coded.indices.to_numpy()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    pairs = hashes[ids[:-1]]
    pairs *= PRIME
    pairs += hashes[ids[1:]]
    order = pairs.argsort()
    pairs = pairs[order]
    new = np.concatenate([[True], pairs[1:] != pairs[:-1]])
    pair = np.empty(len(pairs), np.int32)
    pair[order] = np.cumsum(new, dtype=np.int32) - 1
    return _Block(coded.dictionary, ids[:-1], ids[1:], np.array(lengths), pairs[new], pair)


def _in_training(group: pa.Table, block: _Block) -> np.ndarray:
    return np.repeat(group["training"].to_numpy(), block.lengths)


def _packed(numbers: np.ndarray) -> bytes:
    """``numbers`` of 8 bytes, with the lowest byte of all first: the high ones hardly differ, so they compress to little."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all parts, one after another."""
    return np.concatenate([np.frombuffer(part.as_py(), np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for part in column])


def _pair_totals(blocks: DataFrame, n_ranges: int) -> DataFrame:
    """For each block and range of hashes, how often its pairs occur in all training texts.

    ``first`` marks every pair seen in training once, in one of the blocks that hold it.
    """
    def send(group: pa.Table) -> pa.Table:
        block = _read_block(group["text"])
        n = np.bincount(block.pair[_in_training(group, block)], minlength=len(block.pairs))
        ranges = (block.pairs >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
        used, starts = np.unique(ranges, return_index=True)
        parts = [slice(*ends) for ends in zip(starts, [*starts[1:], len(ranges)])]
        return pa.table({"block": pa.array([group["block"][0].as_py()] * len(used), pa.int32()), "range": pa.array(used.astype(np.int32)),
                         "pairs": pa.array([_packed(block.pairs[part]) for part in parts], pa.binary()),
                         "n": pa.array([_packed(n[part]) for part in parts], pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        _, least, place = np.unique(_unpacked(group["pairs"], np.uint64), return_index=True, return_inverse=True)
        totals = np.bincount(place, _unpacked(group["n"], np.int64)).astype(np.int64)
        first = np.zeros(len(place), bool)
        first[least] = totals > 0
        cuts = np.cumsum(pc.binary_length(group["pairs"]).to_numpy() // 8)[:-1]
        return pa.table({"block": group["block"], "range": group["range"],
                         "totals": pa.array([_packed(part) for part in np.split(totals[place], cuts)], pa.binary()),
                         "first": pa.array([part.tobytes() for part in np.split(first, cuts)], pa.binary())})

    sent = blocks.select("block", "text", "training").groupBy("block").applyInArrow(send, "block int, range int, pairs binary, n binary")
    return sent.groupBy("range").applyInArrow(add, "block int, range int, totals binary, first binary")


def _token_counts(blocks: DataFrame, pair_totals: DataFrame) -> DataFrame:
    """Each block's distinct tokens with their number in its training texts.

    Summed over all blocks, ``followers`` is the number of different tokens seen after a token.
    """
    def count(group: pa.Table, totals: pa.Table) -> pa.Table:
        block = _read_block(group["text"])
        context = np.zeros(len(block.pairs), np.int64)
        context[block.pair] = block.before
        first = np.concatenate([np.frombuffer(part.as_py(), bool) for part in totals.sort_by("range")["first"]])
        n = np.bincount(block.read[_in_training(group, block)], minlength=len(block.kinds))
        return pa.table({"block": pa.array([group["block"][0].as_py()] * len(n), pa.int32()), "token": block.kinds,
                         "n": n, "followers": np.bincount(context[first], minlength=len(n))})

    texts, marks = blocks.select("block", "text", "training"), pair_totals.select("block", "range", "first")
    return texts.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        count, "block int, token binary, n long, followers long")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by the model of those rows for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-0.1 smoothed single tokens) and ``score`` (the automaton), both log10.
    All tokens that training lacks count as one unknown token.  Null texts are empty ones and
    consist of their end.  Without training texts every probability is one.  Repeated rows are
    scored and counted each; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    blocks, n_blocks = in_blocks(texts, BLOCK_BYTES)
    pair_totals = written(_pair_totals(blocks, n_blocks), "pair-totals")
    by_block = written(_token_counts(blocks, pair_totals), "block-tokens")
    counts = by_block.groupBy("token").agg(F.sum("n").alias("count"), F.sum("followers").alias("followers"))
    total, kinds = counts.filter("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    base_total = total + 0.1 * (kinds + 1)

    def score(group: pa.Table, model: pa.Table) -> pa.Table:
        block = _read_block(group["text"])
        words, arcs = model.filter(pc.is_valid(model["token"])), model.filter(pc.is_valid(model["range"])).sort_by("range")
        place = pc.index_in(block.kinds, words["token"].combine_chunks()).to_numpy()
        count, followers = (words[name].to_numpy()[place] for name in ("count", "followers"))
        seen = _unpacked(arcs["totals"], np.int64)[block.pair]
        alone = np.where(count > 0, count - DISCOUNT, DISCOUNT * kinds) / total if total else np.ones(len(count))
        failure = np.where(count > 0, DISCOUNT * followers / np.maximum(count, 1), 1.0)
        backed_off = failure[block.before] * alone[block.read]
        arc = np.maximum(seen - DISCOUNT, 0) / np.maximum(count[block.before], 1) + backed_off
        starts = np.cumsum(block.lengths) - block.lengths

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        return pa.table({"doc_id": group["doc_id"], "n_tokens": block.lengths, "n_known": per_text((count > 0).astype(np.int64)[block.read]),
                         "train_tokens": np.full(len(starts), total, np.int64),
                         "base_score": per_text(np.log10((count + 0.1) / base_total)[block.read]), "score": per_text(np.log10(arc))})

    needed = written(by_block.select("block", "token").join(counts, "token").select("block", "token", "count", "followers"), "needed-tokens")
    model = needed.unionByName(pair_totals.select("block", "range", "totals"), allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(model.groupBy("block")).applyInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
