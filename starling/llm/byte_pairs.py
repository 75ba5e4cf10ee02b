"""Byte-level BPE: texts to token ids and back, by joining encoded halves.

A token sequence is the encoding of its bytes exactly if every two neighbours, encoded
together, give the same two tokens again.  So two encoded halves can be joined by encoding a
window around the boundary anew and widening it until both of its edges hold: the tokens
outside can't change any more.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.common import by_bytes, schema_with
from starling.llm.token_counts import LONG_UNIT, UNITS

# What the published vocabulary was trained on: contractions, words, numbers, other signs, blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PARTS = 200_000  # encoded text parts a worker remembers before it starts afresh
SHORT = 12  # bytes of the pieces of words that are worth remembering

Tokens = tuple[int, ...]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class PairEncoder:
    """Encodes single parts (matches of the split pattern) by tree reduction over their halves."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.holds: dict[tuple[int, int], bool] = {}
        self.short: dict[bytes, Tokens] = {}

    def encode(self, part: bytes) -> Tokens:
        whole = self.ranks.get(part)
        return (whole,) if whole is not None else self._halves(part)

    def _halves(self, part: bytes) -> Tokens:
        if (known := self.short.get(part)) is not None:
            return known
        if len(part) == 1:
            return (self.ranks[part],)
        middle = len(part) // 2
        return self._remembered(part, self.join(self._halves(part[:middle]), self._halves(part[middle:])))

    def _remembered(self, part: bytes, ids: Tokens) -> Tokens:
        if len(part) <= SHORT:
            if len(self.short) > KNOWN_PARTS:
                self.short.clear()
            self.short[part] = ids
        return ids

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """The encoding of the bytes of two encodings together."""
        if self._pair_holds(left[-1], right[0]):
            return left + right
        start, end, step = len(left) - 1, 1, 1
        while True:
            window = self._merged(b"".join(map(self.bytes_of.__getitem__, left[start:] + right[:end])))
            widen_left = start > 0 and not self._pair_holds(left[start - 1], window[0])
            widen_right = end < len(right) and not self._pair_holds(window[-1], right[end])
            if not widen_left and not widen_right:
                return left[:start] + window + right[end:]
            start = max(0, start - step * widen_left)
            end = min(len(right), end + step * widen_right)
            step *= 2

    def _pair_holds(self, a: int, b: int) -> bool:
        held = self.holds.get((a, b))
        if held is None:
            if len(self.holds) > 4 * KNOWN_PARTS:
                self.holds.clear()
            held = self.holds[a, b] = self._merged(self.bytes_of[a] + self.bytes_of[b]) == (a, b)
        return held

    def _merged(self, window: bytes) -> Tokens:
        """Merge the neighbours of lowest rank, leftmost first, until none is left."""
        if (known := self.short.get(window)) is not None:
            return known
        ranks, n = self.ranks, len(window)
        end = list(range(1, n + 1))  # where the token that starts here ends; 0: merged away
        before = list(range(-1, n - 1))
        heap = [(ranks[window[i:i + 2]], i, i + 2) for i in range(n - 1) if window[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, j = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != j:
                continue  # one of the two has been merged since
            end[i], end[middle] = j, 0
            if j < n:
                before[j] = i
                if (rank := ranks.get(window[i:end[j]])) is not None:
                    heapq.heappush(heap, (rank, i, end[j]))
            if (k := before[i]) >= 0 and (rank := ranks.get(window[k:j])) is not None:
                heapq.heappush(heap, (rank, k, j))
        return self._remembered(window, tuple(ranks[window[i:j]] for i, j in enumerate(end) if j))


@lru_cache(maxsize=1)
def text_encoder(rank_file: bytes) -> TextEncoder:
    """The encoder that all tasks of one worker process share."""
    return TextEncoder(read_ranks(rank_file))


class TextEncoder(dict):
    """Token ids by text unit; a unit is encoded when it is first asked for, and long ones each time."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        import regex
        self.pairs = PairEncoder(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.parts: dict[str, Tokens] = {}

    def __missing__(self, unit: str) -> Tokens:
        ids: Tokens = ()
        for part in self.split(unit):
            if (own := self.parts.get(part)) is None:
                own = self.pairs.encode(part.encode())
                if len(part) < LONG_UNIT:
                    self.parts[part] = own
            ids += own
        if len(unit) < LONG_UNIT:
            self[unit] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if len(self) > KNOWN_PARTS:
            self.clear()
            self.parts.clear()
        return list(chain.from_iterable(map(self.__getitem__, UNITS.findall(text))))


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """One row per document: ``doc_id`` and its token ``ids``, without special tokens.

    ``rank_file`` is the content of a rank file that holds every single byte.  A null or empty
    text has no ids.  Repeated rows and null ids are kept, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for batch in by_bytes(batches, "text"):
            ids = [np.array(encoder.encode(text), np.int32) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate(ids))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends), flat)})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes of all tokens of ``ids``, joined; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(shared.value)
        token = np.empty(max(ranks.values()) + 1, object)
        token[list(ranks.values())] = list(ranks)
        for batch in by_bytes(batches, "ids"):
            ids = batch.column("ids")
            flat = token[ids.flatten().to_numpy(zero_copy_only=False)]
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
            texts = [b"".join(flat[start:end].tolist()) for start, end in zip(ends, ends[1:])]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(decode, schema_with(kept, "decoded", T.BinaryType()))
