"""Remove passages that an earlier document already holds, byte for byte.

Texts are parsed into phrases at triggers: a trigger is the place of the smallest rolling hash
within reach, so equal passages get equal phrases wherever they stand.  All windows of SPAN
bytes with the same trigger form a phrase, and equal windows lie at the same place of phrases
with the same trigger.  Phrases form a dictionary.  Only phrases whose trigger occurs again are
sent on, each once per block of documents; where they meet, their windows are sorted and each is
assigned to the first document that holds it.  A passage in many documents is thus compared once
for each block, not for each document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.common import in_blocks, written

SPAN = 50  # bytes of a passage that counts as repeated
GRAM = 16  # bytes that a trigger's hash looks at
REACH = SPAN - GRAM + 1  # places of a trigger within a window
BLOCK_BYTES = 8 << 20
PARSE_BYTES = 1 << 20  # text parsed at once, whole documents
MIX = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = np.uint64(31)
NO_ID = np.iinfo(np.int64).max


def _mixed(value: np.ndarray) -> np.ndarray:
    value = value * MIX
    return (value ^ (value >> np.uint64(32))) * MIX


def _read(data: bytes, n: int, offset: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` places on, as numbers."""
    return np.ndarray((n,), "<u8", data, offset, (1,))


def window_hashes(data: bytes, starts: np.ndarray) -> np.ndarray:
    """A hash of the SPAN bytes from each of ``starts`` on."""
    value = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, SPAN - 8, 8), SPAN - 8):
        value = _mixed(value ^ _read(data, len(data) - SPAN, offset)[starts])
    return value


@dataclass
class Phrases:
    """Phrases of some texts: the first and last window start, trigger hash, identity and text number."""

    data: bytes
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    identity: np.ndarray
    text: np.ndarray


def parse(texts: list[bytes], number: int = 0) -> Phrases:
    """The phrases of ``texts``, which are numbered from ``number`` on."""
    lengths = np.array([len(text) for text in texts])
    data = b"".join(texts) + bytes(SPAN + 8)
    n, ends = int(lengths.sum()), np.cumsum(lengths)
    hashes = _mixed(_mixed(_read(data, n, 0)) ^ _read(data, n, 8))
    smallest = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < REACH:  # the smallest among REACH places, the leftmost of equal ones
        step = min(width, REACH - width)
        smallest = np.minimum(smallest[:-step], smallest[step:]) if len(smallest) > step else smallest[:0]
        width += step
    inside = np.ones(n, bool)  # windows may not reach into the next text
    for start, end in zip(ends - lengths, ends):
        inside[max(start, end - SPAN + 1):end] = False
    starts = np.flatnonzero(inside)
    trigger = (smallest[starts] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.diff(trigger, prepend=-1))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts[:0]
    identity = _mixed(window_hashes(data, first) ^ _mixed(window_hashes(data, last) + (last - first).astype(np.uint64)))
    return Phrases(data, first, last, hashes[trigger[new]], identity, np.searchsorted(ends, first, "right") + number)


def _parsed(texts: list[bytes]) -> list[Phrases]:
    parts, start, held = [], 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= PARSE_BYTES or i == len(texts) - 1:
            parts.append(parse(texts[start:i + 1], start))
            start, held = i + 1, 0
    return parts


def _texts(group: pa.Table) -> list[bytes]:
    return [text or b"" for text in group["text"].cast(pa.binary()).to_pylist()]


def _order_ids(group: pa.Table) -> np.ndarray:
    return np.array([NO_ID if i is None else i for i in group["order_id"].to_pylist()], np.int64)


def _all(parts: list[Phrases], name: str) -> np.ndarray:
    return np.concatenate([getattr(part, name) for part in parts]) if parts else np.zeros(0, np.int64)


def _packets(bucket_of: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Which elements go to which bucket."""
    order = np.argsort(bucket_of, kind="stable")
    cuts = np.searchsorted(bucket_of[order], np.arange(buckets + 1))
    return [(b, order[start:end]) for b, (start, end) in enumerate(zip(cuts, cuts[1:])) if end > start]


def _numbers(column: pa.ChunkedArray, kind: str = "<u8") -> list[np.ndarray]:
    return [np.frombuffer(value, kind) for value in column.to_pylist()]


def _repeated_triggers(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block, its triggers that other blocks have, too."""
    def send(group: pa.Table) -> pa.Table:
        triggers = np.unique(_all(_parsed(_texts(group)), "trigger"))
        packets = _packets((triggers % np.uint64(buckets)).astype(np.int64), buckets)
        return pa.table({"bucket": pa.array([b for b, _ in packets], pa.int32()), "block": pa.array([group["block"][0].as_py()] * len(packets), pa.int32()),
                         "triggers": pa.array([triggers[own].tobytes() for _, own in packets], pa.binary())})

    def meet(group: pa.Table) -> pa.Table:
        sent = _numbers(group["triggers"])
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        again = values[counts > 1]
        shared = [own[np.isin(own, again, assume_unique=True)].tobytes() for own in sent]
        return pa.table({"block": group["block"], "triggers": pa.array(shared, pa.binary())})

    sent = blocks.groupBy("block").applyInArrow(send, "bucket int, block int, triggers binary")
    return sent.groupBy("bucket").applyInArrow(meet, "block int, triggers binary").filter(F.length("triggers") > 0)


def _earlier_windows(blocks: DataFrame, triggers: DataFrame, buckets: int) -> DataFrame:
    """For each block, phrases with the windows that a document before the block's first one with it holds."""
    def send(group: pa.Table, known: pa.Table) -> pa.Table:
        parts, ids = _parsed(_texts(group)), _order_ids(group)
        trigger, identity, owner = _all(parts, "trigger"), _all(parts, "identity"), ids[_all(parts, "text").astype(np.int64)]
        order = np.lexsort((owner, identity))
        own = order[np.flatnonzero(np.diff(identity[order], prepend=identity[order][:1] + np.uint64(1)))] if len(order) else order
        values, counts = np.unique(trigger[own], return_counts=True)
        again = np.concatenate([values[counts > 1], *_numbers(known["triggers"])])
        own = np.sort(own[np.isin(trigger[own], again)])
        texts: list[bytes] = []
        offset = 0
        for part in parts:
            places = own[(own >= offset) & (own < offset + len(part.first))] - offset
            texts += [part.data[a:b + SPAN] for a, b in zip(part.first[places].tolist(), part.last[places].tolist())]
            offset += len(part.first)
        packets = _packets((trigger[own] % np.uint64(buckets)).astype(np.int64), buckets)
        return pa.table({
            "bucket": pa.array([b for b, _ in packets], pa.int32()), "block": pa.array([group["block"][0].as_py()] * len(packets), pa.int32()),
            "identities": pa.array([identity[own[p]].tobytes() for _, p in packets], pa.binary()),
            "owners": pa.array([owner[own[p]].tobytes() for _, p in packets], pa.binary()),
            "phrases": pa.array([[texts[i] for i in p] for _, p in packets], pa.list_(pa.binary()))})

    def meet(group: pa.Table) -> pa.Table:
        phrases = group["phrases"].combine_chunks().flatten()
        data = b"".join(phrases.to_pylist()) + bytes(8)
        lengths = pc.binary_length(phrases).to_numpy().astype(np.int64)
        owner = np.concatenate(_numbers(group["owners"], "<i8"))
        windows = lengths - SPAN + 1
        place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        hashes = window_hashes(data + bytes(SPAN), place + np.repeat(np.cumsum(lengths) - lengths, windows))
        holder = np.repeat(owner, windows)
        order = np.argsort(hashes)
        starts = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order][:1] + np.uint64(1)))
        first = np.empty_like(holder)
        first[order] = np.repeat(np.minimum.reduceat(holder[order], starts), np.diff(np.append(starts, len(order))))
        bits = np.where(first < holder, np.uint64(1) << place.astype(np.uint64), np.uint64(0))
        earlier = np.bitwise_or.reduceat(bits, np.cumsum(windows) - windows)
        cuts = np.cumsum([0, *map(len, _numbers(group["identities"]))])
        kept = [np.flatnonzero(earlier[a:b]) + a for a, b in zip(cuts, cuts[1:])]
        identity = np.concatenate(_numbers(group["identities"]))
        return pa.table({"block": group["block"], "identities": pa.array([identity[k].tobytes() for k in kept], pa.binary()),
                         "earlier": pa.array([earlier[k].tobytes() for k in kept], pa.binary())})

    sent = blocks.groupBy("block").cogroup(triggers.groupBy("block")).applyInArrow(
        send, "bucket int, block int, identities binary, owners binary, phrases array<binary>")
    return sent.groupBy("bucket").applyInArrow(meet, "block int, identities binary, earlier binary").filter(F.length("earlier") > 0)


def _covered(parts: list[Phrases], ids: np.ndarray, identities: np.ndarray, earlier: np.ndarray) -> list[np.ndarray]:
    """For each part, which of its bytes a window of an earlier document covers."""
    identity, owner = _all(parts, "identity"), ids[_all(parts, "text").astype(np.int64)]
    values, inverse = np.unique(identity, return_inverse=True)
    first = np.full(len(values), NO_ID)
    np.minimum.at(first, inverse, owner)
    known = np.zeros(len(values), np.uint64)
    known[np.searchsorted(values, identities)] = earlier
    bits = np.where(owner > first[inverse], ~np.uint64(0), known[inverse]) if len(values) else np.zeros(0, np.uint64)
    covered, offset = [], 0
    for part in parts:
        own, size = bits[offset:offset + len(part.first)], len(part.data) - SPAN - 8
        change = np.zeros(size + SPAN + 1, np.int64)
        for k in range(REACH):
            starts = part.first[(part.first + k <= part.last) & ((own >> np.uint64(k)) & np.uint64(1)).astype(bool)] + k
            change[starts] += 1
            change[starts + SPAN] -= 1
        covered.append(np.cumsum(change)[:size] > 0)
        offset += len(part.first)
    return covered


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that a SPAN-byte string of an earlier document covers.

    Documents are ordered by the integer ``doc_id``; those without one come last, and rows with
    equal ids don't take from each other.  All strings are judged on the input.  Returns
    ``document`` (all columns but the text as a struct), ``n_bytes``, ``removed`` (start and end
    of each maximal run of removed bytes) and ``kept`` (the other bytes; a cut can split a
    character).  A null text is an empty one.
    """
    rest = [name for name in docs.columns if name != "text"]
    rows = docs.select(F.struct(*rest).alias("document"), F.col("doc_id").cast("long").alias("order_id"), "text", "doc_id")
    blocks, buckets = in_blocks(rows, BLOCK_BYTES)
    blocks = blocks.drop("doc_id")
    lean = blocks.drop("document")
    triggers = written(_repeated_triggers(lean, buckets), "repeated-triggers")
    windows = written(_earlier_windows(lean, triggers, buckets), "earlier-windows")

    def cut(group: pa.Table, found: pa.Table) -> pa.Table:
        texts, ids = _texts(group), _order_ids(group)
        parts = _parsed(texts)
        none = np.zeros(0, np.uint64)
        covered = _covered(parts, ids, np.concatenate([none, *_numbers(found["identities"])]), np.concatenate([none, *_numbers(found["earlier"])]))
        flags = np.concatenate([np.zeros(0, bool), *covered])
        data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        runs, kept = [], []
        for start, end in zip(ends, ends[1:]):
            own = flags[start:end]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
            runs.append([{"start": a, "end": b} for a, b in edges.tolist()])
            kept.append(data[start:end][~own].tobytes())
        return pa.table([group["document"], pa.array(np.diff(ends), pa.int64()),
                         pa.array(runs, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(kept, pa.binary())],
                        ["document", "n_bytes", "removed", "kept"])

    run = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([blocks.schema["document"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("removed", T.ArrayType(run)), T.StructField("kept", T.BinaryType())])
    return blocks.groupBy("block").cogroup(windows.groupBy("block")).applyInArrow(cut, schema)
