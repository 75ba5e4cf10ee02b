"""Token counts of texts under a tokenizer file, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import by_bytes

# A text may be cut before an ASCII blank that follows a non-blank character: no token of a
# byte-level tokenizer and no special token reaches across such a place.
UNITS = re.compile(r"\s*\S+(?:(?![ \t\n\r])\s+\S+)*|\s+")
KNOWN_UNITS = 600_000  # lengths a worker remembers before it starts afresh
LONG_UNIT = 40  # characters from which on a unit is forgotten with its batch: text without blanks is one unit
ENCODE_BYTES = 1 << 20  # text handed to the tokenizer at once


class UnitLengths:
    """Numbers of tokens of text units; each distinct unit is encoded once, in batches of equal bytes."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        self.long: list[str] = []

    def learn(self, units: Iterable[str]) -> None:
        batch: list[str] = []
        held = 0
        for unit in units:
            batch.append(unit)
            held += len(unit)
            if held >= ENCODE_BYTES:
                self._encode(batch)
                batch, held = [], 0
        self._encode(batch)

    def _encode(self, units: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(units, add_special_tokens=False)
        self.known.update(zip(units, map(len, encoded)))
        self.long += [unit for unit in units if len(unit) >= LONG_UNIT]

    def count(self, texts: list[str]) -> list[int]:
        units = [UNITS.findall(text) for text in texts]
        if len(self.known) > KNOWN_UNITS:
            self.known = {}
        self.learn(set(chain.from_iterable(units)) - self.known.keys())
        counts = [sum(map(self.known.__getitem__, parts)) for parts in units]
        for unit in self.long:
            del self.known[unit]
        self.long = []
        return counts


@lru_cache(maxsize=1)
def unit_lengths(tokenizer_json: str) -> UnitLengths:
    """The counter that all tasks of one worker process share."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return UnitLengths(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_json`` is the content of a byte-level tokenizer file.  Begin, end and padding
    tokens are not added; special strings inside a text count as the tokenizer takes them.
    A null text counts as an empty one: zero bytes, zero tokens.  Repeated rows are counted
    each on its own, null ids are kept, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unit_lengths(shared.value)
        for batch in by_bytes(batches, "text"):
            texts = batch.column("text")
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": pa.array(counter.count(texts.to_pylist()), pa.int64())})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"doc_id {id_type}, n_bytes long, n_tokens long")
