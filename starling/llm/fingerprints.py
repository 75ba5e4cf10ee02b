"""Fingerprints of texts whose agreement estimates the overlap of their weighted terms.

Consistent weighted sampling: every term has gamma-distributed random numbers of its own, drawn
from its hash, and each of SAMPLES independent samples picks one term and one level of its weight.
Two texts pick the same with a probability equal to their generalised Jaccard similarity, the sum
of the smaller weights over the sum of the larger ones.  A term's weight is how often it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.common import UPPER, by_bytes, schema_with

SAMPLES = 96  # the estimate's standard deviation is at most 0.051
DIGITS = 4  # hexadecimal digits of a sample; different ones agree once in 65,536 times
SEED = 11
AT_ONCE = 250  # terms of a text looked at together
PRIME = np.uint64(0x9E3779B97F4A7C15)
FOLD = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


@lru_cache(maxsize=1)
def _streams() -> np.ndarray:
    """An odd factor for each sample, which turns a term's hash into random bits."""
    return np.random.default_rng(SEED).integers(0, 2**63, (SAMPLES, 1), np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _gamma() -> tuple[np.ndarray, np.ndarray]:
    """65,536 equally likely values of the Gamma(2, 1) distribution, and their logarithms."""
    value = np.geomspace(1e-4, 30, 1_000_000)
    drawn = np.interp((np.arange(65_536) + 0.5) / 65_536, 1 - (1 + value) * np.exp(-value), value)
    return drawn.astype(np.float32), np.log(drawn).astype(np.float32)


def samples(weights: dict[bytes, int]) -> np.ndarray:
    """The SAMPLES picks from weighted terms as 16-bit numbers; without terms all are zero."""
    best, picked = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    if not weights:
        return picked.astype(">u2")
    gamma, log_gamma = _gamma()
    every = np.arange(SAMPLES)
    hashes = pd.util.hash_array(np.array(list(weights), object), categorize=False)
    logs = np.log(np.array(list(weights.values()), np.float32))
    for start in range(0, len(hashes), AT_ONCE):
        own, weight = hashes[start:start + AT_ONCE], logs[start:start + AT_ONCE]
        mixed = own * _streams()
        mixed ^= mixed >> np.uint64(32)
        mixed *= PRIME
        bits = mixed.view(np.uint16).reshape(*mixed.shape, 4)
        step = gamma.take(bits[:, :, 3].astype(np.intp), mode="clip")
        shift = bits[:, :, 1] * np.float32(1 / 65_536)
        level = np.floor(weight / step + shift)
        value = log_gamma.take(bits[:, :, 2].astype(np.intp), mode="clip") - step * (level - shift + 1)
        least = value.argmin(1)
        smaller = value[every, least] < best
        best = np.where(smaller, value[every, least], best)
        picked = np.where(smaller, (own[least] + level[every, least].astype(np.uint64)) * PRIME, picked)
    return (picked >> np.uint64(48)).astype(">u2")


def fingerprint(text: str) -> str:
    """The fingerprint of one text: SAMPLES times DIGITS hexadecimal digits."""
    return samples(Counter(text.encode().translate(FOLD).split())).tobytes().hex()


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a string column ``name``, the fingerprint of the column ``text``.

    Terms are words between ASCII blanks with A-Z in lower case, so equal texts have equal
    fingerprints.  Null and empty texts and texts of blanks all have the one of zeros.  Repeated
    rows and null ids stay; a column called ``name`` is replaced.
    """
    kept = docs.drop(name)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            prints = [fingerprint(value or "") for value in batch.column(text).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(prints, pa.string())], [*batch.schema.names, name])

    return kept.mapInArrow(measure, schema_with(kept, name, T.StringType()))


def _agreement(one: pd.Series, other: pd.Series) -> pd.Series:
    def samples_of(prints: str) -> np.ndarray:
        return np.frombuffer(prints.encode(), f"S{DIGITS}")

    return pd.Series([None if a is None or b is None else (samples_of(a) == samples_of(b)).mean() for a, b in zip(one, other)], dtype=float)


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity of two texts from their fingerprints, 0 to 1; null if one is missing."""
    return F.pandas_udf(_agreement, "double")(one, other)
