"""A text-quality score learned from labelled documents.

Random Fourier features of simple text statistics approximate a Gaussian kernel; ridge
regression on them needs only sums over documents, which Spark adds up by partition.  Isotonic
regression on labelled documents that the fit left out turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.common import by_bytes, schema_with, written

N_STATISTICS = 13
N_FEATURES = 300
KERNEL_WIDTH = 3.0  # in standard deviations of the statistics
RIDGE = 1e-3  # per training document
SEED = 20
BINS = 1000  # of raw scores, for calibration


def statistics_of(text: str) -> list[float]:
    """Length, word, line and character-class figures of a whole text; all finite, also for ''."""
    data = text.encode()
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split("\n") if line and not line.isspace()]
    n, n_words, n_lines = max(len(data), 1), max(len(words), 1), max(len(lines), 1)
    of = lambda signs: by_byte[list(signs)].sum()
    return [np.log1p(len(data)), np.log1p(len(words)), n / n_words / 10, len(set(words)) / n_words,
            len(set(lines)) / n_lines, np.log1p(n_words / n_lines), by_byte[65:91].sum() / n, by_byte[48:58].sum() / n,
            np.log1p(of(b"#*$%&|<>") / n_words), np.log1p(of(b"!?") / n_words), np.log1p(of(b".,;:") / n_words),
            by_byte[128:].sum() / n, of(b"{}[]()=/\\_@~^+") / n]


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (the text's hash) and ``statistics``.  A null text counts as an empty one."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            rows = [statistics_of(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                                   "statistics": pa.array(rows, pa.list_(pa.float64()))})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    return texts.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class QualityModel:
    """Everything that scoring needs; its size doesn't depend on the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # raw scores and, for each, the share of good documents
    good: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        directions = rng.normal(0, 1 / KERNEL_WIDTH, (N_STATISTICS, N_FEATURES))
        waves = np.cos(((statistics - self.mean) / self.scale) @ directions + rng.uniform(0, 2 * np.pi, N_FEATURES))
        return np.hstack([waves * np.sqrt(2 / N_FEATURES), np.ones((len(statistics), 1))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; a thousandth of the raw score keeps the order within equal ones."""
        raw = self.raw_scores(statistics)
        return 0.999 * np.interp(raw, self.raw, self.good) + 0.001 * raw


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the features' products with each other and with the labels, added up by partition."""
    size = N_FEATURES + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(_matrix(batch.column("statistics"))) if batch.num_rows else np.zeros((0, size))
            total += x.T @ np.hstack([x, batch.column("quality").to_numpy(zero_copy_only=False)[:, None]])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.select("statistics", F.col("quality").cast("double").alias("quality")).mapInArrow(partial, "cell long, value double")
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.bincount(sums["cell"].to_numpy(np.int64), sums["value"].to_numpy(np.float64), size * (size + 1)).reshape(size, size + 1)
    return total[:, :size], total[:, size]


def _calibrated(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    scored = _scored(rows.select("statistics", "quality"), model.raw_scores)
    binned = scored.groupBy(F.round(F.col("score") * BINS).alias("bin")).agg(
        F.avg("quality").alias("label"), F.count("*").cast("double").alias("weight"))
    binned = binned.select((F.col("bin") / BINS).alias("features"), "label", "weight")
    if binned.isEmpty():
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    fitted = IsotonicRegression(weightCol="weight").fit(binned)
    return fitted.boundaries.toArray(), np.clip(fitted.predictions.toArray(), 0, 1)


def _scored(rows: DataFrame, scores) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = pa.array(scores(_matrix(batch.column("statistics"))))
                yield pa.record_batch([*batch.columns, values], [*batch.schema.names, "score"])

    return rows.mapInArrow(score, schema_with(rows, "score", T.DoubleType()))


def fit_quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) that have statistics.

    A quarter of them calibrates the scores.  Null labels are left out, of contradicting ones
    the lowest counts.  Without any label every score is the same.
    """
    truth = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = written(statistics.join(truth, "doc_id"), "labelled-statistics")
    parts = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    n, *moments = rows.agg(F.count("*"), *map(F.avg, parts), *map(F.stddev_pop, parts)).first()
    moments = np.array([0.0 if m is None else m for m in moments]).reshape(2, -1)
    untrained = QualityModel(moments[0], np.where(moments[1] > 1e-9, moments[1], 1.0), np.zeros(N_FEATURES + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    apart: Column = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    products, targets = _normal_equations(rows.filter(~apart), untrained)
    penalty = np.diag([RIDGE * max(n, 1)] * N_FEATURES + [1e-9])
    weights = np.linalg.solve(products + penalty, targets)
    fitted = QualityModel(untrained.mean, untrained.scale, weights, untrained.raw, untrained.good)
    return QualityModel(fitted.mean, fitted.scale, weights, *_calibrated(rows.filter(apart), fitted))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` and ``score``, the probability that it is a good text.

    Scores depend on the text alone.  Repeated rows get equal scores, null ids are kept, null
    texts are scored as empty ones, other columns are ignored.
    """
    statistics = written(text_statistics(docs), "quality-statistics")
    model = fit_quality_model(statistics, labels)
    return _scored(statistics, model.scores).drop("statistics")
