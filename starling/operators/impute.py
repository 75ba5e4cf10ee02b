"""Fill missing feature values by regressing each column on the others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE = 1e-6  # per row and squared standard deviation, so that equal columns have a solution


def _filled(values: np.ndarray, rounds: list[np.ndarray]) -> np.ndarray:
    """``values`` in standard units with NaN replaced: by 0 at first, then by each round's regressions."""
    missing = np.isnan(values)
    filled = np.where(missing, 0.0, values)
    for weights in rounds:
        filled = np.where(missing, np.column_stack([np.ones(len(filled)), filled]) @ weights, filled)
    return filled


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _regressions(training: DataFrame, width: int, rounds: list[np.ndarray]) -> np.ndarray:
    """Weights (1 + width x width) of every column's regression on the others, from one pass over the rows."""
    side = width + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, side, side))
        for batch in batches:
            values = _matrix(batch.column(0), width)
            rows = np.column_stack([np.ones(len(values)), _filled(values, rounds)])
            for i in range(width):
                known = rows[~np.isnan(values[:, i])]
                total[i] += known.T @ known
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = training.mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    products = np.zeros(width * side * side)
    for cell, value in cells:
        products[cell] = value
    weights = np.zeros((side, width))
    for i, product in enumerate(products.reshape(width, side, side)):
        others = np.delete(np.arange(side), i + 1)
        ridge = np.diag(np.where(others > 0, RIDGE * product[0, 0], 0.0))
        if product[0, 0]:
            weights[others, i] = np.linalg.solve(product[np.ix_(others, others)] + ridge, product[others, i + 1])
    return weights


def impute(df: DataFrame, columns: list[str], training: Column, rounds: int = 3, out: str = "values") -> DataFrame:
    """``df`` with an array ``out`` of ``columns`` in which regressions replace the missing values.

    Missing values start as the mean of the ``training`` rows.  Each round fits every column on all
    others, over the training rows that have it, and then replaces all missing values at once.
    Known values stay as they are; a column without any value in the training rows gets 0.
    """
    stats = df.filter(training).agg(*[f(c) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    means, scales = [stats[i] or 0.0 for i in range(0, len(stats), 2)], [stats[i] or 1.0 for i in range(1, len(stats), 2)]
    standard = F.array(*[F.coalesce((F.col(c) - mean) / scale, F.lit(float("nan"))) for c, mean, scale in zip(columns, means, scales)])
    fitted: list[np.ndarray] = []
    for _ in range(rounds):
        fitted.append(_regressions(df.filter(training).select(standard.alias("values")), len(columns), fitted))

    @F.pandas_udf("array<double>")
    def fill(values: pd.Series) -> pd.Series:
        return pd.Series(list(_filled(np.stack(values), fitted))) if len(values) else values

    return (df.withColumn(out, fill(standard))
            .withColumn(out, F.array(*[F.coalesce(F.col(c).cast("double"), F.col(out)[i] * scale + mean)
                                       for i, (c, mean, scale) in enumerate(zip(columns, means, scales))])))
