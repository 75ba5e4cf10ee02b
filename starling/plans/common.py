"""Shared steps of the jobs: loading the training and scoring tables, and materialising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.llm.common import written
from starling.operators.ratings import scoring_pairs, training_ratings
from starling.session import output_path
from starling.sources import read_holdout, read_ratings


def load_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings, one per (user_id, business_id): the latest, ties to larger stars."""
    return training_ratings(read_ratings(spark, data_dir))


def load_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holdout pairs with ``label`` and ``copies``."""
    return scoring_pairs(read_holdout(spark, data_dir))


def materialise(df: DataFrame) -> DataFrame:
    """``df`` stored once as Parquet in the shared folder of this run.

    A reused intermediate (weights, clean features) is computed once; a lost executor later
    re-reads it instead of recomputing the joins that produced it.  Its shuffle files go at once, and
    as Parquet it takes a fraction of a checkpoint's space.
    """
    return written(df, "step")


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under this run's output folder and return the stored table."""
    path = output_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`load_training`, stored once."""
    return written(load_training(spark, data_dir), "training-ratings")
