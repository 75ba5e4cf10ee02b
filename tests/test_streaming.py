"""Streaming business means: late and repeated rows, ties, and a stop and restart."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from starling.operators.ratings import mean_ratings, training_ratings
from starling.sources import read_ratings
from starling.streaming import KeyedMeansTable, rating_changes, start_rating_means


def _ts(day: int, second: int = 0) -> datetime.datetime:
    return datetime.datetime(2015, 1, day, 0, 0, second)


def _run(spark, source, table, checkpoint):
    q = start_rating_means(spark, source, table, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    return KeyedMeansTable(table).means(spark)


def _write_part(spark, rows, folder, name):
    schema = "user_id string, business_id string, stars double, rated_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _expected(spark, ratings_df):
    return mean_ratings(training_ratings(ratings_df), "business_id").toPandas()


def test_late_rerating_and_ties(spark):
    # Made-up ratings for the test: u1's re-rating of b1 arrives before the original.
    base = tempfile.mkdtemp(prefix="means-stream-")
    src = os.path.join(base, "src")
    first = [("u1", "b1", 5.0, _ts(9)), ("u2", "b1", 3.0, _ts(2)), ("u2", "b1", 3.0, _ts(2)),
             ("u3", "b2", 2.0, _ts(3))]
    second = [("u1", "b1", 1.0, _ts(1)),          # late and older: must not replace 5.0
              ("u3", "b2", 4.0, _ts(3)),          # same time, larger stars: wins the tie
              ("u4", "b2", 1.0, _ts(4))]
    third = [("u2", "b1", 1.0, _ts(8)), ("u5", "b3", 4.0, _ts(5))]
    _write_part(spark, first, src, "p1")
    _write_part(spark, second, src, "p2")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    mid = {r.business_id: (r.n, r.mean_stars) for r in _run(spark, src + "/*", table, ckpt).collect()}
    assert mid == {"b1": (2, 4.0), "b2": (2, 2.5)}
    _write_part(spark, third, src, "p3")
    final = {r.business_id: (r.n, r.mean_stars) for r in _run(spark, src + "/*", table, ckpt).collect()}
    assert final == {"b1": (2, 3.0), "b2": (2, 2.5), "b3": (1, 4.0)}


def test_restart_matches_batch(spark, sf0001):
    ratings = read_ratings(spark, sf0001)
    indexed = ratings.select("*", F.col("_metadata.row_index").alias("_i"))
    n = indexed.count()
    base = tempfile.mkdtemp(prefix="means-stream-")
    src = os.path.join(base, "src")
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [indexed.filter((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i") for lo, hi in zip(cuts, cuts[1:])]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    _run(spark, src + "/*", table, ckpt)
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    result = _run(spark, src + "/*", table, ckpt)
    assert_same_rows(result, _expected(spark, ratings), tol=1e-9)


def test_changes_need_no_python_call_per_pair(spark, sf0001, capsys):
    rating_changes(read_ratings(spark, sf0001)).explain()
    plan = capsys.readouterr().out
    assert "collect_set" in plan and "Python" not in plan and "Pandas" not in plan
