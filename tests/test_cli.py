"""Command-line jobs over CSV inputs and over a table folder."""

import os
import tempfile

from conftest import assert_same_rows
from starling import cli
from starling.plans import similarity_jobs
from starling.sources import read_ratings


def _csv(df, name):
    path = os.path.join(tempfile.mkdtemp(prefix="cli-"), name)
    df.write.option("header", True).csv(path)
    return path


def test_similar_pairs_from_csv_matches_the_job(spark, sf0001):
    ratings = _csv(read_ratings(spark, sf0001).select("user_id", "business_id", "stars"), "ratings")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "pairs")
    got = cli.similar_pairs_from_csv(spark, ratings, out, family="rank")
    assert_same_rows(got, similarity_jobs.similar_business_pairs_parity(spark, sf0001).toPandas(), tol=1e-12)


def test_run_command_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "means")
    cli.main(["run", "business_mean_ratings", sf0001, out])
    from starling.plans import ratings_jobs
    assert_same_rows(spark.read.parquet(out), ratings_jobs.business_mean_ratings(spark, sf0001).toPandas(), tol=1e-9)
