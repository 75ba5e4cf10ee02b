"""Results must not depend on how a table is stored."""

from __future__ import annotations

import pytest

from starling.operators import minhash
from starling.plans import ratings_jobs, text_jobs
from starling.sources import read_ratings


def _rewritten(spark, sf0001: str, tmp_path, table: str) -> str:
    """The table in several folders whose files have equal names."""
    source = spark.read.parquet(f"{sf0001}/{table}.parquet")
    for i, part in enumerate(source.randomSplit([1.0, 1.0, 1.0], 5)):
        part.coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet/part={i}")
        for file in (tmp_path / f"{table}.parquet" / f"part={i}").glob("part-*.parquet"):
            file.rename(file.with_name("data.parquet"))
        for checksum in (tmp_path / f"{table}.parquet" / f"part={i}").glob(".part-*.crc"):
            checksum.unlink()
    return str(tmp_path)


def test_sample_is_the_same_for_any_files(spark, sf0001, tmp_path):
    one = ratings_jobs.sampled_ratings(spark, sf0001, 0.1, 7).collect()
    many = ratings_jobs.sampled_ratings(spark, _rewritten(spark, sf0001, tmp_path, "ratings"), 0.1, 7).collect()
    assert one and sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_vocabulary_is_the_same_for_any_files(spark, sf0001, tmp_path):
    one = text_jobs.tip_ngram_vocabulary(spark, sf0001).collect()
    many = text_jobs.tip_ngram_vocabulary(spark, _rewritten(spark, sf0001, tmp_path, "tips")).collect()
    assert one and sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_decoded_ratings_equal_the_originals(spark, sf0001):
    decoded = ratings_jobs.decoded_ratings(spark, sf0001).select("user_id", "business_id", "stars", "rated_at")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, read_ratings(spark, sf0001).select(*decoded.columns).collect()))


def test_thresholds_that_would_lose_pairs_are_refused(spark, sf0001):
    with pytest.raises(ValueError):
        minhash.similar_pairs_exact(minhash.distinct_raters(read_ratings(spark, sf0001)), 0.3)
