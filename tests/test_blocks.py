"""Pair sums in blocks: the same weights, similarities and predictions as by hand or by joins, and no row per common group."""

import itertools

import pytest

from starling.operators import cf
from test_tiles import RATINGS


@pytest.fixture
def train(spark):
    return spark.createDataFrame(RATINGS, "user_id string, business_id string, stars double")


def test_predictions_need_no_stored_weights(train, monkeypatch, capsys):
    pairs = train.select("user_id").distinct().crossJoin(train.select("business_id").distinct())
    in_blocks = cf.item_cf(train, pairs)
    got = {(r[0], r[1]): round(r[2], 9) for r in in_blocks.collect()}
    in_blocks.explain()
    assert "tile_row" not in capsys.readouterr().out
    monkeypatch.setattr(cf, "BUSY", 4)  # businesses with more raters take joins
    assert {(r[0], r[1]): round(r[2], 9) for r in cf.item_cf(train, pairs).collect()} == got
    assert len(got) == pairs.count()


def test_training_ratings_are_stored_as_parquet(spark, sf0001):
    from starling.plans.common import load_training, training_table
    stored = training_table(spark, sf0001)
    assert stored.inputFiles() and all(name.endswith(".parquet") for name in stored.inputFiles())
    assert stored.exceptAll(load_training(spark, sf0001)).isEmpty() and stored.count() == load_training(spark, sf0001).count()


def test_intermediates_are_stored_as_parquet(train):
    from starling.plans.common import materialise
    stored = materialise(train)
    assert stored.inputFiles() and all(name.endswith(".parquet") for name in stored.inputFiles())
    assert sorted(stored.collect()) == sorted(train.collect())
