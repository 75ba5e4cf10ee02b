"""Rating and collaborative-filtering jobs against brute-force SQL on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F


def test_item_cf_routes_agree(spark, sf001):
    from starling.operators import cf
    from starling.plans.common import load_scoring, load_training, materialise
    train = materialise(load_training(spark, sf001))
    pairs = load_scoring(spark, sf001)
    auto = cf.item_cf(train, pairs)
    for route in ("history", "neighbours"):
        forced = cf.item_cf(train, pairs, route=route).withColumnRenamed("prediction", "forced")
        joined = auto.join(forced, ["user_id", "business_id"])
        assert joined.count() == auto.count()
        assert joined.filter(F.abs(F.col("prediction") - F.col("forced")) > 1e-9).count() == 0


def test_rating_lists_and_maps(spark):
    # Ratings made up for the test: one pair is rated twice, one row is repeated.
    from starling.operators.ratings import rating_lists, rating_maps
    rows = [("u2", "b1", 4.0, "2020-01-02"), ("u1", "b1", 5.0, "2020-01-01"), ("u1", "b1", 2.0, "2020-03-01"),
            ("u1", "b2", 3.0, "2020-01-01"), ("u1", "b2", 3.0, "2020-01-01")]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, stars double, rated_at string")
    by_business = {r.business_id: [tuple(x) for x in r.ratings] for r in rating_lists(ratings, "business_id", "user_id").collect()}
    assert by_business == {"b1": [("u1", 2.0), ("u1", 5.0), ("u2", 4.0)], "b2": [("u1", 3.0), ("u1", 3.0)]}
    by_user = {r.user_id: [tuple(x) for x in r.ratings] for r in rating_lists(ratings, "user_id", "business_id").collect()}
    assert by_user == {"u1": [("b1", 2.0), ("b1", 5.0), ("b2", 3.0), ("b2", 3.0)], "u2": [("b1", 4.0)]}
    maps = {r.business_id: r.raters for r in rating_maps(ratings, "business_id", "user_id").collect()}
    assert maps == {"b1": {"u1": 2.0, "u2": 4.0}, "b2": {"u1": 3.0}}
