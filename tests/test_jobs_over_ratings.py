"""Listing groups, recommendations, back-tests, CSV files and scored pairs against simple versions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from starling.operators.groups import connected_groups
from starling.plans import  similarity_jobs
from starling.plans.common import materialise

RATINGS = "user_id string, business_id string, stars double, rated_at timestamp"


def test_groups_follow_long_chains(spark):
    rng = random.Random(1)
    chain, ring = rng.sample(range(1000), 150), rng.sample(range(1000, 2000), 40)
    links = [*zip(chain, chain[1:]), *zip(ring, [*ring[1:], ring[0]]), (5000, 5001), (5001, 5000), (7000, 7000)]
    expected = {i: min(group) for group in (chain, ring, [5000, 5001]) for i in group}
    found = connected_groups(spark.createDataFrame(links, "a int, b int"), materialise)
    assert {row.member: row.root for row in found.collect()} == expected
    assert connected_groups(spark.createDataFrame([], "a int, b int"), materialise).isEmpty()


def test_listings_of_one_business_are_rated_together(spark, tmp_path):
    # Each listing shares half of its raters with the next one only; the last two stand alone.
    start, rows = datetime(2015, 1, 1), []
    for listing in range(6):
        for rater in range(listing * 2, listing * 2 + 6):
            rows.append((f"u{rater}", f"b{9 - listing}", float(1 + (rater + listing) % 5), start + timedelta(days=listing)))
    rows += [("u0", "c", 5.0, start), ("u90", "d", 2.0, start), ("u90", "d", 2.0, start), ("u90", "d", 4.0, start)]
    spark.createDataFrame(rows, RATINGS).write.parquet(f"{tmp_path}/ratings.parquet")
    latest = {}
    for user, business, stars, at in rows:
        key = ("b4" if business[0] == "b" else business, user)
        latest[key] = max(latest.get(key, (start - timedelta(days=1), 0)), (at, stars))
    expected = []
    for group, businesses in (("b4", 6), ("c", 1), ("d", 1)):
        stars = [value[1] for (own, _), value in latest.items() if own == group]
        expected.append((group, businesses, len(stars), pytest.approx(sum(stars) / len(stars))))
    assert sorted(map(tuple, similarity_jobs.merged_listing_ratings(spark, str(tmp_path)).collect())) == expected
