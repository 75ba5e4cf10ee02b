"""Groups too large for one task: the same pairs in tiles as without, and no key that holds them all."""

import itertools

import pytest
from pyspark.sql import functions as F

from starling.operators import minhash, pearson, tiles

# Made up for the test: u0 rated every business, the others a few each.
RATINGS = [(f"u{u}", f"b{b:02}", float(1 + (u * b + b) % 5)) for u in range(9) for b in range(40) if u == 0 or (b * 7 + u) % 5 < 2]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE", 6)


def _weights_by_hand() -> dict:
    stars = {}
    for user, business, value in RATINGS:
        stars.setdefault(business, {})[user] = value
    found = {}
    for one, two in itertools.combinations(sorted(stars), 2):
        both = [(stars[one][u], stars[two][u]) for u in stars[one].keys() & stars[two].keys()]
        n, sx, sy = len(both), sum(x for x, _ in both), sum(y for _, y in both)
        c = n * sum(x * y for x, y in both) - sx * sy
        if c:
            vx, vy = n * sum(x * x for x, _ in both) - sx * sx, n * sum(y * y for _, y in both) - sy * sy
            found[one, two] = (n, round(c / (vx * vy) ** 0.5, 9))
    return found


def test_pearson_weights_of_large_groups(spark, small_tiles):
    train = spark.createDataFrame(RATINGS, "user_id string, business_id string, stars double")
    expected = _weights_by_hand()
    got = pearson.pearson_weights(train, "business_id", "user_id").collect()
    assert len(got) == len(expected) > 100
    assert {(r.e1, r.e2): (r.n, round(r.weight, 9)) for r in got} == expected
    wanted = spark.createDataFrame([("b07",), ("b21",)], "business_id string")
    some = pearson.pearson_weights(train, "business_id", "user_id", left_entities=wanted).collect()
    assert {(r.e1, r.e2): (r.n, round(r.weight, 9)) for r in some} == {k: v for k, v in expected.items() if {"b07", "b21"} & set(k)}
    assert len(some) == len({(r.e1, r.e2) for r in some})


def test_crowded_buckets(spark, small_tiles):
    bands = spark.range(50).select(F.format_string("b%02d", "id").alias("business_id"), F.explode(F.array(F.lit(0), F.lit(1))).alias("band"),
                                   F.array(F.lit(3), F.when(F.col("band") == 0, 0).otherwise(F.col("id"))).alias("key"))
    got = minhash.candidate_pairs(bands).collect()
    assert sorted((r[0], r[1], r.bands) for r in got) == [(f"b{a:02}", f"b{b:02}", 1) for a, b in itertools.combinations(range(50), 2)]


def test_a_task_gets_part_of_a_large_group(spark):
    rows = spark.range(1000).select(F.lit("same").alias("g"), "id", tiles.parts(F.lit(1000), 100).alias("parts"))
    left, right = rows.withColumnRenamed("id", "a"), rows.withColumnRenamed("id", "b")
    joined = tiles.join_in_tiles(left, right, ["g"], ("a", "b"))
    assert joined.columns == ["g", "a", "b"]
    assert joined.distinct().count() == joined.count() == 1000 * 1000
    cells = joined.groupBy(*[F.pmod(F.xxhash64(end), F.lit(10)) for end in ("a", "b")]).count()
    assert cells.count() == 100 and cells.agg(F.max("count")).first()[0] < 150 * 150
