"""Readers of the text input formats and the CSV writers: exact round trips and failures."""

import os
import tempfile

import pytest

from conftest import assert_same_rows
from starling.sources import (read_json_lines, read_pair_csv, read_rating_csv, read_ratings,
                              read_table)


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="sources-"), name)


def test_rating_csv_round_trip(spark, sf0001):
    ratings = read_ratings(spark, sf0001).select("user_id", "business_id", "stars")
    path = _fresh("ratings_csv")
    ratings.write.option("header", True).csv(path)
    assert_same_rows(read_rating_csv(spark, path), ratings.toPandas(), tol=0)


def test_pair_csv_ignores_the_label(spark, sf0001):
    holdout = read_table(spark, sf0001, "holdout")
    path = _fresh("pairs_csv")
    holdout.write.option("header", True).csv(path)
    got = read_pair_csv(spark, path)
    assert got.columns == ["user_id", "business_id"]
    assert_same_rows(got, holdout.select("user_id", "business_id").toPandas(), tol=0)


@pytest.mark.parametrize("name", ["venues", "reviewers", "tips", "reviews"])
def test_json_lines_round_trip(spark, sf0001, name):
    table = read_table(spark, sf0001, name)
    path = _fresh(name + "_json")
    table.write.json(path)
    got = read_json_lines(spark, path, name)
    assert got.schema == table.schema
    assert_same_rows(got, table.toPandas(), tol=0)


def test_malformed_rating_fails(spark):
    path = _fresh("bad_csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        # Made-up rows for the test; the second has a non-numeric star value.
        f.write("user_id,business_id,stars\nu1,b1,4.0\nu2,b2,four\n")
    with pytest.raises(Exception):
        read_rating_csv(spark, path).collect()


def test_profiles_with_arrays_count_elements(spark, tmp_path):
    from starling.operators.profiles import user_profiles
    from starling.sources import read_reviewer_json
    # Profiles made up for this test.
    (tmp_path / "users.json").write_text(
        '{"user_id": "a", "friends": ["b", "c", "c"], "elite": [], "fans": 4}\n{"user_id": "b", "elite": ["2018"]}\n')
    rows = user_profiles(read_reviewer_json(spark, str(tmp_path / "users.json"))).orderBy("user_id").collect()
    assert [(r.friends_len, r.elite_len, r.fans) for r in rows] == [(3, 0, 4), (None, 1, None)]
