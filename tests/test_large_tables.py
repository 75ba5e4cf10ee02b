"""Steps that keep disk and time low over many ratings: what is stored, joined and dealt out."""

import re

from starling.operators import cf
from starling.operators.features import content_vector, with_profiles
from starling.operators.profiles import business_profiles, user_profiles
from starling.plans import feature_jobs, similarity_jobs
from starling.plans.common import load_scoring, load_training
from starling.sources import read_reviewers, read_venues


def test_category_flags_are_worked_out_before_the_join(spark, sf0001, capsys):
    rows = with_profiles(load_scoring(spark, sf0001), user_profiles(read_reviewers(spark, sf0001)), business_profiles(read_venues(spark, sf0001)))
    rows.select(content_vector()).explain("extended")
    optimized = capsys.readouterr().out.split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    assert "instr(" not in optimized.split("Join")[0] and "instr(" in optimized


def test_fallbacks_are_stored_by_their_own_job(spark, sf0001, monkeypatch):
    stored = []
    monkeypatch.setattr(cf, "written", lambda df, name, write=cf.written: stored.append(name) or write(df, name))
    cf.item_cf(load_training(spark, sf0001), load_scoring(spark, sf0001))
    assert "fallbacks" in stored and "business-means" in stored


def test_training_columns_need_no_join_by_pair(spark, sf0001, capsys):
    columns = feature_jobs.clean_training_columns(spark, sf0001)
    columns.explain()
    assert not re.search(r"Join \[user_id#\d+, business_id#\d+\]", capsys.readouterr().out)
    assert columns.count() == load_training(spark, sf0001).count()


def test_only_merged_listings_get_another_id(spark, sf0001, capsys):
    similarity_jobs.merged_listing_ratings(spark, sf0001).explain()
    assert re.search(r"NOT \(business_id#\d+ = group_id#\d+\)", capsys.readouterr().out)
