"""Boosted models: ensemble sums, epochs that share the label, learning curves, quality bars and the SVD transform."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from starling.plans import feature_jobs
from starling.plans.common import load_scoring, load_training


def _content(spark, folder):
    return feature_jobs.content_feature_rows(spark, folder).cache()


def _rmse(df, pred="prediction", label="label"):
    return df.agg(F.sqrt(F.avg((F.col(pred) - F.col(label)) ** 2))).first()[0]


def test_training_and_scoring_rows_are_one_per_pair(spark, sf0001):
    rows = _content(spark, sf0001)
    assert rows.filter("role = 'train'").count() == load_training(spark, sf0001).count()
    assert rows.filter("role = 'score'").count() == load_scoring(spark, sf0001).count()
    assert rows.groupBy("user_id", "business_id", "role").count().filter("count > 1").count() == 0
