"""Command-line entry point: ``python -m starling <command> ...`` (also usable with spark-submit).

Commands:

* ``similar-pairs RATINGS_CSV OUTPUT [--family universal|rank] [--threshold T]`` - businesses with
  similar rater sets from a rating CSV (header, columns user_id, business_id, stars); writes the
  sorted pair CSV.
* ``item-cf TRAIN_CSV TEST_CSV OUTPUT`` - item-based CF predictions for the pairs of TEST_CSV
  from the ratings of TRAIN_CSV; writes the prediction CSV.  A training pair given several times
  keeps its largest stars (a CSV has no rating time to order re-ratings by).
* ``run JOB FOLDER OUTPUT`` - any job over a folder of Parquet tables; the result is written
  as Parquet to OUTPUT.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jobs() -> dict:
    """Every public function of the plan modules that takes ``(spark, data_dir)``."""
    from starling.plans import (cf_jobs, feature_jobs, model_jobs, ratings_jobs, similarity_jobs, stream_jobs,
                                text_jobs)
    jobs = {}
    for module in (ratings_jobs, cf_jobs, feature_jobs, similarity_jobs, text_jobs, model_jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def similar_pairs_from_csv(spark: SparkSession, ratings_csv: str, output: str, family: str = "universal",
                           threshold: float = 0.5) -> DataFrame:
    """Similar-business search over a rating CSV, written sorted to ``output``."""
    from starling.operators import minhash
    from starling.plans.common import materialise
    from starling.sources import read_rating_csv, read_similar_pairs, write_similar_pairs

    raters = materialise(minhash.distinct_raters(read_rating_csv(spark, ratings_csv)))
    if family == "rank":
        sigs = materialise(minhash.rank_family_signatures(raters))
        pairs = minhash.similar_pairs_hashed(raters, sigs, threshold=threshold, size_filter=False)
    else:
        sigs = materialise(minhash.universal_family_signatures(raters))
        pairs = minhash.similar_pairs_hashed(raters, sigs, threshold=threshold)
    write_similar_pairs(pairs, output)
    return read_similar_pairs(spark, output)


def item_cf_from_csv(spark: SparkSession, train_csv: str, test_csv: str, output: str) -> DataFrame:
    """Item-CF predictions for the pairs of ``test_csv``, written to ``output``."""
    from starling.operators import cf
    from starling.plans.common import materialise
    from starling.sources import read_pair_csv, read_predictions, read_rating_csv, write_predictions

    ratings = read_rating_csv(spark, train_csv)
    train = materialise(ratings.groupBy("user_id", "business_id").agg(F.max("stars").alias("stars")))
    write_predictions(cf.item_cf(train, read_pair_csv(spark, test_csv)), output)
    return read_predictions(spark, output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starling", description="Rating prediction and item similarity on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("similar-pairs")
    p.add_argument("ratings")
    p.add_argument("output")
    p.add_argument("--family", choices=["universal", "rank"], default="universal")
    p.add_argument("--threshold", type=float, default=0.5)
    p = sub.add_parser("item-cf")
    p.add_argument("train")
    p.add_argument("test")
    p.add_argument("output")
    p = sub.add_parser("run")
    p.add_argument("job")
    p.add_argument("folder")
    p.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master; by default the launcher's")
    args = parser.parse_args(argv)

    from starling.session import build_session
    spark = build_session(args.master) if args.master else build_session_from_launcher()
    if args.command == "similar-pairs":
        similar_pairs_from_csv(spark, args.ratings, args.output, args.family, args.threshold)
    elif args.command == "item-cf":
        item_cf_from_csv(spark, args.train, args.test, args.output)
    else:
        jobs = _jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(jobs))}")
        jobs[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


def build_session_from_launcher() -> SparkSession:
    """A session with the library's settings on whatever master spark-submit configured."""
    from starling.session import DEFAULT_CONF, ensure_checkpoint_dir
    builder = SparkSession.builder.appName("starling")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


if __name__ == "__main__":
    sys.exit(main())
