"""Explicit schemas and readers for the recommender's input tables.

Nothing is inferred: every reader passes a schema, so a changed file fails loudly instead of
silently changing types.  Tables are stored one Parquet dataset per name inside a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RATINGS = _schema(("user_id", S), ("business_id", S), ("stars", D), ("rated_at", T.TimestampType()))
HOLDOUT = _schema(("user_id", S), ("business_id", S), ("stars", D))
COMPLIMENTS = ("hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos")
REVIEWERS = _schema(
    ("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("friends", S),
    ("useful", L), ("funny", L), ("cool", L), ("fans", L), ("elite", S), ("average_stars", D),
    *[(f"compliment_{c}", L) for c in COMPLIMENTS],
)
VENUES = _schema(
    ("business_id", S), ("name", S), ("neighborhood", S), ("address", S), ("city", S),
    ("state", S), ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", I), ("attributes", T.MapType(S, S)), ("categories", S),
    ("hours", T.MapType(S, S)),
)
TIPS = _schema(("user_id", S), ("business_id", S), ("text", S), ("date", S), ("compliment_count", L))
REVIEWS = _schema(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("useful", L),
    ("funny", L), ("cool", L), ("text", S), ("date", S),
)
LEXICON = _schema(("token", S), ("valence", D))

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS, "holdout": HOLDOUT, "reviewers": REVIEWERS, "venues": VENUES,
    "tips": TIPS, "reviews": REVIEWS, "lexicon": LEXICON,
}

# Output files.
PREDICTIONS = _schema(("user_id", S), ("business_id", S), ("prediction", D))
SIMILAR_PAIRS = _schema(("business_id_1", S), ("business_id_2", S), ("similarity", D))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout")


def read_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviewers")


def read_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venues")


def read_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tips")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def stream_source(data_dir: str, name: str) -> str:
    """A path the streaming file source accepts for a stored table.

    The file source needs a folder or a glob.  A glob whose only match is the table's own
    path works whether the table is one Parquet file or a folder of part files.
    """
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


# Text inputs: rating files as CSV with a header, profile and text tables as JSON lines.
RATING_CSV = _schema(("user_id", S), ("business_id", S), ("stars", D))


def read_rating_csv(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, business_id, stars`` from CSV files with a header row.

    Columns are taken by position with an explicit schema; a malformed row fails the job
    instead of being dropped or nulled.  Extra trailing columns are ignored.  Ids keep their
    outer white space; a quote inside a quoted id is doubled.
    """
    return (spark.read.schema(RATING_CSV).option("header", True).option("mode", "FAILFAST").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", True).csv(path))


def read_pair_csv(spark: SparkSession, path: str) -> DataFrame:
    """Pairs to score from CSV: the first two columns, any label column ignored."""
    return read_rating_csv(spark, path).select("user_id", "business_id")


def read_reviewer_json(spark: SparkSession, path: str) -> DataFrame:
    """User profiles from JSON lines whose ``friends`` and ``elite`` are arrays; bad lines fail."""
    lists = {"friends", "elite"}
    schema = T.StructType([T.StructField(f.name, T.ArrayType(S) if f.name in lists else f.dataType) for f in REVIEWERS])
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the stored tables (``reviewers``, ``venues``, ``tips``, ``reviews``, ...) from JSON
    lines, with that table's declared schema; unknown fields are ignored, bad lines fail."""
    return spark.read.schema(SCHEMAS[name]).option("mode", "FAILFAST").json(path)
