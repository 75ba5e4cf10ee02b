"""User and business profile projections and category indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import TOP_LEVEL_CATEGORIES, char_length, two_digit_year

CATEGORY_SEPARATOR = ", "


def known_ids(train: DataFrame, pairs: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` over training and scoring rows."""
    return train.select(col).unionByName(pairs.select(col)).distinct()


def _length(table: DataFrame, col: str) -> Column:
    """Elements of an array column, characters of a text column; NULL stays NULL."""
    is_array = isinstance(table.schema[col].dataType, T.ArrayType)
    return (F.array_size(col).cast("long") if is_array else char_length(col)).alias(f"{col}_len")


def user_profiles(reviewers: DataFrame) -> DataFrame:
    """One row per user id with the nine numeric profile values.

    Repeated profile rows are identical copies, so any one of them represents the user.
    ``friends`` and ``elite`` count by their characters if they are texts, by their elements if
    they are arrays.
    """
    one = reviewers.dropDuplicates(["user_id"])
    return one.select(
        "user_id", "average_stars", "review_count", two_digit_year("member_since").alias("since_year"),
        "useful", "funny", "cool", "fans", _length(one, "friends"), _length(one, "elite"))


def business_profiles(venues: DataFrame) -> DataFrame:
    """One row per business id with the five numeric profile values and the category text."""
    return venues.dropDuplicates(["business_id"]).select(
        "business_id", "stars", "review_count", "is_open", "latitude", "longitude", "categories")


def category_pieces(categories: str | Column = "categories") -> Column:
    c = F.col(categories) if isinstance(categories, str) else categories
    return F.split(c, CATEGORY_SEPARATOR, -1)


def top_category_text(categories: str | Column = "categories",
                      vocabulary: list[str] = TOP_LEVEL_CATEGORIES) -> Column:
    """Top-level names among the exact ', '-separated pieces, joined by one space.

    NULL categories give a single space; a list without a top-level name gives ''.
    """
    c = F.col(categories) if isinstance(categories, str) else categories
    names = F.array(*[F.lit(v) for v in vocabulary])
    kept = F.filter(category_pieces(c), lambda piece: F.array_contains(names, piece))
    return F.when(c.isNull(), F.lit(" ")).otherwise(F.array_join(kept, " "))


def category_flags_by_token(categories: str | Column = "categories",
                            vocabulary: list[str] = TOP_LEVEL_CATEGORIES) -> Column:
    """22 ints: 1 when a whole piece equals the name; NULL categories give zeros."""
    c = F.col(categories) if isinstance(categories, str) else categories
    pieces = category_pieces(c)
    flags = [F.coalesce(F.array_contains(pieces, F.lit(v)).cast("int"), F.lit(0)) for v in vocabulary]
    return F.array(*flags)


def category_flags_by_substring(categories: str | Column = "categories",
                                vocabulary: list[str] = TOP_LEVEL_CATEGORIES, missing: int = -1) -> Column:
    """22 ints: 1 when the name occurs as a case-sensitive substring; NULL gives ``missing``."""
    c = F.col(categories) if isinstance(categories, str) else categories
    flags = [(F.instr(c, v) > 0).cast("int") for v in vocabulary]
    return F.array(*[F.when(c.isNull(), F.lit(missing)).otherwise(f) for f in flags])
