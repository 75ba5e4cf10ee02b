"""Column expressions shared by the jobs.  All are built-in Spark expressions (codegen'd)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 22 top-level business categories, in feature order.
TOP_LEVEL_CATEGORIES = [
    "Active Life", "Arts & Entertainment", "Automotive", "Beauty & Spas", "Education",
    "Event Planning & Services", "Financial Services", "Food", "Health & Medical",
    "Home Services", "Hotels & Travel", "Local Flavor", "Local Services", "Mass Media",
    "Nightlife", "Pets", "Professional Services", "Public Services & Government",
    "Real Estate", "Religious Organizations", "Restaurants", "Shopping",
]

# Star range of ratings and predictions.
MIN_STARS, MAX_STARS = 1.0, 5.0
# Prediction when neither the user nor the business has a training rating.
PRIOR_STARS = 3.75
# Weight of two items (or users) without co-ratings or with zero covariance.
DEFAULT_WEIGHT = 0.5


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: str | Column, lo: float = MIN_STARS, hi: float = MAX_STARS) -> Column:
    """Bound a value to [lo, hi]; NULL and NaN stay as they are.

    ``least(greatest(x, lo), hi)`` alone would turn NULL into lo and NaN into hi.
    """
    x = col_of(c)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def two_digit_year(c: str | Column) -> Column:
    """Integer written by characters 3 and 4 of a date string ('2015-06-15' gives 15).

    NULL when the string is NULL or those characters are not two digits.
    """
    s = F.substring(col_of(c), 3, 2)
    return F.when(s.rlike("^[0-9]{2}$"), s.cast("int"))


_TWO_POW_53 = float(2 ** 53)


def keyed_uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """A uniform number in (0, 1) that is a pure function of (seed, tag, keys).

    Spark's ``rand(seed)`` depends on how rows fall into partitions; hashing the row's own
    keys gives the same draw for any partitioning and any re-execution after a lost task.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col_of(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def keyed_gaussian(seed: int, tag: str, *keys: str | Column) -> Column:
    """A standard normal draw from two keyed uniforms (Box-Muller)."""
    u1 = keyed_uniform(seed, tag + "#1", *keys)
    u2 = keyed_uniform(seed, tag + "#2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def char_length(c: str | Column) -> Column:
    """Number of characters (code points) of a string; NULL stays NULL."""
    return F.char_length(col_of(c)).cast("long")
