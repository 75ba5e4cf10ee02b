"""Column-level building blocks."""

from starling.functions.columns import (DEFAULT_WEIGHT, MAX_STARS, MIN_STARS, PRIOR_STARS,
                                        TOP_LEVEL_CATEGORIES, char_length, clamp, keyed_gaussian,
                                        keyed_uniform, two_digit_year)

__all__ = [
    "TOP_LEVEL_CATEGORIES", "MIN_STARS", "MAX_STARS", "PRIOR_STARS", "DEFAULT_WEIGHT", "clamp",
    "two_digit_year", "keyed_uniform", "keyed_gaussian", "char_length",
]
