"""Feature rows for the models, feature transforms and training-time augmentation.

Feature rows are built by left joins of the pair table to one-row-per-key tables (profiles,
means, CF values, tip features); the profile tables are small relative to the ratings and are
broadcast by AQE only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions import MAX_STARS, MIN_STARS, TOP_LEVEL_CATEGORIES, clamp, keyed_gaussian, keyed_uniform
from starling.operators.profiles import category_flags_by_substring, category_flags_by_token

MISSING = -1.0

# The 32-wide profile layout: six user values, four business values, 22 substring flags.
CONTENT_USER = ["average_stars", "review_count", "since_year", "useful", "funny", "cool"]
CONTENT_BUSINESS = ["stars", "review_count", "latitude", "longitude"]
# The factors of the fifteen interaction products.
INTERACTION_FACTORS = ["u_average_stars", "u_review_count", "u_since_year", "u_elite_len", "b_stars",
                       "b_review_count"]


def prefixed_profiles(users: DataFrame, businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profile tables with ``u_`` / ``b_`` column prefixes, ready to join to pairs.

    Category flags are worked out here, once for a business and not for each of its pairs.
    """
    if "categories" in businesses.columns:
        businesses = businesses.withColumns({"substring_flags": category_flags_by_substring().cast("array<double>"),
                                             "token_flags": category_flags_by_token().cast("array<double>")})
    u = users.select("user_id", *[F.col(c).alias("u_" + c) for c in users.columns if c != "user_id"])
    b = businesses.select("business_id", *[F.col(c).alias("b_" + c) for c in businesses.columns if c != "business_id"])
    return u, b


def with_profiles(pairs: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    u, b = prefixed_profiles(users, businesses)
    return pairs.join(u, "user_id", "left").join(b, "business_id", "left")


def _filled(c: str, missing: float = MISSING) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(missing))


def content_vector(missing: float = MISSING) -> Column:
    """The 32 profile features as an array of doubles, missing values replaced."""
    user = [_filled("u_" + c, missing) for c in CONTENT_USER]
    business = [_filled("b_" + c, missing) for c in CONTENT_BUSINESS]
    unknown = F.array_repeat(F.lit(float(missing)), len(TOP_LEVEL_CATEGORIES))
    return F.concat(F.array(*user, *business), F.when(F.col("b_categories").isNull(), unknown).otherwise(F.col("b_substring_flags")))


def interaction_products(factors: list[str] = INTERACTION_FACTORS) -> list[Column]:
    """The pairwise products of the factors in combination order (no squares)."""
    return [(F.col(a).cast("double") * F.col(b).cast("double")) for a, b in combinations(factors, 2)]


def polynomial_values(cols: list[str]) -> Column:
    """[1, x1..xn, xi*xj for i <= j] with missing values as 0."""
    xs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]
    products = [xs[i] * xs[j] for i, j in combinations_with_replacement(range(len(xs)), 2)]
    return F.array(F.lit(1.0), *xs, *products)


def standardize(df: DataFrame, cols: list[str], reference: DataFrame) -> DataFrame:
    """Add ``values``: z-scores of ``cols`` with means and population deviations of ``reference``.

    The statistics are one aggregate row (two numbers per column), the model-sized state of
    a fitted scaler, so they are fetched once and applied as literals.
    """
    stats = reference.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                          *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    zs = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(c).cast("double")
        if m is None or s is None:
            zs.append(F.lit(None).cast("double"))
        elif s == 0:
            zs.append(F.when(x.isNotNull(), F.lit(0.0)))
        else:
            zs.append((x - F.lit(m)) / F.lit(s))
    return df.withColumn("values", F.array(*zs))


def feature_dropout(df: DataFrame, blocks: dict[str, list[str]], rate: float, seed: int,
                    keys: list[str]) -> DataFrame:
    """Blank every column of a block with probability ``rate``, per row and block.

    Adds ``<block>_dropped`` booleans; draws are keyed on the row's ``keys`` and the block.
    """
    out = df
    for block, cols in blocks.items():
        flag = f"{block}_dropped"
        out = out.withColumn(flag, keyed_uniform(seed, "dropout:" + block, *keys) < F.lit(float(rate)))
        for c in cols:
            out = out.withColumn(c, F.when(F.col(flag), F.lit(None).cast(out.schema[c].dataType)).otherwise(F.col(c)))
    return out


def additive_noise(col: str, sigma: float, seed: int, epoch: int | Column, keys: list[str],
                   lo: float = MIN_STARS, hi: float = MAX_STARS) -> Column:
    """``clamp(x + N(0, sigma))``, keyed on (seed, epoch, column, row keys); NULL stays NULL."""
    e = epoch if isinstance(epoch, Column) else F.lit(int(epoch))
    z = keyed_gaussian(seed, "add:" + col, e, *keys)
    return clamp(F.col(col) + F.lit(float(sigma)) * z, lo, hi)


def multiplicative_noise(col: str, sigma: float, seed: int, keys: list[str], epoch: int = 0) -> Column:
    """``x * (1 + N(0, sigma))``, unclamped, keyed on the row."""
    z = keyed_gaussian(seed, "mul:" + col, F.lit(int(epoch)), *keys)
    return F.col(col) * (F.lit(1.0) + F.lit(float(sigma)) * z)


def token_flags_vector() -> Column:
    """22 whole-entry category flags as doubles (NULL categories and unknown businesses give zeros)."""
    return F.coalesce("b_token_flags", F.array_repeat(F.lit(0.0), len(TOP_LEVEL_CATEGORIES)))
