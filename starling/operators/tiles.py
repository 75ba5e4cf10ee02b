"""Pairs within groups, where a few groups may be very large.

A self-join on a group's key puts all pairs of a group into one task, and their number is the square
of the group's size.  Here the rows of a large group are dealt out into parts, and each two parts
meet under a key of their own: every pair is still found once, but a task gets at most about TILE
rows from either side of a group at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 2000  # rows; a row of a group of n is copied n / TILE times


def parts(size: Column, tile: int | None = None) -> Column:
    """Number of parts for a group with ``size`` rows."""
    return F.ceil(size / (tile or TILE)).cast("int")


def join_in_tiles(left: DataFrame, right: DataFrame, keys: list[str], ends: tuple[str, str]) -> DataFrame:
    """``left`` joined with ``right`` on ``keys``.

    Both hold ``parts``, the same for all rows of a group.  ``ends`` names the column of ``left`` and
    the one of ``right`` by which rows are dealt out.
    """
    def dealt(end: str) -> Column:
        return F.pmod(F.xxhash64(end), F.col("parts")).cast("int")

    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = left.select("*", dealt(ends[0]).alias("tile_row"), everywhere.alias("tile_column")).drop("parts")
    columns = right.select("*", dealt(ends[1]).alias("tile_column"), everywhere.alias("tile_row")).drop("parts")
    return rows.join(columns, [*keys, "tile_row", "tile_column"]).drop("tile_row", "tile_column")
