"""Releasing rows only in groups of at least k, by generalizing step by step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WITHHELD = -1


def _by_group(rows: DataFrame, groups: DataFrame, attributes: list[str], how: str) -> DataFrame:
    """``rows`` with the other columns of their group; a null attribute is a value like any other."""
    keys = {c: f"group {c}" for c in attributes}
    same = reduce(Column.__and__, [F.col(f"`{c}`").eqNullSafe(F.col(f"`{key}`")) for c, key in keys.items()])
    return rows.join(groups.withColumnsRenamed(keys), same, how).drop(*keys.values())


def release_levels(rows: DataFrame, attributes: list[str], k: int) -> DataFrame:
    """One row per combination of ``attributes`` with its number of rows ``n`` and its release ``level``.

    At level 0 a combination is released as it is.  Each further level drops
    one more attribute, the last first, and counts only the rows that no
    earlier level released.  Level WITHHELD marks rows that stay in too small
    a group even with the first attribute alone.

    Rows are counted once, by combination; all levels work on those counts.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    left = rows.groupBy(*attributes).agg(F.count("*").alias("n")).withColumn("level", F.when(F.col("n") >= k, 0))
    for level in range(1, len(attributes)):
        shared = attributes[:-level]
        large = left.where("level is null").groupBy(*shared).agg(F.sum("n").alias("rest")).where(F.col("rest") >= k)
        left = _by_group(left, large, shared, "left")
        left = left.withColumn("level", F.coalesce("level", F.when(F.col("rest").isNotNull(), level))).drop("rest")
    return left.fillna(WITHHELD, ["level"])


def released(rows: DataFrame, levels: DataFrame, attributes: list[str]) -> DataFrame:
    """The rows that may be released, with the attributes that their ``level`` drops set to null."""
    joined = _by_group(rows, levels.where(F.col("level") != WITHHELD).drop("n"), attributes, "inner")
    kept = {c: F.when(F.col("level") < len(attributes) - i, F.col(c)) for i, c in enumerate(attributes)}
    return joined.withColumns(kept)
