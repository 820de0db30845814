"""Periods of unchanged values, from the states that each user went through.

A user's states are compared with their neighbours in time.  One account can
hold a tenth of all changes, so its states are not sorted in one task: users
with many states are divided into days, states are compared within each day,
and the days are joined at their edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_ROWS = 50_000  # users with more states than this are divided into days


def _with_neighbour(rows: DataFrame, value: str, name: str, following: bool) -> DataFrame:
    """``rows`` with ``value`` of the same user's previous or next row as ``name``; null where there is none."""
    shift = F.lead if following else F.lag
    found = rows.withColumn(name, shift(value).over(Window.partitionBy("id", "day").orderBy("order")))
    days = rows.where("day is not null").groupBy("id", "day").agg((F.min_by if following else F.max_by)(value, "order").alias("edge"))
    edges = days.select("id", "day", shift("edge").over(Window.partitionBy("id").orderBy("day")).alias("edge"))
    # Only users that are divided have edges; all others keep what their window found.
    joined = found.join(edges.where("edge is not null"), ["id", "day"], "left")
    return joined.withColumn(name, F.coalesce(name, "edge")).drop("edge")


def value_periods(states: DataFrame, columns: list[str], gone: Column, day_rows: int = DAY_ROWS) -> DataFrame:
    """``id, valid_from, valid_to`` and the columns, one row for each period in which a user's values stay the same.

    ``states`` has ``id``, ``changed_at`` (null for the state before all
    changes) and the columns, at most one row for each id and time; ``gone``
    holds for a state without values, which ends a period and gives none.
    ``valid_to`` is null while a period lasts.
    """
    rows = states.where("id is not null").select(
        "id", "changed_at", F.struct(F.when(~gone, F.struct(*columns)).alias("values")).alias("state"),
        # The state before all changes comes first.
        F.coalesce(F.unix_micros(F.col("changed_at").cast("timestamp")), F.lit(-(1 << 63))).alias("order"),
    )
    many = rows.groupBy("id").count().where(F.col("count") > day_rows).select("id", F.lit(True).alias("many"))
    rows = rows.join(many, "id", "left").withColumn("day", F.when(F.col("many"), F.floor(F.col("order") / 86_400_000_000))).drop("many")
    changed = _with_neighbour(rows, "state", "before", following=False).where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    changed = changed.withColumn("at", F.struct("changed_at"))
    periods = _with_neighbour(changed, "at", "next", following=True).where("state.values is not null")
    return periods.select("id", F.col("changed_at").alias("valid_from"), F.col("next.changed_at").alias("valid_to"), "state.values.*")
