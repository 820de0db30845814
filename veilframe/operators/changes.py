"""Change-feed operators: redelivery removal, latest change per user, merging.

The change feed has redelivered copies (same change_id, identical rows) and
hot keys (one service account holds a tenth of all changes).  Every
operator here is built so that a hot user never lands whole in one task:
copies are removed by a shuffle on change_id, which is spread evenly, and
per-user results use aggregates with map-side partial aggregation (count,
max of a struct) so a hot user is collapsed before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = ("full_name", "email", "salary", "street_address", "iban", "country")
CHANGE_COLUMNS = ("change_id", "user_id", "op") + VALUE_COLUMNS + ("changed_at", "ingested_at")


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; copies are identical, so any copy serves."""
    return changes.dropDuplicates(["change_id"])


def lag_micros() -> Column:
    """ingested_at minus changed_at in microseconds."""
    return F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("ingested_at"))


def late_changes(changes: DataFrame, allowed_seconds: float = 3600.0) -> DataFrame:
    """Changes ingested more than ``allowed_seconds`` after their commit.

    The filter runs before the redelivery shuffle, so only late rows move.
    """
    lag = lag_micros()
    late = changes.where(lag > F.lit(int(round(allowed_seconds * 1_000_000))))
    return dedupe_changes(late.select("change_id", "user_id", "op", "changed_at", "ingested_at")).select(
        "change_id", "user_id", "op", "changed_at", "ingested_at",
        (lag_micros() / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


def changes_per_user(changes: DataFrame) -> DataFrame:
    """(user_id, changes): distinct change_ids per user, copies once."""
    distinct = dedupe_changes(changes.select("change_id", "user_id"))
    return distinct.groupBy("user_id").agg(F.count(F.lit(1)).alias("changes"))


def top_users_by_changes(changes: DataFrame, k: int = 10) -> DataFrame:
    """rank, user_id, changes for the k users with most changes (ties: smaller id)."""
    if k <= 0:
        raise ValueError("k must be positive")
    top = changes_per_user(changes).orderBy(F.col("changes").desc(), F.col("user_id").asc()).limit(k)
    # limit(k) bounds the ranking window to k rows.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("changes").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "changes")


def changes_per_day(changes: DataFrame, allowed_seconds: float = 3600.0) -> DataFrame:
    """day, op, changes, late, users: the feed's daily monitor, copies once."""
    distinct = dedupe_changes(changes.select("change_id", "user_id", "op", "changed_at", "ingested_at"))
    late = lag_micros() > F.lit(int(round(allowed_seconds * 1_000_000)))
    return distinct.groupBy(F.to_date("changed_at").alias("day"), "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(late).alias("late"),
        F.count_distinct("user_id").alias("users"),
    )


def latest_change_per_user(changes: DataFrame, columns=VALUE_COLUMNS) -> DataFrame:
    """Each user's latest change by (changed_at, change_id).

    ``max`` of a struct ordered (changed_at, change_id, ...) picks it; the
    aggregate is computed partially on each map task, so copies and hot
    users shrink to one row per task before the shuffle on user_id.
    """
    fields = ["changed_at", "change_id", "op", *columns]
    latest = changes.groupBy("user_id").agg(F.max(F.struct(*fields)).alias("c"))
    return latest.select("user_id", *[F.col(f"c.{f}").alias(f) for f in fields])


def current_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold the change feed onto the user table: every user's current row.

    Users without changes keep their row (updated_at null); a latest delete
    removes the user; an insert or update gives its after-image with the
    user table's created_at (null when the user was not there).
    """
    latest = latest_change_per_user(changes).withColumnRenamed("user_id", "id")
    joined = users.alias("u").join(latest.alias("c"), on="id", how="full_outer")
    has_change = F.col("c.op").isNotNull()
    cols = [F.when(has_change, F.col(f"c.{c}")).otherwise(F.col(f"u.{c}")).alias(c) for c in VALUE_COLUMNS]
    return joined.where(~has_change | (F.col("c.op") != "D")).select(
        "id",
        *cols,
        F.col("u.created_at").alias("created_at"),
        F.col("c.changed_at").alias("updated_at"),
    )


def heavy_users(changes: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """(user_id, changes_est): every user with at least ``share`` of the rows, and none with less than half of that.

    One pass keeps at most ``tracked`` counters for each partition; estimates
    are off by less than 4 / ``tracked`` of all rows.
    """
    most = int(2 / share) + 1  # no more users can have half the share
    top = changes.agg(F.expr(f"approx_top_k(user_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    users = top.select("n", F.inline("top"))
    return users.where(F.col("item").isNotNull() & (F.col("count") >= F.col("n") * F.lit(0.75 * share))).select(
        F.col("item").alias("user_id"), F.col("count").alias("changes_est")
    )
