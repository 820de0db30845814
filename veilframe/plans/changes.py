"""Queries over the change feed of the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators import changes as C
from veilframe.sources.tables import read_table


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_changes")


def dedupe_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed with redelivered copies removed, all columns as stored."""
    return C.dedupe_changes(feed(spark, folder)).select(*C.CHANGE_COLUMNS)


def late_changes(spark: SparkSession, folder: str, allowed_seconds: float = 3600.0) -> DataFrame:
    """Changes that arrived more than the allowed delay after their commit."""
    return C.late_changes(feed(spark, folder), allowed_seconds)


def changes_per_user_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k users with the most distinct changes: rank, user_id, changes."""
    return C.top_users_by_changes(feed(spark, folder), k)


def changes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per commit day and operation, with late arrivals and users."""
    return C.changes_per_day(feed(spark, folder))


def current_users_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's current unmasked row after folding the feed onto users_raw."""
    return C.current_users(read_table(spark, folder, "users_raw"), feed(spark, folder))


def approx_changes_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Users holding at least 1% of the stored change rows, counts within 0.1%."""
    return C.heavy_users(feed(spark, folder), share=0.01)
