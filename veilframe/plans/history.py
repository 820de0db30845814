"""Queries over the masked change log: the history of each user, and the log in compact form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators.changes import VALUE_COLUMNS
from veilframe.operators.history import DAY_ROWS, value_periods
from veilframe.operators.mapping import mask_frame
from veilframe.plans.context import masking_context
from veilframe.sources.tables import read_table
from veilframe.session import stored

MASKED_VALUES = ["full_name", "email", "salary_status", "street_address", "iban", "country"]


def masked_states(spark: SparkSession, folder: str) -> DataFrame:
    """Each state of each user, masked: ``id, changed_at, op`` and the values.

    The row of the user table is the state before all changes, without time
    and operation.  Of changes at the same instant the one with the greatest
    id counts; copies of a change fall together with it.
    """
    ctx = masking_context(spark, folder, "user_changes")
    at_once = F.max(F.struct("change_id", "op", *VALUE_COLUMNS)).alias("c")
    changes = read_table(spark, folder, "user_changes").groupBy(F.col("user_id").alias("id"), "changed_at").agg(at_once)
    start = read_table(spark, folder, "users_raw").select(
        "id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("string").alias("op"), *VALUE_COLUMNS
    )
    states = start.unionByName(changes.select("id", "changed_at", "c.op", *(f"c.{c}" for c in VALUE_COLUMNS)))
    return mask_frame(states, ctx.rules, ctx.vocab).select("id", "changed_at", "op", *MASKED_VALUES)


def masked_user_history(spark: SparkSession, folder: str, day_rows: int = DAY_ROWS) -> DataFrame:
    """Which masked values each user had from when to when; ``valid_from`` is null for those before all changes."""
    states = stored(masked_states(spark, folder), "masked-states")  # counted, then compared
    periods = value_periods(states, MASKED_VALUES, F.coalesce(F.col("op") == "D", F.lit(False)), day_rows)
    return periods.withColumnRenamed("id", "user_id")
