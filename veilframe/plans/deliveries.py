"""Deliveries of masked data to other environments: changes since the last one, and unlinkable copies."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilframe.functions.hashing import keyed_hash
from veilframe.operators.changes import VALUE_COLUMNS, dedupe_changes
from veilframe.operators.mapping import mask_frame
from veilframe.operators.serial import with_serial
from veilframe.plans.context import masking_context
from veilframe.session import stored, work_folder, working_tables
from veilframe.sources import published
from veilframe.sources.tables import read_table

MASKED_VALUES = ["full_name", "email", "salary_status", "street_address", "iban", "country"]
FIRST_DELIVERY = datetime(2026, 7, 1)
ENVIRONMENTS = ("dev", "test", "analytics")


def masked_delta(spark: SparkSession, folder: str, since: datetime) -> DataFrame:
    """``id, action`` and the masked values of each user whose masked row changed by changes ingested at or after ``since``.

    The state before counts the changes ingested earlier, the state now counts
    all.  A user's last change of each state is found in one aggregation, and
    only users with new changes are joined with the user table and masked.
    """
    new = F.col("ingested_at") >= F.lit(since).cast("timestamp_ntz")
    last = F.struct("changed_at", "change_id", "op", *VALUE_COLUMNS)
    changes = read_table(spark, folder, "user_changes").where("user_id is not null").groupBy(F.col("user_id").alias("id"))
    found = changes.agg(F.max(F.when(~new, last)).alias("earlier"), F.max(last).alias("latest"), F.bool_or(new).alias("touched"))
    touched = stored(found.where("touched").drop("touched"), "touched-users")

    # A user without earlier changes still had the row of the user table.
    unchanged = touched.where("earlier is null").select("id", F.lit("earlier").alias("state"))
    start = read_table(spark, folder, "users_raw").select("id", *VALUE_COLUMNS).join(unchanged, "id")
    after = F.explode(F.array(*(F.struct(F.lit(s).alias("state"), F.col(s).alias("change")) for s in ("earlier", "latest")))).alias("s")
    changed = touched.select("id", after).where("s.change.op != 'D'").select("id", "s.state", *(f"s.change.{c}" for c in VALUE_COLUMNS))
    masked = []
    for rows, dataset in ((start, "users_raw"), (changed, "user_changes")):
        ctx = masking_context(spark, folder, dataset)
        masked.append(mask_frame(rows, ctx.rules, ctx.vocab).select("id", "state", F.struct(*MASKED_VALUES).alias("values")))
    one = lambda state: F.max(F.when(F.col("state") == state, F.col("values"))).alias(state)
    both = masked[0].union(masked[1]).groupBy("id").agg(one("earlier"), one("latest"))
    action = F.when(F.col("earlier").isNull(), "insert").when(F.col("latest").isNull(), "delete").otherwise("update")
    return both.where(~F.col("earlier").eqNullSafe(F.col("latest"))).select("id", action.alias("action"), "latest.*")


def deliver_masked_delta_job(spark: SparkSession, folder: str, target: str, since: datetime | None = None) -> int:
    """Publish at ``target`` what changed since the last delivery there; returns the rows.

    ``since`` is needed for the first delivery only: each records the time from
    which the next one counts, just after the last change that had arrived.
    """
    since = published.read_progress(spark, target, "delivered") or since
    if since is None:
        raise ValueError("the first delivery needs the time from which changes count")
    newest = read_table(spark, folder, "user_changes").agg(F.max("ingested_at")).first()[0]
    with working_tables(spark):
        rows = published.publish(masked_delta(spark, folder, since), target)
    through = since if newest is None else max(since, newest + timedelta(microseconds=1))
    published.record_progress(spark, target, "delivered", through)
    return rows


def deliver_masked_delta(spark: SparkSession, folder: str, since: datetime = FIRST_DELIVERY) -> DataFrame:
    """Masked users inserted, updated or deleted since the last delivery."""
    target = work_folder(spark, "masked_delta")
    deliver_masked_delta_job(spark, folder, target, since)
    return published.read_published(spark, target)


def numbered_changes(changes: DataFrame) -> DataFrame:
    """Each distinct change with ``seq``: its number among its user's changes, by time and then by id.

    Changes are numbered within each day, then days are added up, so that no
    task sorts all changes of one account.
    """
    changes = dedupe_changes(changes).withColumn("day", F.to_date("changed_at"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("user_id", "day").count()
    days = days.select("user_id", "day", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("user_id", "day").orderBy("changed_at", "change_id"))
    return changes.withColumn("number", number).join(days, ["user_id", "day"]).withColumn("seq", F.col("before") + F.col("number")).drop("day", "before", "number")


def _moved_day(time: str, seed: str, key: Column) -> Column:
    """The date of ``time``, moved back by the same 1 to 365 days for all of a user's times."""
    return F.date_sub(F.to_date(time), (F.pmod(keyed_hash(seed, "shift", key), F.lit(365)) + 1).cast("int"))


def release_environments_job(spark: SparkSession, folder: str, targets: dict[str, str]) -> None:
    """Publish a masked copy of user table and change feed for each environment (name: target path).

    Each copy has fakes, user ids and moved dates of its own, and the rows of
    each dataset lie in the order of those ids, so that not even their position
    links two copies.  Rows are put in order before they are masked: finding
    the ranges of ids reads them twice, which would mask them twice.
    """
    users_ctx, changes_ctx = masking_context(spark, folder), masking_context(spark, folder, "user_changes")
    users = read_table(spark, folder, "users_raw").withColumns({"seq": F.lit(0).cast("bigint"), "op": F.lit(None).cast("string")})
    changes = read_table(spark, folder, "user_changes").where("user_id is not null")
    with working_tables(spark):
        changes = stored(numbered_changes(changes).withColumnRenamed("user_id", "id"), "numbered-changes")
        ids = stored(users.select("id").union(changes.select("id")).distinct(), "user-ids")
        for name, target in targets.items():
            seed = f"{users_ctx.seed}-{name}"
            new_ids = with_serial(ids.withColumn("order", keyed_hash(seed, "key", F.col("id"))), ["order", "id"], "new_id").drop("order")
            copy = []
            for dataset, rows, time, ctx in (("users_raw", users, "created_at", users_ctx), ("user_changes", changes, "changed_at", changes_ctx)):
                ordered = rows.join(new_ids, "id").repartitionByRange("new_id", "seq").sortWithinPartitions("new_id", "seq")
                dated = ordered.withColumn("day", _moved_day(time, seed, F.col("id")))
                masked = mask_frame(dated, [replace(rule, seed=seed) for rule in ctx.rules], ctx.vocab)
                copy.append(masked.select(F.lit(name).alias("environment"), F.lit(dataset).alias("dataset"), F.col("new_id").alias("id"), "seq", "op", *MASKED_VALUES, "day"))
            published.publish(copy[0].union(copy[1]), target)


def release_masked_environments(spark: SparkSession, folder: str) -> DataFrame:
    """The masked copies of all environments, each released on its own."""
    base = work_folder(spark, "environments")
    targets = {name: f"{base}/{name}" for name in ENVIRONMENTS}
    release_environments_job(spark, folder, targets)
    copies = [published.read_published(spark, target) for target in targets.values()]
    return copies[0].union(copies[1]).union(copies[2])
