"""Masking people whom free text mentions by name or e-mail address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators.mapping import mask_frame
from veilframe.operators.mentions import known_values, replace_mentions
from veilframe.plans.context import masking_context
from veilframe.session import working_tables
from veilframe.sources import published
from veilframe.sources.tables import read_table


def people_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """``value, replacement``: each name and address that a user has or had, with the fake of the smallest such user id."""
    changes = read_table(spark, folder, "user_changes").where("op in ('I', 'U')")
    people = read_table(spark, folder, "users_raw").select("id", "full_name", "email").union(changes.select("user_id", "full_name", "email"))
    values = F.explode(F.array(*(F.struct(F.lit(c == "full_name").alias("is_name"), F.col(c).alias("text")) for c in ("full_name", "email"))))
    known = people.select("id", values.alias("v")).select("id", "v.is_name", known_values(F.col("v.text")).alias("value"))
    known = known.where("value is not null").groupBy("value").agg(F.min("id").alias("id"), F.max("is_name").alias("is_name"))
    ctx = masking_context(spark, folder)
    rules = [ctx.rule("fake_name", "full_name"), ctx.rule("fake_email", "email")]
    fakes = mask_frame(known.withColumns({"full_name": F.col("value"), "email": F.col("value")}), rules, ctx.vocab)
    return fakes.select("value", F.when(F.col("is_name"), F.col("full_name")).otherwise(F.col("email")).alias("replacement"))


def mask_people_job(spark: SparkSession, folder: str, texts: DataFrame, key: str, target: str) -> int:
    """Publish ``texts`` (unique ``key``, ``text``) at ``target`` with every known user's name and address replaced by fakes."""
    with working_tables(spark):
        return published.publish(replace_mentions(texts, key, people_replacements(spark, folder)), target)
