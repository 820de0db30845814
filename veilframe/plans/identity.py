"""Queries that tie one person's ids and fakes together across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators import identity as I
from veilframe.operators.fakes import email_from_name, fake_name, name_picks
from veilframe.operators.vocab import with_picks
from veilframe.plans.context import masking_context
from veilframe.plans.files import ingest_user_files
from veilframe.sources.tables import read_table


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of ids sharing an e-mail or IBAN: id, group_id, group_size."""
    return I.identity_groups(read_table(spark, folder, "users_raw"), read_table(spark, folder, "user_changes"))


def propagate_identity_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """users_raw names faked with the group's key, so one person has one fake."""
    ctx = masking_context(spark, folder)
    rule = ctx.rule("fake_name", "full_name")
    groups = identity_groups(spark, folder).select("id", "group_id")
    users = read_table(spark, folder, "users_raw").select("id", "full_name").join(groups, on="id", how="left")
    key = F.col("group_id")
    df = with_picks(users, ctx.vocab, list(name_picks(rule.spec).values()), key)
    name = F.when(F.col("full_name").isNull(), F.lit(None).cast("string")).otherwise(fake_name(rule.spec, key))
    return df.select("id", "group_id", name.alias("full_name"))


def consistent_pseudonyms_across_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One fake name and e-mail per id seen in the table, the feed or landed files."""
    ctx = masking_context(spark, folder)
    name_rule = ctx.rule("fake_name", "full_name")
    email_rule = ctx.rule("fake_email", "email")
    raw = read_table(spark, folder, "users_raw").select("id", F.lit(1).alias("r"), F.lit(0).alias("c"), F.lit(0).alias("f"))
    chg = read_table(spark, folder, "user_changes").select(
        F.col("user_id").alias("id"), F.lit(0).alias("r"), F.lit(1).alias("c"), F.lit(0).alias("f")
    )
    fil = ingest_user_files(spark, folder).where(F.col("id").isNotNull()).select(
        "id", F.lit(0).alias("r"), F.lit(0).alias("c"), F.lit(1).alias("f")
    )
    ids = raw.unionByName(chg).unionByName(fil).groupBy("id").agg(
        (F.max("r") == 1).alias("in_raw"), (F.max("c") == 1).alias("in_changes"), (F.max("f") == 1).alias("in_files")
    )
    key = F.col("id")
    picks = list(name_picks(name_rule.spec).values()) + list(name_picks(email_rule.spec).values())
    df = with_picks(ids, ctx.vocab, picks, key)
    return df.select(
        "id",
        fake_name(name_rule.spec, key).alias("full_name"),
        email_from_name(fake_name(email_rule.spec, key)).alias("email"),
        "in_raw", "in_changes", "in_files",
    )
