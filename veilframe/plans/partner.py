"""Masking a partner company's export by its own rules, once their faults are mended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilframe.operators.mapping import mask_frame
from veilframe.operators.rules import MASKING_METHODS, load_rules
from veilframe.operators.vocab import FakeVocabulary
from veilframe.plans.jobs import ConstraintError, key_problems
from veilframe.session import work_folder
from veilframe.sources import published
from veilframe.sources.tables import read_table


def mended_rules(rules: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """The enabled rules of one dataset with the method as it must be written, and ``change``: what was done to the rule.

    ``change`` is null for rules that were right.  It starts with "dropped" for
    those that cannot be used: their source is no column, their method is
    unknown, or a usable rule with a smaller id writes the same target.
    """
    method = F.lower(F.trim("method"))
    own = rules.where(F.col("enabled") & (F.col("dataset") == dataset))
    fault = F.when(~F.col("source").isin(columns), "dropped: source is no column").when(~method.isin(*MASKING_METHODS), "dropped: unknown method")
    first = F.min(F.when(F.col("fault").isNull(), F.col("rule_id"))).over(Window.partitionBy("target"))
    change = F.coalesce(
        "fault",
        F.when(F.col("rule_id") > first, "dropped: target already written"),
        F.when(F.col("method") != method, "mended: spaces or case of the method"),
    )
    return own.withColumn("fault", fault).withColumn("change", change).withColumn("method", method).drop("fault")


def mask_partner_export_job(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Rebuild the masked partner table at ``target``; returns rule_id and change of every rule mended or dropped."""
    people = read_table(spark, folder, "partner_export")
    rules = mended_rules(read_table(spark, folder, "mask_rules"), "partner_export", people.columns)
    usable = load_rules(rules.where("change is null or change not like 'dropped%'"), "partner_export", validate=False)
    nulls, repeated = key_problems(people)
    if nulls or repeated:
        raise ConstraintError(f"{nulls} null ids and {repeated} repeated ids; target left unchanged")
    published.publish(mask_frame(people, usable, FakeVocabulary(read_table(spark, folder, "fake_vocab"))), target)
    return rules.where("change is not null").select("rule_id", "change")


def mask_partner_export(spark: SparkSession, folder: str) -> DataFrame:
    """id, full_name, email, phone and salary_status of everyone in the partner's export, masked."""
    target = work_folder(spark, "masked_partner_export")
    mask_partner_export_job(spark, folder, target)
    return published.read_published(spark, target).select("id", "full_name", "email", "phone", "salary_status")
