"""Profiles of the user table and checks of rules and stored values.

These run before masking to steer it (parse failures, unmasked columns,
duplicate addresses) or after it to show what masked data still reveals.
Grouped counts use Spark's partial aggregation, so a hot group (a shared
placeholder address, a common country) is collapsed on each map task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.iban import iban_is_valid, normalize_iban
from veilframe.functions.salary import parse_amount, salary_band
from veilframe.functions.text import normalize_email, trim_space
from veilframe.operators.rules import rule_problems, unmasked_columns
from veilframe.sources.tables import MASKING_TABLES, read_table


def users(spark, folder):
    return read_table(spark, folder, "users_raw")


def norm_country(col):
    """Stored country trimmed and upper-cased; null stays null."""
    return F.upper(trim_space(col))


def salary_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per (country, salary band); null is its own group in both."""
    u = users(spark, folder)
    return u.groupBy(
        norm_country(F.col("country")).alias("country"),
        salary_band(parse_amount(F.col("salary"))).alias("salary_status"),
    ).agg(F.count(F.lit(1)).alias("users"))


def salary_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Salary texts that cannot be read as amounts, with users and smallest id."""
    u = users(spark, folder)
    bad = u.where(F.col("salary").isNotNull() & parse_amount(F.col("salary")).isNull())
    return bad.groupBy("salary").agg(F.count(F.lit(1)).alias("users"), F.min("id").alias("min_id"))


def _domains(spark, folder):
    u = users(spark, folder).where(F.col("email").isNotNull())
    norm = normalize_email(F.col("email"), compose=False)
    domain = F.when(norm.contains("@"), F.substring_index(norm, "@", -1))
    return u.select(norm.alias("email_norm"), domain.alias("domain"))


def email_domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Users and distinct normalized addresses per e-mail domain."""
    return _domains(spark, folder).groupBy("domain").agg(
        F.count(F.lit(1)).alias("users"), F.count_distinct("email_norm").alias("distinct_emails")
    )


def approx_distinct_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses per domain estimated with HyperLogLog++ (1% error)."""
    return _domains(spark, folder).groupBy("domain").agg(
        F.approx_count_distinct("email_norm", 0.01).alias("distinct_emails_est")
    )


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized addresses (trimmed, lower-cased, NFC) held by several rows."""
    u = users(spark, folder).select("id", normalize_email(F.col("email")).alias("email_norm"))
    u = u.where(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
    return (
        u.groupBy("email_norm")
        .agg(F.count(F.lit(1)).alias("users"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("users") > 1)
    )


def approx_salary_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of readable salaries per country (rank error 1/accuracy)."""
    u = users(spark, folder).select(
        norm_country(F.col("country")).alias("country"), parse_amount(F.col("salary")).alias("amount")
    )
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    agg = u.groupBy("country").agg(F.count("amount").alias("n"), q.alias("q"))
    return agg.where(F.col("n") > 0).select(
        "country", "n",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )


def iban_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored IBANs normalized and checked for format and mod-97 check digits."""
    u = users(spark, folder).where(F.col("iban").isNotNull())
    norm = normalize_iban(F.col("iban"))
    return u.select("id", norm.alias("iban_norm")).select(
        "id",
        "iban_norm",
        F.when(F.length("iban_norm") >= 2, F.substring("iban_norm", 1, 2)).alias("country_code"),
        iban_is_valid(F.col("iban_norm")).alias("valid"),
    )


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of each table of the masking data set."""
    counts = [
        read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in MASKING_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def validate_mask_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the enabled masking rules; no rows means valid."""
    return rule_problems(read_table(spark, folder, "mask_rules"))


def unmasked_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each ruled dataset that no enabled rule masks."""
    return unmasked_columns(read_table(spark, folder, "mask_rules"))


def pii_column_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Which users_raw columns look personal: a value classifier and its held-out accuracy.

    Trained on the values of users_raw labeled by column; the enabled
    users_raw rules with known methods mark the personal columns and the
    method that masks them.
    """
    from veilframe.operators.classifier import column_report, train, value_rows
    from veilframe.operators.rules import KNOWN_METHODS
    from veilframe.plans.context import masking_context

    ctx = masking_context(spark, folder)
    columns = ["full_name", "email", "salary", "street_address", "iban", "country"]
    personal = {c: None for c in columns}
    for r in ctx.rules:
        if r.method in KNOWN_METHODS and r.source in personal:
            personal[r.source] = r.method
    values = value_rows(users(spark, folder), "id", columns)
    _, held_out = train(values, ctx.seed)
    return column_report(held_out, personal)


def quasi_identifier_risk(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Masked users per (country, salary band, creation year); groups below k are at risk.

    These three columns survive masking unchanged or banded, so a group of
    fewer than k users can still single a person out.
    """
    u = users(spark, folder)
    groups = u.groupBy(
        norm_country(F.col("country")).alias("country"),
        salary_band(parse_amount(F.col("salary"))).alias("salary_status"),
        F.year("created_at").alias("created_year"),
    ).agg(F.count(F.lit(1)).alias("users"))
    return groups.withColumn("at_risk", F.col("users") < F.lit(k))
