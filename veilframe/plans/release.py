"""Publishing user attributes for analysis so that nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.salary import parse_amount, salary_band
from veilframe.functions.text import trim_space
from veilframe.operators.anonymity import WITHHELD, release_levels, released
from veilframe.operators.fakes import pseudo_id
from veilframe.plans.context import masking_context
from veilframe.session import stored, work_folder
from veilframe.sources import published
from veilframe.sources.tables import read_table

# The year goes first, then the country; the salary band stays longest.
ATTRIBUTES = ["salary_status", "country", "created_year"]


def publish_k_anonymous_job(spark: SparkSession, folder: str, target: str, k: int = 5) -> int:
    """Publish the users that share their attributes with at least k - 1 others at ``target``; returns how many are withheld."""
    ctx = masking_context(spark, folder)
    users = read_table(spark, folder, "users_raw").select(
        pseudo_id(ctx.seed, F.col("id")).alias("pseudo_id"),
        salary_band(parse_amount(F.col("salary"))).alias("salary_status"),
        F.upper(trim_space(F.col("country"))).alias("country"),
        F.year("created_at").alias("created_year"),
    )
    levels = stored(release_levels(users, ATTRIBUTES, k), "release-levels")
    published.publish(released(users, levels, ATTRIBUTES), target)
    return levels.where(F.col("level") == WITHHELD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def publish_k_anonymous_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users by pseudonymous key with country, salary band and year, each combination shared by at least five."""
    target = work_folder(spark, "k_anonymous_users")
    publish_k_anonymous_job(spark, folder, target)
    return published.read_published(spark, target).select("pseudo_id", "country", "salary_status", "created_year", "level")
