"""Streaming queries over the change feed table, run to completion.

Each reads ``user_changes`` as a stream with a fresh checkpoint and sink
under the shared checkpoint folder and returns the sink's final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilframe.plans.context import masking_context
from veilframe.session import work_folder
from veilframe.sources import published
from veilframe.sources.tables import read_table, table_path
from veilframe.streaming import changes as S


def feed_source(folder: str) -> str:
    """Stream source of the change feed table.

    A file stream source lists a folder or a glob; the single-file table is
    addressed through a glob that matches exactly that file.
    """
    path = table_path(folder, "user_changes")
    return f"{path[:-1]}[{path[-1]}]"


def stream_dedupe_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each change emitted once by the streaming dedupe."""
    out = work_folder(spark, "stream_dedupe")
    return S.run_dedupe(spark, feed_source(folder), f"{out}/sink", f"{out}/checkpoint")


def stream_mask_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The masked change log written by the streaming mask job."""
    ctx = masking_context(spark, folder, "user_changes")
    out = work_folder(spark, "stream_mask")
    return S.run_mask_changes(
        spark, feed_source(folder), f"{out}/sink", f"{out}/checkpoint", ctx.rules, ctx.vocab
    )


def masked_change_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed masked change log, compacted in place to the last change of each user."""
    ctx = masking_context(spark, folder, "user_changes")
    out = work_folder(spark, "masked_log")
    S.run_masked_log(spark, feed_source(folder), f"{out}/table", f"{out}/checkpoint", ctx.rules, ctx.vocab)
    published.compact(spark, f"{out}/table", S.last_changes)
    log = published.read_published(spark, f"{out}/table")
    return log.select("user_id", *(c for c in log.columns if c != "user_id"))


def stream_band_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly I/U change counts per salary band, maintained by a stream."""
    out = work_folder(spark, "stream_bands")
    return S.run_band_counts_hourly(spark, feed_source(folder), f"{out}/table", f"{out}/checkpoint")


def stream_current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Current unmasked users, kept up to date by merging the feed as a stream."""
    out = work_folder(spark, "stream_current")
    users = read_table(spark, folder, "users_raw")
    return S.run_current_users(spark, users, feed_source(folder), f"{out}/table", f"{out}/checkpoint")
