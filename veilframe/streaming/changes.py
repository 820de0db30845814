"""The change feed as a stream: dedupe, mask, hourly counts, current users.

Every job reads the feed with ``readStream`` in stored order, keeps its
progress and state in a checkpoint folder, and writes to a sink that
tolerates replays, so a stop and restart at any point gives the same final
rows:

* redelivered copies are dropped with ``dropDuplicates("change_id")``; the
  copies may be arbitrarily far apart, so all keys are kept, on disk in
  RocksDB unless the session names another state store;
* append-only outputs go to the file sink, which commits each micro-batch
  exactly once through its metadata log;
* aggregates run in update mode and each micro-batch's updated rows are
  appended to a versioned table under the batch id, which the commit log
  skips when a batch is replayed after a restart.  Readers take, per key,
  the greatest aggregate value, which is always the newest; outdated values
  are removed whenever they may outnumber the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from veilframe.functions.salary import parse_amount, salary_band
from veilframe.operators.changes import CHANGE_COLUMNS, VALUE_COLUMNS
from veilframe.operators.mapping import mask_frame
from veilframe.operators.rules import Rule
from veilframe.operators.vocab import FakeVocabulary
from veilframe.sources import published

CHANGES_SCHEMA = (
    "change_id bigint, user_id bigint, op string, full_name string, email string, salary string, "
    "street_address string, iban string, country string, changed_at timestamp_ntz, ingested_at timestamp_ntz"
)

MASKED_LOG_COLUMNS = [
    "change_id", "user_id", "op", "full_name", "email", "salary_status", "street_address", "iban", "country", "changed_at",
]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

COMPACT_AFTER = 20  # batches appended before outdated values are removed at the earliest


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed under ``source`` (a folder or file of Parquet) as a stream."""
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all that has arrived; keys and aggregates stay on disk unless the session names a state store."""
    unset = spark.conf.get(STATE_STORE, None) is None
    if unset:
        spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    try:
        query = writer.trigger(availableNow=True).start()  # the query keeps the settings of its start
    finally:
        if unset:
            spark.conf.unset(STATE_STORE)
    query.awaitTermination()


def dedupe_stream(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["change_id"])


def run_dedupe(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Append each distinct change once to a Parquet sink; returns the sink's rows."""
    stream = dedupe_stream(read_feed(spark, source, max_files_per_trigger))
    _run(spark, stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))
    return spark.read.schema(CHANGES_SCHEMA).parquet(sink).select(*CHANGE_COLUMNS)


def run_mask_changes(
    spark: SparkSession, source: str, sink: str, checkpoint: str, rules: list[Rule], vocab: FakeVocabulary,
    max_files_per_trigger=None,
) -> DataFrame:
    """Mask each distinct change into an append-only change log; returns the log's rows."""
    stream = dedupe_stream(read_feed(spark, source, max_files_per_trigger))
    masked = mask_frame(stream, rules, vocab, key="user_id").select(*MASKED_LOG_COLUMNS)
    _run(spark, masked.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))
    return spark.read.schema(masked.schema).parquet(sink)


def run_masked_log(
    spark: SparkSession, source: str, target: str, checkpoint: str, rules: list[Rule], vocab: FakeVocabulary,
    max_files_per_trigger=None,
) -> None:
    """Append each distinct change, masked, to the published table ``target``, which can be compacted meanwhile."""
    stream = dedupe_stream(read_feed(spark, source, max_files_per_trigger))
    masked = mask_frame(stream, rules, vocab, key="user_id").select(*MASKED_LOG_COLUMNS)
    published.create_if_absent(spark.createDataFrame([], masked.schema), target)
    _run(spark, masked.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_append_batches(target, "changes")))


def last_changes(log: DataFrame) -> DataFrame:
    """The masked log's row of each user's last change, by time and then by id; deletes included."""
    order = ["changed_at", "change_id", *(c for c in MASKED_LOG_COLUMNS if c not in ("changed_at", "change_id", "user_id"))]
    last = log.groupBy("user_id").agg(F.max(F.struct(*order)).alias("last"))
    return last.select("user_id", "last.*").select(*MASKED_LOG_COLUMNS)


def _append_batches(target: str, prefix: str, newest: Callable[[DataFrame], DataFrame] | None = None):
    """A sink that appends each micro-batch once; ``newest`` reduces the table to the values that still count."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        published.create_if_absent(batch, target)
        published.append(batch, target, f"{prefix}-{batch_id}")
        if newest is None:
            return
        folders = [f for f in published.state(spark, target).folders if f.path]
        appended = [f.rows for f in folders if f.batch]
        # Each compaction reads at most twice the rows that were appended since the last one.
        if len(appended) >= COMPACT_AFTER and 2 * sum(appended) >= sum(f.rows for f in folders):
            published.compact(spark, target, newest)

    return write


def run_band_counts_hourly(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Distinct I/U changes per hour of changed_at and salary band, kept up to date."""
    feed = dedupe_stream(read_feed(spark, source, max_files_per_trigger))
    counted = (
        feed.where(F.col("op").isin("I", "U"))
        .withColumn("salary_status", salary_band(parse_amount(F.col("salary"))))
        .groupBy(F.window("changed_at", "1 hour").alias("w"), "salary_status")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "salary_status", "changes")
    )
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    _run(spark, writer.foreachBatch(_append_batches(target, "bands", band_counts_view)))
    if not published.exists(spark, target):  # an empty feed ran no batch
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, window_end timestamp_ntz, salary_status string, changes bigint"
        )
    return band_counts_view(published.read_published(spark, target))


def band_counts_view(updates: DataFrame) -> DataFrame:
    """Latest count per (window, band): counts only grow, so the greatest is the newest."""
    return updates.groupBy("window_start", "window_end", "salary_status").agg(F.max("changes").alias("changes"))


LATEST_FIELDS = ["changed_at", "change_id", "op", *VALUE_COLUMNS]


def run_current_users(spark: SparkSession, users: DataFrame, source: str, target: str, checkpoint: str,
                      max_files_per_trigger=None) -> DataFrame:
    """Merge the feed continuously into the current-state table; returns the current users."""
    feed = read_feed(spark, source, max_files_per_trigger)
    latest = feed.groupBy("user_id").agg(F.max(F.struct(*LATEST_FIELDS)).alias("c"))
    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    _run(spark, writer.foreachBatch(_append_batches(target, "latest", latest_per_user)))
    if not published.exists(spark, target):  # an empty feed ran no batch
        return current_users_view(users, latest_schema_empty(spark))
    return current_users_view(users, published.read_published(spark, target))


def latest_schema_empty(spark: SparkSession) -> DataFrame:
    fields = ", ".join(
        ["changed_at: timestamp_ntz", "change_id: bigint", "op: string"] + [f"{c}: string" for c in VALUE_COLUMNS]
    )
    return spark.createDataFrame([], f"user_id bigint, c struct<{fields}>")


def latest_per_user(updates: DataFrame) -> DataFrame:
    """The newest change of each user among the update batches."""
    return updates.groupBy("user_id").agg(F.max("c").alias("c"))


def current_users_view(users: DataFrame, updates: DataFrame) -> DataFrame:
    """users folded with the newest change per user found in the update batches."""
    latest = latest_per_user(updates).select(
        F.col("user_id").alias("id"), *[F.col(f"c.{f}").alias(f) for f in LATEST_FIELDS]
    )
    joined = users.alias("u").join(latest.alias("c"), on="id", how="full_outer")
    has_change = F.col("c.op").isNotNull()
    cols = [F.when(has_change, F.col(f"c.{c}")).otherwise(F.col(f"u.{c}")).alias(c) for c in VALUE_COLUMNS]
    return joined.where(~has_change | (F.col("c.op") != "D")).select(
        "id", *cols, F.col("u.created_at").alias("created_at"), F.col("c.changed_at").alias("updated_at")
    )
