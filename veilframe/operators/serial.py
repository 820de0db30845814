"""Dense serial numbers 1..N in a fixed order, computed in parallel.

Rows are range-partitioned on the order and sorted within partitions, so
partition i holds a contiguous, ordered slice.  ``monotonically_increasing_id``
then carries the partition index (upper bits) and the row's index within the
partition (lower 33 bits).  The numbered rows are checkpointed to the shared
checkpoint folder, which fixes them across the two uses below; the per
partition counts (one row per partition) give each partition its offset, and
the offsets, bounded by the partition count, are joined back by broadcast.
No task ever holds more than its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def with_serial(df: DataFrame, order: list[str], name: str = "serial", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = sorted_df.withColumn("__part", F.shiftright(mid, _ROW_BITS)).withColumn(
        "__row", mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    from veilframe.session import checkpoint_folder

    checkpoint_folder(spark)
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    return (
        numbered.join(F.broadcast(offsets), on="__part")
        .withColumn(name, (F.col("__offset") + F.col("__row") + 1).cast("bigint"))
        .drop("__part", "__row", "__offset")
    )
