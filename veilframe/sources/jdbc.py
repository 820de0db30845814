"""Reading and appending user tables over JDBC.

Reads are split into parallel range queries on a numeric key, so no single
connection carries the table.  Appends use the JDBC writer's ``batchsize``:
each task sends its rows in batches and commits once per partition.  A
retried task may append its partition again, so exactly-once loads should
go through a staging table or the versioned file tables of
``veilframe.sources.published``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, key: str, partitions: int, properties: dict[str, str] | None = None
) -> DataFrame:
    """All rows of ``table``, read as ``partitions`` range queries over ``key``."""
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc").options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **props)
        .load()
        .collect()[0]
    )
    if bounds["lo"] is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=table, partitionColumn=key, lowerBound=str(bounds["lo"]),
                 upperBound=str(int(bounds["hi"]) + 1), numPartitions=str(partitions), **props)
        .load()
    )


def append_jdbc_table(df: DataFrame, url: str, table: str, batch_size: int, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows (must be positive)."""
    if batch_size <= 0:
        raise ValueError("batch size must be positive")
    df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {})).mode(
        "append"
    ).save()


def truncate_and_load(df: DataFrame, url: str, table: str, batch_size: int, properties: dict[str, str] | None = None) -> None:
    """Empty ``table`` (keeping its definition) and load ``df`` into it."""
    if batch_size <= 0:
        raise ValueError("batch size must be positive")
    df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size), truncate="true",
                                    **(properties or {})).mode("overwrite").save()
