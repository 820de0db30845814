"""Reading the masking data set from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Tables of the masking data set.
MASKING_TABLES = ("users_raw", "user_changes", "user_files", "workbook_files", "mask_rules", "fake_vocab")

READ_PARTITIONS = "spark.veilframe.read.partitions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``; scans prune and push down.

    A table stored as one row group gives a single task.  For such tables the
    session can name a number of partitions in ``spark.veilframe.read.partitions``
    over which the rows are spread after the scan.
    """
    table = spark.read.parquet(table_path(folder, name))
    partitions = spark.conf.get(READ_PARTITIONS, None)
    return table.repartition(int(partitions)) if partitions else table


def is_missing_path(error: AnalysisException) -> bool:
    """True when a read failed because its path does not exist, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"
