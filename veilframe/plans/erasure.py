"""Erasing deleted users from every stored dataset, landed files included."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators.changes import VALUE_COLUMNS, latest_change_per_user
from veilframe.session import stored, work_folder
from veilframe.sources.json_files import decode_files, file_outcomes, file_records, unreadable_reason, without_objects
from veilframe.sources.tables import read_table, table_path
from veilframe.sources.workbooks import read_workbooks, unreadable_workbooks, without_rows, workbook_records


def deleted_users(changes: DataFrame) -> DataFrame:
    """``id`` of every user whose latest change is a delete."""
    latest = latest_change_per_user(changes, columns=())
    return latest.where("op = 'D' and user_id is not null").select(F.col("user_id").alias("id"))


def rewritten_files(files: DataFrame, cuts: DataFrame, cut: Callable[[bytes, set[int]], bytes]) -> DataFrame:
    """``files`` with the content of those in ``cuts`` (path, places) rewritten by ``cut``; all others stay byte for byte."""
    kept = files.join(cuts, "path", "left_anti")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                row["content"] = cut(row["content"], set(row.pop("places")))
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([f for f in batch.schema if f.name != "places"]))

    columns = files.columns
    changed = files.join(cuts, "path").select(*columns, "places").mapInArrow(rewrite, files.schema)
    return kept.select(columns).unionByName(changed.withColumn("length", F.octet_length("content").cast("long")))


def erase_deleted_users_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the datasets of ``folder`` without deleted users into the new folder ``out``; returns what was removed.

    ``out`` gets the tables users_raw, user_changes, user_files and
    workbook_files, and ``unreadable_files``: files that could not be searched,
    with the reason.  The deletes themselves stay in the change feed, without values, so
    that later readers still learn of them.  Records without an id stay.
    """
    changes = read_table(spark, folder, "user_changes")
    gone = stored(deleted_users(changes), "deleted-users")
    users = read_table(spark, folder, "users_raw")
    removed = {"users_raw": users.select("id"), "user_changes": changes.where("op <> 'D'").select(F.col("user_id").alias("id"))}

    users.join(gone, "id", "left_anti").select(users.columns).write.parquet(table_path(out, "users_raw"))
    past = gone.withColumnRenamed("id", "user_id")
    deletes = changes.where("op = 'D'").withColumns({c: F.lit(None).cast("string") for c in VALUE_COLUMNS})
    left = changes.where("op <> 'D'").join(past, "user_id", "left_anti").select(changes.columns)
    left.unionByName(deletes).write.parquet(table_path(out, "user_changes"))

    files, workbooks = read_table(spark, folder, "user_files"), read_table(spark, folder, "workbook_files")
    decoded, cells = stored(decode_files(files), "decoded-files"), stored(read_workbooks(workbooks), "workbook-cells")
    unread = file_outcomes(decoded).where("not readable").select("path", unreadable_reason().alias("reason"))
    unread.unionByName(unreadable_workbooks(cells)).write.parquet(table_path(out, "unreadable_files"))
    for name, table, records, place, cut in (
        ("user_files", files, file_records(decoded), "position", without_objects),
        ("workbook_files", workbooks, workbook_records(cells), "row_number", without_rows),
    ):
        removed[name] = records.select("id")
        places = records.join(gone, "id", "left_semi").groupBy("path").agg(F.collect_list(place).alias("places"))
        rewritten_files(table, places, cut).write.parquet(table_path(out, name))

    counts = [rows.join(gone, "id", "left_semi").groupBy("id").agg(F.count("*").alias("removed")).select(F.lit(name).alias("dataset"), "id", "removed") for name, rows in removed.items()]
    return reduce(DataFrame.unionByName, counts)


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """How many stored records of each deleted user every dataset held; all are removed from the copies that are written."""
    return erase_deleted_users_job(spark, folder, work_folder(spark, "erased"))
