"""Atomic publishing, exactly-once appends and the export formats."""

import csv
import glob
import io
import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from veilframe.sources import published


def test_failed_publish_leaves_target_unchanged(spark, scratch):
    target = os.path.join(scratch, "t")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    assert published.publish(good, target) == 2
    bad = spark.range(10).select(F.col("id"), F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.lit("x")).alias("v"))
    with pytest.raises(Exception):
        published.publish(bad, target)
    assert sorted(tuple(r) for r in published.read_published(spark, target).collect()) == [(1, "a"), (2, "b")]


def test_append_batch_is_applied_once(spark, scratch):
    target = os.path.join(scratch, "t")
    rows = spark.range(0, 101).select(F.col("id"))
    published.create_if_absent(rows, target)
    assert published.append(rows, target, "load-1", batch_size=100) == 101
    assert published.append(rows, target, "load-1", batch_size=100) == 0
    assert published.read_published(spark, target).count() == 101
    for size in (0, 1):
        t2 = os.path.join(scratch, f"s{size}")
        src = spark.range(0, size).select("id")
        published.create_if_absent(src, t2)
        published.append(src, t2, "b", batch_size=100)
        assert published.read_published(spark, t2).count() == size
    with pytest.raises(ValueError):
        published.append(rows, target, "load-2", batch_size=0)


def test_a_failed_load_goes_on_after_its_last_batch(spark, scratch):
    target = os.path.join(scratch, "t")
    rows = spark.range(25).select("id", F.col("id").alias("v"))
    published.create_if_absent(rows, target)
    real, calls = published._write, []

    def breaks_down(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("made up for the test")
        return real(*args)

    published._write = breaks_down
    try:
        with pytest.raises(RuntimeError):
            published.append_batches(rows, target, "load", ["id"], 10)
    finally:
        published._write = real
    assert sorted(r.id for r in published.read_published(spark, target).collect()) == list(range(20))
    assert published.append_batches(rows, target, "load", ["id"], 10) == 5
    assert published.append_batches(rows, target, "load", ["id"], 10) == 0
    assert [f.rows for f in published.state(spark, target).folders] == [10, 10, 5]


def test_rows_appended_while_compacting_stay(spark, scratch):
    target = os.path.join(scratch, "t")
    published.append(spark.range(10), target, "first")

    def halve(rows):
        published.append(spark.range(100, 103), target, "meanwhile")
        return rows.where("id % 2 = 0")

    assert published.compact(spark, target, halve) == 5
    assert sorted(r.id for r in published.read_published(spark, target).collect()) == [0, 2, 4, 6, 8, 100, 101, 102]
    assert published.append(spark.range(10), target, "first") == 0

    def replaced(rows):
        published.publish(spark.range(2), target)
        return rows

    with pytest.raises(published.ConflictError):
        published.compact(spark, target, replaced)
    assert published.read_published(spark, target).count() == 2


def test_only_touched_parts_are_rewritten(spark, scratch):
    target = os.path.join(scratch, "t")
    rows = spark.range(12).select("id", F.concat(F.lit("p-"), F.col("id") % 3).alias("part"))
    published.replace_parts(rows, target, "part", {"p-0", "p-1", "p-2"})
    before = {f.part: f.path for f in published.state(spark, target).folders}
    published.replace_parts(rows.where("id in (1, 4)"), target, "part", {"p-1"}, {"seen": datetime(2025, 1, 2, 3, 4, 5, 6)})
    after = {f.part: f.path for f in published.state(spark, target).folders}
    assert {p for p in after if after[p] != before[p]} == {"p-1"}
    assert sorted(r.id for r in published.read_published(spark, target).collect()) == [0, 1, 2, 3, 4, 5, 6, 8, 9, 11]
    assert sorted(r.id for r in published.read_published(spark, target, ["p-1"]).collect()) == [1, 4]
    assert published.read_progress(spark, target, "seen") == datetime(2025, 1, 2, 3, 4, 5, 6)
