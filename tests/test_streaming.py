"""Streams stopped and restarted over a growing feed end with the batch result."""

import os

import pandas as pd
import pytest

from veilframe.operators.changes import CHANGE_COLUMNS, current_users, dedupe_changes
from veilframe.plans import streams
from veilframe.sources import published
from veilframe.sources.tables import read_table
from veilframe.streaming import changes as S


@pytest.fixture(scope="module")
def feed_parts(tmp_path_factory):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = pd.read_parquet(os.path.join(folder, "user_changes.parquet"))
    # A redelivered copy far from its original, in the last part.
    df = pd.concat([df, df.iloc[[0, 1]]], ignore_index=True)
    parts = [df.iloc[i * len(df) // 3:(i + 1) * len(df) // 3] for i in range(3)]
    return folder, parts


def _grow_and_run(tmp, parts, run):
    src = os.path.join(tmp, "src")
    os.makedirs(src)
    out = None
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(src, f"part-{i}.parquet"), index=False)
        out = run(src)
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedupe_restarts(spark, feed_parts, scratch):
    folder, parts = feed_parts
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    out = _grow_and_run(scratch, parts, lambda src: S.run_dedupe(spark, src, sink, ckpt, max_files_per_trigger=1))
    full = spark.createDataFrame(pd.concat(parts, ignore_index=True), schema=S.CHANGES_SCHEMA)
    assert _rows(out) == _rows(dedupe_changes(full).select(*CHANGE_COLUMNS))


def test_current_users_restarts(spark, feed_parts, scratch):
    folder, parts = feed_parts
    users = read_table(spark, folder, "users_raw")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    out = _grow_and_run(scratch, parts, lambda src: S.run_current_users(spark, users, src, table, ckpt, 1))
    full = spark.createDataFrame(pd.concat(parts, ignore_index=True), schema=S.CHANGES_SCHEMA)
    assert _rows(out) == _rows(current_users(users, full))


def test_band_counts_restart(spark, feed_parts, scratch):
    folder, parts = feed_parts
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    out = _grow_and_run(scratch, parts, lambda src: S.run_band_counts_hourly(spark, src, table, ckpt, 1))
    once = S.run_band_counts_hourly(
        spark, os.path.join(scratch, "src"), os.path.join(scratch, "table2"), os.path.join(scratch, "ckpt2")
    )
    assert _rows(out) == _rows(once)
    assert sum(r.changes for r in out.collect()) == len(
        pd.concat(parts).query("op in ['I', 'U']").drop_duplicates("change_id")
    )


def test_outdated_values_are_removed(spark, feed_parts, scratch, monkeypatch):
    folder, parts = feed_parts
    users = read_table(spark, folder, "users_raw")
    monkeypatch.setattr(S, "COMPACT_AFTER", 2)
    out = _grow_and_run(scratch, parts, lambda src: S.run_current_users(spark, users, src, f"{scratch}/users", f"{scratch}/c1", 1))
    S.run_band_counts_hourly(spark, f"{scratch}/src", f"{scratch}/bands", f"{scratch}/c2", 1)
    full = spark.createDataFrame(pd.concat(parts, ignore_index=True), schema=S.CHANGES_SCHEMA)
    assert _rows(out) == _rows(current_users(users, full))
    for table in ("users", "bands"):
        folders = [f for f in published.state(spark, f"{scratch}/{table}").folders if f.path]
        assert [f.batch is None for f in folders] == [True, False]
    assert spark.conf.get(S.STATE_STORE, None) is None


def test_empty_feed(spark, feed_parts, scratch):
    folder, parts = feed_parts
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    parts[0].iloc[0:0].to_parquet(os.path.join(src, "empty.parquet"), index=False)
    users = read_table(spark, folder, "users_raw")
    assert S.run_dedupe(spark, src, os.path.join(scratch, "s"), os.path.join(scratch, "c1")).count() == 0
    assert S.run_band_counts_hourly(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "c2")).count() == 0
    current = S.run_current_users(spark, users, src, os.path.join(scratch, "u"), os.path.join(scratch, "c3"))
    assert current.count() == users.count()


def test_compacted_log_holds_the_last_change_of_each_user(spark, sf0001):
    changes = spark.read.parquet(os.path.join(sf0001, "user_changes.parquet"))
    last = {}
    for r in changes.select("user_id", "changed_at", "change_id", "op").collect():
        last[r.user_id] = max(last.get(r.user_id, r[1:]), r[1:])
    compacted = streams.masked_change_log_compaction(spark, sf0001)
    assert {r.user_id: (r.changed_at, r.change_id, r.op) for r in compacted.collect()} == last
    assert compacted.count() == len(last) and compacted.where("op = 'D' and coalesce(full_name, email, country) is not null").isEmpty()
    assert sorted(map(repr, S.last_changes(compacted).collect())) == sorted(map(repr, compacted.select(*S.MASKED_LOG_COLUMNS).collect()))
