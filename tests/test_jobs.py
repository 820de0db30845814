"""Write jobs: merges, key checks before publishing, reruns, reported counts."""

import os

import pytest
from pyspark.sql import functions as F

from veilframe.operators.changes import current_users
from veilframe.sources import published


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_mask_files_commits_runs_and_restarts(spark, folder, scratch):
    from veilframe.plans import files

    out = os.path.join(scratch, "masked_files")
    first = files.mask_files_job(spark, folder, out)
    masked = _rows(first["masked"])
    records = files.ingest_user_files(spark, folder)
    usable = records.where(F.col("id").isNotNull())
    assert sorted((r.path, r.position, r.id) for r in first["masked"].collect()) == sorted(
        (r.path, r.position, r.id) for r in usable.collect())
    arrays = spark.read.text(os.path.join(out, "files"), wholetext=True)
    readable = files.detect_file_encoding(spark, folder).where("readable")
    assert {r.source for r in arrays.collect()} == {r.path for r in readable.collect()}
    assert first["quarantine"].count() == records.where(F.col("id").isNull()).count()
    again = files.mask_files_job(spark, folder, out)
    assert _rows(again["masked"]) == masked
    # A run that died before its commit leaves rows that are never returned.
    first["masked"].limit(1).write.parquet(os.path.join(out, "masked", "run=orphan"))
    assert _rows(files.committed_mask_files(spark, out)["masked"]) == masked
