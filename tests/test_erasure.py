"""Erasing users from tables and from the landed files themselves."""

import io
import os
import zipfile
from collections import Counter

import pytest

from test_workbooks import _xlsx
from veilframe.operators.changes import current_users
from veilframe.plans import erasure, files
from veilframe.sources.json_files import without_objects
from veilframe.sources.tables import read_table
from veilframe.sources.workbooks import read_first_sheet, without_rows


def test_objects_leave_and_all_other_bytes_stay():
    # Made-up records.
    text = '﻿ [ {"id": 1, "full_name": "Jörg"} ,\n  {"id":2,"x":[1.50]},\n\t{"id": 3} ]\n'
    file = text.encode()
    assert without_objects(file, {2}).decode() == '﻿ [ {"id": 1, "full_name": "Jörg"} ,\n  {"id": 3} ]\n'
    assert without_objects(file, {3}).decode() == '﻿ [ {"id": 1, "full_name": "Jörg"} ,\n  {"id":2,"x":[1.50]} ]\n'
    assert without_objects(file, {1, 3}).decode() == '﻿ [ {"id":2,"x":[1.50]} ]\n'
    assert without_objects(file, {1, 2, 3}).decode() == "﻿ [ ]\n"
    assert without_objects(file, set()) == file
    old = '[{"full_name": "Jörg"}, {"id": 2}]'.encode("cp1252")
    assert without_objects(old, {2}) == '[{"full_name": "Jörg"}]'.encode("cp1252")


def test_rows_leave_a_workbook_with_their_strings():
    before = _xlsx()
    after = without_rows(before, {2})
    assert read_first_sheet(after) == [row for row in read_first_sheet(before) if row[0] != 2]
    old, new = (zipfile.ZipFile(io.BytesIO(x)) for x in (before, after))
    assert old.namelist() == new.namelist() and "Bäcker" not in new.read("xl/sharedStrings.xml").decode()
    assert {n for n in old.namelist() if old.read(n) != new.read(n)} == {"xl/sharedStrings.xml", "xl/worksheets/sheet1.xml"}
    assert without_rows(before, {3}).count(b"No Id") == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_nothing_of_deleted_users_is_left(spark, scratch, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    removed = Counter()
    for dataset, _, n in erasure.erase_deleted_users_job(spark, folder, scratch).collect():
        removed[dataset] += n
    assert min(removed.values()) > 0
    assert erasure.erase_deleted_users_job(spark, scratch, os.path.join(scratch, "again")).count() == 0
    now = [sorted(map(repr, current_users(read_table(spark, f, "users_raw"), read_table(spark, f, "user_changes")).collect())) for f in (folder, scratch)]
    assert now[0] == now[1]
    for dataset, rows in (("users_raw", None), ("user_files", files.ingest_user_files), ("workbook_files", files.ingest_workbooks)):
        counts = [(rows(spark, f) if rows else read_table(spark, f, dataset)).count() for f in (folder, scratch)]
        assert counts[0] - counts[1] == removed[dataset]
    before, after = ({r["path"]: bytes(r["content"]) for r in read_table(spark, f, "user_files").collect()} for f in (folder, scratch))
    unread = {r["path"] for r in files.unreadable_files(spark, folder).collect()}
    assert before.keys() == after.keys() and all(before[p] == after[p] for p in unread)
