"""Runs from one settings dictionary, over a folder with made-up files and over a table."""

import json
import os
from pathlib import Path

import pytest

from test_workbooks import _xlsx
from veilframe.operators.rules import RuleError
from veilframe.plans.configured import SHIPPED_MAPPINGS, run_configured
from veilframe.sources.tables import read_table, table_path


@pytest.fixture()
def settings(scratch, sf0001):
    return {
        "database": {"source_table": table_path(sf0001, "users_raw"), "target_table": f"{scratch}/target"},
        "file_mode": {"enabled": True, "input_path": f"{scratch}/in", "output_path": f"{scratch}/out"},
        "export": {"enabled": True, "format": "csv", "output_dir": f"{scratch}/csv", "file_name": "users"},
        "mappings": SHIPPED_MAPPINGS,
        "anonymization": {"locale": "de_DE", "use_ascii": True},
    }


def test_a_folder_is_masked_file_by_file(spark, sf0001, scratch, settings):
    folder = Path(scratch, "in", "day one")
    folder.mkdir(parents=True)
    (folder / "a.JSON").write_text('[{"id": 1, "email": "a@b.test", "salary": "90k", "full_name": "Ann"}, {"full_name": "No Id"}]')
    (folder / "cut.json").write_text('[{"id": 1')
    (folder / "staff.xlsx").write_bytes(_xlsx())
    (folder.parent / "readme.txt").write_text("a note")
    vocab = read_table(spark, sf0001, "fake_vocab")
    run = run_configured(spark, settings, vocab)
    rows = run.masked.where("path like '%JSON'").collect()
    assert [(r.path, r.position, r.id, r.salary, r.salary_status) for r in rows] == [("day one/a.JSON", 1, 1, "90k", "50k - 100k")]
    assert rows[0].full_name != "Ann" and run.report.rows_written == run.masked.count() > 1
    left_out = {(r.path, r.position) for r in run.left_out.collect()}
    assert {("day one/a.JSON", 2), ("day one/cut.json", None), ("readme.txt", None)} <= left_out
    written = [p.read_text() for p in Path(scratch, "out").rglob("files/**/part-*.txt")]
    assert [list(r) for text in written for r in json.loads(text)] == [["id", "email", "salary", "full_name", "salary_status"]]
    assert run_configured(spark, settings, vocab).report.rows_written == run.report.rows_written
    # One name more than the shipped mappings give.
    more = settings | {"mappings": [*SHIPPED_MAPPINGS, {"source": "full_name", "target": "alias", "method": "fake_name"}]}
    assert [r.alias for r in run_configured(spark, more, vocab).masked.where("path like '%JSON'").collect()] == [rows[0].full_name]


@pytest.mark.parametrize("wrong", [{"method": "guess"}, {"source": "phone"}, {"target": "email"}, {"target": "id"}])
def test_wrong_mappings_stop_before_any_output(spark, sf0001, scratch, settings, wrong):
    mappings = [SHIPPED_MAPPINGS[0] | wrong, *SHIPPED_MAPPINGS[1:]]
    for enabled in (True, False):
        changed = settings | {"mappings": mappings, "file_mode": settings["file_mode"] | {"enabled": enabled}}
        with pytest.raises(RuleError):
            run_configured(spark, changed, read_table(spark, sf0001, "fake_vocab"))
    assert not os.listdir(scratch)
