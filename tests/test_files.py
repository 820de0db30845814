"""Landed JSON files: encodings, readability and records against a Python decoder."""

import json
from datetime import date, datetime

from veilframe.plans import files
from veilframe.sources.json_files import decode_files, file_outcomes, file_records, integer_id, parsed_objects

# Records below are made up for the test.
RECORDS = [
    {"id": 1, "full_name": "Jörg Bäcker", "email": "j.baecker@example.test", "salary": "125.000 €"},
    {"salary": "85k", "email": None, "full_name": "Ute Weiß", "id": "17"},
    {"id": "x9", "full_name": "Ann Lee", "department": "HR"},
    {"id": 3.0, "full_name": "Zoë", "email": "z@example.test", "salary": "50-60k"},
    {"id": -4, "full_name": "Neg", "email": "n@example.test", "salary": "1"},
]


def _files(spark):
    text = json.dumps(RECORDS, ensure_ascii=False, indent=4)
    escaped = json.dumps(RECORDS, ensure_ascii=True)
    rows = [
        ("a/utf8.json", text.encode("utf-8")),
        ("a/bom.json", b"\xef\xbb\xbf" + text.encode("utf-8")),
        ("a/cp1252.json", text.encode("cp1252")),
        ("a/escaped.json", escaped.encode("ascii")),
        # The files below are deliberately broken for the test.
        ("b/empty.json", b"  []\n"),
        ("b/cut.json", text.encode("utf-8")[:50]),
        ("b/object.json", b'{"id": 1}'),
        ("b/mixed.json", b'[{"id": 1}, 2]'),
        ("b/undecodable.json", b"[\x81\xff]"),
    ]
    ts = datetime(2025, 1, 2, 3, 4, 5)
    return spark.createDataFrame(
        [(p, ts, len(c), bytearray(c)) for p, c in rows],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )


def test_encodings_and_readability(spark):
    got = {r.path: (r.encoding, r.readable, r.objects) for r in file_outcomes(decode_files(_files(spark))).collect()}
    assert got == {
        "a/utf8.json": ("utf-8", True, 5),
        "a/bom.json": ("utf-8-bom", True, 5),
        "a/cp1252.json": ("windows-1252", True, 5),
        "a/escaped.json": ("utf-8", True, 5),
        "b/empty.json": ("utf-8", True, 0),
        "b/cut.json": ("utf-8", False, None),
        "b/object.json": ("utf-8", False, None),
        "b/mixed.json": ("utf-8", False, None),
        "b/undecodable.json": (None, False, None),
    }


def test_same_records_in_every_encoding(spark):
    recs = file_records(decode_files(_files(spark))).collect()
    by_file = {}
    for r in recs:
        by_file.setdefault(r.path, []).append((r.position, r.id, r.full_name, r.email, r.salary))
    expected = [
        (1, 1, "Jörg Bäcker", "j.baecker@example.test", "125.000 €"),
        (2, 17, "Ute Weiß", None, "85k"),
        (3, None, "Ann Lee", None, None),
        (4, None, "Zoë", "z@example.test", "50-60k"),
        (5, -4, "Neg", "n@example.test", "1"),
    ]
    for path in ("a/utf8.json", "a/bom.json", "a/cp1252.json", "a/escaped.json"):
        assert sorted(by_file[path]) == expected
    assert "b/empty.json" not in by_file


def _one_file(spark, content: bytes):
    row = ("x.json", datetime(2025, 1, 2), len(content), bytearray(content))
    return decode_files(spark.createDataFrame(
        [row], "path string, modification_time timestamp_ntz, length bigint, content binary"))


def test_numbers_keep_their_spelling_and_repeated_keys_their_last_value(spark):
    # Made-up records with unusual numbers, ids and a repeated key.
    text = """[{"id": "17\\n", "salary": 85000.50}, {"id": 1, "salary": 1e5, "id": 2},
               {"id": 99999999999999999999, "salary": {"a": [1.0, true]}, "email": "\\ud800"}]"""
    got = [(r.id, r.salary, r.email) for r in file_records(_one_file(spark, text.encode())).orderBy("position").collect()]
    assert got == [(None, "85000.50", None), (2, "1e5", None), (None, '{"a":[1.0,true]}', "\ufffd")]


def test_text_after_the_array_makes_a_file_unreadable():
    # Deliberately broken for the test.
    for text in ('[{"id": 1}] garbage', '[{"id": 1}][{"id": 2}]', '[{"id": NaN}]', "", '{"id": 1}', "[1]"):
        assert parsed_objects(text) is None
    assert parsed_objects(' [{"id": 1}]\n') == [{"id": "1"}]


def test_string_ids_are_ascii_digits():
    assert [integer_id(x) for x in ("17", "007", "-4", "17\n", "\u0661", "", None, 9.5)] == [17, 7] + [None] * 6


def test_large_file_keeps_all_records(spark):
    record = '{"id": 1, "full_name": "' + "x" * 1000 + '"}'
    files = spark.range(1).selectExpr(
        "'large.json' path", "timestamp_ntz'2025-01-02' modification_time", "0L length",
        f"cast(concat('[', repeat('{record},', 139999 + int(id)), '{record}]') as binary) content",
    )
    names = decode_files(files).where("position is not null and length(full_name) = 1000")
    assert names.count() == 140_000


def test_summary_and_unreadable_files(spark, scratch):
    landed = _files(spark)
    landed.write.parquet(f"{scratch}/user_files.parquet")
    size = sum(r.length for r in landed.collect())
    assert [tuple(r) for r in files.file_ingest_summary(spark, scratch).collect()] == [(date(2025, 1, 2), 9, 5, 20, 8, size)]
    assert {(r.path, r.reason) for r in files.unreadable_files(spark, scratch).collect()} == {
        ("b/cut.json", "not a JSON array of objects"),
        ("b/object.json", "not a JSON array of objects"),
        ("b/mixed.json", "not a JSON array of objects"),
        ("b/undecodable.json", "undecodable bytes"),
    }
