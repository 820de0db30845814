"""Landed JSON export files: encoding detection, decoding and record extraction.

Files arrive as rows (path, modification_time, length, content) with the
whole file as bytes.  Each file is decided alone:

* content starting with EF BB BF whose rest is valid UTF-8 is 'utf-8-bom';
* otherwise valid UTF-8 is 'utf-8';
* otherwise, when every byte is a character of Windows-1252, 'windows-1252';
* otherwise the encoding is null and the file is unreadable.

A file is readable when its whole text is one JSON array of objects.  Numbers
keep the spelling they have in the file, and of a key repeated within one
object the last value counts.

``decode_files`` reads every file once and returns its outcome and its records
in one table; ``file_outcomes`` and ``file_records`` pick one of the two.  A
file is parsed within one task, so the work spreads by file.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Executors need not have this package installed: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTF8_BOM = b"\xef\xbb\xbf"
RECORD_KEYS = ("id", "full_name", "email", "salary")
ROWS_PER_BATCH = 10_000
BIGINT_RANGE = range(-(1 << 63), 1 << 63)

DECODED_COLUMNS = (
    T.StructType()
    .add("encoding", "string")
    .add("readable", "boolean")
    .add("objects", "integer")
    .add("position", "integer")
    .add("id", "long")
    .add("full_name", "string")
    .add("email", "string")
    .add("salary", "string")
    .add("keys", T.ArrayType(T.StringType()))
)


class Number(str):
    """A JSON number as written in the file."""


def decoded_text(content: bytes) -> tuple[str | None, str | None]:
    """(encoding, text) of a file's bytes; both None when no supported encoding fits."""
    marked = content.startswith(UTF8_BOM)
    for encoding, codec, data in (
        ("utf-8-bom", "utf-8", content[len(UTF8_BOM):] if marked else None),
        ("utf-8", "utf-8", content),
        ("windows-1252", "cp1252", content),
    ):
        try:
            if data is not None:
                return encoding, data.decode(codec)
        except UnicodeDecodeError:
            continue
    return None, None


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parsed_json(text: str):
    """The value of a JSON text with its numbers as written, or None when the text is no JSON."""
    try:
        return json.loads(text, parse_int=Number, parse_float=Number, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None


def parsed_objects(text: str) -> list[dict] | None:
    """The objects of a JSON array text, or None when the text is anything else."""
    found = parsed_json(text)
    if isinstance(found, list) and all(isinstance(x, dict) for x in found):
        return found
    return None


def integer_id(value) -> int | None:
    """A JSON integer, or a string of ASCII digits, that fits a bigint; anything else is None."""
    pattern = r"-?[0-9]+" if isinstance(value, Number) else r"[0-9]+"
    if not isinstance(value, str) or not re.fullmatch(pattern, value):
        return None
    digits = value.lstrip("-").lstrip("0") or "0"
    if len(digits) > 19:
        return None
    number = -int(digits) if value.startswith("-") else int(digits)
    return number if number in BIGINT_RANGE else None


def json_text(value) -> str:
    """JSON text of a parsed value, without white space and with only those escapes that JSON needs."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def text_value(value) -> str | None:
    """A string's characters, a number as written, other values as JSON text; null stays null.

    Half a surrogate pair, which no UTF-8 text can hold, becomes U+FFFD.
    """
    if value is None:
        return None
    text = str(value) if isinstance(value, str) else json_text(value)
    return re.sub("[\ud800-\udfff]", "\ufffd", text)


def _file_rows(file: dict) -> Iterator[dict]:
    encoding, text = decoded_text(file.pop("content") or b"")
    objects = None if text is None else parsed_objects(text)
    readable = objects is not None
    file |= {"encoding": encoding, "readable": readable}
    yield file | {"objects": len(objects) if readable else None}
    for position, record in enumerate(objects or [], 1):
        present = [k for k in record if k in RECORD_KEYS]
        yield file | {
            "position": position,
            "id": integer_id(record.get("id")),
            **{k: text_value(record.get(k)) for k in RECORD_KEYS[1:]},
            "keys": present + [k for k in RECORD_KEYS if k not in record],
        }


def decode_files(files: DataFrame) -> DataFrame:
    """One row per file (``position`` null) and one per object of a readable file.

    File rows carry encoding, readable and objects (the array's length, null if
    unreadable).  Record rows carry position (from 1), the typed values and
    ``keys``, the record's keys in the order of the file, missing ones last.
    A file without content counts as empty, which is not a JSON array.
    """
    files = files.select("path", "modification_time", "length", "content")
    schema = T.StructType(files.drop("content").schema.fields + DECODED_COLUMNS.fields)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = pa.schema([f for f in batch.schema if f.name != "content"] + list(to_arrow_schema(DECODED_COLUMNS)))
            for i in range(batch.num_rows):
                rows = []
                for row in _file_rows(batch.slice(i, 1).to_pylist()[0]):
                    rows.append(row)
                    if len(rows) == ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema=out)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=out)

    return files.mapInArrow(decode, schema)


def file_outcomes(decoded: DataFrame) -> DataFrame:
    """path, encoding, readable and objects of every decoded file."""
    return decoded.where("position is null").select("path", "encoding", "readable", "objects")


def file_records(decoded: DataFrame) -> DataFrame:
    """One row per object of a readable file: path, position (1-based) and the typed values."""
    return decoded.where("position is not null").select("path", "position", *RECORD_KEYS)


def unreadable_reason() -> Column:
    return F.when(F.col("encoding").isNull(), F.lit("undecodable bytes")).otherwise(
        F.lit("not a JSON array of objects")
    )


_SPACE = re.compile(r"[ \t\n\r]*")


def without_objects(content: bytes, positions: set[int]) -> bytes:
    """A readable file without the objects at some positions (from 1); all other bytes stay as they are."""
    encoding, text = decoded_text(content)
    scan = json.JSONDecoder(parse_int=Number, parse_float=Number).scan_once
    at = _SPACE.match(text, text.index("[") + 1).end()
    begin, spans = at, []
    while text[at] != "]":
        _, end = scan(text, at)
        following = _SPACE.match(text, end).end()
        if text[following] == ",":
            following = _SPACE.match(text, following + 1).end()
        spans.append((at, end, following))
        at = following
    left = [span for i, span in enumerate(spans, 1) if i not in positions]
    # Each object goes with the comma and space after it; the last one left loses its own.
    kept = [text[a:following] for a, _, following in left[:-1]] + [text[a:end] for a, end, _ in left[-1:]]
    tail = text[spans[-1][1]:] if left else text[at:]
    codec = "cp1252" if encoding == "windows-1252" else "utf-8"
    return (UTF8_BOM if encoding == "utf-8-bom" else b"") + (text[:begin] + "".join(kept) + tail).encode(codec)
