"""Masking personal values at any depth of JSON documents.

A mapping names its value by path, such as ``members[].person.full_name``:
keys joined by dots, ``[]`` behind a key for every element of its list.  The
target has the same path but for its last key.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilframe.operators.mapping import mask_frame
from veilframe.operators.rules import Rule, RuleError
from veilframe.operators.vocab import FakeVocabulary
from veilframe.session import stored
from veilframe.sources.json_files import integer_id, json_text, parsed_json, text_value

# Executors need not have this package installed: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUE_SCHEMA = "document long, place int, rule int, id long, value string"


def holders(node, steps: list[str], element) -> Iterator[tuple[dict, dict]]:
    """Every object that has the last key of a path, with the list element (or document) it belongs to."""
    step, *rest = steps
    if step.endswith("[]"):
        inner = node.get(step[:-2]) if isinstance(node, dict) and step != "[]" else node
        for item in inner if isinstance(inner, list) else []:
            yield from holders(item, rest, item)
    elif isinstance(node, dict) and step in node:
        if rest:
            yield from holders(node[step], rest, element)
        else:
            yield node, element


def places(document, paths: list[str]) -> list[tuple[int, dict, dict]]:
    """Number of the path, holder and element of every mapped value, always in the same order."""
    return [(i, *found) for i, path in enumerate(paths) for found in holders(document, path.split("."), document)]


def _values(paths: list[str], key: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [path.split(".")[-1] for path in paths]
    for batch in batches:
        for number, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            found = places(parsed_json(text or ""), paths)
            rows = [
                (number, place, i, integer_id(element.get(key)) if isinstance(element, dict) else None, text_value(holder[names[i]]))
                for place, (i, holder, element) in enumerate(found)
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["document", "place", "rule", "id", "value"])


def with_values(text: str | None, paths: list[str], targets: list[str], values: list[str | None]) -> str | None:
    """The document with its mapped values replaced, in the order of ``places``."""
    document = parsed_json(text or "")
    if document is None:
        return None
    for (i, holder, _), value in zip(places(document, paths), values, strict=True):
        old, new = paths[i].split(".")[-1], targets[i].split(".")[-1]
        entries = [(new, value) if k == old else (k, v) for k, v in holder.items() if k == old or k != new]
        holder.clear()
        holder.update(entries)
    try:
        # Half a surrogate pair can only be written as an escape.
        return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", json_text(document))
    except RecursionError:
        return None


def mask_json(docs: DataFrame, text_col: str, rules: list[Rule], vocab: FakeVocabulary, key: str = "id") -> DataFrame:
    """``docs`` with the JSON text in ``text_col`` masked by rules whose sources and targets are paths.

    Fakes are keyed by the value ``key`` of the list element that a mapped value
    lies in, or of the document where there is no list; without an integer
    there, the masked value is null.  Keys keep their order, and lists and all
    other values stay; the text has no white space between tokens.  A text that
    is no JSON, or nested more deeply than Python's parser reads, gives null, so
    that nothing personal passes; so does a document that is just ``null``.

    Only the mapped values leave their documents: they are masked as one flat
    table and put back by document and place.
    """
    paths, targets = [r.source for r in rules], [r.target for r in rules]
    for r in rules:
        if r.source.split(".")[:-1] != r.target.split(".")[:-1] or r.source.endswith("[]"):
            raise RuleError(f"rule {r.rule_id}: {r.target!r} does not lie beside {r.source!r}")
    if len(set(paths)) < len(paths) or len(set(targets)) < len(targets):
        raise RuleError("a path is mapped or written twice")
    docs = stored(docs.select("*", F.monotonically_increasing_id().alias("document number")), "json-documents")
    found = docs.select("document number", text_col).mapInArrow(partial(_values, paths, key), VALUE_SCHEMA)
    slots = [f"value {i}" for i in range(len(rules))]
    flat = found.select("document", "place", "id", *(F.when(F.col("rule") == i, F.col("value")).alias(c) for i, c in enumerate(slots)))
    masked = mask_frame(flat, [replace(r, source=c, target=c) for r, c in zip(rules, slots, strict=True)], vocab)
    value = F.struct("place", F.coalesce(*(F.col(f"`{c}`") for c in slots), F.lit(None).cast("string")).alias("value"))
    by_document = masked.groupBy(F.col("document").alias("document number")).agg(F.array_sort(F.collect_list(value))["value"].alias("masked values"))
    joined = docs.join(by_document, "document number", "left").drop("document number")

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            values = batch.column(batch.num_columns - 1).to_pylist()
            texts = [with_values(t, paths, targets, v or []) for t, v in zip(batch.column(at).to_pylist(), values, strict=True)]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return joined.mapInArrow(put_back, T.StructType(joined.schema.fields[:-1]))
