"""Packing a corpus into training sequences of fixed length by concatenating and cutting.

First pass: every partition encodes its documents and notes where each starts
among the partition's tokens.  The partitions' totals, one row each, are summed
up to give every partition its place in the one stream of all tokens.  Second
pass: the stream is cut every ``length`` tokens.  Only the last sequence of the
corpus is not full.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from veilframe.llm.id_table import IdTable
from veilframe.llm.words import FOLD, SMALL_SLICE_BYTES, Words, column, runs, slices, string_buffers
from veilframe.session import stored

_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\x0b\x0c"))
_PUNCTUATION = np.isin(_BYTES, list(string.punctuation.encode()))
_PLAIN = np.isin(_BYTES, list((string.ascii_letters + string.digits).encode()))


@lru_cache(maxsize=1)
def _known_words(path: str) -> IdTable:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core; more threads only take memory
    library = Tokenizer.from_file(path)
    return IdTable(lambda words: [x.ids for x in library.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)])


def _words_to_encode(texts: pa.Array) -> Words:
    """Words in lower case, with the punctuation at their end as words of their own: fewer different ones to encode.

    Texts that may hold a mark such as ``<|endoftext|>`` are only split at white space.
    """
    data, offsets = string_buffers(texts)
    if not len(data) or b"<|" in data.tobytes():
        return runs(data, offsets, ~_SPACE)
    bounds = np.zeros(len(data) + 1, dtype=bool)
    bounds[offsets] = True
    inside = np.concatenate([[False], _PUNCTUATION[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    last = (ends == len(data)) | _SPACE[data[np.minimum(ends, len(data) - 1)]]
    at = starts[last & (starts > 0) & _PLAIN[data[starts - 1]] & ~bounds[starts]]
    return runs(FOLD[np.insert(data, at, 32)], offsets + np.searchsorted(at, offsets), ~_SPACE)


def encode_texts(texts: pa.Array, known: IdTable) -> list[bytes]:
    """Token ids of each text.  Every different word is looked up once; its ids are then copied to all its places."""
    words = _words_to_encode(texts)
    if not len(words.hashes):
        return [b""] * len(texts)
    code, distinct = pd.factorize(words.hashes)
    place = np.empty(len(distinct), dtype=np.int64)
    place[code] = np.arange(len(code))
    data = memoryview(words.data)
    named = lambda which: [bytes(data[a:b]) for a, b in zip(words.start[place[which]].tolist(), words.end[place[which]].tolist(), strict=True)]
    begin, size = known.find(distinct, named)
    sizes = size[code]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    found = known.ids[np.arange(ends[-1]) + np.repeat(begin[code] - ends[:-1], sizes)]
    bounds = ends[words.first].tolist()
    return [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]


def encoded_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, part, at, tokens): little-endian 32-bit ids with the end mark, and their place among those of the partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _known_words(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for base, texts in slices(column(batch, text_col), SMALL_SLICE_BYTES):
                tokens = [ids + end for ids in encode_texts(texts, words)]
                ends = at + np.cumsum([len(t) // 4 for t in tokens])
                starts = np.concatenate([[at], ends[:-1]])
                at = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [column(batch, id_col).slice(base, len(tokens)), pa.array([part] * len(tokens), pa.int32()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())],
                    ["id", "part", "at", "tokens"],
                )

    return docs.select(id_col, text_col).mapInArrow(encode, "id long, part int, at long, tokens binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents, laid out in sequences of ``length`` tokens.

    Each row is the part of one document that lies in one sequence: its id,
    ``start`` (the document's tokens before it), ``length``, ``tokens``
    (little-endian 32-bit ids), ``doc_tokens`` (all of the document),
    ``sequence_id`` and ``offset`` in the sequence.  Every document ends with
    ``end_id``; a null or empty text is that id alone.  Documents with the same
    id, or none, are packed one by one.  An empty table gives no pieces.

    The tokenizer file must be readable by that path on every machine.  It must
    ignore case and white space, and no token may span white space or join a
    letter or digit with punctuation after it.
    """
    encoded = stored(encoded_documents(docs, tokenizer_path, end_id, id_col, text_col), "encoded")
    totals = encoded.groupBy("part").agg(F.sum(F.length("tokens") / 4).cast("long").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))  # one row for each partition
    placed = encoded.join(F.broadcast(bases), "part").select("id", (F.col("base") + F.col("at")).alias("at"), "tokens", F.expr("length(tokens) div 4").alias("total"))
    # ``s``: each sequence that the document touches; from token ``a`` up to ``b`` it lies there.
    parts = f"transform(sequence(at div {length}, (at + total - 1) div {length}), s -> struct(s, greatest(s * {length} - at, 0L) as a, least((s + 1) * {length} - at, total) as b))"
    pieces = F.expr(f"""
        transform({parts}, p -> struct(
            p.a as start, p.b - p.a as length, substring(tokens, int(4 * p.a + 1), int(4 * (p.b - p.a))) as tokens,
            total as doc_tokens, p.s as sequence_id, (at + p.a) % {length} as offset))
    """)
    return placed.select("id", F.explode(pieces).alias("piece")).select("id", "piece.*").withColumnRenamed("id", id_col)
