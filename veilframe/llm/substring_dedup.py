"""Removing passages that already occur earlier in the corpus, by exact lookup of word windows.

The corpus is its own reference.  Documents lie in reference blocks of
consecutive ids; each block is indexed by the fingerprints of its word
windows, and the indexes of all blocks are merged in shards by fingerprint.
Every window of a document that an earlier text holds is marked, and runs of
marked windows are removed as one passage, also where they come from several
sources.

Each block sends a window once, however often its texts repeat it, and gets
back one bit for it, so a passage that a third of all documents share is no
burden.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilframe.llm.frames import free_name
from veilframe.llm.shards import ENTRY_SCHEMA, Shards
from veilframe.llm.words import SMALL_SLICE_BYTES, column, slices, words_of

LAST_BLOCK = 1 << 62


def _in_order(docs: pa.Table, id_col: str, text_col: str) -> pa.Table:
    """Rows by id, repeated ids by text: both passes over a block must see one order."""
    return docs.take(pc.sort_indices(docs, sort_keys=[(id_col, "ascending"), (text_col, "ascending")]))


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of each window of a block."""
    at, found, base = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)], 0
    for _, part in slices(texts, SMALL_SLICE_BYTES):
        words = words_of(part)
        p, h = words.ngrams(window)
        at.append(p + base)
        found.append(h)
        base += len(words.hashes)
    return np.concatenate(at), np.concatenate(found)


def drop_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", block_ids: int = 1024
) -> DataFrame:
    """``docs`` with every passage of ``window`` or more words removed that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the
    same one; copies are judged on the texts as given.  All columns stay; the
    text loses the removed words and keeps the white space around them.
    Two columns are added (with underscores if their names are taken):
    ``n_words`` and ``n_removed``.

    A null text has no words and stays null; texts shorter than a window stay
    as they are.  Of rows with the same id, the one with the smaller text
    counts as earlier; a null id comes last.  ``block_ids`` bounds the
    documents of one block, and so a task's memory.
    """
    shards = Shards.of(docs.sparkSession)
    block = free_name(docs, "block")
    n_words, n_removed = free_name(docs, "n_words"), free_name(docs, "n_removed")
    blocks = docs.withColumn(block, F.coalesce(F.expr(f"`{id_col}` div {block_ids}"), F.lit(LAST_BLOCK)))

    def index(rows: pa.Table) -> pa.Table:
        _, hashes = _windows(column(rows, text_col), window)
        return shards.entries(np.unique(hashes), rows.column(block)[0].as_py())

    def look_up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        values, ends = shards.values(rows.column("held"))
        seen = np.ones(len(values), dtype=bool)
        seen[np.unique(values, return_index=True)[1]] = False
        marks = np.split(seen, ends[:-1])
        some = pa.array([i for i, m in enumerate(marks) if m.any()], pa.int64())
        seen = pa.array([np.packbits(m).tobytes() for m in marks if m.any()], pa.binary())
        return rows.select(["block", "shard"]).take(some).append_column("seen", seen)

    def cut(rows: pa.Table, marks: pa.Table) -> pa.Table:
        rows = _in_order(rows, id_col, text_col)
        texts = column(rows, text_col)
        at, hashes = _windows(texts, window)
        distinct, first = np.unique(hashes, return_index=True)
        copied = np.ones(len(hashes), dtype=bool)
        copied[first] = False
        bounds = shards.bounds(distinct)
        for shard, seen in zip(marks.column("shard").to_pylist(), marks.column("seen"), strict=True):
            held = first[bounds[shard] : bounds[shard + 1]]
            copied[held] = np.unpackbits(np.frombuffer(seen.as_buffer(), dtype=np.uint8), count=len(held)).astype(bool)
        return _without_factors(rows, texts, text_col, at[copied], window, block, (n_words, n_removed))

    entries = blocks.groupBy(block).applyInArrow(index, ENTRY_SCHEMA)
    marks = entries.groupBy("shard").applyInArrow(look_up, "block long, shard int, seen binary")
    out = T.StructType([*docs.schema.fields, T.StructField(n_words, T.LongType()), T.StructField(n_removed, T.LongType())])
    return blocks.groupBy(block).cogroup(marks.groupBy("block")).applyInArrow(cut, out)


def factors(copied: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of each run of copied windows, from their sorted positions."""
    if not len(copied):
        return copied, copied
    breaks = np.flatnonzero(np.diff(copied) > 1) + 1
    starts, ends = copied[np.r_[0, breaks]], copied[np.r_[breaks - 1, len(copied) - 1]] + window
    return starts, ends


def _without_factors(rows: pa.Table, texts: pa.Array, text_col: str, copied: np.ndarray, window: int, block: str, names: tuple[str, str]) -> pa.Table:
    starts, ends = factors(copied, window)
    kept, n_words, n_removed, base = [], [], [], 0
    for _, part in slices(texts, SMALL_SLICE_BYTES):
        words = words_of(part)
        count = len(words.hashes)
        lo, hi = np.searchsorted(starts, [base, base + count])
        cover = np.zeros(count + 1, dtype=np.int32)
        np.add.at(cover, starts[lo:hi] - base, 1)
        np.add.at(cover, ends[lo:hi] - base, -1)
        gone = np.cumsum(cover[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        n_words += np.diff(words.first).tolist()
        lost = removed[words.first[1:]] - removed[words.first[:-1]]
        n_removed += lost.tolist()
        for i, text in enumerate(part):
            if lost[i]:
                a, b = words.first[i], words.first[i + 1]
                edges = np.diff(np.concatenate([[0], gone[a:b].astype(np.int8), [0]]))
                cuts = words.start[a:b][np.flatnonzero(edges == 1)], words.end[a:b][np.flatnonzero(edges == -1) - 1]
                data, at, pieces = words.data, words.offsets[i], []
                for s, e in zip(*cuts, strict=True):
                    pieces.append(data[at:s].tobytes())
                    at = e
                kept.append((b"".join(pieces) + data[at : words.offsets[i + 1]].tobytes()).decode())
            else:
                kept.append(text.as_py())
        base += count
    rows = rows.drop_columns([block])
    rows = rows.set_column(rows.schema.get_field_index(text_col), text_col, pa.array(kept, pa.string()))
    return rows.append_column(names[0], pa.array(n_words, pa.int64())).append_column(names[1], pa.array(n_removed, pa.int64()))
