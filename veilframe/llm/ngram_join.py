"""Groups of near-duplicate documents by an exact Jaccard join on word shingles, with vertical partitioning.

All shingles have one global order: by how many blocks of the corpus hold
them, rarest first.  Two documents as similar as asked share a shingle among
the rarest of each (the prefix), so only those propose pairs; a document whose
prefix holds nothing but shingles of its own takes no part.  The order is cut
into fragments by value: the overlap of a pair is counted in each fragment
separately and summed.

Documents with equal shingle sets are one class from the start.  Among the
sets that share a prefix shingle, each is compared with one hub instead of
with all others; after the hubs' links have been followed, only pairs that are
still in different components are compared.  No pair that could join two
components is left out, and a large group of near copies costs a few
comparisons per copy.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.llm.frames import free_name
from veilframe.llm.shards import ENTRY_SCHEMA, Shards
from veilframe.llm.words import SMALL_SLICE_BYTES, column, slices, words_of
from veilframe.operators.components import connected_components
from veilframe.session import stored

FRAGMENTS = 4
HUB_ROUNDS = 2
SET_SCHEMA = "doc long, n_shingles long, signature long, head int, prefix array<long>, fragments array<array<long>>"


def _shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, fingerprint) of the distinct shingles of each text, ascending by both."""
    texts_at, found = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for base, part in slices(texts, SMALL_SLICE_BYTES):
        words = words_of(part, fold_case=True)
        at, grams = words.ngrams(n)
        counts = np.diff(words.first)
        short = np.flatnonzero((counts > 0) & (counts < n))
        text = np.concatenate([np.searchsorted(words.first, at, side="right") - 1, short])
        grams = np.concatenate([grams, words.whole()[short]])
        order = np.lexsort((grams, text))
        text, grams = text[order], grams[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
        texts_at.append(text[new] + base)
        found.append(grams[new])
    return np.concatenate(texts_at), np.concatenate(found)


def shingle_sets(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str, block_docs: int) -> DataFrame:
    """SET_SCHEMA rows: set size and signature of every document; the rest only where a near duplicate is possible.

    ``prefix`` holds the document's rarest shingles that others have too, in
    global order, after ``head`` shingles of its own; ``fragments`` holds all
    shingles that others have too.
    """
    shards = Shards.of(docs.sparkSession)
    count = max(1, -(-docs.count() // block_docs))
    blocks = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).withColumn("block", F.pmod(F.xxhash64("doc", "text"), F.lit(count)))

    def index(rows: pa.Table) -> pa.Table:
        _, grams = _shingles(column(rows, "text"), n)
        return shards.entries(np.unique(grams), rows.column("block")[0].as_py())

    def spread_of(rows: pa.Table) -> pa.Table:
        """For each entry 0 if only its block has the shingle, else a step that rises with the number of blocks."""
        values, ends = shards.values(rows.column("held"))
        _, back, counts = np.unique(values, return_inverse=True, return_counts=True)
        steps = np.minimum(np.ceil(8 * np.log2(counts)), 255).astype(np.uint8)[back]
        parts = np.split(steps, ends[:-1])
        some = pa.array([i for i, p in enumerate(parts) if p.any()], pa.int64())
        return rows.select(["block", "shard"]).take(some).append_column("steps", pa.array([p.tobytes() for p in parts if p.any()], pa.binary()))

    def sets(rows: pa.Table, answers: pa.Table) -> pa.Table:
        text, grams = _shingles(column(rows, "text"), n)
        distinct, back, here = np.unique(grams, return_inverse=True, return_counts=True)
        steps, bounds = np.zeros(len(distinct), dtype=np.int64), shards.bounds(distinct)
        for shard, found in zip(answers.column("shard").to_pylist(), answers.column("steps"), strict=True):
            steps[bounds[shard] : bounds[shard + 1]] = np.frombuffer(found.as_buffer(), dtype=np.uint8)
        # Shingles of one block come first, by their number there; that order is the same for all who share one.
        rank = np.where(steps > 0, steps << 32, here - 1)[back]
        first = np.searchsorted(text, np.arange(rows.num_rows + 1))
        size, signature = np.diff(first), np.zeros(rows.num_rows, dtype=np.uint64)
        np.add.at(signature, text, grams)
        own = np.concatenate([[0], np.cumsum(rank == 0)])
        own = own[first[1:]] - own[first[:-1]]
        length = size - (size * percent + 99) // 100 + 1
        prefix, fragments = [None] * rows.num_rows, [None] * rows.num_rows
        for i in np.flatnonzero((size > 0) & (own < length)):
            r, g = rank[first[i] : first[i + 1]], grams[first[i] : first[i + 1]]
            shared = g[r > 0]
            prefix[i] = shared[np.lexsort((shared, r[r > 0]))][: length[i] - own[i]].view(np.int64)
            fragments[i] = [x.view(np.int64) for x in np.split(shared, np.searchsorted(shared, _CUTS))]
        longs = pa.list_(pa.int64())
        return pa.table(
            {
                "doc": rows.column("doc"),
                "n_shingles": pa.array(size, pa.int64()),
                "signature": pa.array(signature.view(np.int64), pa.int64()),
                "head": pa.array(own, pa.int32()),
                "prefix": pa.array(prefix, longs),
                "fragments": pa.array(fragments, pa.list_(longs)),
            }
        )

    entries = blocks.groupBy("block").applyInArrow(index, ENTRY_SCHEMA)
    answers = entries.groupBy("shard").applyInArrow(spread_of, "block long, shard int, steps binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(sets, SET_SCHEMA)


_CUTS = np.array([(i << 64) // FRAGMENTS for i in range(1, FRAGMENTS)], dtype=np.uint64)


def _similar(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, both: sum of set sizes) whose Jaccard similarity is at least ``percent``."""
    left = fragments.select(F.col("doc").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("doc").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "both", F.size(F.array_intersect("grams_a", "grams_b")).alias("n"))
    return partial.groupBy("a", "b", "both").agg(F.sum("n").alias("n")).where(f"100 * n >= {percent} * (both - n)").select("a", "b")


def _possible(percent: int, own: bool) -> str:
    """Whether two sets can be similar enough.

    ``at_a`` and ``at_b`` are the places of their first common shingle; with
    ``own``, ``own_a`` and ``own_b`` of their shingles are in no other set.
    """
    first = f"(100 + {percent}) * (1 + least(size_a - at_a, size_b - at_b)) >= {percent} * (size_a + size_b)"
    return first + own * f" and (100 + {percent}) * (size_a + size_b - own_a - own_b) >= 2 * {percent} * (size_a + size_b)"


def _in_several_groups(tokens: DataFrame, groups: DataFrame) -> DataFrame:
    """``tokens`` with the component of each document as ``group``, for the tokens that several components share."""
    tokens = tokens.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("group", F.coalesce("component", "doc")).drop("component")
    several = tokens.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    return stored(tokens.join(several, "token"), "open-prefixes")


def _with_own(tokens: DataFrame, fragments: DataFrame) -> DataFrame:
    """``tokens`` with ``own`` as the number of shingles that no other document of the table has."""
    grams = fragments.join(tokens.select("doc").distinct(), "doc", "left_semi").select("doc", F.explode("grams").alias("gram"))
    alone = grams.groupBy("gram").agg(F.min("doc").alias("doc"), F.count("*").alias("sets")).where("sets = 1").groupBy("doc").agg(F.count("*").alias("alone"))
    return tokens.join(alone, "doc", "left").withColumn("own", F.expr("head + coalesce(alone, 0)")).drop("alone")


def near_duplicate_groups(
    docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text", block_docs: int = 1024
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word shingles (A-Z lower-cased) is at least ``percent`` / 100; links
    are followed, and a component is named by its smallest id.  A document of
    fewer than ``n`` words has its whole word sequence as its one shingle; an
    empty or null text has none and is linked with nothing.  Rows that repeat
    an id keep their own set size and group.  A row without an id is linked
    with nothing, unless its text equals another one's.  Documents are handled in
    blocks of about ``block_docs``, drawn by a hash.
    """
    sets = stored(shingle_sets(docs, n, percent, id_col, text_col, block_docs), "shingle-sets")
    active = sets.where("prefix is not null and doc is not null")
    classes = active.groupBy("signature", "n_shingles").agg(F.min("doc").alias("first"))
    firsts = active.join(classes.select(F.col("first").alias("doc")).distinct(), "doc", "left_semi").dropDuplicates(["doc", "signature"])
    fragments = firsts.select("doc", F.posexplode("fragments").alias("fragment", "grams"))
    tokens = firsts.select("doc", F.col("n_shingles").alias("size"), F.expr("head + size(prefix)").alias("own"), "head", F.posexplode("prefix").alias("at", "token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").select("token")
    tokens = stored(tokens.join(shared, "token").withColumn("at", F.expr("head + at + 1")), "shared-prefixes")
    others = tokens.groupBy("doc").agg(F.count("*").alias("others"))
    tokens = stored(tokens.join(others, "doc").withColumn("own", F.expr("own - others")).drop("others"), "prefixes")

    found, apart = None, tokens.withColumn("group", F.col("doc"))
    for turn in range(HUB_ROUNDS + 1):
        if turn == HUB_ROUNDS:
            apart = _with_own(apart, fragments)
        one, other = (apart.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("doc", "size", "own", "at", "group"))) for side in "ab")
        if turn < HUB_ROUNDS:
            # First the set with the least of its own, which is nearest to all others, then one at random.
            drawn = F.struct((F.xxhash64("doc_b", F.lit(turn)) if turn else F.col("own_b")).alias("draw"), *(c for c in other.columns if c != "token"))
            other = other.groupBy("token").agg(F.min(drawn).alias("hub")).select("token", "hub.*").drop("draw")
        pairs = one.join(other, "token").where("group_a <> group_b" if turn < HUB_ROUNDS else "group_a < group_b").where(_possible(percent, own=turn == HUB_ROUNDS))
        pairs = pairs.select(F.greatest("doc_a", "doc_b").alias("a"), F.least("doc_a", "doc_b").alias("b"), F.expr("size_a + size_b").alias("both")).distinct()
        fresh = stored(_similar(pairs, fragments, percent), "similar")
        found = fresh if found is None else found.unionByName(fresh)
        groups = connected_components(found)
        apart = _in_several_groups(tokens, groups)
        if apart.isEmpty():
            break
    named = sets.select("doc", "n_shingles", "signature").join(classes, ["signature", "n_shingles"], "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    return named.select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "first", "doc").alias("component_id"))
