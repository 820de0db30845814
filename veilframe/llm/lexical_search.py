"""Ranked lexical search for many query texts at once, as blocked matrix multiplication.

All arithmetic is on whole numbers, so equal scores are truly equal.  Documents
are read once: each is reduced to the counts of those terms that some query
holds.  A tile of documents then becomes a dense matrix of term impacts, with
a column for each query term that occurs in the tile, and is multiplied with
the query weights in float64.  Columns are divided so that no partial sum can
reach 2**53, below which float64 is exact; the parts are added as integers.

Queries are searched in groups of bounded text size, so that what is sent to
every executor stays small however many queries there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.llm.words import FOLD, Words, column, runs, slices, string_buffers
from veilframe.session import stored

EXACT = 1 << 53
TILE = 256  # documents and queries multiplied at a time
MOST_IMPACT = 1_000_000

_BYTES = np.arange(256)
# ASCII letters and digits, and every byte of other characters.
_IN_TERM = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", dtype=np.uint8))

COUNT_SCHEMA = "doc long, length int, terms array<int>, counts array<int>"
HIT_SCHEMA = "query int, doc long, score long"


def terms_of(texts: pa.Array) -> Words:
    """Terms of every text: longest runs of letters, digits and non-ASCII characters, A-Z as a-z."""
    data, offsets = string_buffers(texts)
    return runs(FOLD[data], offsets, _IN_TERM)


@dataclass
class Queries:
    """Terms of a group of queries: ``known`` has each term's fingerprint, the other arrays one entry for each query and term."""

    known: np.ndarray
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        words = terms_of(texts)
        known, term = np.unique(words.hashes, return_inverse=True)
        query = np.repeat(np.arange(len(texts)), np.diff(words.first))
        pairs, times = np.unique(np.stack([query, term]), axis=1, return_counts=True)
        return cls(known, pairs[0], pairs[1], times, len(texts))

    def tiles(self, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each tile of queries its first one, its terms, and a dense matrix of weights by term and query."""
        for first in range(0, self.count, TILE):
            a, b = np.searchsorted(self.query, [first, first + TILE])
            terms, at = np.unique(self.term[a:b], return_inverse=True)
            dense = np.zeros((len(terms), min(TILE, self.count - first)))
            dense[at, self.query[a:b] - first] = self.times[a:b] * weights[self.term[a:b]]
            yield first, terms, dense


def products(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``impacts @ weights`` as exact integers: columns are divided where a sum might reach 2**53."""
    most = np.cumsum(weights.max(axis=1, initial=0)) * MOST_IMPACT
    total, a = np.zeros((len(impacts), weights.shape[1]), dtype=np.int64), 0
    while a < len(weights):
        b = max(a + 1, int(np.searchsorted(most, EXACT - 1 + (most[a - 1] if a else 0), side="right")))
        exact = most[b - 1] - (most[a - 1] if a else 0) < EXACT
        kind = np.float64 if exact else np.int64  # one term that a query repeats very often
        total += (impacts[:, a:b].astype(kind) @ weights[a:b].astype(kind)).astype(np.int64)
        a = b
    return total


def _term_counts(docs: DataFrame, known, id_col: str, text_col: str) -> DataFrame:
    """COUNT_SCHEMA rows: number of terms of each document, and which query terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            for base, texts in slices(column(batch, text_col)):
                words = terms_of(texts)
                at = np.searchsorted(vocabulary, words.hashes)
                at[at == len(vocabulary)] = 0
                hits = np.flatnonzero(vocabulary[at] == words.hashes) if len(vocabulary) else at[:0]
                doc = np.searchsorted(words.first, hits, side="right") - 1
                pairs, counts = np.unique(doc * len(vocabulary) + at[hits], return_counts=True)
                doc, terms = np.divmod(pairs, max(1, len(vocabulary)))
                bounds = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
                lists = (pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (terms, counts))
                yield pa.RecordBatch.from_arrays(
                    [column(batch, id_col).slice(base, len(texts)).cast(pa.int64()), pa.array(np.diff(words.first), pa.int32()), *lists],
                    ["doc", "length", "terms", "counts"],
                )

    return docs.select(id_col, text_col).mapInArrow(count, COUNT_SCHEMA)


class _Best:
    """The ``k`` best documents of each query so far; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.query, self.doc, self.score = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.least: np.ndarray | None = None

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray, queries: int) -> None:
        query, doc, score = np.append(self.query, query), np.append(self.doc, doc), np.append(self.score, score)
        order = np.lexsort((doc, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        self.query, self.doc, self.score = query[place < self.k], doc[kept], score[kept]
        self.least = np.ones(queries, dtype=np.int64)
        full = np.flatnonzero(place == self.k - 1)
        self.least[query[full]] = score[order[full]]


def _search(counts: DataFrame, queries, weights: np.ndarray, all_terms: int, documents: int, k: int) -> DataFrame:
    """HIT_SCHEMA rows: the ``k`` best documents of each partition for every query."""

    def impacts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document number, term and impact for each document and term of a tile."""
        terms, often = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
        sizes = np.diff(terms.offsets.to_numpy())
        length = batch.column("length").to_numpy()
        # Python's integers do not overflow, whatever the size of the corpus.
        norm = np.array([75 + 25 * n * documents // all_terms for n in length.tolist()], dtype=np.int64)
        doc = np.repeat(np.arange(len(length)), sizes)
        return doc, terms.flatten().to_numpy(), 1_000_000_000 * often // (1000 * often + 12 * norm[doc])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, best = queries.value, _Best(k)
        tiles = list(asked.tiles(weights))
        for batch in (b.slice(i, TILE) for b in batches for i in range(0, b.num_rows, TILE)):
            doc, term, impact = impacts(batch)
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for first, terms, dense in tiles:
                at = np.minimum(np.searchsorted(terms, term), len(terms) - 1) if len(terms) else term[:0]
                here = np.flatnonzero(terms[at] == term) if len(terms) else at
                held, place = np.unique(at[here], return_inverse=True)
                tile = np.zeros((batch.num_rows, len(held)))
                tile[doc[here], place] = impact[here]
                scores = products(tile, dense[held])
                least = 1 if best.least is None else best.least[first : first + scores.shape[1]]
                d, q = np.nonzero(scores >= least)
                if len(d):
                    best.add(q + first, ids[d], scores[d, q], asked.count)
        yield pa.RecordBatch.from_arrays([pa.array(best.query, pa.int32()), pa.array(best.doc, pa.int64()), pa.array(best.score, pa.int64())], ["query", "doc", "score"])

    return counts.where("size(terms) > 0").mapInArrow(search, HIT_SCHEMA)


def _weights(counts: DataFrame, terms: int, documents: int) -> np.ndarray:
    """Weight of each query term, from the number of documents that hold it: one row for each term of the group."""
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    df = np.zeros(terms, dtype=np.int64)
    df[column(held, "term").to_numpy()] = column(held, "df").to_numpy()
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", group_bytes: int = 4 << 20,
) -> DataFrame:
    """``(query id, rank, id, score)``: the ``k`` highest-scoring documents for each query text.

    A term's weight falls with the number of documents that hold it; its impact
    rises with how often a document holds it and falls with the document's
    length.  A term that the query repeats counts as often.  Documents that
    share no term of positive weight with a query are not listed; equal scores are
    ranked by id.

    Null and empty texts hold no term, on either side.  Documents without an id
    are not listed but count as documents; each row of a repeated id is ranked
    on its own.  Queries that repeat an id, or have none, are each searched on their
    own.  ``group_bytes`` bounds the query text that is searched, and sent to
    every executor, at a time (one longer query stays whole).
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).alias("text")).where("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // group_bytes)
    asked = stored(asked.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(max(1, groups)))), "queries")
    kind = queries.schema[query_id_col].dataType.simpleString()
    found = [spark.createDataFrame([], f"item {kind}, rank int, doc long, score long")]
    for group in range(groups):
        rows = asked.where(F.col("group") == group).select("item", "text").toArrow()
        held = Queries.of(column(rows, "text"))
        counts = stored(_term_counts(docs, spark.sparkContext.broadcast(held.known), id_col, text_col), "term-counts")
        documents, all_terms = counts.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        if not all_terms:
            break
        weights = _weights(counts, len(held.known), documents)
        hits = _search(counts.where("doc is not null"), spark.sparkContext.broadcast(held), weights, all_terms, documents, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        best = stored(hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "hits")
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(rows)), pa.int32()), "item": column(rows, "item")}))
        found.append(best.join(names, "query").select("item", "rank", "doc", "score"))
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"item": query_id_col, "doc": id_col})
