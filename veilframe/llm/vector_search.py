"""Nearest neighbours by cosine with a hierarchical k-means tree and best-bin-first search.

The tree is fitted on a bounded sample and sent to all tasks; every vector is
indexed under the leaf it descends to.  A query keeps the branches it has not
entered in a priority queue and visits leaves nearest first.  How many leaves
are enough is measured: for some sample vectors the true neighbours are found
by comparing them with all vectors, and visits are widened until the tree
finds the wanted share of those.

Queries with equal vectors are searched once, and a leaf with many vectors is
divided among tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.llm.words import column

HIT_SCHEMA = "query long, vec long, score double, leaf int"
PART_ROWS = 20_000  # vectors of one leaf that a task compares at a time
NEARLY = 1e-9  # bound on the rounding error of a matrix product of unit vectors


@dataclass
class Node:
    center: np.ndarray
    leaf: int = -1
    children: list[Node] = field(default_factory=list)


@dataclass
class Tree:
    root: Node
    leaves: int

    def assign(self, units: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector descends to."""
        found = np.zeros(len(units), dtype=np.int32)
        todo = [(self.root, np.arange(len(units)))]
        while todo:
            node, rows = todo.pop()
            if not node.children:
                found[rows] = node.leaf
            elif len(rows):
                best = (units[rows] @ np.stack([c.center for c in node.children]).T).argmax(axis=1)
                todo += [(child, rows[best == i]) for i, child in enumerate(node.children)]
        return found

    def visits(self, unit: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue, pushed = [(0.0, 0, self.root)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if not node.children:
                yield node.leaf
            for child in node.children:
                pushed += 1
                heapq.heappush(queue, (-float(unit @ child.center), pushed, child))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_tree(vectors: np.ndarray, branches: int = 8, leaf_rows: int = 64, seed: int = 7) -> Tree:
    """Split distinct sample vectors into ``branches`` clusters again and again until a node has at most ``leaf_rows``."""
    draw, leaves = np.random.default_rng(seed), 0

    def grow(units: np.ndarray, center: np.ndarray) -> Node:
        nonlocal leaves
        node = Node(center)
        if len(units) > max(leaf_rows, branches):
            centers = units[draw.choice(len(units), branches, replace=False)]
            for _ in range(10):
                nearest = (units @ centers.T).argmax(axis=1)
                sums = np.zeros_like(centers)
                np.add.at(sums, nearest, units)
                length = np.linalg.norm(sums, axis=1, keepdims=True)
                centers = np.where(length > 0, sums / np.maximum(length, 1e-300), centers)
            nearest = (units @ centers.T).argmax(axis=1)
            groups = [(units[nearest == i], c) for i, c in enumerate(centers) if (nearest == i).any()]
            if len(groups) > 1:
                node.children = [grow(u, c) for u, c in groups]
                return node
        node.leaf, leaves = leaves, leaves + 1
        return node

    units = _units(np.unique(vectors, axis=0)) if len(vectors) else np.zeros((0, 1))
    root = grow(units, units.mean(axis=0) if len(units) else np.zeros(1))
    return Tree(root, leaves)


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _nearest(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the positions and exact cosines of its ``k`` nearest vectors, ties by id."""
    units, norms = _units(vectors), np.sqrt((vectors * vectors).sum(axis=1))
    for base in range(0, len(queries), 128):
        rough = _units(queries[base : base + 128]) @ units.T
        for i, near in enumerate(rough, base):
            among = np.arange(len(ids))
            if len(ids) > k:
                among = np.flatnonzero(near >= np.partition(near, -k)[-k] - NEARLY)
            query = queries[i]
            # Summed row by row, so that equal vectors get equal scores.
            exact = (vectors[among] * query).sum(axis=1) / (np.sqrt((query * query).sum()) * norms[among])
            best = np.lexsort((ids[among], -exact))[:k]
            yield i, among[best], exact[best]


def _hits(found: Iterator[tuple[int, np.ndarray, np.ndarray]], query_ids: np.ndarray, ids: np.ndarray, leaf: np.ndarray) -> pa.Table:
    found = list(found)
    at = np.concatenate([np.zeros(0, dtype=np.int64), *(a for _, a, _ in found)])
    query = np.repeat(query_ids[[i for i, _, _ in found]], [len(a) for _, a, _ in found]) if found else np.zeros(0, dtype=np.int64)
    score = np.concatenate([np.zeros(0), *(s for _, _, s in found)])
    return pa.table({"query": pa.array(query, pa.int64()), "vec": pa.array(ids[at], pa.int64()), "score": pa.array(score), "leaf": pa.array(leaf[at], pa.int32())})


def _nearest_leaves(leaves: Iterator[int], held: dict[int, int], enough: int, rows: int) -> list[int]:
    """The first ``enough`` leaves, and further ones until they hold ``rows`` rows."""
    visited, total = [], 0
    for leaf in leaves:
        if len(visited) >= enough and total >= rows:
            break
        visited.append(leaf)
        total += held.get(leaf, 0)
    return visited


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding", sample: int = 20_000, measured: int = 200
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows found for each row that ``is_query`` holds for.

    Scores are exact cosines in double precision; equal ones are ranked by id.
    Rows take no part if their vector is null, zero, holds a null or
    non-finite component, or has another length than most; nor do rows without
    an id.  Of rows that repeat an id, each is a neighbour of its own, but none
    is one of the id's own queries.  With fewer than ``k`` other rows, all are
    returned.  The tree is fitted on about ``sample`` vectors; the leaves to
    visit are measured with ``measured`` of them against all rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")).where(_usable(F.col("vector")) & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes[0]["size"])
    share = min(1.0, sample / sizes[0]["count"])
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toArrow()
    known = _matrix(column(drawn, "vector"))
    tree = fit_tree(known)
    shared = spark.sparkContext.broadcast(tree)
    probes = np.unique(known, axis=0)
    probes = probes[np.random.default_rng(3).permutation(len(probes))[:measured]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column("vector"))
                ids = batch.column("id").to_numpy()
                yield from _hits(_nearest(probes, ids, own, k + 1), np.arange(len(probes)), ids, shared.value.assign(_units(own))).to_batches()

    truth = _best(rows.select("id", "vector").mapInArrow(compare, HIT_SCHEMA), k + 1).toPandas()
    places = []
    for probe, leaves in truth.groupby("query")["leaf"]:
        order = {leaf: n for n, leaf in enumerate(tree.visits(_units(probes[probe : probe + 1])[0]), 1)}
        places += [order[leaf] for leaf in leaves]
    enough = int(np.sort(places)[min(len(places) - 1, int(np.ceil(recall * len(places))))]) if places else 1

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.assign(_units(_matrix(batch.column("vector")))) if batch.num_rows else np.zeros(0, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    indexed = rows.select("id", "vector").mapInArrow(index, "id long, vector array<double>, leaf int")
    sizes = indexed.groupBy("leaf").count().toArrow()  # one row for each leaf
    held = spark.sparkContext.broadcast(dict(zip(sizes.column("leaf").to_pylist(), sizes.column("count").to_pylist(), strict=True)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(_matrix(batch.column("vector"))) if batch.num_rows else []
            visits = [_nearest_leaves(shared.value.visits(u), held.value, enough, k + 1) for u in units]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    parts = spark.createDataFrame(sizes).select("leaf", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    asked = rows.where("asks").select("id", "vector").distinct()
    once = asked.groupBy("vector").agg(F.min("id").alias("query"))
    visits = once.select("query", "vector").mapInArrow(route, "query long, vector array<double>, leaves array<int>").select("query", "vector", F.explode("leaves").alias("leaf"))
    visits = visits.join(F.broadcast(parts), "leaf").select("query", "vector", "leaf", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    indexed = indexed.join(F.broadcast(parts), "leaf").withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)")).drop("parts")

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        ids, query_ids = column(held, "id").to_numpy(), column(asking, "query").to_numpy()
        if not len(ids) or not len(query_ids):
            return _hits(iter(()), query_ids, ids, ids)
        return _hits(_nearest(_matrix(column(asking, "vector")), ids, _matrix(column(held, "vector")), k + 1), query_ids, ids, column(held, "leaf").to_numpy())

    hits = _best(indexed.groupBy("leaf", "part").cogroup(visits.groupBy("leaf", "part")).applyInArrow(search, HIT_SCHEMA), k + 1).drop("rank")
    # A query is its own nearest row or ties with k smaller ids that are; either way k others remain.
    every = asked.join(once, "vector").select(F.col("id").alias("asker"), "query").join(hits, "query").where("vec <> asker")
    return _best(every.select(F.col("asker").alias("query"), "vec", "score"), k).select(
        F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("vec").alias("vec_id"), "score"
    )
