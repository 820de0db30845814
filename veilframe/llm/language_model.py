"""Scoring texts with a hashed maximum-entropy language model whose softmax is factored by word class.

The probability of a word is that of its class, given the words before it,
times that of the word within its class.  The first factor is a softmax over
the classes; its weights belong to hashed features: the word before, the forms
of the two words before, and, skipping one, the second word before.  The second
factor's softmax has one weight for each word and none for the context, so the
best weights follow from the words' counts.

A word's class is its form: how it ends.  Words seen first while scoring therefore have
a class too; all unseen words of a class share one place in it.  The end of a
text is a word and a class of its own.

Counts of all words are kept by 64-bit fingerprint and divided into shards;
blocks of documents exchange them with the shards, so the vocabulary may grow
with the corpus without passing through one machine.  The class weights are
trained in rounds that share out all texts: tasks improve them on the texts they
hold, in small batches, and the changes are averaged feature by feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.shards import Shards
from veilframe.llm.words import column, mix, slices, words_of
from veilframe.session import stored

CLASSES = 64
BUCKETS = 1 << 14
FEATURES = 4
CHUNK = 4096  # tokens that weights are gathered for at a time
STEP = 0.3
WEIGHT_ROWS = 256  # features whose changes travel together

_FORM = np.uint64(CLASSES - 1)
_END, _START = np.uint64(0x5851F42D4C957F00), np.uint64(0x14057B7EF767814F)

COUNT_SCHEMA = "shard int, block long, held binary, times binary"
TOTAL_SCHEMA = "block long, shard int, times binary"
CHANGE_SCHEMA = "part int, change binary, uses binary"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every text's words and its end, and where each text begins; the lowest bits are the word's class."""
    words = words_of(texts, fold_case=True)
    last = words.data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, words.data[np.maximum(words.end, 2) - 2], 0).astype(np.uint64)
    form = mix(last * np.uint64(256) + before + np.uint64(1)) % np.uint64(CLASSES - 1) + np.uint64(1)
    tokens = np.insert((words.hashes & ~_FORM) | form, words.first[1:], _END)
    return tokens, words.first + np.arange(len(words.first))


def features_of(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Weight rows of the features that stand before each token, one column for each kind."""
    one, two = np.full((2, len(tokens)), _START)
    one[1:] = tokens[:-1]
    two[2:] = tokens[:-2]
    starts = first[:-1]
    one[starts] = two[starts] = _START
    second = starts[np.diff(first) > 1] + 1
    two[second] = _START
    forms = (one & _FORM) * np.uint64(CLASSES) + (two & _FORM)
    hashed = [mix(x + np.uint64(kind)) % np.uint64(BUCKETS - 1) + np.uint64(1) for kind, x in enumerate((one, forms, two))]
    return np.stack([np.zeros(len(tokens), dtype=np.int64), *(x.astype(np.int64) for x in hashed)], axis=1)


def _chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probability of each class after the given features."""
    score = weights[features[:, 0]]
    for kind in range(1, FEATURES):
        score = score + weights[features[:, kind]]
    score -= score.max(axis=1, keepdims=True)
    np.exp(score, out=score)
    score /= score.sum(axis=1, keepdims=True)
    return score


class Trainer:
    """Gradient updates of the class weights, with a step for each weight that shrinks as its gradients add up."""

    def __init__(self, weights: np.ndarray):
        self.start, self.weights = weights, weights.copy()
        self.squares, self.uses = np.full_like(weights, 1.0), np.zeros(len(weights), dtype=np.int64)

    def learn(self, features: np.ndarray, classes: np.ndarray) -> None:
        for a in range(0, len(classes), CHUNK):
            rows, target = features[a : a + CHUNK], classes[a : a + CHUNK]
            error = _chances(self.weights, rows)
            error[np.arange(len(target)), target] -= 1
            flat = rows[:, 1:].astype(np.uint16).ravel()  # BUCKETS fit, and short integers sort fastest
            order = np.argsort(flat, kind="stable") // (FEATURES - 1)
            times = np.bincount(flat, minlength=len(self.weights))
            used = np.flatnonzero(times)
            begin = np.cumsum(times[used]) - times[used]
            # Summed class by class: each class's errors then lie side by side.
            sums = np.add.reduceat(np.take(np.ascontiguousarray(error.T), order, axis=1), begin, axis=1)
            # Row 0 stands before every token.
            used, times[0] = np.append(0, used), len(target)
            gradient = np.empty((len(used), CLASSES), dtype=np.float32)
            gradient[0], gradient[1:] = error.sum(axis=0), sums.T
            squares = self.squares[used] + gradient * gradient
            self.squares[used] = squares
            self.weights[used] -= STEP * gradient / np.sqrt(squares)
            self.uses += times

    def changes(self) -> pa.RecordBatch:
        parts = range(0, len(self.weights), WEIGHT_ROWS)
        change = self.weights - self.start
        cut = lambda x: pa.array([x[a : a + WEIGHT_ROWS].tobytes() for a in parts], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([a // WEIGHT_ROWS for a in parts], pa.int32()), cut(change), cut(self.uses)], ["part", "change", "uses"])


def _mean_change(rows: pa.Table) -> pa.Table:
    """Changes of some features, averaged by how often each task used them."""
    total, uses = np.zeros((WEIGHT_ROWS, CLASSES)), np.zeros((WEIGHT_ROWS, 1))
    for change, used in zip(rows.column("change"), rows.column("uses"), strict=True):
        times = np.frombuffer(used.as_buffer(), dtype=np.int64)[:, None]
        total += times * np.frombuffer(change.as_buffer(), dtype=np.float32).reshape(-1, CLASSES)
        uses += times
    mean = (total / np.maximum(uses, 1)).astype(np.float32)
    return pa.table({"part": rows.column("part").slice(0, 1), "change": pa.array([mean.tobytes()], pa.binary()), "uses": pa.array([b""], pa.binary())})


def fit_class_weights(docs: DataFrame, text_col: str = "text", rounds: int = 3) -> np.ndarray:
    """Weights by feature and class, learned from every text: each round takes another part of them, told apart by their hash."""
    weights = np.zeros((BUCKETS, CLASSES), dtype=np.float32)
    for turn in range(rounds):
        sent = docs.sparkSession.sparkContext.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(sent.value)
            for batch in batches:
                for _, texts in slices(column(batch, text_col)):
                    tokens, first = tokens_of(texts)
                    trainer.learn(features_of(tokens, first), (tokens & _FORM).astype(np.int64))
            if trainer.uses.any():
                yield trainer.changes()

        part = docs.where(F.pmod(F.xxhash64(text_col, F.lit(1)), F.lit(rounds)) == turn).select(text_col)
        changes = part.mapInArrow(train, CHANGE_SCHEMA).groupBy("part").applyInArrow(_mean_change, CHANGE_SCHEMA).toArrow()
        weights = weights.copy()
        for rows, change in zip(changes.column("part").to_pylist(), changes.column("change").to_pylist(), strict=True):
            weights[rows * WEIGHT_ROWS : (rows + 1) * WEIGHT_ROWS] += np.frombuffer(change, dtype=np.float32).reshape(-1, CLASSES)
    return weights


def _block_tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for base, part in slices(texts):
        yield base, *tokens_of(part)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", block_docs: int = 1024) -> DataFrame:
    """How likely each text is for a model of the texts that ``learn`` holds for.

    Returns for each row its id, ``learned`` (whether the model is made from
    it), ``n_tokens`` (its words, with A-Z lower-cased, and its end), ``n_known``
    (those that the learned texts hold), ``train_tokens`` (all tokens of the
    learned texts), ``base_score`` (log10 probability by the tokens' smoothed
    frequencies alone) and ``score`` (log10 probability by the model).

    A null or empty text is its end alone.  Rows are scored one by one, also
    those that repeat an id or have none; a null ``learn`` counts as false.
    Without any text to learn from, no token is known and all classes are
    equally likely.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    shards = Shards.of(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    count = -(-docs.count() // block_docs)
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(max(1, count))))

    def index(rows: pa.Table) -> pa.Table:
        """Each token of a block once, with how often its learned texts hold it."""
        learned = column(rows, "learned").to_numpy(zero_copy_only=False)
        found, times = [], []
        for base, tokens, first in _block_tokens(column(rows, "text")):
            counted = np.repeat(learned[base : base + len(first) - 1], np.diff(first))
            distinct, back = np.unique(tokens, return_inverse=True)
            found.append(distinct)
            times.append(np.bincount(back, counted, len(distinct)))
        distinct, back = np.unique(np.concatenate(found), return_inverse=True)
        times = np.bincount(back, np.concatenate(times)).astype(np.int64)
        entries, bounds = shards.entries(distinct, rows.column("block")[0].as_py()), shards.bounds(distinct)
        return entries.append_column("times", pa.array([times[bounds[s] : bounds[s + 1]].tobytes() for s in entries.column("shard").to_pylist()], pa.binary()))

    def add_up(rows: pa.Table) -> pa.Table:
        """The tokens' counts in all blocks for each block, and without a block the tokens and distinct ones of each class."""
        shard = rows.column("shard")[0].as_py()
        values, ends = shards.values(rows.column("held"))
        times = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.int64) for x in rows.column("times")])
        distinct, back = np.unique(values, return_inverse=True)
        total = np.zeros(len(distinct), dtype=np.int64)
        np.add.at(total, back, times)
        forms = ((distinct + shards.edges[shard]) & _FORM).astype(np.int64)
        sums = np.zeros((2, CLASSES), dtype=np.int64)
        np.add.at(sums[0], forms, total)
        np.add.at(sums[1], forms, total > 0)
        answers = [x.tobytes() for x in np.split(total[back], ends[:-1])]
        return pa.table({"block": pa.array([*rows.column("block").to_pylist(), None], pa.int64()), "shard": pa.array([shard] * (len(answers) + 1), pa.int32()), "times": pa.array([*answers, sums.tobytes()], pa.binary())})

    totals = stored(blocks.groupBy("block").applyInArrow(index, COUNT_SCHEMA).groupBy("shard").applyInArrow(add_up, TOTAL_SCHEMA), "word-counts")
    in_class = np.zeros((2, CLASSES), dtype=np.int64)
    for (sums,) in totals.where("block is null").select("times").collect():  # one small row for each shard
        in_class += np.frombuffer(sums, dtype=np.int64).reshape(2, CLASSES)
    all_tokens, all_distinct = in_class.sum(axis=1).tolist()
    # The end of a text is alone in its class, so it leaves no room for unseen words there.
    room = np.log10(in_class[0] + 0.5 * (in_class[1] + 1))
    weights = spark.sparkContext.broadcast(fit_class_weights(docs.where("learned")))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = column(rows, "text")
        parts = list(_block_tokens(texts))
        distinct = np.unique(np.concatenate([np.unique(tokens) for _, tokens, _ in parts])) if parts else np.zeros(0, dtype=np.uint64)
        times, bounds = np.zeros(len(distinct), dtype=np.int64), shards.bounds(distinct)
        for shard, found in zip(answers.column("shard").to_pylist(), answers.column("times"), strict=True):
            times[bounds[shard] : bounds[shard + 1]] = np.frombuffer(found.as_buffer(), dtype=np.int64)
        sums = []
        for _, tokens, first in parts:
            held = times[np.searchsorted(distinct, tokens)]
            classes, features = (tokens & _FORM).astype(np.int64), features_of(tokens, first)
            likely = np.empty(len(tokens))
            for a in range(0, len(tokens), CHUNK):
                chance = _chances(weights.value, features[a : a + CHUNK])
                likely[a : a + CHUNK] = np.log10(np.maximum(chance[np.arange(len(chance)), classes[a : a + CHUNK]], 1e-30))
            own = np.log10(held + 0.5)
            within = np.where(classes == 0, 0.0, own - room[classes])
            base = own - np.log10(all_tokens + 0.5 * (all_distinct + 1))
            sums.append(np.stack([np.add.reduceat(x, first[:-1]) for x in (np.ones(len(tokens)), held > 0, base, likely + within)], axis=1, dtype=np.float64))
        found = np.concatenate(sums)
        longs = [pa.array(found[:, i].astype(np.int64)) for i in range(2)]
        return pa.table({
            "id": rows.column("id"), "learned": rows.column("learned"), "n_tokens": longs[0], "n_known": longs[1],
            "train_tokens": pa.array([all_tokens] * len(rows), pa.int64()), "base_score": pa.array(found[:, 2]), "score": pa.array(found[:, 3]),
        })

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    answers = totals.where("block is not null")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema).withColumnRenamed("id", id_col)
