"""Text likelihoods against plain counts, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from veilframe.llm.language_model import CLASSES, Trainer, _chances, features_of, fit_class_weights, score_texts, tokens_of


def texts(count=200):
    draw = random.Random(3)
    tongues = [["the", "of", "And", "that", "with"], ["der", "die", "und", "nicht", "für"]]
    rows = [(i, " ".join(draw.choices(tongues[i % 2], k=draw.randint(1, 60))), i % 5 != 1) for i in range(count)]
    return [*rows, (200, None, True), (201, "", False), (201, "new words\there", None), (None, "the of", True)]


def test_counts_and_base_scores(spark):
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None] for i, (_, text, _) in enumerate(texts())}
    known = Counter(w for i, (_, _, learned) in enumerate(texts()) if learned for w in words[i])
    total, room = sum(known.values()), sum(known.values()) + 0.5 * (len(known) + 1)
    expected = [(id_, len(words[i]), sum(w in known for w in words[i]), total, pytest.approx(sum(math.log10((known[w] + 0.5) / room) for w in words[i]))) for i, (id_, _, _) in enumerate(texts())]
    docs = spark.createDataFrame(texts(), "doc_id long, text string, mine boolean").withColumn("block", F.lit("x")).withColumn("learned", F.lit(1))
    found = [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in score_texts(docs, F.col("mine"), block_docs=16).collect()]
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert order(found) == order(expected)


def test_context_helps(spark):
    docs = spark.createDataFrame(texts(4000)[:4000], "doc_id long, text string, mine boolean")
    sums = score_texts(docs, F.col("mine")).where("not learned").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[1] < sums[0] < 0


def test_class_chances_add_up_and_follow_the_context():
    tokens, first = tokens_of(pa.array(["a b " * 400, None, "b"]))
    features, classes = features_of(tokens, first), (tokens & np.uint64(CLASSES - 1)).astype(int)
    trainer = Trainer(np.zeros((1 << 14, CLASSES), dtype=np.float32))
    for _ in range(20):
        trainer.learn(features, classes)
    chances = _chances(trainer.weights, features)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-5)
    assert chances[np.arange(2, 700), classes[2:700]].min() > 0.9


def test_every_text_changes_the_weights(spark):
    texts = [f"w{i} x{i}" for i in range(40)]
    weights = fit_class_weights(spark.createDataFrame([(t,) for t in texts], "text string"))
    for text in texts:
        tokens, first = tokens_of(pa.array([text]))
        after = features_of(tokens, first)[1:, 1]  # the features of the word before
        assert weights[after].any(axis=1).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in score_texts(docs, F.lit(False)).collect()} == {(3, 0, 0), (1, 0, 0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
