"""Lexical search against a plain version, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np

from veilframe.llm.lexical_search import EXACT, products, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)})))


def test_equals_plain_scores(spark):
    draw = random.Random(8)
    words = ["Storm", "train", "the", "é", "42", "über", "x", "lamp"]
    docs = [(i, draw.choice([" ", "-", "\n"]).join(draw.choices(words, weights=range(8, 0, -1), k=draw.randint(1, 30)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(400, None), (401, ""), (402, "!?"), (None, "storm")]
    queries = [(i, " ".join(draw.choices(words, k=4))) for i in range(20)] + [(20, None), (21, "unheard"), (22, "the the the")]
    counts = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    expected = set()
    for item, text in queries:
        scores = []
        for doc, held in counts:
            m = 75 + 25 * sum(held.values()) * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m))
                for t, times in terms(text).items() if t in held
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:20], 1)}
    documents = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' terms", "1 item_id")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for group_bytes in (1 << 20, 40):
        assert {tuple(r) for r in search_documents(documents, asked, group_bytes=group_bytes).collect()} == expected


def test_sums_beyond_float_precision_stay_exact():
    draw = np.random.default_rng(1)
    impacts, weights = draw.integers(0, 10**6, (5, 40)), draw.integers(0, EXACT // 10**7, (40, 3))
    assert (products(impacts.astype(float), weights.astype(float)) == impacts @ weights).all()
    assert (products(np.full((1, 1), 999_999.0), np.full((1, 1), 1e12 + 1)) == 999_999 * (10**12 + 1)).all()


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), queries).count() == search_documents(docs, queries.limit(0)).count() == 0
