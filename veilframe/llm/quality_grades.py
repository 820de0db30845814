"""Quality classifier: ordinal cumulative-link regression on graded ratings.

A text has one score, the sum of the weights of its hashed tokens; ordered
thresholds on that score separate the grades.  One set of weights therefore
learns from all grades, and a text gets its expected grade and the probability
of reaching a grade.  Tokens are the distinct lower-cased words, the shapes of
the words (letters, digits and punctuation) with how common each is in the
text, and how varied its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilframe.llm.frames import free_name
from veilframe.llm.ftrl import Ftrl
from veilframe.llm.words import column, mix, runs, slices, string_buffers, words_of

SLOT_BITS = 20

_BYTES = np.arange(256)
_CAPITAL, _SMALL, _DIGIT = (_BYTES >= 65) & (_BYTES < 91), ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES >= 128), (_BYTES >= 48) & (_BYTES < 58)
_LETTER = _CAPITAL | _SMALL
_SMALL_LETTERS = np.where(_CAPITAL, _BYTES + 32, _BYTES).astype(np.uint8)
_SHAPE = np.where(_CAPITAL, 65, np.where(_SMALL, 97, np.where(_DIGIT, 57, _BYTES))).astype(np.uint8)
_IN_SHAPE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # between neighbouring grades, ascending


def _distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, slot) pairs, ascending, and how often each occurs."""
    keys, counts = np.unique((text.astype(np.int64) << SLOT_BITS) | (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), return_counts=True)
    return keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1), counts


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every token that a text has."""
    data, offsets = string_buffers(texts)
    words = runs(_SMALL_LETTERS[data], offsets, _LETTER)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    text, slot, _ = _distinct(owner, words.hashes)
    shapes = _SHAPE[data]
    keep = np.ones(len(shapes), dtype=bool)
    keep[1:] = shapes[1:] != shapes[:-1]
    keep[offsets[offsets < len(keep)]] = True
    shaped = runs(shapes[keep], np.concatenate([[0], np.cumsum(keep)])[offsets], _IN_SHAPE)
    total = np.diff(shaped.first)
    of, shape, count = _distinct(np.repeat(np.arange(len(texts)), total), shaped.hashes)
    share = np.round(2 * np.log2(count / total[of])).astype(np.int64)
    common = mix((shape * 64 - share + (1 << 40)).astype(np.uint64))
    repeats = words_of(texts)
    variety = np.bincount(_distinct(np.repeat(np.arange(len(texts)), np.diff(repeats.first)), repeats.hashes)[0], minlength=len(texts))
    varied = np.round(4 * np.log2(np.maximum(variety, 1) / np.maximum(total, 1))).astype(np.int64)
    extra = mix(((1 << 50) - varied).astype(np.uint64))
    slots = lambda h: (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    text, slot = np.concatenate([text, of, np.arange(len(texts))]), np.concatenate([slot, slots(common), slots(extra)])
    keys = np.unique((text << SLOT_BITS) | slot)
    return keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1)


def _reached(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of lying above each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - np.asarray(score)[..., None], -50, 50)))


def fit_grades(rated: DataFrame, grades: int, text_col: str = "text", grade_col: str = "grade", sample: int = 12000, passes: int = 4) -> GradeModel:
    """Learn from texts with a grade from 0 to ``grades`` - 1.

    About ``sample`` rated texts, chosen by a hash of the text, are used.  Rows
    without text or grade are passed over; without any other row, every text
    gets the same score.
    """
    rated = rated.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).where("text is not null and grade is not null")
    share = min(1.0, sample / max(1, rated.count()))

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, part in slices(column(batch, "text")):
                text, slot = tokens_of(part)
                each = np.split(slot.astype(np.int32), np.searchsorted(text, np.arange(1, len(part))))
                yield pa.RecordBatch.from_arrays([batch.column("grade").slice(base, len(part)), pa.array(each, pa.list_(pa.int32()))], ["grade", "slots"])

    drawn = rated.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    rows = drawn.mapInArrow(sparse, "grade int, slots array<int>").toArrow().combine_chunks()
    model, thresholds = Ftrl(1 << SLOT_BITS, 1, alpha=0.1, l1=0.3, l2=1.0), np.linspace(-1.0, 1.0, grades - 1)
    truth, slots = rows.column("grade").to_numpy(), [x.values.to_numpy() for x in rows.column("slots")]
    draw = np.random.default_rng(7)
    for turn in range(passes):
        for i in draw.permutation(len(truth)):
            at, grade = slots[i], truth[i]
            reached = np.concatenate([[1.0], _reached(model.weights(at).sum(), thresholds), [0.0]])
            low, high = reached[grade], reached[grade + 1]
            model.update(at, np.ones(len(at)), np.array([high - (1 - low)]))
            chance, rate = max(low - high, 1e-6), 0.05 / (1 + turn)
            if grade > 0:
                thresholds[grade - 1] -= rate * min(low * (1 - low) / chance, 5)
            if grade < grades - 1:
                thresholds[grade] += rate * min(high * (1 - high) / chance, 5)
            thresholds = np.maximum.accumulate(thresholds)
    return GradeModel(model.weights()[:, 0].astype(np.float32), thresholds)


def grade_texts(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``reach``: for each grade above 0, the probability of that grade or a better one.

    A null text is graded like an empty one.  Names that are taken get
    underscores appended.
    """
    expected_col, reach_col = free_name(docs, "expected_grade"), free_name(docs, "reach")
    known = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            reach = [np.zeros((0, len(model.thresholds)))]
            for _, part in slices(column(batch, text_col)):
                text, slot = tokens_of(part)
                reach.append(_reached(np.bincount(text, weights=model.weights[slot], minlength=len(part)), model.thresholds))
            reach = np.concatenate(reach)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach.sum(axis=1)), pa.array(list(reach), pa.list_(pa.float64()))], [*batch.schema.names, expected_col, reach_col])

    return docs.mapInArrow(grade, T.StructType([*docs.schema.fields, T.StructField(expected_col, T.DoubleType()), T.StructField(reach_col, T.ArrayType(T.DoubleType()))]))
