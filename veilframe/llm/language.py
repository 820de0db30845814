"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Letters are lower-cased, everything between them is one gap, and n-grams of one
to three characters fall into a fixed number of slots.  How many documents hold
each slot is counted over all labelled documents; the weights are fitted by
follow-the-regularised-leader with an elastic-net penalty on a bounded sample
with as many documents of each language; a temperature then makes the scores
honest probabilities on documents that the weights have not seen.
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
from veilframe.llm.words import column, slices, string_buffers

UNDETERMINED = "und"
SLOT_BITS = 16
SIZES = (1, 2, 3)
SCALE = 50.0  # of a text's term frequencies, which sum to one

_PLANE = [chr(c) for c in range(1 << 16)]
_LETTER = np.array([c.isalpha() for c in _PLANE])
_LOWER = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in _PLANE], dtype=np.uint32) * _LETTER


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots x languages, with the inverse document frequency and the temperature


def letters_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters of all texts with 0 for each gap, and where each text begins; every text starts with a gap."""
    data, offsets = string_buffers(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    rare = codes >= 1 << 16
    letters = _LOWER[np.where(rare, 0, codes)]
    if rare.any():
        letters[rare] = [ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in codes[rare]]
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    kept = np.concatenate([[0], np.cumsum(keep)])[starts]
    firsts = kept + np.arange(len(kept))
    return np.insert(letters[keep], kept[:-1], 0), firsts


def slots_of(letters: np.ndarray, firsts: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size the slot of the n-gram that begins at each letter; those that leave their text go to slot 0."""
    mixed = np.zeros(len(letters), dtype=np.uint32)
    for size in SIZES:
        mixed = mixed * np.uint32(0x9E3779B1)
        mixed[: max(0, len(letters) - size + 1)] += letters[size - 1 :] + np.uint32(1)
        slots = (mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS)
        for back in range(1, size):
            ends = firsts[1:] - back
            slots[ends[ends >= firsts[:-1]]] = 0
        yield slots.astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each row of the batches with its slot counts."""
    for batch in batches:
        for base, part in slices(column(batch, text_col)):
            letters, firsts = letters_of(part)
            sizes = list(slots_of(letters, firsts))
            for i, (a, b) in enumerate(zip(firsts, firsts[1:], strict=False)):
                counts = np.bincount(np.concatenate([s[a:b] for s in sizes]), minlength=1 << SLOT_BITS)
                counts[0] = 0
                yield batch, base + i, counts


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for _, _, counts in _counts(batches, text_col):
            total += 1
            held += counts > 0
        held[0] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held)), pa.int32()), pa.array(held)], ["slot", "docs"])

    rows = docs.select(text_col).mapInArrow(count, "slot int, docs long").groupBy("slot").agg(F.sum("docs").alias("docs")).toPandas()
    held = np.zeros(1 << SLOT_BITS)
    held[rows["slot"]] = rows["docs"]
    return int(held[0]), held


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 4000, passes: int = 3) -> LanguageModel:
    """Learn from the documents that have a text and a language.

    The weights and the temperature see about ``sample`` documents, chosen by a
    hash of their text, with equal shares for all languages; document
    frequencies are counted over all documents.  Without any labelled document
    the model knows no language.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}  # one row for each language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 0), dtype=np.float32))
    total, held = document_frequencies(docs, "text")
    idf = np.log((1 + total) / (1 + held)) + 1
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / len(languages) / n))))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, counts in _counts(batches, "text"):
            at = np.flatnonzero(counts).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(i, 1), pa.array([at]), pa.array([counts[at].astype(np.int32)])], ["lang", "slots", "counts"])

    rows = drawn.mapInArrow(sparse, "lang string, slots array<int>, counts array<int>").toArrow()
    truth, examples = rows.column("lang").to_pylist(), []
    for lang, slots, counts in zip(truth, rows.column("slots"), rows.column("counts"), strict=True):
        at, held = slots.values.to_numpy(), counts.values.to_numpy()
        if len(at):
            examples.append((at, (SCALE * idf[at] * held / held.sum()).astype(np.float32), languages.index(lang)))
    del rows
    order = np.random.default_rng(7).permutation(len(examples))
    tested, learned = order[: len(order) // 5], order[len(order) // 5 :]
    model = Ftrl(1 << SLOT_BITS, len(languages), alpha=0.1, l1=0.05, l2=0.5)
    for _ in range(passes):
        for i in learned:
            at, x, y = examples[i]
            error = _softmax(x @ model.weights(at))
            error[y] -= 1
            model.update(at, x, error)
    weights = model.weights()
    logits = np.array([x @ weights[at] for at, x, _ in (examples[i] for i in tested)]).reshape(-1, len(languages))
    truth = np.array([examples[i][2] for i in tested], dtype=int)
    loss = lambda heat: -np.log(np.maximum(_softmax(logits / heat)[np.arange(len(truth)), truth], 1e-12)).sum()
    heat = min(np.geomspace(0.1, 10, 81), key=loss)
    return LanguageModel(languages, (SCALE * idf[:, None] * weights / heat).astype(np.float32))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability, from each whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is any
    text if the model knows no language; of equally likely languages the
    first by name is chosen.  Names that are taken get underscores appended.
    """
    lang_col, score_col = free_name(docs, "lang_pred"), free_name(docs, "score")
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            langs, scores = [], []
            for _, part in slices(column(batch, text_col)):
                letters, firsts = letters_of(part)
                totals = np.zeros((len(part), len(model.languages)))
                grams = np.zeros(len(part))
                for slots in slots_of(letters, firsts):
                    grams += np.add.reduceat(slots != 0, firsts[:-1])
                    for k, weights in enumerate(model.weights.T):
                        held = np.ascontiguousarray(weights)
                        held[0] = 0
                        totals[:, k] += np.add.reduceat(held[slots], firsts[:-1], dtype=np.float64)
                lettered = np.add.reduceat(letters != 0, firsts[:-1]) > 0
                for total, n, has in zip(totals, grams, lettered, strict=True):
                    if has and model.languages:
                        chances = _softmax(total / n)
                        langs.append(model.languages[int(chances.argmax())])
                        scores.append(float(chances.max()))
                    else:
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, lang_col, score_col])

    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())]))
