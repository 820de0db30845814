"""From raw documents to training sequences: language, near duplicates, repeated passages, personal data, packing.

Each stage takes the documents that the one before kept, as a table with the
columns of ``documents``; the last returns the pieces of the packed sequences.
``run`` applies all stages and writes each one's result to the shared
checkpoint folder, so that a stage is computed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.llm.frames import free_name
from veilframe.llm.language import UNDETERMINED, fit_language_model, predict_language
from veilframe.llm.ngram_join import near_duplicate_groups
from veilframe.llm.packing import pack_documents
from veilframe.llm.personal_data import find_personal_data, redacted
from veilframe.llm.queries import tokenizer_file
from veilframe.llm.substring_dedup import drop_repeated_passages
from veilframe.session import stored, working_tables
from veilframe.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5
MOST_SENT = 2_000_000  # numbers of 8 bytes that may go to every executor


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labels name, with a probability of at least LEAST_LANGUAGE_SCORE.

    Null texts and texts without a letter have no language and go.
    """
    judged = predict_language(docs, fit_language_model(docs))
    language, score = _added(judged, docs)
    return judged.where((F.col(language) != UNDETERMINED) & (F.col(score) >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, with the smallest id there; ids may repeat or be missing.

    Null texts and texts without a word have no duplicates and stay.
    """
    row = free_name(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))  # rows that are equal in both share a number
    with working_tables(spark):
        groups = near_duplicate_groups(rows, id_col=row).where("n_shingles > 0")
        near = groups.where(F.col(row) != F.col("component_id")).select(F.explode(F.array(row, "component_id")).alias(row), "component_id").distinct()
        near = stored(near.join(rows.select(row, "doc_id"), row), "near-duplicates")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row")))
        kept = near.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
        gone = stored(near.select(row).distinct().join(kept, row, "left_anti"), "duplicates", keep=True)
        repeated = stored(groups.groupBy(row).count().where("count > 1").select(row), "repeated-rows", keep=True)
    if gone.count() <= MOST_SENT:
        gone = F.broadcast(gone)  # the texts then need no shuffle
    left = rows.join(gone, row, "left_anti")
    if repeated.isEmpty():
        return left.select(docs.columns)
    copies = left.join(repeated, row, "left_semi").dropDuplicates([row])
    return left.join(repeated, row, "left_anti").unionByName(copies).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages of 20 or more words that occur earlier; one left without any word goes.

    Null texts and texts without a word stay as they are.
    """
    cut = drop_repeated_passages(docs)
    n_words, n_removed = (F.col(c) for c in _added(cut, docs))
    return cut.where((n_removed < n_words) | (n_removed == 0)).select(*_same_length(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with each piece of personal data replaced by its kind in brackets; null texts stay null."""
    found = find_personal_data(docs)
    _, spans = _added(found, docs)
    return found.withColumn("text", redacted(F.col("text"), F.col(spans))).select(*_same_length(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of 2048; a null text is its end mark alone."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def _added(result: DataFrame, docs: DataFrame) -> list[str]:
    """The columns that an operator put after those of ``docs``, whatever it had to name them."""
    return result.columns[len(docs.columns) :]


def _same_length(docs: DataFrame) -> list:
    """The columns of ``docs``, with ``n_chars`` counted anew."""
    return [F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
