"""The corpus operators applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.llm.html_text import extract_main_text
from veilframe.llm.language import fit_language_model, predict_language
from veilframe.llm.language_model import score_texts
from veilframe.llm.lexical_search import search_documents
from veilframe.llm.ngram_join import near_duplicate_groups
from veilframe.llm.packing import pack_documents
from veilframe.llm.personal_data import PATTERNS, find_personal_data
from veilframe.llm.pieces import decode_pieces, encode_pieces
from veilframe.llm.quality_grades import fit_grades, grade_texts
from veilframe.llm.quality_rules import BASE, STRICT, passes, quality_ledger
from veilframe.llm.substring_dedup import drop_repeated_passages
from veilframe.llm.vector_search import nearest_neighbours
from veilframe.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def first_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 20 or more words that occur earlier are removed."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"), window=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = encode_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    decoded = decode_pieces(coded, model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to: 5-word shingles, similarity 0.75 or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), n=5, percent=75)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the strict quality policy for each document."""
    ledger = quality_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger.select("doc_id", *measures, (~passes(BASE)).alias("base_failed"), passes(STRICT).alias("kept"), "failures")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with the number of spans of each fixed pattern."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    order = F.array(*map(F.lit, PATTERNS))
    place = lambda x: F.coalesce(F.nullif(F.array_position(order, x["kind"]), F.lit(0)), F.lit(len(PATTERNS) + 1))
    by_kind = lambda spans: F.array_sort(F.transform(spans, lambda x: F.struct(place(x).alias("place"), x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))))
    listed = lambda spans: F.array_join(F.transform(by_kind(spans), lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    kinds = F.transform("base_spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.where("not held_out"))
    return predict_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document (0 toxic, 1 poor, 2 good), and whether it is likely enough good to be kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    rated = docs.join(read_table(spark, folder, "labels").select("doc_id", grade.alias("grade")), "doc_id")
    graded = grade_texts(docs, fit_grades(rated, grades=3))
    return graded.select("doc_id", "expected_grade", F.get("reach", F.lit(1)).alias("p_good"), (F.get("reach", F.lit(1)) >= 0.5).alias("kept"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other embeddings of every embedding whose id is divisible by 50."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is for a language model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(read_table(spark, folder, "documents").select("doc_id", "text"), learn=~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)
