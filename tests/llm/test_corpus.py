"""Corpus operators against plain Python versions on small, made-up rows."""

from __future__ import annotations

import os
import random
import re
import string
import subprocess
import sys
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import cut_repeated_passages, keep_first_of_near_duplicates, keep_known_languages, redact_personal_data
from veilframe.llm.html_text import EXAMPLES, extract_main_text, main_text, trained_tree
from veilframe.llm.language import fit_language_model, predict_language
from veilframe.llm.ngram_join import _shingles, near_duplicate_groups
from veilframe.llm.packing import pack_documents
from veilframe.llm.personal_data import find_personal_data, redacted
from veilframe.llm.pieces import decode_pieces, encode_pieces
from veilframe.llm.quality_grades import fit_grades, grade_texts
from veilframe.llm.quality_rules import STRICT, ablation, passes, quality_ledger
from veilframe.llm.substring_dedup import _windows, drop_repeated_passages
from veilframe.llm.vector_search import nearest_neighbours

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts with exact and near copies, shared passages, repeats, odd white space, nulls and empty texts."""
    draw = random.Random(5)
    words = ["".join(draw.choices(string.ascii_letters + "äé", k=draw.randint(2, 7))) for _ in range(300)]
    passage = draw.choices(words, k=35)
    texts: list[str | None] = [None, "", " \n\t", "one two", "One  two", "a b c d e"]
    for i in range(60):
        body = draw.choices(words, k=draw.randint(1, 120))
        if i % 4 == 0:
            body[3:3] = passage[draw.randint(0, 5) :]
        if i % 7 == 0:
            body += body
        texts.append(draw.choice([" ", "\n", "  "]).join(body))
    for i in range(12, 60, 5):
        near = (texts[i] or "").split()
        near[len(near) // 2 : len(near) // 2 + 1] = ["changed"]
        texts += [" ".join(near), texts[i]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string").withColumn("block", F.lit("mine")).withColumn("n_words", F.lit(-1))


def test_only_the_first_of_repeated_passages_stays(docs):
    seen, expected = set(), {}
    for doc, text in corpus():
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc] = [w for w, g in zip(words, gone, strict=True) if not g], sum(gone)
    found = drop_repeated_passages(docs, block_ids=16).collect()
    assert {r["doc_id"]: (WORD.findall(r["text"] or ""), r["n_removed"]) for r in found} == expected
    assert sum(n for _, n in expected.values()) > 100
    assert {r["n_words"] for r in found} == {-1} and found[0]["n_words_"] is not None


def test_near_duplicate_groups_are_the_exact_components(docs):
    sets = {}
    for doc, text in corpus():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {doc: doc for doc in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {doc: low if g == high else g for doc, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, block_docs=16).collect()}
    assert found == {doc: (len(sets[doc]), group[doc]) for doc in sets}
    assert len(set(group.values())) < len(group) - 8


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    copied, near, other, alone = (" ".join(f"{word}{i}" for i in range(60)) for word in ("a", "b", "c", "d"))
    rows = [(7, copied), (3, copied), (7, other), (5, near), (5, near), (5, near + " more"), (None, alone), (None, alone), (None, near), (9, None), (9, "")]
    kept = keep_first_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    found = [(r["doc_id"], (r["text"] or "").removesuffix(" more")) for r in kept]
    assert sorted(found, key=str) == sorted([(3, copied), (7, other), (5, near), (None, alone), (9, ""), (9, "")], key=str)


@needs_tokenizers
def test_pieces_equal_the_library(docs):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    draw = random.Random(2)
    odd = docs.sparkSession.createDataFrame([("".join(draw.choices("aeinst  ▁\n\té日😀<0x1>", k=40)),) for _ in range(300)] + [("ab" * 5000,)], "text string")
    for r in decode_pieces(encode_pieces(docs.select("text").unionByName(odd), model), model).collect():
        ids = library.encode(r["text"] or "")
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)


@needs_tokenizers
def test_packed_pieces_make_up_every_document(docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = sorted(pack_documents(docs, path, length=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    assert [64 * r["sequence_id"] + r["offset"] for r in rows] == np.cumsum([0, *(r["length"] for r in rows[:-1])]).tolist()
    assert all(r["offset"] + r["length"] <= 64 for r in rows)
    library, tokens = Tokenizer.from_file(path), {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        tokens.setdefault(r["doc_id"], []).extend(np.frombuffer(r["tokens"], dtype="<u4").tolist())
    assert tokens == {doc: [*library.encode(text or "", add_special_tokens=False).ids, 1] for doc, text in corpus()}


@needs_tokenizers
def test_encoding_keeps_to_one_thread():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    code = f"""
import os, pyarrow as pa
from veilframe.llm.packing import _known_words, encode_texts
known, before = _known_words({path!r}), len(os.listdir("/proc/self/task"))
encode_texts(pa.array([" ".join(f"word{{i}}" for i in range(5000))]), known)
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    assert int(subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout) == 0


def test_hashing_the_texts_of_a_block_takes_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 5003}" for j in range(2000)) for i in range(1, 201)])  # made up, 2 MB
    for hashed in (lambda: _shingles(texts, 5), lambda: _windows(texts, 20)):
        hashed()
        tracemalloc.start()
        hashed()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 10 * texts.nbytes


def test_quality_measures_and_policies(spark):
    text = "a b c d e a b c d e\nx # y\nx # y\n\n"  # made up
    ledger = quality_ledger(spark.createDataFrame([(1, text), (2, None), (3, " ".join(string.ascii_lowercase).replace(" ", "aa "))], "id long, text string"))
    first, none, clean = ledger.orderBy("id").collect()
    assert (first["n_words"], first["word_chars"], first["n_symbols"], first["n_dup_lines"], first["n_repeat_words"]) == (16, 16, 2, 1, 10)
    assert (none["n_words"], none["failures"], clean["failures"]) == (0, 1, 0)
    assert ledger.where(passes(STRICT)).count() == 1
    assert {r["rule"]: r["kept"] for r in ablation(ledger, STRICT).collect()}["few_words"] == 2


def test_personal_data_positions(spark):
    # Made-up personal data.
    text = "😀 mail a.b@c.example.org, card 4111 1111 1111 1111, ip 10.0.0.256 or 10.0.0.25, call +49 (30) 1234-5678; token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\" order 20240101"
    rows = [(1, text), (2, None), (3, "1" * 50_000), (4, "plain words, version 2.0")]
    found = find_personal_data(spark.createDataFrame(rows, "id long, text string")).withColumn("clean", redacted(F.col("text"), F.col("spans")))
    found = {r["id"]: r for r in found.collect()}
    assert [text[s["start"] : s["end"]] for s in found[1]["base_spans"]] == ["a.b@c.example.org", "10.0.0.25", "4111 1111 1111 1111", "+49 (30) 1234-5678"]
    assert found[1]["clean"] == '😀 mail [email], card [card], ip 10.0.0.256 or [ip], call [phone]; token = "[secret]" order 20240101'
    assert not any(found[i]["spans"] for i in (2, 3, 4))


def test_personal_data_beside_other_numbers(spark):
    # Made-up personal data.
    texts = {
        "😀 call +1 (826) 555-4081 190.137.223.204 now": "😀 call [phone] [ip] now",
        "+49 30 12345678 4111 1111 1111 1111, +1 826 555 4081 2024-01-01": "[phone] [card], [phone] 2024-01-01",
        "4111111111111111 5500000000000004 or 4111 1111 1111 1111 5500 0000 0000 0004": "[card] [card] or [card] [card]",
        "1234567812345678 4111111111111111 9": "1234567812345678 [card] 9",
        "phone 555-123-4567 190.137.223.204": "phone [number] [ip]",
        'token = "a1b4111111111111111c9d0e1f2a3b4c5d6e7f80" end': 'token = "[secret]" end',
        "order 20240101 12345678": "order 20240101 12345678",
    }
    found = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["text"]: r["clean"] for r in found.withColumn("clean", redacted(F.col("text"), F.col("spans"))).collect()} == texts


@pytest.mark.parametrize("wrapper", ["post share-enabled", "entry tags-politics", "hentry comments-open", "text"])
def test_names_that_tell_about_a_text_keep_it(wrapper):
    # Made-up page.
    line = "A strong storm reached the coast last night and closed several roads to all traffic."
    text = ["Storm", line, "Trains stopped.", line]
    parts = f"<div><a href=/x>{line}</a></div><div class=related-posts><p>{line}</p></div><footer>{line}</footer>"
    page = f"<nav><a href=/>Home</a></nav><div class='{wrapper}'><h1>{text[0]}</h1>{''.join(f'<p>{t}</p>' for t in text[1:])}</div>{parts}"
    assert main_text(page, trained_tree()).split("\n") == text


def test_main_text_of_pages(spark):
    tree = trained_tree()
    for page in EXAMPLES:
        lines = main_text(page, tree).split("\n")
        assert all(line.startswith("+") for line in lines if line) and len([x for x in lines if x]) == page.count("+")
    page = '<script>if(a<b)x("</p>")</script><nav>Menu</nav><article><h1>A &amp; b</h1><p>One<br>two <b>th</b>ree<div class="comments">Nice</div></article>'
    found = extract_main_text(spark.createDataFrame([(page,), (None,), ("<p <p",)], "html string")).collect()
    assert [r["text"] for r in found] == ["A & b\nOne two three", "", ""]


def test_wrappers_named_like_furniture_keep_the_article():
    tree = trained_tree()
    article = "<article><h1>Storm</h1><p>Trains run again.</p><div class=comments><article>Nice</article></div></article>"
    for start, end in (("<div class=has-sidebar>", "</div>"), ("<div id=search-page>", "</div>"), ("<form>", "</form>")):
        assert main_text(f"{start}<nav>Menu</nav>{article}{end}", tree) == "Storm\nTrains run again."
    for start, end in (("<aside>", "</aside>"), ("<div class=related>", "</div>"), ("<div hidden>", "</div>")):
        assert main_text(f"{start}{article}{end}", tree) == ""


def test_languages_of_unseen_texts(spark):
    words = {"en": "the of and that with this from have were which", "de": "der die und nicht eine mit auf für über sich", "fr": "le la les des est une dans pour avec être"}
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=12)), lang) for i in range(90) for lang in words]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    found = predict_language(docs.where("id >= 60"), fit_language_model(docs.where("id < 60")))
    assert found.where("lang_pred <> lang or score not between 0 and 1").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {r["lang_pred"] for r in predict_language(odd, fit_language_model(docs)).collect()} == {"und"}
    assert {r["lang_pred"] for r in predict_language(docs.select("text"), fit_language_model(docs.limit(0))).collect()} == {"und"}


def test_grades_rise_with_ratings(spark):
    draw = random.Random(6)
    kinds = ["awful junk words here", "plain dull words here", "fine clear words here"]
    rows = [(i, " ".join(draw.choices(kinds[i % 3].split(), k=15)), i % 3) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, 1)], "id long, text string, grade int")
    found = grade_texts(docs, fit_grades(docs.where("id < 450"), grades=3)).where("id >= 450 and text is not null")
    means = [r[1] for r in found.groupBy("grade").agg(F.avg("expected_grade")).orderBy("grade").collect()]
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 8)).astype(float)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 20):
        near = np.round(units @ units[query], 12)
        near[query] = -2
        best = np.lexsort((np.arange(400), -near))[:5].tolist()
        mine = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])]
        hits += len(set(mine) & set(best))
        if query == 100:
            assert mine == [0, 101, 102, 103, 104]
    assert len(found) == 100 and hits >= 90


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(empty).count() == near_duplicate_groups(empty).count() == find_personal_data(empty).count() == 0
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
    if TOKENIZERS:
        assert pack_documents(empty, os.path.join(TOKENIZERS, "word_bpe_49k.json")).count() == 0


def test_outliers_among_tight_clusters_get_all_neighbours(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 8))
    vectors = [*np.repeat(centres, 8, axis=0) + draw.normal(size=(480, 8)) * 1e-4, *draw.normal(size=(20, 8))]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, F.col("vec_id") >= 480).groupBy("query_id").count().collect()
    assert len(found) == 20 and {r["count"] for r in found} == {5}


def test_letters_that_grow_in_lower_case_are_letters(spark):
    rows = [("ve bir bu için", "tr"), ("the of and", "en")] * 20
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert predict_language(spark.createDataFrame([("İ",)], "text string"), model).first()["lang_pred"] != "und"


def test_stages_keep_clean_documents_whatever_columns_there_are(spark):
    taken = ["lang_pred", "score", "n_words", "n_removed", "spans", "base_spans", "row", "component_id"]
    rows = [(i, f"clean words of text number {i} with a mark {i * 7}", "en") for i in range(20)] + [(20, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit("mine") for c in taken})
    for stage, kept in ((keep_known_languages, 20), (keep_first_of_near_duplicates, 21), (cut_repeated_passages, 21), (redact_personal_data, 21)):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and found.where("row = 'mine' and spans = 'mine'").count() == kept
        assert stage(spark, docs.limit(0), "").count() == 0
    ledger = quality_ledger(docs.withColumn("ledger words", F.lit(1)))
    assert "ledger words" in ledger.columns and ledger.count() == 21
