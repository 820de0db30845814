"""Mentions in free text against a walk over every position; all names and texts are made up."""

import random
import re
import unicodedata

from pyspark.sql import functions as F

from veilframe.operators.mentions import known_values, replace_mentions
from veilframe.plans.mentions import people_replacements


def _compared(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).lower())


def _walk(text, known):
    """Each mention replaced, for texts whose characters all stay single when compared."""
    letter, out, at, count = lambda i: 0 <= i < len(text) and text[i].isalnum(), [], 0, 0
    while at < len(text):
        ends = [] if letter(at - 1) or text[at].isspace() else [
            end for end in range(at + 1, len(text) + 1)
            if not letter(end) and not text[end - 1].isspace() and _compared(text[at:end]) in known
        ]
        if ends:
            out, at, count = [*out, known[_compared(text[at : max(ends)])]], max(ends), count + 1
        else:
            out, at = [*out, text[at]], at + 1
    return "".join(out), count


def _replace(spark, texts, values):
    known = spark.createDataFrame([(v, f"<{i}>") for i, v in enumerate(values)], "raw string, replacement string")
    known = known.select(known_values(F.col("raw")).alias("value"), "replacement").where("value is not null")
    rows = replace_mentions(spark.createDataFrame(list(enumerate(texts)), "n long, text string"), "n", known)
    return [tuple(r)[1:] for r in rows.orderBy("n").collect()]


def test_mentions_equal_a_walk_over_every_position(spark):
    draw = random.Random(3)
    parts = ["Ana", "ana", "ANA", "Li", "Ö", "ö", "x7", "7", " ", " ", "  ", "\n", ".", "-", "@", "(", ")", "Lia"]
    values = sorted({_compared("".join(draw.choices(parts, k=draw.randint(1, 5)))).strip() for _ in range(60)} - {""})
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(400)]
    known = {v: f"<{i}>" for i, v in enumerate(values)}
    assert _replace(spark, texts, values) == [_walk(t, known) for t in texts]


def test_odd_texts(spark):
    texts = [None, "", "Jörg  Ott, JÖRG OTT; Jörg Otto", "Ann Lee Ray", "İpek!", "Bo " * 50_000]
    got = _replace(spark, texts, ["Jörg Ott", "Ann", "Ann Lee", "Lee Ray", "İPEK", " Bo ", "", None])
    assert got == [(None, 0), ("", 0), ("<0>, <0>; Jörg Otto", 2), ("<2> Ray", 1), ("<4>!", 1), ("<5> " * 50_000, 50_000)]
    assert _replace(spark, ["Ann"], []) == [("Ann", 0)]


def test_fake_of_the_smallest_user_id(spark, sf0001):
    from veilframe.plans.masking import mask_emails, users

    known = {r.value: r.replacement for r in people_replacements(spark, sf0001).collect()}
    fakes = {r.id: r.email for r in mask_emails(spark, sf0001).collect()}
    first = users(spark, sf0001).where("email is not null").orderBy("id").first()
    assert known[_compared(first.email).strip()] == fakes[first.id]


def test_words_of_the_texts_are_not_shuffled(spark):
    texts = spark.createDataFrame([(1, "Ann met Bo Lee")], "n long, text string")
    known = spark.createDataFrame([("bo lee", "X")], "value string, replacement string")
    plan = replace_mentions(texts, "n", known)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert moved and not any("hashpartitioning(unit#" in line for line in moved)
