"""Replacing known values, such as names, wherever free text mentions them.

Texts and values are cut into the same units: words, runs of white space and
single other characters.  A mention is a run of whole units, so it never
starts or ends within a word.  A small table tells, by a hash of its first unit,
how long a value can be and how it goes on; only runs that begin and measure
like a known value are looked up.  The table's size is bounded, and the lookup
is a join, so the known values may be as many as the texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.text import SPACE_CLASS, nfc
from veilframe.session import stored

_WORD = "[\\p{L}\\p{Nd}]"
BEGINNINGS = 1 << 18  # most rows of the table of beginnings, which goes to every executor
_UNITS = f"({_WORD}[\\p{{L}}\\p{{Nd}}\\p{{M}}]*|{SPACE_CLASS}+|(?s:.)\\p{{M}}*)"


def text_units(text: Column) -> Column:
    """The text as an array of words, runs of white space and single other characters."""
    return F.regexp_extract_all(text, F.lit(_UNITS), F.lit(1))


def compared_text(text: Column) -> Column:
    """The text as it is compared: composed, in lower case, with single spaces; it has the units of the original."""
    return F.regexp_replace(F.lower(nfc(text)), f"{SPACE_CLASS}+", " ")


def known_values(value: Column) -> Column:
    """A known value as it is compared, or null when it is blank."""
    return F.nullif(F.trim(compared_text(value)), F.lit(""))


def _is_word(unit: Column) -> Column:
    return F.coalesce(unit.rlike(f"^{_WORD}"), F.lit(False))


def _replaced():
    @F.pandas_udf("text string, mentions int")
    def replaced(units: pd.Series, hits: pd.Series) -> pd.DataFrame:
        rows = []
        for parts, found in zip(units, hits):
            out, at, count = [], 0, 0
            # The earliest mention counts, of several the longest.
            for hit in sorted(() if found is None else found, key=lambda h: (h["start"], -h["length"])):
                if hit["start"] >= at:
                    out += [*parts[at : hit["start"]], hit["replacement"]]
                    at, count = hit["start"] + hit["length"], count + 1
            rows.append((None if parts is None else "".join([*out, *parts[at:]]), count))
        return pd.DataFrame(rows, columns=["text", "mentions"])

    return replaced


def replace_mentions(texts: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """``key, text`` with each mention of a known value replaced, and ``mentions``, the number of them.

    ``texts`` has the unique column ``key`` and ``text``; ``known`` has
    ``value``, as ``known_values`` gives it and without repeats, and
    ``replacement``.  From the left, the earliest mention counts, the longest
    if several start there; the search goes on behind it.  A null text stays
    null.  Texts and known values become working tables (see ``session.stored``).
    """
    texts = stored(texts.select(F.col(key).alias("key"), "text"), "texts")
    known = stored(known.select("value", "replacement"), "known-values")

    beginning = lambda unit: F.pmod(F.xxhash64(unit), F.lit(BEGINNINGS)).alias("beginning")
    first, second = F.get("u", F.lit(0)), F.get("u", F.lit(1))
    # Few different units can follow a word, but any word can follow another character.
    shape = F.struct(F.size("u").alias("length"), F.when(_is_word(first), second).alias("second"))
    measured = known.select(text_units(F.col("value")).alias("u")).select(beginning(first), shape.alias("shape"))
    shapes = measured.groupBy("beginning").agg(F.collect_set("shape").alias("shapes"))

    runs = texts.select("key", text_units(compared_text(F.col("text"))).alias("compared"))
    runs = runs.select("key", "compared", F.posexplode("compared").alias("start", "unit")).where("unit != ' '")
    runs = runs.withColumn("beginning", beginning(F.col("unit"))).join(F.broadcast(shapes), "beginning")
    runs = runs.select("key", "compared", "start", F.explode("shapes").alias("s")).select("key", "compared", "start", "s.length", "s.second")
    unit = lambda at: F.get("compared", at)
    end = F.col("start") + F.col("length")
    # Words are whole; other characters must not touch a word on the outside.
    cut = (_is_word(unit(F.col("start") - 1)) & ~_is_word(unit(F.col("start")))) | (_is_word(unit(end)) & ~_is_word(unit(end - 1)))
    goes_on = F.col("second").isNull() | (F.col("second") == unit(F.col("start") + 1))
    runs = runs.where((end <= F.size("compared")) & goes_on & ~cut)
    value = F.array_join(F.slice("compared", F.col("start") + 1, F.col("length")), "")
    hits = runs.select("key", "start", "length", value.alias("value")).join(known, "value")
    hits = hits.groupBy("key").agg(F.collect_list(F.struct("start", "length", "replacement")).alias("hits"))
    done = texts.join(hits, "key", "left").select("key", _replaced()(text_units(F.col("text")), "hits").alias("r"))
    return done.select(F.col("key").alias(key), "r.text", "r.mentions")
