"""Fake word lists and how rows pick from them.

A pick is ``value at pos = h(tag) mod n + 1`` among the ``n`` words of one
(locale, kind).  Word lists are dimension data: a few thousand words.  When
their size is proven small (a bounded count before any collect), each list
becomes an array literal and a pick is a plain array ``get`` inside the
masking projection: no join, no shuffle, whole-stage code generation.  A
list above the bound is never collected; its picks are resolved by an
equi-join on (locale, pos) instead, which Spark plans as a broadcast or a
sort-merge join from the table's statistics.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.fold import fold_ascii
from veilframe.functions.hashing import keyed_hash, pick_index

LOCALES = ("de_DE", "en_US")
DEFAULT_LOCALE = "de_DE"

# Word lists up to this many words in total are held as plan literals.
MAX_INLINE_WORDS = 200_000
KINDS = ("first_name", "last_name", "title", "degree", "street", "city", "region")


@dataclass(frozen=True)
class Pick:
    """One word drawn for each row: from (locale, kind) with hash tag ``tag``."""

    kind: str
    tag: str
    seed: str
    locale: str | None  # None: the row's locale column decides
    ascii: bool

    @property
    def column_name(self) -> str:
        digest = hashlib.sha1(repr(self).encode()).hexdigest()[:12]
        return f"__pick_{self.kind}_{digest}"


class FakeVocabulary:
    """The fake word lists of a ``fake_vocab`` DataFrame.

    ``max_inline_words`` bounds what may be collected into plan literals;
    set it to 0 to force the join path.
    """

    def __init__(self, vocab: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self.vocab = vocab.select("locale", "kind", "pos", "value")
        self._literals: dict[tuple[str, str, bool], Column] = {}
        # One bounded read: at most max_inline_words + 1 rows reach the driver.
        rows = (
            self.vocab.select("locale", "kind", "pos", "value", fold_ascii(F.col("value")).alias("ascii"))
            .limit(max_inline_words + 1)
            .collect()
            if max_inline_words > 0
            else []
        )
        self.inline = 0 < len(rows) <= max_inline_words
        if self.inline:
            lists: dict[tuple[str, str], dict[int, tuple[str, str]]] = {}
            for r in rows:
                lists.setdefault((r["locale"], r["kind"]), {})[int(r["pos"])] = (r["value"], r["ascii"])
            self.sizes = {k: len(v) for k, v in lists.items()}
            self._words = {
                k: [v[p] for p in sorted(v)] for k, v in lists.items()
            }
        else:
            # Only the lists that fakes draw from, however many others there are.
            used = F.col("kind").isin(*KINDS)
            sizes = self.vocab.where(used).groupBy("locale", "kind").agg(F.count_distinct("pos").alias("n")).collect()
            self.sizes = {(r["locale"], r["kind"]): int(r["n"]) for r in sizes}
            self._words = {}

    def size(self, locale: str, kind: str) -> int:
        n = self.sizes.get((locale, kind), 0)
        if n == 0:
            raise ValueError(f"fake vocabulary has no {kind} words for {locale}")
        return n

    def words(self, locale: str, kind: str, ascii: bool) -> DataFrame:
        """(pos, value) of one list as a DataFrame, folded when ``ascii``."""
        value = fold_ascii(F.col("value")) if ascii else F.col("value")
        return (
            self.vocab.where((F.col("locale") == locale) & (F.col("kind") == kind))
            .dropDuplicates(["pos"])
            .select("pos", value.alias("value"))
        )

    def literal(self, locale: str, kind: str, ascii: bool) -> Column:
        """The list as an array literal (inline vocabularies only)."""
        key = (locale, kind, ascii)
        if key not in self._literals:
            self.size(locale, kind)
            values = [w[1] if ascii else w[0] for w in self._words[(locale, kind)]]
            # One string literal that constant folding turns into one array
            # literal: the analyzer sees two nodes instead of one per word.
            self._literals[key] = F.from_json(F.lit(json.dumps(values, ensure_ascii=False)), "array<string>")
        return self._literals[key]


def _get(arr: Column, h: Column, n: int) -> Column:
    """Word at pos ``h mod n + 1``, read 0-based with ``get``.

    ``get`` keeps a null index null; ``element_at`` on a literal array
    returns a word for a null index in Spark 4.1, so it is not used here.
    """
    return F.get(arr, (F.pmod(h, F.lit(n))).cast("int"))


def _locale_size(vocab: FakeVocabulary, kind: str, locale_col: Column, locales) -> Column:
    out = None
    for loc in [lc for lc in locales if (lc, kind) in vocab.sizes]:
        n = F.lit(vocab.size(loc, kind))
        out = F.when(locale_col == loc, n) if out is None else out.when(locale_col == loc, n)
    return out


def with_picks(
    df: DataFrame,
    vocab: FakeVocabulary,
    picks: list[Pick],
    key: Column,
    locale_col: Column | None = None,
    locales=LOCALES,
) -> DataFrame:
    """Add one column per distinct pick, named ``pick.column_name``."""
    unique = list(dict.fromkeys(picks))
    if vocab.inline:
        cols = {}
        for p in unique:
            h = keyed_hash(p.seed, p.tag, key)
            if p.locale is not None:
                arr = vocab.literal(p.locale, p.kind, p.ascii)
                cols[p.column_name] = _get(arr, h, vocab.size(p.locale, p.kind))
            else:
                out = None
                for loc in [lc for lc in locales if (lc, p.kind) in vocab.sizes]:
                    arr = vocab.literal(loc, p.kind, p.ascii)
                    val = _get(arr, h, vocab.size(loc, p.kind))
                    out = F.when(locale_col == loc, val) if out is None else out.when(locale_col == loc, val)
                cols[p.column_name] = out
        return df.withColumns(cols)

    out = df
    for p in unique:
        h = keyed_hash(p.seed, p.tag, key)
        idx_name = p.column_name + "_pos"
        if p.locale is not None:
            n = F.lit(vocab.size(p.locale, p.kind))
            out = out.withColumn(idx_name, pick_index(h, n))
            words = vocab.words(p.locale, p.kind, p.ascii).withColumnRenamed("value", p.column_name)
            out = out.join(words.withColumnRenamed("pos", idx_name), on=idx_name, how="left").drop(idx_name)
        else:
            loc_name = p.column_name + "_loc"
            n = _locale_size(vocab, p.kind, locale_col, locales)
            out = out.withColumn(idx_name, pick_index(h, n)).withColumn(loc_name, locale_col)
            words = None
            for loc in [lc for lc in locales if (lc, p.kind) in vocab.sizes]:
                w = vocab.words(loc, p.kind, p.ascii).withColumn(loc_name, F.lit(loc))
                words = w if words is None else words.unionByName(w)
            words = words.withColumnRenamed("pos", idx_name).withColumnRenamed("value", p.column_name)
            out = out.join(words, on=[loc_name, idx_name], how="left").drop(idx_name, loc_name)
    return out
