"""Quality rules as a ledger: each rule runs once, policies are applied to the stored outcome.

``quality_ledger`` measures every text and stores one failure bit per rule.  A
policy is a versioned set of rules; applying one, or asking what a policy
would keep without one of its rules, only compares bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.frames import free_name
from veilframe.llm.words import WORD

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# Rule name and the condition under which a text fails it.  A rule keeps its
# place in this list for good, since the place is its bit in stored ledgers.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "4 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return reduce(lambda mask, rule: mask | rule_bit(rule), self.rules, 0)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STRICT = Policy("strict", 1, tuple(RULES))


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(words: Column, n: int) -> Column:
    """Words within ``n``-word windows that the array holds twice or more."""

    def covered(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def among(sorted_grams: Column) -> Column:
            same = lambda x, i: (F.get(sorted_grams, i - 1)["g"] == x["g"]) | (F.get(sorted_grams, i + 1)["g"] == x["g"])
            places = F.array_sort(F.transform(F.filter(sorted_grams, lambda x, i: F.coalesce(same(x, i), F.get(sorted_grams, i + 1)["g"] == x["g"], F.lit(False))), lambda x: x["i"]))
            start = F.struct(F.lit(0).alias("n"), F.lit(-n).alias("last"))
            return F.aggregate(places, start, lambda a, p: F.struct((a["n"] + F.least(F.lit(n), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])

        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(_let(placed, among))

    def windows(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= n, F.sequence(F.lit(0), F.size(hashes) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(n))))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered)


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of each whole text and ``failures``, a bit for each failed rule.

    Words are runs of characters other than ASCII white space, lines are split
    at line feeds and count if they hold a word, and symbols are those of
    ``#*$%&|<>``.  A null or empty text has no words and lines; it fails the
    rule on few words alone.  Names that are taken get underscores appended.
    """
    words, lines, text = free_name(docs, "ledger words"), free_name(docs, "ledger lines"), F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.withColumn(words, F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).withColumn(
        lines, F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    )
    values = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeats(F.col(words), 5),
    }
    ledger = free_name(docs, "ledger")
    measured = measured.withColumn(ledger, F.struct(*(v.cast("long").alias(k) for k, v in values.items()))).drop(words, lines)
    bits = [F.when(F.expr(_within(condition, ledger)), F.lit(rule_bit(rule))).otherwise(0).cast("long") for rule, condition in RULES.items()]
    failures = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return measured.withColumns({free_name(docs, m): F.col(ledger)[m] for m in MEASURES} | {free_name(docs, "failures"): failures}).drop(ledger)


def _within(condition: str, ledger: str) -> str:
    """The condition on measures that are fields of the column ``ledger``."""
    return " ".join(f"{ledger}.{word}" if word in MEASURES else word for word in condition.split())


def passes(policy: Policy, failures: str = "failures") -> Column:
    """Whether a text fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy, failures: str = "failures") -> DataFrame:
    """(rule, kept): the texts that the policy keeps, and would keep without each of its rules, from one aggregation."""
    masks = {"none": policy.mask} | {rule: policy.mask & ~rule_bit(rule) for rule in policy.rules}
    kept = [F.count_if(F.col(failures).bitwiseAND(F.lit(mask)) == 0).alias(rule) for rule, mask in masks.items()]
    return ledger.agg(*kept).unpivot([], list(masks), "rule", "kept")
