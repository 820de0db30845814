"""Finding and redacting personal data: fixed patterns, and boosted trees for what they miss.

Everything runs as DataFrame functions.  The fixed patterns (e-mail, IP, card
and phone numbers, each with its validity check) always count.  They read
numbers that stand side by side as one, so cards and phones are also looked for
number by number.  Beyond them, high-recall generators propose spans that may overlap; each gets features of
its format and of the text before it, and gradient-boosted trees score it.
The trees are evaluated as SQL expressions inside the row, so no text is
shuffled.  A generator's spans count when their score passes a threshold that
was calibrated on held-out examples.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.llm.frames import free_name

# Kind, pattern and what must hold for a match.  Possessive quantifiers and
# the look-behinds change no match; they keep long runs of one kind of
# character from being scanned again from each position.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# An IP address after another number does not belong to that number.
NO_IP = r"(?!(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9]))"

# Cards and phones among other numbers, as group 1.  What is outside the look-ahead is
# passed over before the next search, so that a match may begin at any group of digits.
SINGLE = (
    ("card", r"(?<![0-9])(?=([0-9]{13,19}(?![0-9])|[2-6][0-9]{3}([\x20-])[0-9]{4}\2[0-9]{4}\2[0-9]{4}(?![0-9])|3[0-9]{3}([\x20-])[0-9]{6}\3[0-9]{4,5}(?![0-9])))[0-9]++"),
    ("card", r"(?<![0-9])(?=([2-6][0-9]{3}([\x20-])[0-9]{4}\2[0-9]{4}\2(?:[0-9]{4}\2)?[0-9]{1,3}(?![0-9])))[0-9]++"),
    # Country code 1 has eleven digits in all; other numbers end with a group of digits, after 15 at most.
    ("phone", rf"(?=(\+(?:1(?:[\x20().-]{{0,3}}+{NO_IP}[0-9]){{10}}|[0-9](?:[\x20().-]{{0,3}}+{NO_IP}[0-9]){{8,14}})(?![0-9])))\+"),
)

# Generators of further spans, tried in this order where one holds another.
GENERATORS = (
    ("secret", r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{20,}+"),
    ("account", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+"),
    ("number", rf"(?<![0-9A-Za-z.])\(?[0-9](?:[\x20()./-]{{0,2}}+{NO_IP}[0-9]){{6,}}+"),
    ("number", r"(?<![0-9A-Za-z.])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])(?:[0-9]{3}[\x20.-]|[0-9]{2}-)[0-9]{4}(?![0-9])"),
)
FEATURES = ("length", "digits", "capitals", "separators", "groups", "letters_within", "named_secret", "named_contact", "named_other", "assigned")
SECRET_WORDS = r"(?i)(?:token|secret|passw(?:or)?d|api.?key|access.?key|credential)\W*$"
CONTACT_WORDS = r"(?i)(?:phone|tel|mobile|cell|call|fax|ssn|social security|iban|account|konto)\W*(?:no|nr|number)?\W*$"
OTHER_WORDS = r"(?i)(?:order|invoice|isbn|version|commit|sha\d*|part|item|ticket|page|id|date|on|since|from|until)\W*$"
CONTEXT = 24


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(match, "[^0-9]", ""))


def _digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda m: _digits(m).between(13, 19) & _luhn(m),
    "phone": lambda m: _digits(m).between(9, 15),
}


def _spans(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern, leftmost first: kind, start, end (exclusive), match and the text just before it.

    With ``group``, that group is the match; it begins where the pattern does and may go beyond its end.
    """
    every = lambda k: F.regexp_extract_all(text, F.lit(pattern), F.lit(k))
    passed = [every(0).alias("passed")] if group else []
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), every(group).alias("match"), *passed)
    found = F.filter(found, lambda x: x["match"].isNotNull())
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,match:string,before:string>>").alias("spans"))

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["match"].alias("match"), F.right(x["gap"], F.lit(CONTEXT)).alias("before"))
        at = start + F.length(x["passed"]) if group else end
        return F.struct(at.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    return F.aggregate(found, empty, add, lambda seen: seen["spans"])


def _valid(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """The matches of a pattern that pass the check of their kind."""
    check = CHECKS[kind]
    return F.filter(_spans(text, kind, pattern, group), lambda x: check(x["match"]))


def _features(match: Column, before: Column) -> list[Column]:
    count = lambda pattern: F.length(match) - F.length(F.regexp_replace(match, pattern, ""))
    named = lambda pattern: before.rlike(pattern).cast("int")
    values = [
        F.length(match),
        count("[0-9]"),
        count("[A-Z]"),
        count("[^A-Za-z0-9]"),
        F.size(F.split(match, "[^A-Za-z0-9]+")),
        count("[a-z]"),
        named(SECRET_WORDS),
        named(CONTACT_WORDS),
        named(OTHER_WORDS),
        before.rlike("[=:][\\s\"']*$").cast("int"),
    ]
    return [v.cast("double").alias(name) for v, name in zip(values, FEATURES, strict=True)]


def labelled_spans(spark: SparkSession, n: int = 4000) -> DataFrame:
    """(match, before, label): made-up personal data and look-alikes, drawn by rule from the row number."""
    draw = lambda salt, k: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(k)).cast("int")
    digits = lambda salt, k: F.lpad(draw(salt, 10**k).cast("string"), k, "0")
    hexes = F.sha2(F.col("id").cast("string"), 256)
    pick = lambda salt, words: F.element_at(F.array(*map(F.lit, words)), draw(salt, len(words)) + 1)
    plain = pick("plain", ["", "and the ", "seen in ", "he said ", "with "])
    secret = pick("secret", ["token = \"", "api_key: ", "password=", "secret: '", "access key "])
    contact = pick("contact", ["phone ", "tel. ", "call ", "fax: ", "SSN ", "mobile no. "])
    account = pick("account", ["IBAN ", "account: ", "", "pay to "])
    other = pick("other", ["order ", "invoice no ", "ISBN ", "ticket ", "on ", "since ", "id "])
    commit = pick("commit", ["commit ", "sha256 ", "version ", ""])
    join = F.concat
    forms = [
        (secret, F.substring(hexes, 1, 40), 1),
        (secret, join(F.substring(hexes, 1, 12), F.upper(F.substring(hexes, 20, 16))), 1),
        (contact, join(F.lit("("), digits("a", 3), F.lit(") "), digits("b", 3), F.lit("-"), digits("c", 4)), 1),
        (contact, join(digits("a", 3), F.lit("-"), digits("b", 2), F.lit("-"), digits("c", 4)), 1),
        (account, join(F.lit("DE"), digits("a", 2), F.lit(" "), digits("b", 4), F.lit(" "), digits("c", 4), F.lit(" "), digits("d", 4), F.lit(" "), digits("e", 4), F.lit(" "), digits("f", 2)), 1),
        (commit, F.substring(hexes, 1, 40), 0),
        (plain, join(F.substring(hexes, 1, 4), F.lit("-some-long-page-name-"), digits("a", 2)), 0),
        (other, join(F.lit("20"), digits("a", 2), F.lit("-"), digits("b", 2), F.lit("-"), digits("c", 2)), 0),
        (other, join(digits("a", 8), digits("b", 4)), 0),
        (plain, join(digits("a", 8), digits("b", 8)), 0),
        (plain, join(digits("a", 3), F.lit(" "), digits("b", 3), F.lit(" "), digits("c", 3)), 0),
        (plain, join(F.lit("19"), digits("a", 2), F.lit("-19"), digits("b", 2)), 0),
    ]
    rows = F.array(*(F.struct(m.alias("match"), b.alias("before"), F.lit(label).alias("label")) for b, m, label in forms))
    return spark.range(n, numPartitions=1).select("id", F.inline(F.array(F.element_at(rows, F.pmod(F.col("id"), F.lit(len(forms))).cast("int") + 1))))


def _tree(lines: list[str]) -> Callable[[Callable[[str], Column]], Column]:
    """A regression tree, as its debug string lists it, as a function of the features' columns."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        value = float(line.removeprefix("Predict:"))
        return lambda _: F.lit(value)
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines)
    lines.pop(0)  # the matching Else
    high = _tree(lines)
    return lambda x: F.when(x(FEATURES[int(feature)]) <= float(bound), low(x)).otherwise(high(x))


def fit_span_scorer(examples: DataFrame, precision: float = 0.99) -> tuple[Callable[[Callable[[str], Column]], Column], float]:
    """Score as a function of the features' columns, and the lowest threshold that holds ``precision`` on held-out examples.

    ``examples`` has match, before and label; a fifth of its rows is held out.
    """
    rows = examples.select("id", F.col("label").cast("double").alias("label"), *_features(F.col("match"), F.col("before")))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(rows.where(~held_out))
    trees = [(weight, _tree(tree.toDebugString.strip().splitlines()[1:])) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
    score = lambda x: reduce(lambda total, tree: total + tree[0] * tree[1](x), trees, F.lit(0.0))
    tested = rows.where(held_out).select("label", score(F.col).alias("score")).groupBy("score").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    good = n = 0
    threshold = float("inf")
    for row in tested.orderBy(F.desc("score")).collect():  # at most one row for each held-out example
        good, n = good + row["good"], n + row["n"]
        if good >= precision * n:
            threshold = row["score"]
    return score, threshold


def _within(a: Column, b: Column) -> Column:
    return (b["start"] <= a["start"]) & (a["end"] <= b["end"])


def find_personal_data(docs: DataFrame, text_col: str = "text", precision: float = 0.99) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of (kind, start, end) in code points, end exclusive.

    ``base_spans`` are the valid matches of the fixed patterns, by kind in the
    order of PATTERNS, then by start; those of different kinds may overlap.
    ``spans`` adds cards and phones that stand beside other numbers, then what
    the trees find; a span is left out only if an earlier one holds all of it,
    so spans may overlap.
    A null or empty text has no spans.  Names that are taken get underscores
    appended.
    """
    score, threshold = fit_span_scorer(labelled_spans(docs.sparkSession), precision)
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string,before:string>>")
    has = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    digit = text.rlike("[0-9]")
    base, more, row, both = (free_name(docs, f"{x} found") for x in ("base", "more", "digits", "all"))
    found = docs.withColumn(row, digit)
    base_spans = [F.when(has.get(kind, F.col(row)), _valid(text, kind, pattern)).otherwise(none) for kind, pattern in PATTERNS.items()]
    found = found.withColumn(base, F.concat(*base_spans))

    def good(x: Column) -> Column:
        features = F.struct(*_features(x["match"], x["before"]))
        return F.transform(F.array(features), lambda f: score(lambda name: f[name]) >= threshold)[0]

    def add(kept: Column, x: Column) -> Column:
        return F.when(F.exists(kept, lambda k: _within(x, k)), kept).otherwise(F.concat(kept, F.array(x)))

    new = lambda spans: F.filter(spans, lambda x: ~F.exists(F.col(base), lambda b: _within(x, b)))
    single = F.concat(*(F.when(has.get(kind, F.lit(True)), _valid(text, kind, pattern, 1)).otherwise(none) for kind, pattern in SINGLE))
    proposed = F.concat(*(_spans(text, kind, pattern) for kind, pattern in GENERATORS))
    found = found.withColumn(more, F.when(F.col(row), F.aggregate(F.concat(new(single), F.filter(new(proposed), good)), none, add)).otherwise(none))
    bare = lambda spans: F.transform(spans, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return found.withColumns({free_name(docs, "base_spans"): bare(F.col(base)), free_name(docs, "spans"): bare(F.concat(base, more))}).drop(row, base, more)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the one that starts first names the whole."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, x: Column) -> Column:
        before = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        more = F.when(x["start"] >= done["at"], F.array(before, F.concat(F.lit("["), x["kind"], F.lit("]")))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["parts"], more).alias("parts"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, add, rest)).otherwise(text)
