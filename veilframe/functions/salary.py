"""Reading free-text salaries and generalizing them to bands.

The parser lower-cases the text, removes currency words and signs, white
space and apostrophes, and then requires the rest to match in full::

    ^(\\d{1,3}(?:[.,]\\d{3})+|\\d+)(?:[.,](\\d{1,2}))?(k?)$

A separator before exactly three digits groups thousands, a final one or two
digits after a separator are the fraction, and ``k`` multiplies by 1,000.
Anything else, and any amount beyond ``decimal(18,2)``, gives null.  Only
built-in expressions are used, so parsing stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency words and signs that are removed before matching.
CURRENCY_PATTERN = "eur|usd|chf|€|\\$"
# White space of every kind (Unicode included), and apostrophes.
SPACE_PATTERN = (
    "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029"
    "\\u202f\\u205f\\u3000'\\u2019]"
)
AMOUNT_PATTERN = "^([0-9]{1,3}(?:[.,][0-9]{3})+|[0-9]+)(?:[.,]([0-9]{1,2}))?(k?)$"

# Band edges (each edge belongs to the higher band) and labels, lowest first.
BAND_EDGES = (50_000, 100_000, 150_000)
BAND_LABELS = ("< 50k", "50k - 100k", "100k - 150k", "150k+")

AMOUNT_TYPE = "decimal(18,2)"
_AMOUNT_LIMIT = 10**16


def clean_salary_text(col: Column) -> Column:
    s = F.lower(col)
    s = F.regexp_replace(s, CURRENCY_PATTERN, "")
    return F.regexp_replace(s, SPACE_PATTERN, "")


def parse_amount(col: Column) -> Column:
    """Exact amount of a free-text salary as ``decimal(18,2)``, or null."""
    s = clean_salary_text(col)
    matched = s.rlike(AMOUNT_PATTERN)
    whole = F.regexp_replace(F.regexp_extract(s, AMOUNT_PATTERN, 1), "[.,]", "")
    frac = F.regexp_extract(s, AMOUNT_PATTERN, 2)
    kilo = F.regexp_extract(s, AMOUNT_PATTERN, 3) == F.lit("k")
    number = F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    value = number.try_cast("decimal(38,2)")
    scaled = F.when(kilo, F.try_multiply(value, F.lit(1000))).otherwise(value)
    ok = matched & scaled.isNotNull() & (F.abs(scaled) < F.lit(_AMOUNT_LIMIT))
    return F.when(ok, scaled.cast(AMOUNT_TYPE)).otherwise(F.lit(None).cast(AMOUNT_TYPE))


def salary_band(amount: Column, edges=BAND_EDGES, labels=BAND_LABELS) -> Column:
    """Band label of an amount; null amount gives null, never a band."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    out = F.when(amount.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        out = out.when(amount < F.lit(edge), F.lit(label))
    return out.otherwise(F.lit(labels[-1]))
