"""Applying masking rules to a DataFrame as one projection.

``mask_frame`` validates the rules against the frame, resolves the fake
words every rule needs, and builds a single ``select``.  Every mapping reads
the original row: a fake e-mail is built from the fake-name expression,
never from the masked ``full_name`` column, and a null source always gives a
null target.  The plan is a narrow projection over the scan: no shuffle, no
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.salary import parse_amount, salary_band
from veilframe.operators.fakes import (
    FakeSpec,
    address_picks,
    email_from_name,
    fake_address,
    fake_iban,
    fake_name,
    fake_phone,
    name_picks,
)
from veilframe.operators.rules import Rule, check_rules
from veilframe.operators.vocab import FakeVocabulary, Pick, with_picks


def _picks_for(rule: Rule) -> list[Pick]:
    if rule.method in ("fake_name", "fake_email"):
        return list(name_picks(rule.spec).values())
    if rule.method == "fake_address":
        return list(address_picks(rule.spec).values())
    return []


def _null_if(source: Column, value: Column) -> Column:
    return F.when(source.isNull(), F.lit(None).cast("string")).otherwise(value)


def rule_expression(rule: Rule, key: Column, locale_col: Column | None = None) -> Column:
    src = F.col(rule.source)
    if rule.method == "fake_name":
        return _null_if(src, fake_name(rule.spec, key))
    if rule.method == "fake_email":
        return _null_if(src, email_from_name(fake_name(rule.spec, key)))
    if rule.method == "salary_bucket":
        return salary_band(parse_amount(src))
    if rule.method == "fake_address":
        return _null_if(src, fake_address(rule.spec, key, locale_col))
    if rule.method == "fake_iban":
        return _null_if(src, fake_iban(rule.spec, key))
    if rule.method == "fake_phone":
        return _null_if(src, fake_phone(rule.spec, key))
    raise ValueError(f"unknown method {rule.method!r}")


def mask_frame(
    df: DataFrame,
    rules: list[Rule],
    vocab: FakeVocabulary,
    key: str = "id",
    keep_source: bool = False,
) -> DataFrame:
    """Mask ``df`` by ``rules`` keyed by column ``key``.

    In-place rules (target == source) replace their column.  A rule writing
    a new column puts it where its source was and drops the source (unless it
    is masked in place as well), or, with ``keep_source``, keeps the source
    and appends the new column last.
    """
    check_rules(rules, df.columns)
    key_col = F.col(key)
    picks = [p for r in rules for p in _picks_for(r)]
    with_words = with_picks(df, vocab, picks, key_col)
    in_place = {r.source: r for r in rules if r.target == r.source}
    moved = [r for r in rules if r.target != r.source]
    out: list[Column] = []
    for c in df.columns:
        new = [r for r in moved if r.source == c and not keep_source]
        if c in in_place:
            out.append(rule_expression(in_place[c], key_col).alias(c))
        elif not new:
            out.append(F.col(c))
        out += [rule_expression(r, key_col).alias(r.target) for r in new]
    if keep_source:
        out += [rule_expression(r, key_col).alias(r.target) for r in moved]
    return with_words.select(*out)


def default_rules(seed: str, locale: str = "de_DE", ascii: bool = True) -> list[Rule]:
    """The three shipped mappings: name, e-mail, salary band."""
    spec = FakeSpec(seed, locale, ascii)
    return [
        Rule(1, "users", "full_name", "full_name", "fake_name", spec.seed, locale, ascii),
        Rule(2, "users", "email", "email", "fake_email", spec.seed, locale, ascii),
        Rule(3, "users", "salary", "salary_status", "salary_bucket", spec.seed, locale, ascii),
    ]
