"""Repeatable fakes: names, e-mails, addresses, IBANs and pseudonymous keys.

Each fake is assembled from hash-picked words and digits of the row key, so
it never depends on the original value.  Builders come in pairs: ``*_picks``
lists the words a fake needs (resolved by ``vocab.with_picks``) and the
assembler turns those pick columns into the final string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.functions.hashing import keyed_hash
from veilframe.functions.iban import fake_iban_from_hash
from veilframe.operators.vocab import Pick

EMAIL_DOMAIN = "@example.com"

# Hash tags of the name parts, for masking and for generating raw users.
MASK_NAME_TAGS = {"shape": "shape", "first": "first", "last": "last",
                  "last2": "last2", "title": "title", "degree": "degree"}
GENERATE_NAME_TAGS = {k: "gen_" + v for k, v in MASK_NAME_TAGS.items()}

# Name shape by h(shape) mod 8: 0-3 plain, 4 double surname, 5 title,
# 6 degree, 7 title and degree.
NAME_SHAPES = 8


@dataclass(frozen=True)
class FakeSpec:
    """Seed, locale and folding of one masking rule."""

    seed: str
    locale: str | None = "de_DE"  # None: per-row locale column
    ascii: bool = True


def name_picks(spec: FakeSpec, tags=MASK_NAME_TAGS) -> dict[str, Pick]:
    return {
        part: Pick(kind, tags[part], spec.seed, spec.locale, spec.ascii)
        for part, kind in (("first", "first_name"), ("last", "last_name"),
                           ("last2", "last_name"), ("title", "title"), ("degree", "degree"))
    }


def fake_name(spec: FakeSpec, key: Column, tags=MASK_NAME_TAGS) -> Column:
    """Assemble the fake full name from pick columns already on the frame."""
    p = {part: F.col(pick.column_name) for part, pick in name_picks(spec, tags).items()}
    shape = F.pmod(keyed_hash(spec.seed, tags["shape"], key), F.lit(NAME_SHAPES))
    first_last = F.concat(p["first"], F.lit(" "), p["last"])
    return (
        F.when(shape <= 3, first_last)
        .when(shape == 4, F.concat(first_last, F.lit("-"), p["last2"]))
        .when(shape == 5, F.concat(p["title"], F.lit(" "), first_last))
        .when(shape == 6, F.concat(first_last, F.lit(" "), p["degree"]))
        .otherwise(F.concat(p["title"], F.lit(" "), first_last, F.lit(" "), p["degree"]))
    )


def email_from_name(name: Column) -> Column:
    """Lower-cased name, spaces turned into dots, at the example domain.

    Dots and hyphens of titles and degrees stay, so doubled dots occur.
    """
    return F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), F.lit(EMAIL_DOMAIN))


def address_picks(spec: FakeSpec) -> dict[str, Pick]:
    picks = {
        "street": Pick("street", "street", spec.seed, spec.locale, spec.ascii),
        "city": Pick("city", "city", spec.seed, spec.locale, spec.ascii),
    }
    if spec.locale in (None, "en_US"):
        picks["region"] = Pick("region", "region", spec.seed, "en_US" if spec.locale else None, spec.ascii)
    return picks


def fake_address(spec: FakeSpec, key: Column, locale_col: Column | None = None) -> Column:
    """One-line address: 'S N, Z C' (de_DE) or 'N S, C, R Z' (en_US)."""
    p = {part: F.col(pick.column_name) for part, pick in address_picks(spec).items()}
    house = (F.pmod(keyed_hash(spec.seed, "house", key), F.lit(200)) + 1).cast("string")
    postcode = F.lpad(F.pmod(keyed_hash(spec.seed, "postcode", key), F.lit(100000)).cast("string"), 5, "0")
    german = F.concat(p["street"], F.lit(" "), house, F.lit(", "), postcode, F.lit(" "), p["city"])
    if spec.locale == "de_DE":
        return german
    us = F.concat(house, F.lit(" "), p["street"], F.lit(", "), p["city"], F.lit(", "),
                  p["region"], F.lit(" "), postcode)
    if spec.locale == "en_US":
        return us
    return F.when(locale_col == "en_US", us).otherwise(german)


def fake_iban(spec: FakeSpec, key: Column) -> Column:
    """German IBAN with valid check digits from h('iban')."""
    return fake_iban_from_hash(keyed_hash(spec.seed, "iban", key))


def fake_phone(spec: FakeSpec, key: Column) -> Column:
    """US phone number +1555 and seven digits from h('phone')."""
    digits = F.pmod(keyed_hash(spec.seed, "phone", key), F.lit(10_000_000)).cast("string")
    return F.concat(F.lit("+1555"), F.lpad(digits, 7, "0"))


def pseudo_id(seed: str, key: Column) -> Column:
    """Pseudonymous join key h('pid') of the key, 0 <= value < 2**60."""
    return keyed_hash(seed, "pid", key)
