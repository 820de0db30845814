"""Hand-worked vectors and laws for the column functions."""

import unicodedata
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from veilframe.functions.fold import fold_ascii, fold_text
from veilframe.functions.hashing import keyed_hash
from veilframe.functions.iban import fake_iban_from_hash, iban_is_valid, normalize_iban
from veilframe.functions.salary import parse_amount, salary_band
from veilframe.operators.fakes import email_from_name


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_keyed_hash_vectors(spark):
    got = one_col(spark, [0, 1, 2], lambda c: keyed_hash("42", "first", c), "bigint")
    assert got == [631185937795781268, 804380183747631325, 143256719995025450]


def test_keyed_hash_null_key_stays_null(spark):
    assert one_col(spark, [None], lambda c: keyed_hash("42", "first", c), "bigint") == [None]


SALARY_VECTORS = [
    ("45000 USD", Decimal("45000.00"), "< 50k"),
    ("85000", Decimal("85000.00"), "50k - 100k"),
    ("125.000 €", Decimal("125000.00"), "100k - 150k"),
    ("160k", Decimal("160000.00"), "150k+"),
    ("49999.99", Decimal("49999.99"), "< 50k"),
    ("50k", Decimal("50000.00"), "50k - 100k"),
    ("100k", Decimal("100000.00"), "100k - 150k"),
    ("150k", Decimal("150000.00"), "150k+"),
    ("85.5k", Decimal("85500.00"), "50k - 100k"),
    ("85,5K", Decimal("85500.00"), "50k - 100k"),
    ("1.234,56 €", Decimal("1234.56"), "< 50k"),
    ("$1,234.56", Decimal("1234.56"), "< 50k"),
    ("$85,000.00", Decimal("85000.00"), "50k - 100k"),
    ("CHF 120'000", Decimal("120000.00"), "100k - 150k"),
    ("120 000", Decimal("120000.00"), "100k - 150k"),
    ("120 000", Decimal("120000.00"), "100k - 150k"),
    ("1.250.000", Decimal("1250000.00"), "150k+"),
    ("1.250k", Decimal("1250000.00"), "150k+"),
    ("1.250", Decimal("1250.00"), "< 50k"),
    ("85.000,50 €", Decimal("85000.50"), "50k - 100k"),
    (" 85k ", Decimal("85000.00"), "50k - 100k"),
    (None, None, None),
    ("", None, None),
    ("n/a", None, None),
    ("-5", None, None),
    ("50-60k", None, None),
    ("1.5M", None, None),
    ("45000 DKK", None, None),
    ("9" * 30, None, None),
    ("k", None, None),
    ("auf Anfrage", None, None),
    ("ca. 70k", None, None),
    ("99999999999999999", None, None),
    ("9999999999999999", Decimal("9999999999999999.00"), "150k+"),
    ("99999999999999.99k", None, None),
    ("999999999999999", Decimal("999999999999999.00"), "150k+"),
]


def test_salary_vectors(spark):
    texts = [t for t, _, _ in SALARY_VECTORS]
    amounts = one_col(spark, texts, parse_amount)
    bands = one_col(spark, texts, lambda c: salary_band(parse_amount(c)))
    for (text, amount, band), got_a, got_b in zip(SALARY_VECTORS, amounts, bands):
        assert got_a == amount, text
        assert got_b == band, text


def test_fold_vectors(spark):
    names = ["Jörg Bäcker", "Ute Weiß-Krüger", "Dr. Lena Vogt B.Sc.", "Łukasz Øberg", "Ærø Þór", None,
             "Zoë̈ é", "日本 Ab"]
    got = one_col(spark, names, fold_ascii)
    assert got == ["Jorg Backer", "Ute Weiss-Kruger", "Dr. Lena Vogt B.Sc.", "Lukasz Oberg", "AEro Thor", None,
                   "Zoe e", " Ab"]


def test_email_from_fake_name(spark):
    got = one_col(spark, ["Jorg Backer", "Ute Weiss-Kruger", "Dr. Lena Vogt B.Sc."], email_from_name)
    assert got == ["jorg.backer@example.com", "ute.weiss-kruger@example.com", "dr..lena.vogt.b.sc.@example.com"]


text_strategy = st.text(
    alphabet=st.characters(min_codepoint=1, max_codepoint=0x2FFF, exclude_categories=("Cs",)), max_size=40
)


@settings(max_examples=30, deadline=None)
@given(st.lists(text_strategy, min_size=1, max_size=20))
def test_fold_matches_python_and_laws(spark, texts):
    got = one_col(spark, texts, fold_ascii)
    nfd = one_col(spark, [unicodedata.normalize("NFD", t) for t in texts], fold_ascii)
    again = one_col(spark, got, fold_ascii)
    for t, g, d, a in zip(texts, got, nfd, again):
        assert g == fold_text(t)
        assert g.isascii()
        assert d == g
        assert a == g


def test_iban_check_digits(spark):
    # German account digits 370400440532013000 have check digits 89.
    got = one_col(spark, [370400440532013000], fake_iban_from_hash, "bigint")
    assert got == ["DE89370400440532013000"]


def test_iban_validation(spark):
    values = ["DE89 3704 0044 0532 0130 00", "de89370400440532013000", "DE88370400440532013000", "",
              "GB82WEST12345698765432", "DE8937040044053201300X", "D"]
    norm = one_col(spark, values, normalize_iban)
    assert norm[0] == "DE89370400440532013000" and norm[1] == "DE89370400440532013000"
    valid = one_col(spark, values, lambda c: iban_is_valid(normalize_iban(c)))
    assert valid == [True, True, False, False, True, False, False]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**60 - 1), min_size=1, max_size=30))
def test_fake_ibans_always_pass_mod97(spark, hashes):
    ibans = one_col(spark, hashes, fake_iban_from_hash, "bigint")
    for iban in ibans:
        assert len(iban) == 22
        rearranged = iban[4:] + iban[:4]
        digits = "".join(str(int(ch, 36)) for ch in rearranged)
        assert int(digits) % 97 == 1
    assert one_col(spark, ibans, lambda c: iban_is_valid(c)) == [True] * len(ibans)


def _python_amount(text):
    """Independent reading of the salary rule, with Decimal arithmetic."""
    import re
    from decimal import Decimal as D

    if text is None:
        return None
    s = re.sub(r"eur|usd|chf|€|\$", "", text.lower())
    s = re.sub(r"[\s\xa0'’]", "", s)
    m = re.fullmatch(r"([0-9]{1,3}(?:[.,][0-9]{3})+|[0-9]+)(?:[.,]([0-9]{1,2}))?(k?)", s, flags=re.ASCII)
    if not m:
        return None
    v = D(re.sub(r"[.,]", "", m.group(1)) + "." + (m.group(2) or "0")) * (1000 if m.group(3) else 1)
    return v.quantize(D("0.01")) if abs(v) < D(10) ** 16 else None


salary_text = st.text(alphabet="0123456789.,k K€$ '", max_size=14) | st.sampled_from(
    ["85 USD", "eur 1.000", "CHF 12'500,5", "1,2", "1.23", "1.234.567,89"]
)


@settings(max_examples=40, deadline=None)
@given(st.lists(salary_text, min_size=1, max_size=25))
def test_salary_parser_matches_python(spark, texts):
    got = one_col(spark, texts, parse_amount)
    assert got == [_python_amount(t) for t in texts]
