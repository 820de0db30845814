"""Laws of the masking projection on rows built by the test."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from veilframe.operators.mapping import mask_frame
from veilframe.operators.rules import RuleError, load_rules
from veilframe.operators.vocab import FakeVocabulary
from veilframe.sources.tables import read_table

# People, addresses and IBANs below are made up for the test.
USERS = [
    (1, "Jörg Bäcker", "jb@example.test", "85k", "Hauptstr. 1, 12345 Ort", "DE89 3704 0044 0532 0130 00", "DE"),
    (2, None, None, None, None, None, None),
    (3, "", " ", "", "", "", " us"),
    (4, "ANNA LEE", "anna@example.test", "$85,000.00", "1 Main St, Town, NY 10001", None, "US"),
    (5, "Zoë", "z@example.test", "n/a", "line\nbreak", "at61 1904 3002 3457 3201", "at"),
]
SCHEMA = "id bigint, full_name string, email string, salary string, street_address string, iban string, country string"


@pytest.fixture(scope="module")
def setup(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rules = load_rules(read_table(spark, folder, "mask_rules"), "users_raw")
    vocab_df = read_table(spark, folder, "fake_vocab")
    return rules, FakeVocabulary(vocab_df), FakeVocabulary(vocab_df, max_inline_words=0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partitioning_and_vocabulary_path_do_not_matter(spark, setup):
    rules, inline, joined = setup
    users = spark.createDataFrame(USERS, SCHEMA)
    base = _rows(mask_frame(users, rules, inline))
    assert _rows(mask_frame(users.repartition(4), rules, inline)) == base
    assert _rows(mask_frame(users.repartition(3), rules, joined)) == base


def test_original_values_never_matter(spark, setup):
    rules, vocab, _ = setup
    users = spark.createDataFrame(USERS, SCHEMA)
    edited = users.select(
        "id",
        *[F.when(F.col(c).isNotNull(), F.concat(F.col(c), F.lit("-edited"))).alias(c)
          for c in ("full_name", "email", "street_address", "iban")],
        "salary", "country",
    )
    cols = ["id", "full_name", "email", "street_address", "iban"]
    assert _rows(mask_frame(users, rules, vocab).select(*cols)) == _rows(mask_frame(edited, rules, vocab).select(*cols))


def test_nulls_stay_null_and_blanks_are_masked(spark, setup):
    rules, vocab, _ = setup
    out = {r.id: r for r in mask_frame(spark.createDataFrame(USERS, SCHEMA), rules, vocab).collect()}
    assert out[2].full_name is None and out[2].email is None and out[2].iban is None and out[2].salary_status is None
    assert out[3].full_name and out[3].email.endswith("@example.com") and out[3].iban.startswith("DE")
    assert out[1].salary_status == "50k - 100k" and out[5].salary_status is None
    for r in out.values():
        for v in (r.full_name, r.email, r.street_address):
            assert v is None or v.isascii()
    assert list(mask_frame(spark.createDataFrame(USERS, SCHEMA), rules, vocab).columns) == [
        "id", "full_name", "email", "salary_status", "street_address", "iban", "country"]


def test_bad_rules_stop_before_reading(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with pytest.raises(RuleError):
        load_rules(read_table(spark, folder, "mask_rules"), "partner_export")


def test_new_seed_changes_fakes(spark, setup):
    rules, vocab, _ = setup
    other = [r.__class__(**{**r.__dict__, "seed": r.seed + "-other"}) for r in rules]
    users = spark.createDataFrame(USERS, SCHEMA)
    a = {r.id: r.full_name for r in mask_frame(users, rules, vocab).collect()}
    b = {r.id: r.full_name for r in mask_frame(users, other, vocab).collect()}
    assert sum(a[k] != b[k] for k in a if a[k] is not None) >= 3


def test_per_row_locale_join_path_equals_inline(spark, setup):
    from veilframe.operators.fakes import FakeSpec, address_picks, fake_address, fake_name, name_picks
    from veilframe.operators.vocab import with_picks
    from veilframe.plans.masking import country_locale

    rules, inline, joined = setup
    seed = rules[0].seed
    spec = FakeSpec(seed, None, True)
    users = spark.createDataFrame(USERS, SCHEMA).withColumn("locale", country_locale(F.col("country")))
    picks = list(name_picks(spec).values()) + list(address_picks(spec).values())

    def run(vocab):
        df = with_picks(users, vocab, picks, F.col("id"), F.col("locale"))
        return _rows(df.select("id", "locale", fake_name(spec, F.col("id")).alias("n"),
                               fake_address(spec, F.col("id"), F.col("locale")).alias("a")))

    got = run(inline)
    assert got == run(joined)
    us = [r for r in got if r[1] == "en_US"]
    assert us and all(r[3].split(", ")[-1].split(" ")[-1].isdigit() for r in us)


def test_tables_are_spread_when_the_session_says_so(spark, sf0001):
    from veilframe.sources.tables import READ_PARTITIONS, read_table

    plain = read_table(spark, sf0001, "users_raw")
    spark.conf.set(READ_PARTITIONS, "7")
    try:
        spread = read_table(spark, sf0001, "users_raw")
    finally:
        spark.conf.unset(READ_PARTITIONS)
    assert spread.rdd.getNumPartitions() == 7
    assert sorted(spread.collect()) == sorted(plain.collect())


# Generated rows are invented text, not real people.
_text = st.one_of(st.none(), st.text(max_size=30))
_users = st.lists(st.tuples(_text, _text, _text, _text, _text, _text), min_size=1, max_size=20)


@settings(max_examples=15, deadline=None)
@given(_users)
def test_masking_laws_on_generated_rows(spark, setup, rows):
    rules, vocab, _ = setup
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    out = mask_frame(spark.createDataFrame(data, SCHEMA), rules, vocab).collect()
    assert sorted(r.id for r in out) == list(range(1, len(rows) + 1))
    src = {d[0]: d for d in data}
    for r in out:
        s = src[r.id]
        assert (r.full_name is None) == (s[1] is None)
        assert (r.email is None) == (s[2] is None)
        assert (r.iban is None) == (s[5] is None)
        if r.email is not None:
            assert r.email.isascii() and re.fullmatch(r"[a-z0-9.\-]+@example\.com", r.email)
        if r.full_name is not None:
            assert r.full_name.isascii()
        if r.iban is not None:
            digits = "".join(str(int(c, 36)) for c in r.iban[4:] + r.iban[:4])
            assert len(r.iban) == 22 and int(digits) % 97 == 1


def test_rule_checks_agree_between_driver_and_spark(spark):
    from veilframe.operators.rules import rule_problems, rule_row_problems

    for name in ("sf0.001", "odd"):
        rules = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], name), "mask_rules")
        rows = rules.where(F.col("enabled")).collect()
        assert sorted(rule_row_problems(rows)) == sorted((r.rule_id, r.problem) for r in rule_problems(rules).collect())
