"""Masking queries over the user table and the shared tables.

All of them are narrow projections over one scan: the fake words are plan
literals, every fake is a function of the key, so rows never move between
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.fold import fold_ascii
from veilframe.functions.hashing import keyed_hash
from veilframe.functions.salary import parse_amount, salary_band
from veilframe.functions.text import trim_space
from veilframe.operators.fakes import (
    FakeSpec,
    GENERATE_NAME_TAGS,
    email_from_name,
    fake_name,
    name_picks,
    pseudo_id,
)
from veilframe.operators.mapping import default_rules, mask_frame
from veilframe.operators.vocab import FakeVocabulary, with_picks
from veilframe.plans.context import masking_context
from veilframe.sources.tables import read_table

SHARED_SEED = "42"


def users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users_raw")


def _mask_one(spark, folder, method, source, columns):
    ctx = masking_context(spark, folder)
    rule = ctx.rule(method, source)
    return mask_frame(users(spark, folder).select(*columns), [rule], ctx.vocab)


def mask_names(spark: SparkSession, folder: str) -> DataFrame:
    """id, full_name: repeatable localized fake name per id."""
    return _mask_one(spark, folder, "fake_name", "full_name", ["id", "full_name"])


def mask_emails(spark: SparkSession, folder: str) -> DataFrame:
    """id, email: address built from the row's fake name."""
    return _mask_one(spark, folder, "fake_email", "email", ["id", "email"])


def mask_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """id, street_address: fake one-line address in the locale's order."""
    return _mask_one(spark, folder, "fake_address", "street_address", ["id", "street_address"])


def mask_ibans(spark: SparkSession, folder: str) -> DataFrame:
    """id, iban: fake German IBAN with valid check digits."""
    return _mask_one(spark, folder, "fake_iban", "iban", ["id", "iban"])


def fold_names_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """id, full_name_ascii: names transliterated to plain ASCII."""
    return users(spark, folder).select("id", fold_ascii(F.col("full_name")).alias("full_name_ascii"))


def parse_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """id, salary, amount: free-text salaries read as exact decimals."""
    return users(spark, folder).select("id", "salary", parse_amount(F.col("salary")).alias("amount"))


def salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """id, salary_status: the salary's band, null when unreadable."""
    return users(spark, folder).select("id", salary_band(parse_amount(F.col("salary"))).alias("salary_status"))


def country_locale(country) -> F.Column:
    """en_US for country 'US' (any case, outer spaces ignored), else de_DE."""
    return F.when(F.upper(trim_space(country)) == "US", F.lit("en_US")).otherwise(F.lit("de_DE"))


def mask_names_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """id, locale, full_name: fake name in the style of the user's country."""
    ctx = masking_context(spark, folder)
    rule = ctx.rule("fake_name", "full_name")
    spec = FakeSpec(rule.seed, None, rule.ascii)
    df = users(spark, folder).select("id", "full_name", country_locale(F.col("country")).alias("locale"))
    df = with_picks(df, ctx.vocab, list(name_picks(spec).values()), F.col("id"), F.col("locale"))
    name = F.when(F.col("full_name").isNull(), F.lit(None).cast("string")).otherwise(fake_name(spec, F.col("id")))
    return df.select("id", "locale", name.alias("full_name"))


def pseudonym_keys(spark: SparkSession, folder: str) -> DataFrame:
    """id, pseudo_id: keyed hash of the id under the secret seed."""
    ctx = masking_context(spark, folder)
    return users(spark, folder).select("id", pseudo_id(ctx.seed, F.col("id")).alias("pseudo_id"))


def mask_keep_source(spark: SparkSession, folder: str) -> DataFrame:
    """users_raw masked in place, raw salary kept, salary_status appended."""
    ctx = masking_context(spark, folder)
    return mask_frame(users(spark, folder), ctx.rules, ctx.vocab, keep_source=True)


def masked_users(spark: SparkSession, folder: str) -> DataFrame:
    """users_raw masked by its rules, salary replaced by its band (no load time)."""
    ctx = masking_context(spark, folder)
    return mask_frame(users(spark, folder), ctx.rules, ctx.vocab)


def customer_users_view(customer: DataFrame) -> DataFrame:
    """The users view of the customer table: id, email and a salary text.

    Salaries cycle through four written forms of k = 30 + (key * 37) mod 171.
    """
    key = F.col("c_custkey")
    k = (F.lit(30) + F.pmod(key * 37, F.lit(171))).cast("string")
    form = F.pmod(key, F.lit(4))
    salary = (
        F.when(form == 0, F.concat(k, F.lit(".000 €")))
        .when(form == 1, F.concat(k, F.lit("000")))
        .when(form == 2, F.concat(k, F.lit("k")))
        .otherwise(F.concat(k, F.lit("000 USD")))
    )
    email = F.concat(F.lit("user"), key.cast("string"), F.lit("@corp.test"))
    return customer.select(key.alias("id"), email.alias("email"), salary.alias("salary"))


def _shared_fake_name(df: DataFrame, vocab: FakeVocabulary, key, seed=SHARED_SEED):
    spec = FakeSpec(seed, "de_DE", True)
    return with_picks(df, vocab, list(name_picks(spec).values()), key), fake_name(spec, key)


def mask_customer_view(spark: SparkSession, folder: str, seed: str = SHARED_SEED) -> DataFrame:
    """id, full_name, email, salary_status of the masked customer users view."""
    vocab = FakeVocabulary(read_table(spark, folder, "fake_vocab"))
    view = customer_users_view(read_table(spark, folder, "customer"))
    rules = [r for r in default_rules(seed) if r.method != "fake_name"]
    df, name = _shared_fake_name(view, vocab, F.col("id"), seed)
    masked = mask_frame(df, rules, vocab)
    return masked.select("id", name.alias("full_name"), "email", "salary_status")


def pseudonymize_order_customers(spark: SparkSession, folder: str, seed: str = SHARED_SEED) -> DataFrame:
    """Each order with its customer's fake name and its total price banded."""
    vocab = FakeVocabulary(read_table(spark, folder, "fake_vocab"))
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    df, name = _shared_fake_name(orders, vocab, F.col("o_custkey"), seed)
    return df.select(
        "o_orderkey",
        "o_custkey",
        name.alias("customer_name"),
        "o_totalprice",
        salary_band(F.col("o_totalprice")).alias("price_band"),
    )


def mask_event_users(spark: SparkSession, folder: str, seed: str = SHARED_SEED) -> DataFrame:
    """Every event with the repeatable fake name of its user."""
    vocab = FakeVocabulary(read_table(spark, folder, "fake_vocab"))
    events = read_table(spark, folder, "events").select("event_id", "ts", "user_id", "event_type")
    df, name = _shared_fake_name(events, vocab, F.col("user_id"), seed)
    return df.select("event_id", "ts", "user_id", "event_type", name.alias("user_name"))


def fold_documents_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text_ascii, changed: whole document texts folded to ASCII."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    folded = fold_ascii(F.col("text"))
    return docs.select("doc_id", folded.alias("text_ascii"), (folded != F.col("text")).alias("changed"))


def sample_filter(seed: str, rate: int, key="id"):
    """Repeatable sample: h('sample') mod 10000 < rate (rate in 0..10000)."""
    if not 0 <= rate <= 10_000:
        raise ValueError("rate must be within 0..10000")
    return F.pmod(keyed_hash(seed, "sample", F.col(key)), F.lit(10_000)) < F.lit(rate)


def sample_masked_users(spark: SparkSession, folder: str, rate: int = 100) -> DataFrame:
    """Masked users whose keyed hash falls in the sample; the filter runs before masking."""
    ctx = masking_context(spark, folder)
    sampled = users(spark, folder).where(sample_filter(ctx.seed, rate))
    return mask_frame(sampled, ctx.rules, ctx.vocab)


def fake_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Fake names given to more than one id: full_name, ids, min_id."""
    names = mask_names(spark, folder).where(F.col("full_name").isNotNull())
    return (
        names.groupBy("full_name")
        .agg(F.count_distinct("id").alias("ids"), F.min("id").alias("min_id"))
        .where(F.col("ids") > 1)
    )


LEAK_COLUMNS = ("full_name", "email", "street_address", "iban")


def masked_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    """(id, column_name) where a masked value still equals the original.

    Masking is a projection of the same row, so original and masked values
    are compared side by side without a join.
    """
    ctx = masking_context(spark, folder)
    raw = users(spark, folder)
    renamed = raw.select(*[F.col(c).alias(f"__orig_{c}") if c in LEAK_COLUMNS else F.col(c) for c in raw.columns])
    renamed = renamed.withColumns({c: F.col(f"__orig_{c}") for c in LEAK_COLUMNS})
    masked = mask_frame(renamed, ctx.rules, ctx.vocab)
    leaks = F.array(
        *[
            F.when(F.col(c).isNotNull() & (F.col(c) == F.col(f"__orig_{c}")), F.lit(c))
            for c in LEAK_COLUMNS
        ]
    )
    return masked.select("id", F.explode(F.array_compact(leaks)).alias("column_name"))


def generate_users(vocab: FakeVocabulary, ids: DataFrame, seed: str) -> DataFrame:
    """Synthetic raw users for the ids of ``ids`` (column ``id``).

    German fake names with their own hash tags (never folded), e-mails
    built from them, and salaries of 30k to 200k.
    """
    spec = FakeSpec(seed, "de_DE", False)
    key = F.col("id")
    df = with_picks(ids, vocab, list(name_picks(spec, GENERATE_NAME_TAGS).values()), key)
    name = fake_name(spec, key, GENERATE_NAME_TAGS)
    salary = F.concat((F.lit(30) + F.pmod(keyed_hash(seed, "gen_salary", key), F.lit(171))).cast("string"), F.lit("k"))
    return df.select("id", name.alias("full_name"), email_from_name(name).alias("email"), salary.alias("salary"))


def generate_synthetic_users(spark: SparkSession, folder: str, n: int | None = None, seed: str | None = None) -> DataFrame:
    """n synthetic raw users (ids 1..n); by default as many as users_raw holds."""
    ctx = masking_context(spark, folder)
    if n is None:
        n = users(spark, folder).count()
    if n < 0:
        raise ValueError("n must be >= 0")
    return generate_users(ctx.vocab, spark.range(1, n + 1), seed or ctx.seed)
