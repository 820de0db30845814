"""Releases in groups of at least k, against a plain walk over all rows, and the partner's rules."""

import random
from collections import Counter

from veilframe.operators.anonymity import release_levels, released
from veilframe.plans import partner, release
from veilframe.sources import published
from veilframe.sources.tables import read_table

ATTRIBUTES = ["band", "country", "year"]


def _expected(rows, k):
    left, out = list(rows), []
    for level in range(3):
        shown = lambda r: (*r[1 : 4 - level], *[None] * level)
        sizes = Counter(map(shown, left))
        out += [(r[0], *shown(r), level) for r in left if sizes[shown(r)] >= k]
        left = [r for r in left if sizes[shown(r)] < k]
    return sorted(out, key=repr), len(left)


def test_levels_equal_a_walk_over_all_rows(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "a", "b", None]), draw.choice(["DE", "US", "", None, *map(str, range(30))]), draw.choice([2020, 2021, None])) for i in range(400)]
    rows += [(1000 + i, "a", "DE", 2020) for i in range(300)] + [(2000, "alone", "DE", 2020)]
    df = spark.createDataFrame(rows, "id long, band string, country string, year int")
    for k in (1, 5, 60):
        levels = release_levels(df, ATTRIBUTES, k)
        want, withheld = _expected(rows, k)
        assert sorted(map(tuple, released(df, levels, ATTRIBUTES).collect()), key=repr) == want
        assert sum(r.n for r in levels.where("level = -1").collect()) == withheld
    assert release_levels(df.limit(0), ATTRIBUTES, 5).count() == 0


def test_released_and_withheld_users_are_all_users(spark, sf001, scratch):
    withheld = release.publish_k_anonymous_job(spark, sf001, f"{scratch}/users", k=40)
    users = published.read_published(spark, f"{scratch}/users")
    assert withheld + users.count() == read_table(spark, sf001, "users_raw").count()
    assert min(r["count"] for r in users.groupBy("country", "salary_status", "created_year", "level").count().collect()) >= 40


def test_partner_rules_are_mended(spark, sf0001, scratch):
    changes = {r.rule_id: r.change.split(":")[0] for r in partner.mask_partner_export_job(spark, sf0001, f"{scratch}/people").collect()}
    assert changes == {21: "dropped", 22: "mended", 23: "dropped"}
    masked = {r.id: r for r in published.read_published(spark, f"{scratch}/people").collect()}
    people = read_table(spark, sf0001, "partner_export").collect()
    assert len(people) == len(masked)
    for person in people:
        fake = masked[person.id]
        assert (fake.phone is None) == (person.phone is None) and (fake.full_name is None) == (person.full_name is None)
        assert fake.phone is None or (fake.phone[:5] == "+1555" and len(fake.phone) == 12)
