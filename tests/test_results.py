"""Reports and loads compared with plain Python over the same tables."""

from collections import Counter, defaultdict

import pytest

from veilframe.operators.rules import DATASET_COLUMNS, KNOWN_METHODS
from veilframe.plans import files, masking, profiles
from veilframe.sources import published
from veilframe.sources.tables import read_table


def test_columns_that_no_rule_masks(spark, sf001):
    masked = defaultdict(set)
    for rule in read_table(spark, sf001, "mask_rules").where("enabled").collect():
        if rule.dataset in DATASET_COLUMNS:
            masked[rule.dataset] |= {rule.source} if rule.method in KNOWN_METHODS else set()
    want = {(d, c) for d, sources in masked.items() for c in DATASET_COLUMNS[d] if c != "id" and c not in sources}
    got = [tuple(r) for r in profiles.unmasked_columns_report(spark, sf001).collect()]
    assert sorted(got) == sorted(want) and ("users_raw", "country") in want


@pytest.mark.parametrize("k", [1, 5, 100])
def test_small_groups_are_at_risk(spark, sf001, k):
    bands = {r.id: r.salary_status for r in masking.salary_bands(spark, sf001).collect()}
    country = lambda r: r.country and r.country.strip().upper()
    users = read_table(spark, sf001, "users_raw").collect()
    sizes = Counter((country(r), bands[r.id], r.created_at.year) for r in users)
    got = [tuple(r) for r in profiles.quasi_identifier_risk(spark, sf001, k).collect()]
    assert sorted(got, key=repr) == sorted(((*group, n, n < k) for group, n in sizes.items()), key=repr)


def test_workbook_rows_are_masked_in_place(spark, sf001):
    rows = {(r.path, r.row_number): r for r in files.ingest_workbooks(spark, sf001).where("id is not null").collect()}
    masked = {(r.path, r.row_number): r for r in files.mask_workbooks(spark, sf001).collect()}
    assert rows.keys() == masked.keys() and rows
    names = defaultdict(set)
    for at, row in rows.items():
        fake = masked[at]
        assert (fake.id, fake.salary) == (row.id, row.salary)
        for column in ("full_name", "email"):
            assert (fake[column] is None) == (row[column] is None) and (row[column] is None or fake[column] != row[column])
        names[row.id] |= {fake.full_name} - {None}
    assert all(len(fakes) <= 1 for fakes in names.values())
