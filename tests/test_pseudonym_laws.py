"""Laws of the cross-table pseudonym queries at sf0.001."""

import os

import pytest

from veilframe.functions.hashing import keyed_hash
from veilframe.plans import identity
from veilframe.sources import published
from veilframe.sources.tables import read_table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_one_fake_per_identity_group(spark, folder):
    rows = identity.propagate_identity_pseudonyms(spark, folder).collect()
    by_group = {}
    for r in rows:
        if r.full_name is not None:
            by_group.setdefault(r.group_id, set()).add(r.full_name)
    assert all(len(names) == 1 for names in by_group.values())
    assert len(rows) == read_table(spark, folder, "users_raw").count()
