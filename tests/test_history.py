"""Value periods against a plain version, and the laws of the masked history."""

import os
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from veilframe.operators.history import value_periods
from veilframe.plans import history


def _plain(states):
    found = []
    for user, rows in groupby(sorted(states, key=lambda r: (r[0], r[1] or datetime.min)), key=lambda r: r[0]):
        kept = []
        for _, at, value, gone in rows:
            value = None if gone else (value,)
            if not kept or kept[-1][1] != value:
                kept.append((at, value))
        ends = [at for at, _ in kept[1:]] + [None]
        found += [(user, at, end, value[0]) for (at, value), end in zip(kept, ends, strict=True) if value]
    return sorted(found, key=repr)


@pytest.mark.parametrize("day_rows", [10, 100_000])
def test_periods_of_a_hot_user(spark, day_rows):
    draw, states = random.Random(2), {}
    for _ in range(900):
        user = draw.choice([42, 42, *range(20)])
        at = draw.choice([None, *[datetime(2025, 1, 1) + timedelta(hours=draw.randint(0, 400))] * 9])
        states[user, at] = (user, at, draw.choice(["a", "a", "b", None]), at is not None and draw.random() < 0.2)
    df = spark.createDataFrame(list(states.values()), "id long, changed_at timestamp_ntz, value string, gone boolean")
    assert sorted(map(tuple, value_periods(df, ["value"], F.col("gone"), day_rows).collect()), key=repr) == _plain(states.values())
