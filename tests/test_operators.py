"""Dense serials, heavy hitters and identity groups against brute force."""

import random
from collections import Counter

from veilframe.operators.changes import heavy_users
from veilframe.operators.components import connected_components
from veilframe.operators.identity import identity_groups
from veilframe.operators.serial import with_serial


def test_serial_is_dense_ordered_and_partition_independent(spark):
    rnd = random.Random(7)
    rows = [(f"p{rnd.randint(0, 40):03d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "path string, position int").dropDuplicates()
    expected = {k: i + 1 for i, k in enumerate(sorted(set(rows)))}
    for parts in (1, 3, 8):
        got = {(r.path, r.position): r.serial for r in with_serial(df.repartition(parts), ["path", "position"], partitions=parts).collect()}
        assert got == expected


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    # One hot key with a third of the rows, a few warm keys, a long tail.
    keys = [42] * 20000 + [7] * 900 + [8] * 400 + [9] * 200 + [rnd.randint(1000, 60000) for _ in range(38500)]
    rnd.shuffle(keys)
    n = len(keys)
    df = spark.createDataFrame([(k,) for k in keys], "user_id bigint").repartition(6)
    got = {r.user_id: r.changes_est for r in heavy_users(df, 0.01).collect()}
    exact = Counter(keys)
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def _union_find(edges, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for x in nodes:
        comp.setdefault(find(x), []).append(x)
    return {x: (min(v), len(v)) for v in comp.values() for x in v}


def test_identity_groups_brute_force(spark):
    # Invented people: a chain linked alternately by e-mail and IBAN, a hot
    # placeholder address that must not link, case and space variants, and
    # a decomposed umlaut that equals its composed form under NFC.
    users = [
        (1, "A@x.test", "DE11 1111"), (2, " a@x.test", None), (3, "b@x.test", "de111111"),
        (4, "b@x.test", None), (5, "noreply@placeholder.test", None), (6, "noreply@placeholder.test", None),
        (7, "mü@x.test", None), (8, "mü@x.test", None), (9, "", ""), (10, None, "  "),
    ]
    users += [(100 + i, "noreply@placeholder.test", f"AT{i:04d}") for i in range(200)]
    changes = [(20, "I", "c@x.test", None), (21, "U", "C@X.TEST", "XX99"), (22, "D", None, None),
               (23, "U", None, "xx 99"), (4, "U", None, "YY1"), (24, "I", None, "yy1")]
    u = spark.createDataFrame(users, "id bigint, email string, iban string")
    c = spark.createDataFrame(changes, "user_id bigint, op string, email string, iban string")
    got = {r.id: (r.group_id, r.group_size) for r in identity_groups(u, c).collect()}
    nodes = {x[0] for x in users} | {x[0] for x in changes}
    edges = [(1, 2), (1, 3), (3, 4), (7, 8), (20, 21), (21, 23), (4, 24)]
    assert got == _union_find(edges, nodes)


def test_components_of_a_long_descending_chain_and_a_hub(spark):
    chain = [1, *range(1000, 1, -1)]
    links = list(zip(chain, chain[1:], strict=False)) + [(5000, n) for n in range(5001, 5400)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 1 for n in range(2, 1001)} | {n: 5000 for n in range(5001, 5400)}
