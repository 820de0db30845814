"""Deltas of the masked table against two full merges; copies that cannot be linked."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from veilframe.plans import deliveries
from veilframe.plans.context import masking_context
from veilframe.sources import published
from veilframe.sources.tables import read_table


def test_next_delivery_counts_from_the_last(spark, sf0001, scratch):
    folder, target = f"{scratch}/tables", f"{scratch}/delta"
    for name in ("mask_rules", "fake_vocab", "users_raw"):
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    changes = read_table(spark, sf0001, "user_changes")
    changes.write.parquet(f"{folder}/user_changes.parquet")
    with pytest.raises(ValueError):
        deliveries.deliver_masked_delta_job(spark, folder, target)
    assert deliveries.deliver_masked_delta_job(spark, folder, target, datetime(2026, 1, 1)) > 0
    assert deliveries.deliver_masked_delta_job(spark, folder, target) == 0
    # One user is deleted after the first delivery; an old edit that arrives late changes nothing.
    last = changes.agg(F.max("ingested_at")).first()[0] + timedelta(days=1)
    user = changes.groupBy("user_id").agg(F.max_by("op", F.struct("changed_at", "change_id")).alias("op")).where("op = 'U'").first().user_id
    row = changes.where(F.col("user_id") == user).limit(1)
    late = row.withColumns({"change_id": F.lit(10**9).cast("long"), "changed_at": F.lit(datetime(2001, 1, 1)).cast("timestamp_ntz")})
    gone = row.withColumns({"change_id": F.lit(10**9 + 1).cast("long"), "op": F.lit("D"), "changed_at": F.lit(last).cast("timestamp_ntz")})
    arrived = F.lit(last).cast("timestamp_ntz")
    late.withColumn("ingested_at", arrived).select(changes.columns).write.mode("append").parquet(f"{folder}/user_changes.parquet")
    assert deliveries.deliver_masked_delta_job(spark, folder, target) == 0
    gone.withColumn("ingested_at", arrived + F.expr("interval 1 day")).select(changes.columns).write.mode("append").parquet(f"{folder}/user_changes.parquet")
    assert deliveries.deliver_masked_delta_job(spark, folder, target) == 1
    assert published.read_published(spark, target).first()[:3] == (user, "delete", None)


def test_changes_are_numbered_in_order(spark, sf0001):
    numbers = defaultdict(list)
    for r in deliveries.numbered_changes(read_table(spark, sf0001, "user_changes")).collect():
        numbers[r.user_id].append((r.changed_at, r.change_id, r.seq))
    assert all([n for *_, n in sorted(rows)] == list(range(1, len(rows) + 1)) for rows in numbers.values())
    assert sum(map(len, numbers.values())) == read_table(spark, sf0001, "user_changes").select("change_id").distinct().count()


def test_environments_have_ids_and_dates_of_their_own(spark, sf0001):
    rows = deliveries.release_masked_environments(spark, sf0001).collect()
    users, changes = read_table(spark, sf0001, "users_raw"), read_table(spark, sf0001, "user_changes")
    known = {r.id for r in users.select("id").union(changes.select("user_id")).distinct().collect()}
    size = users.count() + changes.select("change_id").distinct().count()
    created = {r.id: r.created_at.date() for r in users.collect()}
    seed, names = masking_context(spark, sf0001).seed, {}
    for env in deliveries.ENVIRONMENTS:
        own = [r for r in rows if r.environment == env]
        assert len(own) == size == len({(r.dataset, r.id, r.seq) for r in own})
        assert {r.id for r in own} == set(range(1, len(known) + 1))
        ranks = spark.createDataFrame([(i,) for i in known], "id long").select("id", deliveries.keyed_hash(f"{seed}-{env}", "key", F.col("id")).alias("h"))
        old = {n: r.id for n, r in enumerate(sorted(ranks.collect(), key=lambda r: (r.h, r.id)), 1)}
        for r in own:
            if r.dataset == "users_raw":
                assert 1 <= (created[old[r.id]] - r.day).days <= 365
        names[env] = {old[r.id]: r.full_name for r in own if r.dataset == "users_raw" and r.full_name}
    same = sum(names["dev"][i] == names["test"][i] for i in names["dev"])
    assert same < len(names["dev"]) / 20


def test_environments_are_masked_after_their_rows_are_in_order(spark, sf0001, scratch, monkeypatch):
    plans, publish = [], deliveries.published.publish

    def noted(df, target):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return publish(df, target)

    monkeypatch.setattr(deliveries.published, "publish", noted)
    deliveries.release_environments_job(spark, sf0001, {"dev": f"{scratch}/dev"})
    # The plan lists what is done last first: below each repartitioning nothing is hashed any more.
    first, *below = plans[0].split("RepartitionByExpression")
    assert "sha2(" in first and len(below) == 2
    assert "sha2(" not in below[-1]
