"""Physical plans: masking stays one JVM projection; per-user work aggregates before shuffling."""

import os

from veilframe.operators.mapping import mask_frame
from veilframe.operators.rules import load_rules
from veilframe.operators.vocab import FakeVocabulary
from veilframe.plans import changes
from veilframe.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_masking_projection_has_no_shuffle_and_no_python(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    users = read_table(spark, folder, "users_raw").repartition(spark.sparkContext.defaultParallelism)
    masked = mask_frame(users, load_rules(read_table(spark, folder, "mask_rules"), "users_raw"),
                        FakeVocabulary(read_table(spark, folder, "fake_vocab")))
    masked.collect()
    plan = _plan(masked).split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1  # only the repartition made above
    assert "Python" not in plan and "Join" not in plan
    assert "isFinalPlan=true" in plan and "*(" in plan  # whole-stage code generation


def test_per_user_counts_aggregate_before_the_shuffle(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(changes.changes_per_user_top(spark, folder))
    assert "partial_count(1)" in plan
    plan = _plan(changes.current_users_from_changes(spark, folder))
    assert "partial_max(struct" in plan
