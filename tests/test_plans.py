"""Physical plans keep the properties the jobs rely on at scale."""

import time

from flocklens.plans import feed as fj
from flocklens.plans import text as tj
from flocklens.sources.tables import stored


def executed_plan(df) -> str:
    """The plan Spark ran (the final adaptive plan, without the initial one)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_global_top_k_merges_per_task_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in executed_plan(fj.top_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in executed_plan(tj.build_vocabulary(spark, sf001))


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in executed_plan(tj.community_hashtags(spark, sf001))


def test_running_count_scans_statuses_once(spark, sf001):
    plan = executed_plan(fj.running_count(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_ingest_reads_only_tested_fields(spark, sf001):
    df = fj.ingest_filter_counts(spark, sf001)
    plan = executed_plan(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("entities", "created_at", "status_id", "screen_name"):
        assert unused not in scan


def test_stop_words_are_a_hash_set(spark, sf001):
    plan = executed_plan(tj.status_tokens(spark, sf001))
    assert "INSET" in plan


def test_written_steps_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {str(b) for b in disk.getAllBlocks().mkString(" ").split() if b.startswith("shuffle_")}
    before = shuffled()
    steps = [stored(spark.range(1000).repartition(4, "id"), "plans-step") for _ in range(3)]
    deadline = time.monotonic() + 10  # Spark deletes them in the background
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert [s.count() for s in steps] == [1000] * 3
