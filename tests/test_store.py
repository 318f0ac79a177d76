"""Job folders, table versions and the size-checked broadcast."""

from __future__ import annotations

from headway.operators.sizing import broadcast_if_small
from headway.sources.store import complete_versions, job_dir, latest, new_version, publish


def test_job_folder_is_stable_per_input(spark):
    assert job_dir(spark, "trend", "a") == job_dir(spark, "trend", "a")
    assert job_dir(spark, "trend", "a") != job_dir(spark, "trend", "b")
    assert job_dir(spark, "trend", "a") != job_dir(spark, "bundle", "a")


def test_versions_sort_by_tag_and_time():
    assert new_version("000000000002") > new_version("000000000001")
    assert new_version() < new_version()


def test_latest_reads_the_newest_complete_version(spark, scratch):
    target = f"{scratch}/table"
    publish(spark.range(3), target)
    publish(spark.range(5), target)
    assert len(complete_versions(spark, target)) == 2
    assert latest(spark, target).count() == 5


def _join_plan(spark, side):
    big = spark.range(100).withColumnRenamed("id", "k")
    return big.join(side, "k")._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_row_bound(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _join_plan(spark, broadcast_if_small(small, max_rows=10))
        assert "BroadcastHashJoin" not in _join_plan(spark, broadcast_if_small(small, max_rows=9))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
