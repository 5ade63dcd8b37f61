"""Physical plans: no pairing of every row with every row, no Python in the operator jobs, pruned
scans and a single shuffle of the event feed in the indicator job."""

from __future__ import annotations

import re

import pytest

from riskscope.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    jobs.kri_monthly_frame, jobs.open_snapshot, jobs.open_items, jobs.risk_score_frame, jobs.risk_drilldown,
    jobs.backlog_rollforward, jobs.exceptions_frame, jobs.dq_summary_frame, jobs.top_root_causes,
    jobs.volume_quality_report, jobs.slice_conformance_report,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_nested_loop_or_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_indicator_job_shuffles_the_feed_once_and_prunes_its_columns(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_of(jobs.kri_monthly_frame(spark, small_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "risk_events" in line]
    assert len(scans) == 1
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scans[0]).group(1)
    assert "root_cause" not in read_schema and "client_segment" not in read_schema
    feed_shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(event_id" in line]
    assert len(feed_shuffles) == 1


def test_dq_summary_scans_the_feed_once(spark, small_dir):
    plan = plan_of(jobs.dq_summary_frame(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_whole_events_are_dealt_to_tasks_before_they_are_sorted(spark, small_dir):
    plan = plan_of(jobs.events_clean(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(") == 2
    assert "Sort" not in plan[plan.rindex("Exchange "):]
