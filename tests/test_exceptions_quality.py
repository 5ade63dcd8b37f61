"""Exceptions, data-quality checks and operational reports against reference SQL, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskscope.plans import duckdb_sql as sql
from riskscope.plans import jobs
from tests.support import assert_matches_sql, duck_rows

CASES = [
    ("exceptions_as_of", jobs.exceptions_frame, sql.EXCEPTIONS_AS_OF),
    ("over_sla_items", jobs.over_sla_items, sql.OVER_SLA_ITEMS),
    ("high_severity_open_items", jobs.high_severity_open_items, sql.HIGH_SEVERITY_OPEN_ITEMS),
    ("overdue_task_items", jobs.overdue_task_items, sql.OVERDUE_TASK_ITEMS),
    ("missing_field_items", jobs.missing_field_items, sql.MISSING_FIELD_ITEMS),
    ("high_amount_items", jobs.high_amount_items, sql.HIGH_AMOUNT_ITEMS),
    ("exception_summary", jobs.exception_summary, sql.EXCEPTION_SUMMARY),
    ("open_backlog_ageing", jobs.open_backlog_ageing, sql.OPEN_BACKLOG_AGEING),
    ("dq_summary", jobs.dq_summary_frame, sql.DQ_SUMMARY),
    ("dq_issues_long", jobs.dq_issues_frame, sql.DQ_ISSUES_LONG),
    ("dq_missing_location", jobs.dq_missing_location, sql.DQ_MISSING_LOCATION),
    ("dq_missing_product", jobs.dq_missing_product, sql.DQ_MISSING_PRODUCT),
    ("dq_future_event_date", jobs.dq_future_event_date, sql.DQ_FUTURE_EVENT_DATE),
    ("dq_negative_amount", jobs.dq_negative_amount, sql.DQ_NEGATIVE_AMOUNT),
    ("dq_missing_mandatory_fields", jobs.dq_missing_mandatory_fields, sql.DQ_MISSING_MANDATORY_FIELDS),
    ("dq_raw_vs_clean", jobs.dq_raw_vs_clean, sql.DQ_RAW_VS_CLEAN),
    ("event_key_violations", jobs.event_key_violations, sql.EVENT_KEY_VIOLATIONS),
    ("location_region_lookup", jobs.location_region_lookup, sql.LOCATION_REGION_LOOKUP),
    ("volume_quality_report", jobs.volume_quality_report, sql.VOLUME_QUALITY_REPORT),
    ("slice_conformance_report", jobs.slice_conformance_report, sql.SLICE_CONFORMANCE_REPORT),
    ("late_arrival_report", jobs.late_arrival_report, sql.LATE_ARRIVAL_REPORT),
    ("repeat_event_rate", jobs.repeat_event_rate, sql.REPEAT_EVENT_RATE),
    ("loss_amount_by_region_quarter", jobs.loss_amount_by_region_quarter, sql.LOSS_AMOUNT_BY_REGION_QUARTER),
    ("backlog_rollforward", jobs.backlog_rollforward, sql.BACKLOG_ROLLFORWARD),
    ("sla_breach_rate_by_team", jobs.sla_breach_rate_by_team, sql.SLA_BREACH_RATE_BY_TEAM),
    ("closure_time_percentiles", jobs.closure_time_percentiles, sql.CLOSURE_TIME_PERCENTILES),
    ("top_root_causes", jobs.top_root_causes, sql.TOP_ROOT_CAUSES),
    ("calendar_build", jobs.calendar_build, sql.CALENDAR_BUILD),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, odd_dir, name, job, reference):
    assert_matches_sql(job(spark, odd_dir), odd_dir, reference)


def test_dq_summary_is_ordered_by_count(spark, odd_dir):
    counts = [r["cnt"] for r in jobs.dq_summary_frame(spark, odd_dir).collect()]
    assert len(counts) == 5
    assert counts == sorted(counts, reverse=True)


def test_issue_rows_match_summary_counts(spark, odd_dir):
    per_issue = {r["issue"]: r["count"] for r in jobs.dq_issues_frame(spark, odd_dir).groupBy("issue").count().collect()}
    summary = {r["issue"]: r["cnt"] for r in jobs.dq_summary_frame(spark, odd_dir).collect() if r["cnt"] > 0}
    assert per_issue == summary


def test_rollforward_chains_month_to_month(spark, odd_dir):
    rows = jobs.backlog_rollforward(spark, odd_dir).collect()
    by_slice = {}
    for r in rows:
        assert r["closing"] == r["opening"] + r["opened"] - r["closed"]
        key = (r["region"], r["booking_location"], r["team"], r["product"])
        by_slice.setdefault(key, []).append(r)
    for series in by_slice.values():
        series.sort(key=lambda r: r["year_month"])
        for prev, cur in zip(series, series[1:]):
            assert cur["opening"] == prev["closing"]


def test_approximate_closure_percentiles_within_rank_error(spark, odd_dir):
    approx = {(r["event_type"], r["quarter"]): r for r in jobs.closure_time_percentiles_approx(spark, odd_dir).collect()}
    days = {}
    for r in jobs.events_clean(spark, odd_dir).where(F.col("close_date").isNotNull()).select(
        "event_type", "event_date", F.datediff("close_date", "event_date").alias("d")
    ).collect():
        q = f"{r['event_date'].year}Q{(r['event_date'].month - 1) // 3 + 1}"
        days.setdefault((r["event_type"], q), []).append(r["d"])
    assert set(approx) == set(days)
    for key, values in days.items():
        values.sort()
        n = len(values)
        assert approx[key]["closed_events"] == n
        for name, q in (("p50_days", 0.5), ("p90_days", 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == approx[key][name]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (key, name)


def test_distinct_event_estimate_within_five_percent(spark, odd_dir):
    got = {r["year_month"]: r for r in jobs.distinct_events_monthly_approx(spark, odd_dir).collect()}
    _, exact = duck_rows(odd_dir, """
        SELECT CAST(date_trunc('month', ingested_at) AS DATE), COUNT(*), COUNT(DISTINCT event_id)
        FROM risk_events GROUP BY 1""")
    assert len(got) == len(exact)
    for month, rows, distinct in exact:
        assert got[month]["feed_rows"] == rows
        assert abs(got[month]["approx_events"] - distinct) <= 0.05 * distinct
