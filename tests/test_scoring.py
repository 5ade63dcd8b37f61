"""Grading, scores and the analysis views against reference SQL, plus their laws."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from riskscope.plans import duckdb_sql as sql
from riskscope.plans import jobs
from tests.support import assert_matches_sql

CASES = [
    ("kri_long", jobs.kri_long, sql.KRI_LONG),
    ("kri_traffic_light", jobs.kri_traffic_light, sql.KRI_TRAFFIC_LIGHT),
    ("kri_scorecard", jobs.kri_scorecard_frame, sql.KRI_SCORECARD),
    ("weighted_contribution", jobs.weighted_contribution, sql.WEIGHTED_CONTRIBUTION),
    ("risk_score_monthly", jobs.risk_score_frame, sql.RISK_SCORE_MONTHLY),
    ("risk_trend", jobs.risk_trend, sql.RISK_TREND),
    ("kri_mom_change", jobs.kri_mom_change, sql.KRI_MOM_CHANGE),
    ("risk_drilldown", jobs.risk_drilldown, sql.RISK_DRILLDOWN),
    ("top_drivers", jobs.top_drivers, sql.TOP_DRIVERS),
    ("colour_distribution", jobs.colour_distribution, sql.COLOUR_DISTRIBUTION),
    ("top_risk_slices", jobs.top_risk_slices, sql.TOP_RISK_SLICES),
    ("red_kri_streaks", jobs.red_kri_streaks, sql.RED_KRI_STREAKS),
    ("calibrate_thresholds", jobs.calibrate_thresholds, sql.CALIBRATE_THRESHOLDS),
    ("threshold_recalibration", jobs.threshold_recalibration, sql.THRESHOLD_RECALIBRATION),
    ("kri_red_transitions", jobs.kri_red_transitions, sql.KRI_RED_TRANSITIONS),
    ("volume_coverage_gaps", jobs.volume_coverage_gaps, sql.VOLUME_COVERAGE_GAPS),
]


@pytest.fixture(scope="module")
def stored_kris(spark, odd_dir):
    """The monthly KRI table, whose values have tests of their own; the reference SQL starts from it."""
    path = tempfile.mkdtemp(prefix="riskscope-kris-") + "/kri_monthly"
    jobs.kri_monthly_frame(spark, odd_dir).write.parquet(path)
    return {"kri_monthly": path}


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, odd_dir, stored_kris, name, job, reference):
    assert_matches_sql(job(spark, odd_dir), odd_dir, reference, more=stored_kris)


def test_scores_lie_between_0_and_100(spark, small_dir):
    scores = jobs.risk_score_frame(spark, small_dir)
    bad = scores.where((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).count()
    assert bad == 0
    assert scores.where(F.col("risk_score").isNotNull()).count() > 0


def test_drivers_with_all_kris_sum_to_the_score(spark, small_dir):
    drivers = jobs.top_drivers(spark, small_dir, k=13)
    grain = ["year_month", "region", "booking_location", "team", "product"]
    summed = drivers.groupBy(*grain).agg(F.sum("score_points").alias("s"))
    scores = jobs.risk_score_frame(spark, small_dir).where(F.col("risk_score") > 0)
    joined = scores.join(summed, grain, "left").collect()
    assert joined
    for row in joined:
        assert row["s"] == pytest.approx(row["risk_score"], rel=1e-9)


def test_approximate_limits_are_within_rank_error(spark, odd_dir):
    approx = {r["kri_id"]: r for r in jobs.calibrate_thresholds_approx(spark, odd_dir).collect()}
    values = {}
    for r in jobs.kri_long(spark, odd_dir).where(F.col("kri_value").isNotNull()).collect():
        values.setdefault(r["kri_id"], []).append(r["kri_value"])
    assert set(approx) == set(values)
    for kri_id, vals in values.items():
        vals.sort()
        n = len(vals)
        for name, q in (("greenmax", 0.5), ("ambermax", 0.85)):
            est = approx[kri_id][name]
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (kri_id, name, est)
        assert approx[kri_id]["greenmax"] <= approx[kri_id]["ambermax"]
