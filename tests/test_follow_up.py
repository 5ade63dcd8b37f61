"""Tracing indicators to events, exception trends, surges, the effect of new limits and work lists."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskscope.operators import follow_up, indicators
from riskscope.plans import duckdb_sql as sql
from riskscope.plans import jobs
from riskscope.schemas import GRAIN
from riskscope.session import dataset_dir
from riskscope.sources.tables import Tables
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def stored_kris(spark, odd_dir):
    jobs.kri_monthly(spark, odd_dir)
    return {"kri_monthly": f"{dataset_dir(spark, odd_dir)}/kri_monthly"}


@pytest.mark.parametrize("job, reference", [
    (jobs.kri_drill_through, sql.KRI_DRILL_THROUGH), (jobs.exception_ageing_trend, sql.EXCEPTION_AGEING_TREND), (jobs.event_surges, sql.EVENT_SURGES),
])
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_matches_reference_sql(spark, request, folder, job, reference):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, reference)


def test_listed_events_add_up_to_the_indicators(spark, odd_dir):
    """Contributions over the denominator, or their mean, give every value with a positive denominator."""
    t = Tables(spark, odd_dir)
    listed = {}
    for r in jobs.kri_drill_through(spark, odd_dir).groupBy(*GRAIN, "kri_id").agg(F.sum("contribution"), F.avg("contribution")).collect():
        listed[tuple(r[:6])] = r[6:]
    measures = indicators.kri_measures(t.risk_events, t.volume_daily, t.calendar_days)
    values = indicators.kri_monthly(t.risk_events, t.volume_daily, t.calendar_days)
    values = {tuple(r[c] for c in GRAIN): r for r in values.collect()}
    for r in measures.collect():
        grain = tuple(r[c] for c in GRAIN)
        for kri in indicators.KRIS:
            total, mean = listed.get((*grain, kri.kri_id), (0, 0.0))
            if kri.denominator is None:
                assert values[grain][kri.column] == pytest.approx(mean)
            elif (r[kri.denominator] or 0) > 0:
                assert values[grain][kri.column] == pytest.approx(total / r[kri.denominator] * kri.scale)


def test_surges_by_hand(spark):
    """One event a day for 28 days: 4 the day after are too few, 5 are a surge; a type that is new needs 5 as well."""
    day = dt.date(2025, 3, 1)
    rows = [(day + dt.timedelta(n), "Zurich", "Incident") for n in range(28)]
    rows += [(day + dt.timedelta(28), "Zurich", "Incident")] * 5 + [(day + dt.timedelta(28), "Zurich", None)] * 5
    rows += [(day + dt.timedelta(28), "Geneva", "Incident")] * 4 + [(day + dt.timedelta(27), "Geneva", "Complaint")] * 9
    found = follow_up.event_surges(spark.createDataFrame(rows, "event_date date, booking_location string, event_type string"))
    assert {(r.event_date.day, r.booking_location, r.event_type, r.events, r.usual_events) for r in found.collect()} == {(29, "Zurich", "Incident", 5, 1.0), (29, "Zurich", None, 5, 0.0)}


def test_new_limits_by_hand(spark):
    """Values 1 to 4 of one indicator: new limits are 2.5 and 3.55, so 3 turns from Green to Amber and 4 to Red."""
    month = [dt.date(2025, n, 1) for n in (1, 2, 3, 4, 5)]
    long = spark.createDataFrame([(m, None, "Zurich", "Ops", "Cash", "KRI_01", v) for m, v in zip(month, (1.0, 2.0, 3.0, 4.0, None))], "year_month date, region string, booking_location string, team string, product string, kri_id string, kri_value double")
    limits = "kri_id string, greenmax double, ambermax double, weight decimal(9,6), direction string"
    for weight in (1, 7):
        thresholds = spark.createDataFrame([("KRI_01", 10.0, 20.0, weight, "Higher is worse")], limits.replace("decimal(9,6)", "int")).withColumn("weight", F.col("weight").cast("decimal(9,6)"))
        found = {r.year_month.month: tuple(r[5:]) for r in follow_up.recalibration_impact(long, thresholds).collect()}
        assert found == {1: (0.0, 0.0, 0.0, 0, 0), 2: (0.0, 0.0, 0.0, 0, 0), 3: (0.0, 50.0, 50.0, 0, 1), 4: (0.0, 100.0, 100.0, 0, 1), 5: (None, None, None, 0, 0)}


def test_old_scores_are_the_reported_ones(spark, odd_dir):
    impact = jobs.recalibration_impact(spark, odd_dir)
    scores = jobs.risk_score_frame(spark, odd_dir).where("year_month between '2025-01-01' and '2025-12-01'").select(*GRAIN, F.col("risk_score").alias("old_score"))
    assert_same_rows(impact.select(scores.columns), scores.columns, [tuple(r) for r in scores.collect()])


def test_every_item_reaches_its_owner(spark, odd_dir, stored_kris):
    stored = jobs.owner_worklist(spark, odd_dir)
    assert_matches_sql(stored, odd_dir, sql.OWNER_WORKLIST, more=stored_kris)
    alone = spark.read.parquet(f"{dataset_dir(spark, odd_dir)}/owner_worklist/assigned_to=nobody")
    assert alone.count() == stored.where("owner is null").count() > 0


def test_empty_feed(spark, odd_dir):
    t = Tables(spark, odd_dir)
    nothing = t.risk_events.where("false")
    assert follow_up.kri_drill_through(nothing, t.volume_daily, t.calendar_days).count() == 0
    assert follow_up.exception_ageing_trend(nothing, t.calendar_days).count() == 0
    assert follow_up.event_surges(nothing).count() == 0
    assert follow_up.exception_ageing_trend(t.risk_events, t.calendar_days.where("false")).count() == 0
