"""Change history, restated indicators and repaired feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskscope.operators import conformance, events, history, indicators, quality
from riskscope.plans import duckdb_sql as sql
from riskscope.plans import jobs
from riskscope.schemas import EVENT_COLUMNS, GRAIN, RISK_EVENTS
from riskscope.sources.tables import Tables
from tests.support import assert_matches_sql, assert_same_rows


def feed(spark, rows):
    """A feed of made-up rows; columns that a row doesn't name are NULL."""
    given = ["event_id", "ingested_at", "status", "root_cause", "booking_location", "region", "team", "product", "event_type", "event_date", "close_date"]
    df = spark.createDataFrame([(*row, *[None] * (len(given) - len(row))) for row in rows], ", ".join(f"{c} string" for c in given))
    return df.select(*((F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in RISK_EVENTS))


def test_versions_open_on_real_changes_only(spark):
    """By hand: copies, unchanged re-deliveries, NULL against empty text, a return to an earlier state, changes within a day."""
    rows = [
        ("a", "2025-01-01 10:00", "Open"), ("a", "2025-01-01 10:00", "Open"), ("a", "2025-01-01 12:00", "Open"), ("a", "2025-01-03 09:00", "Open"),
        ("a", "2025-01-03 10:00", "Closed"), ("a", "2025-01-03 11:00", "Open"), ("a", "2025-01-09 11:00", "Open"), ("a", "2025-02-01 00:00", "Closed"),
        ("b", "2025-01-02 10:00", "Open", None), ("b", "2025-01-04 10:00", "Open", ""), ("b", "2025-01-05 10:00", "Open", ""), ("c", "2025-01-02 10:00", None),
    ]
    found = {(r.event_id, r.version): (str(r.valid_from)[5:16], r.valid_to and str(r.valid_to)[5:16], r.is_current, r.status, r.root_cause) for r in history.event_history(feed(spark, rows)).collect()}
    assert found == {
        ("a", 1): ("01-01 10:00", "01-03 10:00", False, "Open", None), ("a", 2): ("01-03 10:00", "01-03 11:00", False, "Closed", None),
        ("a", 3): ("01-03 11:00", "02-01 00:00", False, "Open", None), ("a", 4): ("02-01 00:00", None, True, "Closed", None),
        ("b", 1): ("01-02 10:00", "01-04 10:00", False, "Open", None), ("b", 2): ("01-04 10:00", None, True, "Open", ""),
        ("c", 1): ("01-02 10:00", None, True, None, None),
    }


def test_history_of_odd_rows(spark, odd_dir):
    stored = jobs.event_history(spark, odd_dir)
    assert stored.columns == history.HISTORY_COLUMNS
    assert_matches_sql(stored, odd_dir, sql.EVENT_HISTORY)
    raw = Tables(spark, odd_dir).risk_events
    columns = ["event_id", *history.STATE_COLUMNS]
    current = stored.where("is_current").select(columns)
    assert_same_rows(current, columns, [tuple(r) for r in events.current_events(raw).select(columns).collect()])
    assert history.event_history(raw.where("false")).count() == 0


def test_reported_values_by_hand(spark):
    """An incident is reported late, another one is moved to the next month, a backlog item turns out to be closed."""
    place = ("Zurich", "EMEA", "Ops", "Advisory", "Incident")
    rows = [
        ("late", "2025-02-06 00:00", "Open", None, *place, "2025-01-31", "2025-02-01"), ("in time", "2025-02-05 23:00", "Open", None, *place, "2025-01-10"),
        ("in time", "2025-03-20 00:00", "Closed", None, *place, "2025-01-10", "2025-02-15"),
        ("moved", "2025-01-20 00:00", "Closed", None, *place, "2025-01-15", "2025-01-16"), ("moved", "2025-02-10 00:00", "Closed", None, *place, "2025-02-02", "2025-02-04"),
    ]
    volume = spark.createDataFrame([(dt.date(2025, m, 3), *place[:4], 1000, 10_000) for m in (1, 2, 3)], "date date, booking_location string, region string, team string, product string, transactions_count int, clients_count int")
    days = spark.createDataFrame([(dt.date(2025, m, 1),) for m in (1, 2, 3)], "date date")
    limits = spark.createDataFrame([("KRI_01", 1.0, 2.0, "Higher is worse")], "kri_id string, greenmax double, ambermax double, direction string")
    found = history.kri_restatement(feed(spark, rows), volume, days, limits).where("kri_id in ('KRI_01', 'KRI_02', 'KRI_13')").collect()
    values = {(r.kri_id, r.year_month.month): (r.reported_value, r.current_value, r.reported_light, r.current_light, r.colour_changed) for r in found}
    assert values["KRI_01", 1] == (2, 2, "Amber", "Amber", False)  # "in time" and "moved", then "in time" and "late"
    assert values["KRI_01", 2] == (1, 1, "Green", "Green", False)
    assert values["KRI_02", 2] == (1, 0, None, None, False)  # still open for all that was known then
    assert values["KRI_02", 3] == (0, 0, None, None, False)
    assert [values["KRI_13", m][:2] for m in (1, 2)] == [(1, 36), (2, 2)]


def test_reported_values_equal_a_run_for_each_month(spark, odd_dir):
    t = Tables(spark, odd_dir)
    found = history.reported_kri_monthly(t.risk_events, t.volume_daily, t.calendar_days).checkpoint()
    months = sorted(r[0] for r in found.select("year_month").distinct().collect() if r[0])
    for month in [months[0], months[len(months) // 2], months[-2]]:
        close = F.date_add(F.last_day(F.lit(month)), 5)
        known = t.risk_events.where(F.to_date("ingested_at") <= close)
        one = indicators.kri_monthly(known, t.volume_daily, t.calendar_days, month=str(month))
        assert_same_rows(found.where(F.col("year_month") == F.lit(month)), one.columns, [tuple(r) for r in one.collect()])


def test_restatement_keeps_todays_scorecard(spark, odd_dir):
    found = jobs.kri_restatement(spark, odd_dir)
    card = jobs.kri_scorecard_frame(spark, odd_dir).select(*GRAIN, "kri_id", F.col("kri_value").alias("current_value"), F.col("traffic_light").alias("current_light"))
    assert_same_rows(found.select(card.columns), card.columns, [tuple(r) for r in card.collect()])


@pytest.mark.parametrize("text", ["São Paulo ", "SÃO PAULO", " são paulo"])
def test_spelling_variants_have_one_form(text):
    assert conformance.text_form(text) == "são paulo"


def test_repaired_feeds(spark, odd_dir):
    t = Tables(spark, odd_dir)
    found = jobs.conform_feeds(spark, odd_dir)
    assert found.columns == [*EVENT_COLUMNS, "unresolved"]
    assert_matches_sql(found, odd_dir, sql.CONFORM_FEEDS)
    volume = spark.read.parquet(jobs.output_path(spark, odd_dir, "conformed_volume"))
    assert_matches_sql(volume, odd_dir, sql.CONFORM_VOLUME)
    again = conformance.value_repairs(found, volume, t.booking_locations, t.teams, t.products)
    assert again.where("repaired is not null").count() == 0
    kept = conformance.conformed(found.drop("unresolved"), quality.CONFORMANCE_COLUMNS, again, t.booking_locations)
    assert_same_rows(kept.select(found.columns), found.columns, [tuple(r) for r in found.collect()])


def test_ambiguous_values_stay(spark):
    """Two allowed values of one form: a variant of both can't be repaired."""
    teams = spark.createDataFrame([("Ops",), ("OPS",), ("Sales",), (None,)], "team string")
    locations = spark.createDataFrame([("Bern", None), ("Rom", "EMEA")], "booking_location string, region string")
    products = spark.createDataFrame([("Loan",)], "product string")
    rows = [("a", "2025-01-01", "OPEN", None, "bern", "x", "ops", "loan"), ("b", "2025-01-01", "odd", None, "rom ", "x", "OPS", None)]
    current = feed(spark, rows)
    volume = spark.createDataFrame([], "booking_location string, team string, product string")
    repairs = conformance.value_repairs(current, volume, locations, teams, products)
    out = {r.event_id: (r.status, r.booking_location, r.region, r.team, r.product, r.unresolved) for r in conformance.conformed(current, quality.CONFORMANCE_COLUMNS, repairs, locations).collect()}
    assert out == {"a": ("Open", "Bern", "x", "ops", "Loan", 1), "b": ("odd", "Rom", "EMEA", "OPS", None, 1)}
