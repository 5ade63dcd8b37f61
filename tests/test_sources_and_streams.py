"""Loads, the curated merge, refreshes, views, exports, the monthly close and streaming jobs.

Inputs are built by the tests from the odd-rows tables (nulls, repeats and text variants included)
and written to fresh temporary folders.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from riskscope.operators import events, indicators
from riskscope.plans import delivery, jobs
from riskscope.schemas import EVENT_COLUMNS, GRAIN, RISK_EVENTS
from riskscope.sources import loaders
from riskscope.sources.tables import Tables
from tests.support import assert_same_rows


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return Tables(spark, odd_dir).risk_events


def expected_current(feed):
    return rows_of(events.current_events(feed).select(*EVENT_COLUMNS))


def test_load_quarantines_rows_and_rejects_mismatched_files(spark, feed, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    sample = feed.orderBy("event_id", "ingested_at").limit(500)
    # Made-up defects for the test: two rows lose their event id, one its arrival time.
    broken = sample.limit(2).withColumn("event_id", F.lit(None).cast("string"))
    no_time = sample.limit(1).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    sample.unionByName(broken).unionByName(no_time).write.parquet(os.path.join(landing, "good"))
    sample.drop("root_cause").write.parquet(os.path.join(landing, "wrong_columns"))
    out = loaders.load_table(spark, "risk_events", landing, os.path.join(scratch_dir, "out"))
    assert out["table"].columns == EVENT_COLUMNS
    assert out["table"].count() == 500
    reasons = rows_of(out["quarantine"].select("reason"))
    assert reasons == sorted([("missing event_id",)] * 2 + [("missing ingested_at",)], key=repr)
    rejected = out["rejected_files"].collect()
    assert rejected and all("wrong_columns" in r["source_file"] for r in rejected)


def test_csv_load_types_values_and_quarantines_bad_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "volume.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Date,BookingLocation,Region,Team,Product,TransactionsCount,ClientsCount\n")
        fh.write("2025-01-02,Zurich,EMEA,Ops,Advisory,10,2\n")
        fh.write("2025-01-02,Zurich,EMEA,Ops,Advisory,10,2\n")
        # A made-up malformed row for the test: the count is not a number.
        fh.write("2025-01-03,Zurich,EMEA,Ops,Advisory,ten,2\n")
        fh.write(",Zurich,EMEA,Ops,Advisory,1,1\n")
    out = loaders.load_table(spark, "volume_daily", path, os.path.join(scratch_dir, "out"), fmt="csv")
    table = out["table"]
    assert table.columns == ["date", "region", "booking_location", "team", "product", "transactions_count",
                             "clients_count"]
    assert rows_of(table.select("date", "transactions_count")) == [(dt.date(2025, 1, 2), 10)] * 2
    assert rows_of(out["quarantine"].select("reason")) == [("bad value in transactions_count",), ("missing date",)]


def test_folder_refresh_stops_at_a_bad_number(spark, odd_dir, scratch_dir):
    """A count that isn't a number would distort the rates if it were read as NULL."""
    t = Tables(spark, odd_dir)
    t.risk_events.limit(50).write.options(header=True, timestampFormat="yyyy-MM-dd HH:mm:ss").csv(f"{scratch_dir}/events")
    os.makedirs(f"{scratch_dir}/volume")
    calendar, header = os.path.join(odd_dir, "calendar_days.parquet"), "date,booking_location,region,team,product,transactions_count,clients_count\n"
    # Made-up volumes for the test; the second time, a count is malformed.
    for count in ("10", "ten"):
        with open(f"{scratch_dir}/volume/v.csv", "w", encoding="utf-8") as file:
            file.write(header + f"2025-01-02,Zurich,EMEA,Ops,Advisory,{count},2\n")
        run = lambda: delivery.kri_folder_refresh(spark, f"{scratch_dir}/events", f"{scratch_dir}/volume", calendar, f"{scratch_dir}/kri", "csv")
        if count == "10":
            assert run().count() == 1
        else:
            with pytest.raises(Exception, match="MALFORMED|FAILFAST|Malformed"):
                run()


def test_reference_load_reports_key_violations(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    teams = os.path.join(scratch_dir, "teams")
    t.teams.unionByName(t.teams.limit(1)).unionByName(
        spark.createDataFrame([(None,)], "team string")
    ).write.parquet(teams)
    sources = {name: os.path.join(odd_dir, f"{name}.parquet") for name in
               ["kri_thresholds", "calendar_days", "booking_locations", "products"]}
    sources["teams"] = teams
    out = os.path.join(scratch_dir, "out")
    report = {r["table_name"]: r for r in loaders.load_reference_tables(spark, sources, out).collect()}
    assert report["teams"]["row_count"] == t.teams.count() + 2
    assert report["teams"]["null_key_rows"] == 1
    assert report["teams"]["repeated_key_values"] == 1
    assert report["calendar_days"]["repeated_key_values"] == 0


def _batches(feed, cuts):
    bounds = [None, *cuts, None]
    out = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = feed
        if lo:
            part = part.where(F.col("ingested_at") >= F.lit(lo).cast("timestamp"))
        if hi:
            part = part.where(F.col("ingested_at") < F.lit(hi).cast("timestamp"))
        out.append((f"b{i}", part))
    return out


def test_loads_write_without_sorting_rows(spark, small_dir, scratch_dir, monkeypatch):
    partition_by, open_files = DataFrameWriter.partitionBy, []
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *columns: open_files.append(spark.conf.get(loaders.OPEN_FILES)) or partition_by(self, *columns))
    before = spark.conf.get(loaders.OPEN_FILES)
    loaded = loaders.load_table(spark, "risk_events", f"{small_dir}/risk_events.parquet", scratch_dir)["table"]
    assert open_files == ["2"] and spark.conf.get(loaders.OPEN_FILES) == before
    assert rows_of(loaded) == rows_of(Tables(spark, small_dir).risk_events)


class Stopped(Exception):
    """Stands for a lost job in the tests."""


def _land(feed, folder, lo=None, hi=None):
    part = feed
    if lo:
        part = part.where(F.col("ingested_at") >= F.lit(lo).cast("timestamp"))
    if hi:
        part = part.where(F.col("ingested_at") < F.lit(hi).cast("timestamp"))
    part.withColumn("batch", F.date_format("ingested_at", "yyyy-MM")).repartition("batch").write.mode(
        "append"
    ).partitionBy("batch").parquet(folder)


def test_folder_refresh_picks_up_new_files(spark, odd_dir, feed, scratch_dir):
    t = Tables(spark, odd_dir)
    events_dir = os.path.join(scratch_dir, "events")
    feed.where(F.col("ingested_at") < F.lit("2025-01-01").cast("timestamp")).write.parquet(events_dir + "/part1")
    calendar = os.path.join(odd_dir, "calendar_days.parquet")
    volume = os.path.join(odd_dir, "volume_daily.parquet")
    out = os.path.join(scratch_dir, "kri")
    first = delivery.kri_folder_refresh(spark, events_dir, volume, calendar, out)
    first_rows = rows_of(first)
    feed.where(F.col("ingested_at") >= F.lit("2025-01-01").cast("timestamp")).write.parquet(events_dir + "/part2")
    second = delivery.kri_folder_refresh(spark, events_dir, volume, calendar, out)
    want = indicators.kri_monthly(feed, t.volume_daily, t.calendar_days)
    assert_same_rows(second, want.columns, [tuple(r) for r in want.collect()])
    assert rows_of(second) != first_rows


def test_views_show_new_data_after_registering_again(spark, odd_dir, feed, scratch_dir):
    from riskscope.sources.views import VIEW_NAMES, register_risk_views, register_scoring_views

    t = Tables(spark, odd_dir)
    early = feed.where(F.col("ingested_at") < F.lit("2025-01-01").cast("timestamp"))
    register_risk_views(spark, early, t.volume_daily, t.calendar_days)
    before = spark.sql("SELECT COUNT(*) AS n FROM v_events_clean").first()["n"]
    register_risk_views(spark, feed, t.volume_daily, t.calendar_days)
    after = spark.sql("SELECT COUNT(*) AS n FROM v_events_clean").first()["n"]
    assert after > before
    register_scoring_views(spark, feed, t.volume_daily, t.calendar_days, t.kri_thresholds)
    for name in VIEW_NAMES:
        assert spark.table(name).columns
    named = {"v_kri_graded": jobs.kri_scorecard_frame, "v_risk_score": jobs.risk_score_frame, "v_dq_summary": jobs.dq_summary_frame}
    for name, job in named.items():
        want = job(spark, odd_dir)
        assert_same_rows(spark.table(name), want.columns, [tuple(r) for r in want.collect()])


def test_monthly_close_replaces_only_its_month(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "close")
    nov = rows_of(delivery.monthly_close_run(spark, odd_dir, "2025-11-01", out))
    dec = rows_of(delivery.monthly_close_run(spark, odd_dir, "2025-12-01", out))
    rerun = delivery.monthly_close_run(spark, odd_dir, "2025-12-01", out)
    assert rows_of(rerun) == dec
    stored = spark.read.parquet(os.path.join(out, "risk_score_monthly"))
    counts = {r["year_month"]: r["count"] for r in stored.groupBy("year_month").count().collect()}
    assert counts == {dt.date(2025, 11, 1): len(nov), dt.date(2025, 12, 1): len(dec)}
    full = jobs.risk_score_frame(spark, odd_dir).where(F.col("year_month") == F.lit("2025-12-01").cast("date"))
    assert_same_rows(rerun.select(*GRAIN, "risk_score", "graded_kris"), full.columns,
                     [tuple(r) for r in full.collect()])


def test_report_export_writes_csv_folders_and_counts_them(spark, odd_dir, scratch_dir):
    manifest = {r["dataset"]: r["row_count"] for r in
                delivery.report_export(spark, odd_dir, scratch_dir, fmt="csv").collect()}
    assert set(manifest) == set(delivery.EXPORT_DATASETS)
    assert manifest["dq_summary"] == 5
    assert manifest["kri_long_graded"] == 13 * manifest["risk_scores"]
    header = open(next(
        os.path.join(scratch_dir, "exceptions", f) for f in os.listdir(os.path.join(scratch_dir, "exceptions"))
        if f.endswith(".csv")
    ), encoding="utf-8").readline()
    assert header.startswith('"event_id",')


def test_feed_schema_is_the_declared_one(feed):
    assert [f.name for f in feed.schema] == [f.name for f in RISK_EVENTS]
