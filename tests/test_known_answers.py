"""KRIs, grades, scores, exceptions and data-quality counts of a few events, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskscope.plans import delivery, jobs
from riskscope.schemas import TABLES

# Made-up events: id, type, event, close, location, region, team, product, severity, amount, fields missing, SLA, due, substantiated.
ZURICH = ("Zurich", "EMEA", "Operations", "Advisory")
SINGAPORE = ("Singapore", "APAC", "Front Office", "Discretionary")
EVENTS = [
    ("E01", "Incident", "2025-01-01", None, *ZURICH, "High", 300000, 0, 30, None, None),
    ("E02", "Incident", "2025-01-10", "2025-01-31", *ZURICH, "Low", 250000, 0, 5, None, None),
    ("E03", "Incident", "2025-01-31", "2025-02-04", *ZURICH, "Critical", None, None, 5, None, None),
    ("E04", "Complaint", "2025-01-15", "2025-01-20", *ZURICH, "Low", -50, 0, 10, None, 1),
    ("E05", "Overdue Task", "2025-02-01", "2025-03-15", *ZURICH, "Low", None, 0, None, "2025-02-28", None),
    ("E06", "KYC Review Overdue", "2025-02-10", None, *ZURICH, "Low", None, 2, 60, "2025-02-20", None),
    ("E07", "Processing Error", "2025-01-12", None, None, *ZURICH[1:], "Low", 10, 0, 5, None, None),
    ("E08", "Limit Breach", "2026-01-05", None, *ZURICH[:3], None, "Low", 10, 0, 5, None, None),
    ("E09", "Incident", None, None, *ZURICH, "Low", 10, 0, 5, None, None),
    ("E10", "Incident", "2025-01-05", "2025-01-08", *SINGAPORE, "Low", 10, 0, 5, None, None),
    ("E11", "Reconciliation Break", "2025-03-03", "2025-03-04", *ZURICH[:2], None, "Advisory", "Low", 10, 0, 5, None, None),
    ("E12", "High-Risk Transaction", "2025-03-05", "2025-03-06", *ZURICH, "Low", 10, 0, 5, None, None),
    ("E13", "Data Quality Issue", "2025-03-07", "2025-03-08", *ZURICH, "Low", 10, 0, 5, None, None),
    ("E14", "Overdue Task", "2025-03-01", None, *ZURICH, "Low", None, 0, 10, "2025-03-30", None),
    ("E15", "Processing Error", "2025-02-03", "2025-02-04", *ZURICH, "Low", 10, 0, 5, None, None),
    ("E16", "Limit Breach", "2025-02-05", "2025-02-06", *ZURICH, "Low", 10, 0, 5, None, None),
    ("E17", "Reconciliation Break", "2025-03-10", "2025-03-11", *ZURICH, "Low", 10, 0, 5, None, None),
    ("E18", "Complaint", "2025-02-12", "2025-02-13", *SINGAPORE, "Low", 10, 0, 5, None, 0),
]
VOLUME = [
    ("2025-01-10", *ZURICH, 600, 40), ("2025-01-20", *ZURICH, 400, 60), ("2025-02-10", *ZURICH, 2000, 57),
    ("2025-03-10", *ZURICH, 5000, 200), ("2025-01-10", *SINGAPORE, 0, 0),
]
#: Green up to the first limit, amber up to the second, then the weight. February's KRI_06 lies on its green limit.
LIMITS = [
    (0.07, 0.3, 0.12), (0, 56, 0.1), (0, 7, 0.08), (0, 8, 0.08), (0.17, 1.1, 0.12), (175.43859649122805, 417, 0.1), (0, 46, 0.08),
    (0, 22, 0.1), (0.09, 0.48, 0.08), (0.04, 0.32, 0.06), (0, 0.1, 0.06), (0.07, 0.37, 0.07), (4.75, 17.6, 0.05),
]
#: Values that all rows share.
SAME = {"ingested_at": "2026-01-01", "direction": "Higher is worse"}
KRIS = {
    ("Zurich", 1): {1: 3, 3: 100, 4: 100, 13: 12.5},
    ("Zurich", 2): {2: 175.43859649122805, 5: 0.5, 6: 175.43859649122805, 8: 175.43859649122805, 11: 0.5},
    ("Zurich", 3): {2: 50, 6: 100, 7: 50, 8: 50, 9: 0.2, 10: 0.2, 12: 0.2},
    ("Singapore", 1): {13: 3},
}
COLOURS = {("Zurich", 1): "RGRRGGGGGGGGA", ("Zurich", 2): "GRGGAGGRGGRGG", ("Zurich", 3): "GAGGGGRRAAGAG", ("Singapore", 1): "G" * 13}
SCORES = {("Zurich", 1): 27.727273, ("Zurich", 2): 29.090909, ("Zurich", 3): 30.454545, ("Singapore", 1): 0}


def write_tables(spark, folder: str, events=EVENTS) -> str:
    """A data folder with the given events."""
    events = [(*e, "Closed" if e[3] else "Open") for e in events]
    names = "event_id event_type event_date close_date booking_location region team product severity amount_chf mandatory_fields_missing_count sla_days due_date is_substantiated status".split()
    days = [(str(dt.date(2025, 1, 1) + dt.timedelta(n)),) for n in range(90)]
    tables = {"risk_events": (names, events), "volume_daily": ("date booking_location region team product transactions_count clients_count".split(), VOLUME), "calendar_days": (["date"], days)}
    tables["kri_thresholds"] = ("kri_id greenmax ambermax weight".split(), [(f"KRI_{n:02}", *row) for n, row in enumerate(LIMITS, 1)])
    for name, (columns, rows) in tables.items():
        schema = TABLES[name][0]
        df = spark.createDataFrame([tuple(None if v is None else str(v) for v in row) for row in rows], ", ".join(f"{c} string" for c in columns))
        filled = {f.name: F.col(f.name) if f.name in columns else F.lit(SAME.get(f.name)) for f in schema}
        df.select(*(value.cast(schema[c].dataType).alias(c) for c, value in filled.items())).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def known(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("known")))


def by_slice(df):
    return {(r.booking_location, r.year_month.month): r for r in df.collect()}


def test_kri_values(spark, known):
    rows = by_slice(jobs.kri_monthly_frame(spark, known))
    assert set(rows) == set(KRIS)
    for grain, row in rows.items():
        values = [row[c] for c in sorted(c for c in row.asDict() if c.startswith("kri_"))]
        assert [v or 0 for v in values] == pytest.approx([KRIS[grain].get(n, 0) for n in range(1, 14)]), grain


def test_colours_and_scores(spark, known):
    colours = {}
    for r in jobs.kri_scorecard_frame(spark, known).orderBy("kri_id").collect():
        grain = r.booking_location, r.year_month.month
        colours[grain] = colours.get(grain, "") + (r.traffic_light or "-")[0]
    assert colours == COLOURS
    scores = {grain: r.risk_score for grain, r in by_slice(jobs.risk_score_frame(spark, known)).items()}
    assert scores == pytest.approx(SCORES, abs=1e-6)


def test_top_drivers(spark, known):
    rows = jobs.top_drivers(spark, known).where("booking_location = 'Zurich' and month(year_month) = 2").collect()
    assert {r.kri_id for r in rows} == {"KRI_02", "KRI_08", "KRI_05"}


def test_levels_agree_with_slices_and_add_up(spark, known):
    slices = {tuple(r) for r in jobs.top_drivers(spark, known).collect()}
    levels = jobs.top_drivers_by_level(spark, known, k=13)
    assert {tuple(r) for r in levels.where("level = 'product' and rank <= 3").drop("level").collect()} == slices
    keys = ["year_month", "level", "region", "booking_location", "team", "product"]
    parts = {tuple(r[k] for k in keys): r.points for r in levels.groupBy(*keys).agg(F.sum("score_points").alias("points")).collect()}
    trend = {tuple(r[k] for k in keys): r for r in jobs.risk_trend_by_level(spark, known).collect()}
    assert {k: r.risk_score for k, r in trend.items() if r.risk_score} == pytest.approx(parts)
    for (month, *group), row in trend.items():
        before = trend.get((dt.date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1), *group))
        assert row.previous_score == (before and before.risk_score)


def test_score_sensitivity(spark, known):
    """One colour better in a KRI gives the score that the changed grades would give."""
    card = jobs.kri_scorecard_frame(spark, known).where("booking_location = 'Zurich' and month(year_month) = 2").collect()
    found = {r.kri_id: r for r in jobs.score_sensitivity(spark, known).where("booking_location = 'Zurich' and month(year_month) = 2").collect()}
    total = sum(float(r.weight) for r in card)
    for row in card:
        points = {r.kri_id: r.points for r in card}
        for step, column in ((-0.5, "better_score"), (0.5, "worse_score")):
            changed = points | {row.kri_id: min(1, max(0, row.points + step))}
            score = 100 * sum(float(r.weight) * changed[r.kri_id] for r in card) / total
            assert found[row.kri_id][column] == pytest.approx(score)
    to_fix = sorted((r for r in card if r.points), key=lambda r: (-r.weight, r.kri_id))
    assert {r.kri_id: n for n, r in enumerate(to_fix, 1)} == {k: r.fix_rank for k, r in found.items() if r.fix_rank}


def test_cleaning_and_quality_counts(spark, known):
    assert {r.event_id for r in jobs.events_clean(spark, known).collect()} == {e[0] for e in EVENTS} - {"E07", "E08", "E09"}
    assert [r.cnt for r in jobs.dq_summary_frame(spark, known).collect()] == [1] * 5


@pytest.mark.parametrize("as_of,expected", [("2025-03-31", {"E01", "E06", "E14"}), ("2025-01-20", {"E01", "E02"})])
def test_exceptions(spark, known, as_of, expected):
    assert {r.event_id for r in jobs.exceptions_frame(spark, known, as_of).collect()} == expected


def test_items_that_never_become_late(spark, tmp_path):
    events = [
        ("N1", "Overdue Task", "2025-01-01", None, *ZURICH, "Low", None, 0, None, "9999-12-31", None),
        ("N2", "KYC Review Overdue", "2025-01-01", None, *ZURICH, "Low", None, 0, None, "9999-12-31", None),
        ("N3", "Incident", "2025-01-01", None, *ZURICH, "Low", None, 0, 9_999_999, None, None),
    ]
    folder = write_tables(spark, str(tmp_path), events)
    for job in (jobs.kri_open_over_sla, jobs.kri_overdue_tasks, jobs.kri_kyc_overdue):
        assert all(not r[-1] for r in job(spark, folder).collect())


def test_closing_a_month_again_removes_old_exceptions(spark, tmp_path):
    folder, out = write_tables(spark, str(tmp_path / "data")), str(tmp_path / "out")
    delivery.monthly_close_run(spark, folder, "2025-03-01", out)
    delivery.monthly_close_run(spark, folder, "2025-02-01", out)
    assert spark.read.parquet(f"{out}/exceptions").where("as_of = date'2025-03-31'").count() == 3
    before = spark.read.parquet(f"{out}/exceptions").where("as_of < date'2025-03-31'").count()
    write_tables(spark, folder, [(*e[:3], e[2], *e[4:]) for e in EVENTS])
    delivery.monthly_close_run(spark, folder, "2025-03-01", out)
    left = spark.read.parquet(f"{out}/exceptions")
    assert left.where("as_of = date'2025-03-31'").count() == 0
    assert left.count() == before > 0


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    texts = [None, "", " a ", "x\ny", 'q"q', "\\", "a,b", " ", "\r\n", "\\N", "\\\\N", "N", "x\\N"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    assert [r.text for r in jobs.write_table(df, str(tmp_path / "csv"), "csv").orderBy("n").collect()] == texts
