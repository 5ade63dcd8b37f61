"""End-to-end jobs over a data folder: read the tables by name, run an operator chain, return it.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a lazy DataFrame. Jobs whose
purpose is to produce a stored table write it under :func:`riskscope.session.dataset_dir` and return
the table read back, which also cuts the lineage for anything built on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.operators import (
    analysis, backlog, conformance, events, exceptions, flows, follow_up, history, indicators, quality, reports, scoring,
)
from riskscope.schemas import DEFAULT_AS_OF, EVENT_COLUMNS, SLICE
from riskscope.session import dataset_dir
from riskscope.sources.tables import EXACT_CSV, Tables, marked_text


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    CSV keeps every value as it is: blanks, line breaks and empty text stay, and ``\\N`` stands for NULL (the text ``\\N`` gets a second backslash).
    """
    if fmt == "csv":
        marked_text(df).write.mode("overwrite").options(**EXACT_CSV).csv(path)
        return marked_text(df.sparkSession.read.schema(df.schema).options(**EXACT_CSV, mode="FAILFAST").csv(path), stored=True)
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def write_period(df: DataFrame, path: str, column: str, day: str) -> DataFrame:
    """Replace the rows of one ``day`` in the table at ``path``, which has a folder for each value of ``column``.

    An empty ``df`` leaves the day empty; other days stay as they are. Returns the day's stored rows.
    """
    folder = f"{path}/{column}={day}"
    rows = df.where(F.col(column) == F.lit(day).cast("date")).drop(column)
    rows.write.mode("overwrite").parquet(folder)
    stored = df.sparkSession.read.schema(rows.schema).parquet(folder)
    return stored.withColumn(column, F.lit(day).cast("date")).select(df.columns)


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{dataset_dir(spark, data_dir)}/{table}"


# --- the clean event set and its monthly building blocks -------------------------------------------

def events_clean(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                 columns: list[str] | None = None) -> DataFrame:
    return events.events_clean(Tables(spark, data_dir).risk_events, as_of, columns)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.monthly_volume(Tables(spark, data_dir).volume_daily)


def monthly_event_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return flows.monthly_event_counts(events_clean(spark, data_dir, as_of, flows.EVENT_COUNT_COLUMNS))


def incident_closure(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return flows.incident_closure(events_clean(spark, data_dir, as_of, flows.CLOSURE_COLUMNS))


def month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog.month_ends(Tables(spark, data_dir).calendar_days)


def open_items(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = events_clean(spark, data_dir, as_of, backlog.BACKLOG_COLUMNS)
    return backlog.open_items(clean, Tables(spark, data_dir).calendar_days)


def open_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = events_clean(spark, data_dir, as_of, backlog.BACKLOG_COLUMNS)
    return backlog.open_snapshot(clean, Tables(spark, data_dir).calendar_days)


def open_backlog(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return backlog.open_backlog(open_snapshot(spark, data_dir, as_of))


def kri_base(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    clean = events.events_clean(t.risk_events, as_of, flows.EVENT_COUNT_COLUMNS)
    return indicators.kri_base(clean, t.volume_daily)


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history of every event; a rerun gives the same history."""
    return write_table(history.event_history(Tables(spark, data_dir).risk_events), output_path(spark, data_dir, "event_history"))


def conform_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds with repaired category values, and the repairs; return the events.

    The tables are ``conformed_events`` (one row per event), ``conformed_volume`` and ``value_repairs``.
    """
    t = Tables(spark, data_dir)
    current = events.current_events(t.risk_events)
    repairs = conformance.value_repairs(
        events.current_events(t.risk_events, quality.CONFORMANCE_COLUMNS), t.volume_daily, t.booking_locations, t.teams, t.products
    )
    repairs = write_table(repairs, output_path(spark, data_dir, "value_repairs"))
    volume = conformance.conformed(t.volume_daily, conformance.VOLUME_CATEGORIES, repairs, t.booking_locations)
    write_table(volume.drop("unresolved"), output_path(spark, data_dir, "conformed_volume"))
    repaired = conformance.conformed(current, quality.CONFORMANCE_COLUMNS, repairs, t.booking_locations)
    return write_table(repaired.select(*EVENT_COLUMNS, "unresolved"), output_path(spark, data_dir, "conformed_events"))


# --- indicators -------------------------------------------------------------------------------------

def kri_monthly_frame(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return indicators.kri_monthly(t.risk_events, t.volume_daily, t.calendar_days, as_of)


def kri_monthly(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Compute the monthly KRI table from the raw feed and store it."""
    return write_table(kri_monthly_frame(spark, data_dir, as_of), output_path(spark, data_dir, "kri_monthly"))


def _single(kri_id: str):
    def job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        t = Tables(spark, data_dir)
        return indicators.single_kri(kri_id, t.risk_events, t.volume_daily, t.calendar_days, as_of)

    job.__name__ = f"kri_{kri_id[-2:]}"
    job.__doc__ = f"{kri_id} for every grain with business volume."
    return job


kri_incident_rate = _single("KRI_01")
kri_aged_open_incidents = _single("KRI_02")
kri_complaint_rate = _single("KRI_03")
kri_substantiated_complaints = _single("KRI_04")
kri_processing_error_rate = _single("KRI_05")
kri_open_over_sla = _single("KRI_06")
kri_overdue_tasks = _single("KRI_07")
kri_kyc_overdue = _single("KRI_08")
kri_high_risk_txn_rate = _single("KRI_09")
kri_recon_break_rate = _single("KRI_10")
kri_limit_breach_rate = _single("KRI_11")
kri_dq_issue_rate = _single("KRI_12")
kri_incident_closure_days = _single("KRI_13")


def kri_pooled_by_region(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return indicators.kri_pooled_by_region(t.risk_events, t.volume_daily, t.calendar_days, as_of)


# --- grading and scoring ----------------------------------------------------------------------------

def kri_long(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.kri_long(kri_monthly_frame(spark, data_dir, as_of))


def kri_traffic_light(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.kri_traffic_light(kri_long(spark, data_dir, as_of), Tables(spark, data_dir).kri_thresholds)


def kri_scorecard_frame(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.kri_scorecard(kri_long(spark, data_dir, as_of), Tables(spark, data_dir).kri_thresholds)


def kri_scorecard(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Grade every monthly KRI value and store the long graded table."""
    return write_table(kri_scorecard_frame(spark, data_dir, as_of), output_path(spark, data_dir, "kri_scorecard"))


def weighted_contribution(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.weighted_contribution(kri_scorecard_frame(spark, data_dir, as_of))


def risk_score_frame(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.risk_score(kri_scorecard_frame(spark, data_dir, as_of))


def risk_score_monthly(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Score every month and slice from its graded KRIs and store the score table."""
    return write_table(risk_score_frame(spark, data_dir, as_of), output_path(spark, data_dir, "risk_score_monthly"))


def risk_trend(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analysis.risk_trend(risk_score_frame(spark, data_dir, as_of))


def risk_drilldown(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analysis.risk_drilldown(kri_scorecard_frame(spark, data_dir, as_of))


def top_drivers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    return analysis.top_drivers(kri_scorecard_frame(spark, data_dir, as_of), k)


def risk_trend_by_level(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analysis.risk_trend_by_level(risk_drilldown(spark, data_dir, as_of))


def top_drivers_by_level(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    return analysis.top_drivers_by_level(kri_scorecard_frame(spark, data_dir, as_of), k)


def score_sensitivity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analysis.score_sensitivity(kri_scorecard_frame(spark, data_dir, as_of))


def colour_distribution(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analysis.colour_distribution(kri_scorecard_frame(spark, data_dir, as_of))


def top_risk_slices(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return analysis.top_risk_slices(risk_score_frame(spark, data_dir, as_of), k)


def red_kri_streaks(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analysis.red_kri_streaks(kri_scorecard_frame(spark, data_dir, as_of))


def kri_mom_change(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analysis.kri_mom_change(kri_long(spark, data_dir, as_of))


def calibrate_thresholds(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         green: float = 0.5, amber: float = 0.85) -> DataFrame:
    return scoring.calibrate_thresholds(kri_long(spark, data_dir, as_of), green, amber)


def calibrate_thresholds_approx(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                                green: float = 0.5, amber: float = 0.85) -> DataFrame:
    return scoring.calibrate_thresholds_approx(kri_long(spark, data_dir, as_of), green, amber)


def threshold_recalibration(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            start: str = "2025-01-01", end: str = "2025-12-01") -> DataFrame:
    return scoring.threshold_recalibration(
        kri_long(spark, data_dir, as_of), Tables(spark, data_dir).kri_thresholds, start, end
    )


def kri_restatement(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, grace_days: int = 5) -> DataFrame:
    """Which reported indicator values late or corrected events have changed since their month's close."""
    t = Tables(spark, data_dir)
    return history.kri_restatement(t.risk_events, t.volume_daily, t.calendar_days, t.kri_thresholds, as_of, grace_days)


# --- exceptions -------------------------------------------------------------------------------------

def _exception_events(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    return events_clean(spark, data_dir, as_of, exceptions.EXCEPTION_EVENT_COLUMNS)


def exceptions_frame(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     amount_limit: int = exceptions.DEFAULT_AMOUNT_LIMIT) -> DataFrame:
    return exceptions.exceptions_as_of(_exception_events(spark, data_dir, as_of), as_of, amount_limit)


def exceptions_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     amount_limit: int = exceptions.DEFAULT_AMOUNT_LIMIT) -> DataFrame:
    """List the open exceptions at ``as_of`` and store them."""
    return write_table(exceptions_frame(spark, data_dir, as_of, amount_limit),
                       output_path(spark, data_dir, "exceptions_as_of"))


def _items(rule: str):
    def job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
            amount_limit: int = exceptions.DEFAULT_AMOUNT_LIMIT) -> DataFrame:
        return exceptions.flagged_items(_exception_events(spark, data_dir, as_of), rule, as_of, amount_limit)

    job.__name__ = f"{rule}_items"
    job.__doc__ = f"Clean events open at the cut-off whose ``{rule}`` rule is true."
    return job


over_sla_items = _items("over_sla")
high_severity_open_items = _items("high_severity")
overdue_task_items = _items("overdue_task")
missing_field_items = _items("missing_fields")
high_amount_items = _items("high_amount")


def exception_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return exceptions.exception_summary(exceptions_frame(spark, data_dir, as_of))


def open_backlog_ageing(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = events_clean(spark, data_dir, as_of, ["event_id", "event_date", "close_date", *SLICE, "amount_chf"])
    return exceptions.open_backlog_ageing(clean, as_of)


# --- data quality -----------------------------------------------------------------------------------

def _current_for_dq(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.current_events(Tables(spark, data_dir).risk_events, quality.DQ_COLUMNS)


def dq_summary_frame(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.dq_summary(_current_for_dq(spark, data_dir), as_of)


def dq_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Count the events breaking each data-quality rule and store the summary."""
    stored = write_table(dq_summary_frame(spark, data_dir, as_of), output_path(spark, data_dir, "dq_summary"))
    return stored.orderBy(F.desc("cnt"), F.asc("issue"))


def dq_issues_frame(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.dq_issues_long(_current_for_dq(spark, data_dir), as_of)


def dq_issues_long(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """List every current event with each rule it breaks and store the record-level table."""
    return write_table(dq_issues_frame(spark, data_dir, as_of), output_path(spark, data_dir, "dq_issues_long"))


def dq_raw_vs_clean(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.dq_raw_vs_clean(Tables(spark, data_dir).risk_events, as_of)


def _rule_items(rule: str, extra: list[str] | None = None):
    def job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        return quality.dq_rule_items(_current_for_dq(spark, data_dir), rule, as_of, extra)

    job.__name__ = "dq_items"
    job.__doc__ = f"Current events breaking the rule '{rule}'."
    return job


dq_missing_location = _rule_items(quality.MISSING_LOCATION)
dq_missing_product = _rule_items(quality.MISSING_PRODUCT)
dq_future_event_date = _rule_items(quality.FUTURE_DATE)
dq_negative_amount = _rule_items(quality.NEGATIVE_AMOUNT, ["amount_chf"])
dq_missing_mandatory_fields = _rule_items(quality.MISSING_FIELDS, ["mandatory_fields_missing_count"])


def event_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_key_violations(Tables(spark, data_dir).risk_events)


def location_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    current = events.current_events(t.risk_events, ["booking_location", "region"])
    return quality.location_region_lookup(current, t.booking_locations)


def volume_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.volume_quality_report(t.volume_daily, t.booking_locations, t.teams, t.products)


def slice_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    current = events.current_events(t.risk_events, quality.CONFORMANCE_COLUMNS)
    return quality.slice_conformance_report(current, t.booking_locations, t.teams, t.products)


# --- operational reports ----------------------------------------------------------------------------

def late_arrival_report(spark: SparkSession, data_dir: str, grace_days: int = 5) -> DataFrame:
    return reports.late_arrival_report(Tables(spark, data_dir).risk_events, grace_days)


def repeat_event_rate(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.repeat_event_rate(events_clean(spark, data_dir, as_of, ["event_date", *SLICE, "is_repeat"]))


def loss_amount_by_region_quarter(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = events_clean(spark, data_dir, as_of, ["event_date", "region", "event_type", "amount_chf"])
    return reports.loss_amount_by_region_quarter(clean)


def backlog_rollforward(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = events_clean(spark, data_dir, as_of, ["event_date", "close_date", *SLICE])
    return reports.backlog_rollforward(clean, Tables(spark, data_dir).calendar_days)


def sla_breach_rate_by_team(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = events_clean(spark, data_dir, as_of, ["event_date", "close_date", "team", "sla_days"])
    return reports.sla_breach_rate_by_team(clean)


def closure_time_percentiles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = events_clean(spark, data_dir, as_of, ["event_type", "event_date", "close_date"])
    return reports.closure_time_percentiles(clean)


def closure_time_percentiles_approx(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = events_clean(spark, data_dir, as_of, ["event_type", "event_date", "close_date"])
    return reports.closure_time_percentiles_approx(clean)


def distinct_events_monthly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_events_monthly_approx(Tables(spark, data_dir).risk_events)


def top_root_causes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    current = events.current_events(Tables(spark, data_dir).risk_events, ["event_type", "root_cause"])
    return reports.top_root_causes(current, k)


def calendar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.calendar_build(Tables(spark, data_dir).calendar_days)


# --- escalation and coverage ------------------------------------------------------------------------

def kri_red_transitions(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return analysis.kri_red_transitions(kri_scorecard_frame(spark, data_dir, as_of))


def volume_coverage_gaps(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = events_clean(spark, data_dir, as_of, ["event_id", "event_date", *SLICE])
    return flows.volume_coverage_gaps(clean, Tables(spark, data_dir).volume_daily)


# --- acting on the indicators -----------------------------------------------------------------------

def kri_drill_through(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """List the events behind every monthly indicator value."""
    t = Tables(spark, data_dir)
    return follow_up.kri_drill_through(indicators.clean_for_kris(t.risk_events, as_of), t.volume_daily, t.calendar_days)


def exception_ageing_trend(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           amount_limit: int = exceptions.DEFAULT_AMOUNT_LIMIT) -> DataFrame:
    """Count the open exceptions at every month-end, to show whether they are being worked down."""
    return follow_up.exception_ageing_trend(_exception_events(spark, data_dir, as_of), Tables(spark, data_dir).calendar_days, amount_limit)


def event_surges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Find the days on which a location has unusually many events of one type."""
    return follow_up.event_surges(events_clean(spark, data_dir, as_of, ["booking_location", "event_type", "event_date"]))


def recalibration_impact(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         start: str = "2025-01-01", end: str = "2025-12-01") -> DataFrame:
    """Show how recalibrated limits would change the risk scores."""
    return follow_up.recalibration_impact(kri_long(spark, data_dir, as_of), Tables(spark, data_dir).kri_thresholds, start, end)


def owner_worklist(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write one work list for each owner, and one of the items without an owner.

    The table has a folder for each: ``assigned_to=owner <code>`` and ``assigned_to=nobody``.
    """
    items = follow_up.owner_worklist(
        exceptions_frame(spark, data_dir, as_of), kri_scorecard_frame(spark, data_dir, as_of), Tables(spark, data_dir).slice_owners, as_of
    )
    path = output_path(spark, data_dir, "owner_worklist")
    assigned_to = F.coalesce(F.concat(F.lit("owner "), "owner"), F.lit("nobody"))
    items.withColumn("assigned_to", assigned_to).write.mode("overwrite").partitionBy("assigned_to").parquet(path)
    return spark.read.schema(items.schema).parquet(path).select(items.columns)
