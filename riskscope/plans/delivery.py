"""Jobs that deliver results: folder refresh, SQL views, report export and the monthly close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.operators import events, exceptions, indicators, quality, scoring
from riskscope.plans.jobs import output_path, write_period, write_table
from riskscope.schemas import DEFAULT_AS_OF
from riskscope.session import checkpoint_dir
from riskscope.sources.tables import EXACT_CSV, Tables, read_path, table_path
from riskscope.sources.views import register_risk_views, register_scoring_views


def kri_folder_refresh(spark: SparkSession, events_folder: str, volume_folder: str, calendar_path: str,
                       out_path: str, fmt: str = "parquet", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recompute the whole monthly KRI table from every file now in the landing folders.

    Each folder is read as one table, new files included. The recompute is full: a late row or a
    later version of an old event changes earlier months, and nothing is carried over from the
    previous run. The KRI table at ``out_path`` is replaced.
    """
    raw = read_path(spark, "risk_events", events_folder, fmt)
    volume = read_path(spark, "volume_daily", volume_folder, fmt)
    calendar = read_path(spark, "calendar_days", calendar_path, "parquet")
    return write_table(indicators.kri_monthly(raw, volume, calendar, as_of), out_path)


def risk_sql_views(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Register the named SQL views over the tables of ``data_dir`` and return ``v_kri_monthly``."""
    t = Tables(spark, data_dir)
    return register_risk_views(spark, t.risk_events, t.volume_daily, t.calendar_days, as_of)


def risk_sql_scoring_views(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Register the scoring and data-quality views over the tables of ``data_dir``; return ``v_risk_score``."""
    t = Tables(spark, data_dir)
    return register_scoring_views(spark, t.risk_events, t.volume_daily, t.calendar_days, t.kri_thresholds, as_of)


EXPORT_DATASETS = ["kri_long_graded", "risk_scores", "exceptions", "dq_summary", "dq_issues"]


def current_state(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The current row of every event, checkpointed for jobs with several outputs, without unused columns."""
    checkpoint_dir(spark)
    used = {*indicators.KRI_EVENT_COLUMNS, *exceptions.EXCEPTION_EVENT_COLUMNS, *quality.DQ_COLUMNS, *events.CLEANING_COLUMNS}
    return events.current_events(raw, [c for c in raw.columns if c in used]).checkpoint()


def report_export(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet",
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the graded KRIs, scores, exceptions and data-quality results, one folder each.

    The current state of the events is worked out once for all of them, and scores are computed from the
    graded table as written. Returns a manifest with the number of rows now stored in each folder.
    """
    t = Tables(spark, data_dir)
    current = current_state(spark, t.risk_events)
    kris = indicators.kri_monthly(current, t.volume_daily, t.calendar_days, as_of, current=True)
    graded = write_table(scoring.kri_scorecard(scoring.kri_long(kris), t.kri_thresholds),
                         f"{out_dir}/kri_long_graded", fmt=fmt)
    write_table(scoring.risk_score(graded), f"{out_dir}/risk_scores", fmt=fmt)
    clean = current.where(events.clean_predicate(as_of))
    write_table(exceptions.exceptions_as_of(clean, as_of), f"{out_dir}/exceptions", fmt=fmt)
    write_table(quality.dq_summary(current, as_of), f"{out_dir}/dq_summary", fmt=fmt)
    write_table(quality.dq_issues_long(current, as_of), f"{out_dir}/dq_issues", fmt=fmt)
    manifest = None
    for name in EXPORT_DATASETS:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.options(**EXACT_CSV)
        counted = reader.load(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count"
        )
        manifest = counted if manifest is None else manifest.unionByName(counted)
    return manifest


def report_export_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return report_export(spark, data_dir, output_path(spark, data_dir, "report_export"), fmt)


def month_last_day(month: str) -> str:
    first = dt.date.fromisoformat(month)
    following = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return (following - dt.timedelta(days=1)).isoformat()


def monthly_close_run(spark: SparkSession, data_dir: str, month: str = "2025-12-01",
                      out_dir: str | None = None) -> DataFrame:
    """Close one month: its KRIs, grades, scores and the exceptions at its last day.

    Each result has a folder for each month (exceptions for each cut-off), which a rerun or a restart
    replaces, also with nothing. Other months stay. Returns the month's score rows.
    """
    out_dir = out_dir or output_path(spark, data_dir, "monthly_close")
    as_of = month_last_day(month)
    t = Tables(spark, data_dir)
    current = current_state(spark, t.risk_events)
    kris = indicators.kri_monthly(current, t.volume_daily, t.calendar_days, as_of, month=month, current=True)
    kris = write_period(kris, f"{out_dir}/kri_monthly", "year_month", month)
    graded = scoring.kri_scorecard(scoring.kri_long(kris), t.kri_thresholds)
    graded = write_period(graded, f"{out_dir}/kri_scorecard", "year_month", month)
    scores = write_period(scoring.risk_score(graded), f"{out_dir}/risk_score_monthly", "year_month", month)
    clean = current.where(events.clean_predicate(as_of))
    found = exceptions.exceptions_as_of(clean, as_of).withColumn("as_of", F.lit(as_of).cast("date"))
    write_period(found, f"{out_dir}/exceptions", "as_of", as_of)
    cols = ["year_month", "region", "booking_location", "team", "product", "risk_score", "graded_kris"]
    return scores.select(*cols)


def kri_folder_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the KRI table from the event and volume datasets of ``data_dir``."""
    return kri_folder_refresh(
        spark, table_path(data_dir, "risk_events"), table_path(data_dir, "volume_daily"),
        table_path(data_dir, "calendar_days"), output_path(spark, data_dir, "kri_monthly_refreshed"),
    )
