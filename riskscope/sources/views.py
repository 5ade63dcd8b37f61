"""Named SQL views over the model, for SQL users and BI tools.

Registering builds each view from the current files; registering again after new files land makes
every view show the new data. Nothing is stored: each query against a view runs its whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskscope.operators import backlog, events, flows, indicators, quality, scoring
from riskscope.schemas import DEFAULT_AS_OF

VIEW_NAMES = ["v_events_clean", "v_monthly_volume", "v_monthly_event_counts", "v_open_snapshot", "v_kri_monthly"]


def register_risk_views(spark: SparkSession, raw: DataFrame, volume_daily: DataFrame, calendar: DataFrame,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Register the five views and return ``v_kri_monthly``."""
    clean = events.events_clean(raw, as_of)
    clean.createOrReplaceTempView("v_events_clean")
    flows.monthly_volume(volume_daily).createOrReplaceTempView("v_monthly_volume")
    flows.monthly_event_counts(clean).createOrReplaceTempView("v_monthly_event_counts")
    backlog.open_snapshot(clean, calendar).createOrReplaceTempView("v_open_snapshot")
    indicators.kri_monthly(raw, volume_daily, calendar, as_of).createOrReplaceTempView("v_kri_monthly")
    return spark.table("v_kri_monthly")


SCORING_VIEW_NAMES = ["v_kri_graded", "v_risk_score", "v_dq_summary", "v_dq_issues"]


def register_scoring_views(spark: SparkSession, raw: DataFrame, volume_daily: DataFrame, calendar: DataFrame,
                           thresholds: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Register views of the graded indicators, scores and data-quality results; return ``v_risk_score``."""
    long = scoring.kri_long(indicators.kri_monthly(raw, volume_daily, calendar, as_of))
    graded = scoring.kri_scorecard(long, thresholds)
    graded.createOrReplaceTempView("v_kri_graded")
    scoring.risk_score(graded).createOrReplaceTempView("v_risk_score")
    current = events.current_events(raw, quality.DQ_COLUMNS)
    quality.dq_summary(current, as_of).createOrReplaceTempView("v_dq_summary")
    quality.dq_issues_long(current, as_of).createOrReplaceTempView("v_dq_issues")
    return spark.table("v_risk_score")
