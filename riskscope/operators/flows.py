"""Monthly flows: business volumes and event counts per month and slice.

Every aggregate here is a hash aggregate with a map-side partial step, so a hot slice is combined
inside each input task and the shuffle carries at most one row per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.functions.columns import count_where, is_high_severity, month_start
from riskscope.schemas import GRAIN, SLICE

# Event columns each aggregate reads (the clean event set is narrowed to them before de-duplication).
EVENT_COUNT_COLUMNS = [
    "event_id", "event_type", "event_date", *SLICE, "severity", "amount_chf", "mandatory_fields_missing_count",
    "is_repeat", "is_substantiated",
]
CLOSURE_COLUMNS = ["event_id", "event_type", "event_date", "close_date", "status", *SLICE]


def monthly_volume(volume_daily: DataFrame) -> DataFrame:
    """Daily transaction and client counts summed per month and slice.

    Slice values are kept as stored (NULLs form their own groups, text variants are separate
    slices), every row counts, repeats included, and nothing is cut off by date. Clients are
    client-days: the monthly figure is a sum of daily counts.
    """
    return volume_daily.groupBy(month_start("date").alias("year_month"), *SLICE).agg(
        F.sum("transactions_count").cast("bigint").alias("transactions_count"),
        F.sum("clients_count").cast("bigint").alias("clients_count"),
    )


def monthly_event_counts(clean: DataFrame) -> DataFrame:
    """Clean events counted, and their measures summed, by event month, slice and type."""
    return clean.groupBy(month_start("event_date").alias("year_month"), *SLICE, "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        count_where(is_high_severity()).alias("high_severity_count"),
        F.sum(F.coalesce(F.col("amount_chf"), F.lit(0).cast("decimal(18,2)"))).alias("amount_chf_sum"),
        F.sum(F.coalesce(F.col("mandatory_fields_missing_count"), F.lit(0))).cast("bigint").alias("missing_fields_sum"),
        F.sum(F.coalesce(F.col("is_repeat"), F.lit(0))).cast("bigint").alias("repeat_count"),
        F.sum(F.coalesce(F.col("is_substantiated"), F.lit(0))).cast("bigint").alias("substantiated_count"),
    )


def closed_incident_days() -> "F.Column":
    """Days from event to close for incidents with status ``Closed`` and a close date, else NULL."""
    qualifies = (
        (F.col("event_type") == "Incident") & (F.col("status") == "Closed") & F.col("close_date").isNotNull()
    )
    return F.when(qualifies, F.datediff("close_date", "event_date"))


def incident_closure(clean: DataFrame) -> DataFrame:
    """Mean days to close incidents, by the month the incident began and its slice.

    Close dates after the cut-off and negative durations count as they are.
    """
    days = closed_incident_days()
    return (
        clean.where(days.isNotNull())
        .groupBy(month_start("event_date").alias("year_month"), *SLICE)
        .agg(F.avg(days).alias("avg_incident_closure_days"))
        .select(*GRAIN, "avg_incident_closure_days")
    )


def volume_coverage_gaps(clean: DataFrame, volume_daily: DataFrame) -> DataFrame:
    """Clean events whose month and slice have no business volume, so they reach no indicator.

    Counted per event month and slice as stored; slices with a NULL value never match a volume grain
    and are listed too.
    """
    events = clean.groupBy(month_start("event_date").alias("year_month"), *SLICE).agg(
        F.count(F.lit(1)).alias("events")
    )
    grains = monthly_volume(volume_daily).select(*GRAIN)
    cond = [events[c] == grains[c] for c in GRAIN]
    return events.join(grains, cond, "left_anti")
