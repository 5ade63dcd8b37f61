"""Operational reports on the event feed: arrival lateness, repeats, losses, backlog movement,
SLA breaches, closure times, feed volumes, root causes and the day calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.columns import count_where, month_start, quarter_label, ratio
from riskscope.operators.backlog import calendar_bounds, entry, explode_entries, fold_measures, month_list, run_entries
from riskscope.schemas import SLICE


def late_arrival_report(raw: DataFrame, grace_days: int = 5) -> DataFrame:
    """Per event month, how many events first reached the feed after the month's close plus grace.

    The first arrival of an event is its earliest row; picking it is a fixed-width hash aggregate.
    """
    first = raw.groupBy("event_id").agg(
        F.min("ingested_at").alias("first_at"), F.min_by("event_date", "ingested_at").alias("event_date")
    )
    dated = first.where(F.col("event_date").isNotNull())
    late = F.to_date("first_at") > F.date_add(F.last_day("event_date"), grace_days)
    out = dated.groupBy(month_start("event_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("events"), count_where(late).alias("late_events")
    )
    return out.withColumn("late_share", ratio("late_events", "events"))


def repeat_event_rate(clean: DataFrame) -> DataFrame:
    """Share of clean events flagged as repeats, per event month and slice."""
    out = clean.groupBy(month_start("event_date").alias("year_month"), *SLICE).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce(F.col("is_repeat"), F.lit(0))).cast("bigint").alias("repeat_events"),
    )
    return out.withColumn("repeat_share", ratio("repeat_events", "events"))


def loss_amount_by_region_quarter(clean: DataFrame) -> DataFrame:
    """Financial impact of clean events by region, quarter of the event and event type."""
    return clean.groupBy("region", quarter_label("event_date").alias("quarter"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("amount_chf").alias("amount_events"),
        F.sum("amount_chf").alias("total_amount_chf"),
        F.max("amount_chf").alias("max_amount_chf"),
    )


def backlog_rollforward(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Opening, newly raised, closed and closing open events per slice and calendar month.

    Opening is the backlog at the previous month's last day, closing the backlog at this month's
    last day, and ``closed = opening + opened - closing``. Backlog levels come from the run ledger
    (a ``+1``/``-1`` per event), so the work grows with events, not events times months.
    """
    lo, hi = calendar_bounds(calendar)
    schema = (
        "year_month date, region string, booking_location string, team string, product string, "
        "opening bigint, opened bigint, closed bigint, closing bigint"
    )
    if lo is None:
        return clean.sparkSession.createDataFrame([], schema)
    before = _add_months(lo, -1)
    month = month_start("event_date")
    in_window = (month >= F.lit(lo)) & (month <= F.lit(hi))
    entries = run_entries({"open": [("level", 1)]}, before, hi) + [
        F.when(in_window, entry(month, "opened", 1)),
        # Every group is present from the first month even when all its events lie outside the window.
        entry(F.lit(before), "opened", 0),
    ]
    folded = fold_measures(explode_entries(clean, SLICE, entries), SLICE, ["level", "opened"])
    grid = folded.select(*SLICE).distinct().select(
        *SLICE, F.explode(F.sequence(F.lit(before), F.lit(hi), F.expr("INTERVAL 1 MONTH"))).alias("year_month"),
        F.lit(None).cast("bigint").alias("level"), F.lit(None).cast("bigint").alias("opened"),
    )
    dense = folded.unionByName(grid).groupBy(*SLICE, "year_month").agg(
        F.coalesce(F.sum("level"), F.lit(0)).alias("d_level"), F.coalesce(F.sum("opened"), F.lit(0)).alias("opened")
    )
    cum = Window.partitionBy(*SLICE).orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = dense.select(*SLICE, "year_month", "opened", "d_level", F.sum("d_level").over(cum).alias("closing"))
    rolled = levels.join(month_list(calendar), "year_month", "left_semi").select(
        "year_month", *SLICE,
        (F.col("closing") - F.col("d_level")).cast("bigint").alias("opening"),
        F.col("opened").cast("bigint").alias("opened"),
        "closing",
    )
    return rolled.select(
        "year_month", *SLICE, "opening", "opened",
        (F.col("opening") + F.col("opened") - F.col("closing")).cast("bigint").alias("closed"),
        F.col("closing").cast("bigint").alias("closing"),
    )


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def sla_breach_rate_by_team(clean: DataFrame) -> DataFrame:
    """Per team and month of closure, the share of clean events closed later than their SLA."""
    closed = clean.where(F.col("close_date").isNotNull())
    late = F.datediff("close_date", "event_date") > F.col("sla_days")
    out = closed.groupBy(month_start("close_date").alias("year_month"), "team").agg(
        F.count(F.lit(1)).alias("closed_events"), count_where(late).alias("closed_late")
    )
    return out.withColumn("late_share", ratio("closed_late", "closed_events"))


def _closure_days(clean: DataFrame) -> DataFrame:
    closed = clean.where(F.col("close_date").isNotNull())
    return closed.select(
        "event_type", quarter_label("event_date").alias("quarter"), F.datediff("close_date", "event_date").alias("days")
    )


def closure_time_percentiles(clean: DataFrame) -> DataFrame:
    """Count, mean, median and 90th percentile of days to close per event type and event quarter.

    Exact, interpolated percentiles: the aggregate keeps a count per distinct day value, and days to
    close take few distinct values, so its state stays small however many events there are.
    """
    return _closure_days(clean).groupBy("event_type", "quarter").agg(
        F.count(F.lit(1)).alias("closed_events"),
        F.avg("days").alias("mean_days"),
        F.percentile("days", 0.5).alias("p50_days"),
        F.percentile("days", 0.9).alias("p90_days"),
    )


def closure_time_percentiles_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of days to close from a mergeable quantile sketch."""
    out = _closure_days(clean).groupBy("event_type", "quarter").agg(
        F.count(F.lit(1)).alias("closed_events"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "event_type", "quarter", "closed_events",
        F.col("_q")[0].cast("double").alias("p50_days"), F.col("_q")[1].cast("double").alias("p90_days"),
    )


def distinct_events_monthly_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Feed rows and an estimate of distinct event ids per arrival month (HyperLogLog++)."""
    return raw.groupBy(month_start(F.to_date("ingested_at")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("feed_rows"), F.approx_count_distinct("event_id", rsd).alias("approx_events")
    )


def top_root_causes(current: DataFrame, k: int = 5, buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent root causes per event type (ties by root cause, code-point order).

    Free-text causes can be numerous, so the ranking runs in two steps: the top ``k`` within each of
    ``buckets`` hash buckets of causes, then the top ``k`` among those candidates. The overall top
    ``k`` always survives the first step, so the result is exact while no task ever ranks all the
    causes of a type.
    """
    counted = current.where(F.col("root_cause").isNotNull()).groupBy("event_type", "root_cause").agg(
        F.count(F.lit(1)).alias("events")
    )
    order = [F.desc("events"), F.asc("root_cause")]
    bucket = F.pmod(F.xxhash64("root_cause"), F.lit(buckets))
    local = counted.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("event_type", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("event_type").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("event_type", "rank", "root_cause", "events")


def calendar_build(calendar: DataFrame) -> DataFrame:
    """One row per day from the calendar's first to last date, with labels and the ISO week."""
    days = calendar.agg(F.min("date").alias("s"), F.max("date").alias("e")).where(F.col("s").isNotNull())
    d = F.col("date")
    return days.select(F.explode(F.sequence("s", "e")).alias("date")).select(
        "date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        quarter_label(d).alias("quarter"),
        F.weekofyear(d).alias("week"),
    )
