"""Month-end backlogs: which events are open at each month-end, and how old they are.

An event is open at month-end ``d`` when ``event_date <= d`` and it has no close date or one after
``d``; its age is ``d - event_date``. Only months that have a calendar row are measured, and a
month's snapshot is taken on its true last day.

Two forms are offered:

* :func:`open_items` lists every (event, month-end) pair. Its size is the size of the answer, so it
  is built by exploding each event over its open months and joining the calendar's month list on
  equality, never by comparing every event with every month-end.
* :func:`backlog_ledger` and :func:`open_snapshot` count the backlog without that expansion. Being
  open, being older than 30 days, being past the SLA and being overdue each hold over one run of
  consecutive months per event, so each event contributes a ``+1`` in the first month and a ``-1``
  in the month the run ends. The deltas are summed per group and month with a map-side partial
  aggregate, and a running sum over the (small) aggregated rows gives the month-end counts. The
  work grows with the number of events, not events times months.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.columns import month_start
from riskscope.schemas import SLICE

# Last representable day, as days since 1970-01-01 (9999-12-31).
_MAX_EPOCH_DAY = 2_932_896

# Event columns the backlog reads.
BACKLOG_COLUMNS = ["event_id", "event_type", "event_date", "close_date", *SLICE, "sla_days", "due_date"]

BACKLOG_MEASURES = ["d_open", "d_over_30", "d_over_sla", "d_overdue", "d_age_base"]


def calendar_months(calendar: DataFrame) -> DataFrame:
    """Distinct first days of the months that have at least one calendar row."""
    return calendar.select(month_start("date").alias("year_month")).where(F.col("year_month").isNotNull()).distinct()


def month_ends(calendar: DataFrame) -> DataFrame:
    """The last day of every month that has a calendar row, even when the calendar stops earlier."""
    return calendar.select(F.last_day("date").alias("month_end")).where(F.col("month_end").isNotNull()).distinct()


def calendar_bounds(calendar: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last calendar month (as month starts); two scalars from a fixed-size table."""
    row = calendar.agg(F.min(month_start("date")).alias("lo"), F.max(month_start("date")).alias("hi")).first()
    return row["lo"], row["hi"]


def month_list(calendar: DataFrame) -> DataFrame:
    """The calendar's months for a broadcast; dates from year 1 to 9999 have 119,988 months at most."""
    return F.broadcast(calendar_months(calendar))


def open_items(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per clean event and month-end at which it is open, with its age in days."""
    lo, hi = calendar_bounds(calendar)
    schema = (
        "month_end date, region string, booking_location string, team string, product string, "
        "event_type string, event_id string, age_days int, sla_days int, due_date date"
    )
    if lo is None:
        return clean.sparkSession.createDataFrame([], schema)
    first = F.greatest(month_start("event_date"), F.lit(lo))
    last = F.least(
        F.coalesce(F.add_months(month_start("close_date"), -1), F.lit(hi)),
        F.lit(hi),
    )
    expanded = clean.where(first <= last).select(
        "event_id", "event_type", "event_date", "sla_days", "due_date", *SLICE,
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("year_month"),
    )
    joined = expanded.join(month_list(calendar), "year_month")
    return joined.select(
        F.last_day("year_month").alias("month_end"),
        *SLICE,
        "event_type",
        "event_id",
        F.datediff(F.last_day("year_month"), F.col("event_date")).alias("age_days"),
        "sla_days",
        "due_date",
    )


def _month_after(start: Column, days: Column) -> Column:
    """Month of the day ``days`` after ``start``, or NULL when that day is past 9999-12-31."""
    epoch = F.unix_date(start).cast("bigint") + days.cast("bigint")
    return F.when(epoch <= F.lit(_MAX_EPOCH_DAY), month_start(F.date_from_unix_date(epoch.cast("int"))))


def _from_month(first: Column, start: Column) -> Column:
    """The later of both months, or NULL when ``start`` is NULL because it is never reached."""
    return F.when(start.isNotNull(), F.greatest(first, start))


def run_starts() -> dict[str, Column]:
    """First month of each backlog state of an event; every state ends at the close month.

    * open: the event month.
    * older than 30 days: the month of ``event_date + 31``, the first day with age above 30.
    * past the SLA: the month of ``event_date + sla_days + 1``; never with a NULL SLA.
    * overdue: the month of ``due_date + 1``, the first day after the due day; never without one.
    States cannot start before the event month. One that would start after 9999-12-31 never does.
    """
    e = F.col("event_date")
    first = month_start(e)
    sla_start = F.when(
        F.col("sla_days").isNotNull(),
        F.when(F.col("sla_days") < 0, first).otherwise(
            _from_month(first, _month_after(e, F.col("sla_days").cast("bigint") + 1))
        ),
    )
    due_start = F.when(
        F.col("due_date").isNotNull(),
        _from_month(first, _month_after(F.col("due_date"), F.lit(1))),
    )
    return {
        "open": first,
        "over_30": _month_after(e, F.lit(31)),
        "over_sla": sla_start,
        "overdue": due_start,
    }


def entry(month: Column, measure: Column | str, value: Column | int) -> Column:
    """One ledger entry: ``value`` added to ``measure`` in ``month``."""
    name = F.lit(measure) if isinstance(measure, str) else measure
    amount = F.lit(value) if isinstance(value, int) else value
    return F.struct(month.alias("year_month"), name.alias("measure"), amount.cast("bigint").alias("value"))


def run_entries(measures: dict[str, list[tuple[Column | str, Column | int]]], lo: dt.date, hi: dt.date) -> list[Column]:
    """Ledger entries for the runs of each backlog state, clipped to the months ``lo`` … ``hi``.

    ``measures[state]`` lists ``(measure, value)`` pairs a run of ``state`` adds while it lasts (a
    NULL measure name means the event does not count). Each run gives ``+value`` in its first month
    and ``-value`` in its close month. A start before ``lo`` is moved to ``lo``, so the running sum
    at ``lo`` already includes earlier events; runs that start after ``hi`` or end before they
    start are dropped, and an end after ``hi`` is never reached. Missing entries are NULL.
    """
    starts = run_starts()
    end = month_start("close_date")
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    out = []
    for state, pairs in measures.items():
        start = starts[state]
        first = F.greatest(start, lo_c)
        runs = start.isNotNull() & (first <= hi_c) & (end.isNull() | (end > first))
        ends = runs & end.isNotNull() & (end <= hi_c)
        for measure, value in pairs:
            amount = F.lit(value) if isinstance(value, int) else value
            counted = runs if isinstance(measure, str) else runs & measure.isNotNull()
            out.append(F.when(counted, entry(first, measure, amount)))
            out.append(F.when(counted & ends, entry(end, measure, -amount)))
    return out


def explode_entries(df: DataFrame, keys: list[str], entries: list[Column]) -> DataFrame:
    """One row per non-NULL ledger entry: ``keys + year_month, measure, value``."""
    arr = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return df.select(*keys, F.explode(arr).alias("_e")).select(*keys, "_e.*")


def fold_measures(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sum long ledger rows into one column per measure, per ``keys`` and month.

    A single hash aggregate with a map-side partial step; a measure without entries is NULL.
    """
    return rows.groupBy(*keys, "year_month").agg(*_measure_sums(tuple(measures)))


@lru_cache(maxsize=None)
def _measure_sums(measures: tuple[str, ...]) -> tuple[Column, ...]:
    # Built once per measure list: every Column built from Python is a round trip to the JVM.
    m = F.col("measure")
    return tuple(F.sum(F.when(m == name, F.col("value"))).alias(name) for name in measures)


def backlog_ledger(clean: DataFrame, keys: list[str], lo: dt.date, hi: dt.date) -> DataFrame:
    """Backlog deltas of clean events summed per ``keys`` and month (months clipped to lo … hi).

    Measures: ``d_open``, ``d_over_30``, ``d_over_sla``, ``d_overdue`` (counts) and ``d_age_base``
    (sum of event days since 1970, for mean ages).
    """
    rows = explode_entries(clean, keys, list(_backlog_entries(lo, hi)))
    folded = fold_measures(rows, keys, BACKLOG_MEASURES)
    return folded.select(*keys, "year_month", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in BACKLOG_MEASURES])


@lru_cache(maxsize=64)
def _backlog_entries(lo: dt.date, hi: dt.date) -> tuple[Column, ...]:
    measures = {
        "open": [("d_open", 1), ("d_age_base", F.unix_date("event_date"))],
        "over_30": [("d_over_30", 1)],
        "over_sla": [("d_over_sla", 1)],
        "overdue": [("d_overdue", 1)],
    }
    return tuple(run_entries(measures, lo, hi))


def running_levels(ledger: DataFrame, keys: list[str], measures: list[str], hi: dt.date) -> DataFrame:
    """Turn per-month deltas into the level at every month from the first delta up to ``hi``.

    The running sum is taken over aggregated rows (one per group and month with a change), and each
    level is repeated for the months until the group's next change.
    """
    w = Window.partitionBy(*keys).orderBy("year_month")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = ledger.select(
        *keys,
        "year_month",
        *[F.sum(m).over(cum).alias(m) for m in measures],
        F.lead("year_month").over(w).alias("_next"),
    )
    until = F.coalesce(F.add_months("_next", -1), F.lit(hi))
    return levels.select(
        *keys,
        F.explode(F.sequence("year_month", until, F.expr("INTERVAL 1 MONTH"))).alias("year_month"),
        *measures,
    )


def open_snapshot(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Month-end backlog per month, slice and event type: open, aged, past-SLA and overdue items.

    One row per group and calendar month with at least one open item. ``avg_age_days`` is the
    mean age, computed exactly from the count and the summed event days.
    """
    lo, hi = calendar_bounds(calendar)
    keys = [*SLICE, "event_type"]
    out_cols = [
        "year_month", *keys, "open_count", "open_over_30", "open_over_sla", "overdue_count", "avg_age_days"
    ]
    if lo is None:
        return clean.sparkSession.createDataFrame(
            [],
            "year_month date, region string, booking_location string, team string, product string, "
            "event_type string, open_count bigint, open_over_30 bigint, open_over_sla bigint, "
            "overdue_count bigint, avg_age_days double",
        )
    levels = running_levels(backlog_ledger(clean, keys, lo, hi), keys, BACKLOG_MEASURES, hi)
    levels = levels.where(F.col("d_open") > 0).join(month_list(calendar), "year_month", "left_semi")
    n = F.col("d_open")
    mean_age = (n * F.unix_date(F.last_day("year_month")).cast("bigint") - F.col("d_age_base")).cast("double") / n.cast(
        "double"
    )
    return levels.select(
        "year_month",
        *keys,
        n.alias("open_count"),
        F.col("d_over_30").alias("open_over_30"),
        F.col("d_over_sla").alias("open_over_sla"),
        F.col("d_overdue").alias("overdue_count"),
        mean_age.alias("avg_age_days"),
    ).select(*out_cols)


def open_backlog(snapshot: DataFrame) -> DataFrame:
    """The four backlog counts the indicators use, per month and slice.

    A measure is NULL when the slice-month has no snapshot row of its event type.
    """
    t = F.col("event_type")
    return snapshot.groupBy("year_month", *SLICE).agg(
        F.sum(F.when(t == "Incident", F.col("open_over_30"))).alias("open_incidents_over_30"),
        F.sum("open_over_sla").alias("open_items_over_sla"),
        F.sum(F.when(t == "Overdue Task", F.col("overdue_count"))).alias("overdue_tasks"),
        F.sum(F.when(t == "KYC Review Overdue", F.col("overdue_count"))).alias("kyc_overdue"),
    )
