"""Acting on the indicators: tracing values to events, trends of open exceptions, surges, new limits and work lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.columns import as_date, flag, is_high_severity, month_start
from riskscope.operators.analysis import kri_red_transitions
from riskscope.operators.backlog import (
    calendar_bounds, calendar_months, entry, explode_entries, fold_measures, month_list, run_entries, run_starts, running_levels,
)
from riskscope.operators.exceptions import DEFAULT_AMOUNT_LIMIT, FLAGS
from riskscope.operators.flows import closed_incident_days
from riskscope.operators.indicators import FLOW_COUNTERS, KRIS
from riskscope.operators.scoring import exact_points, grade, points_column, threshold_recalibration, traffic_light_column
from riskscope.schemas import DEFAULT_AS_OF, GRAIN, SLICE

#: Differences of scores, and relative ones between a value and its limit, that come from rounding.
ROUNDING = 1e-9


def _uses_of_event(lo, hi) -> Column:
    """Every indicator that an event enters, with the first and last month in which it does."""
    t, raised = F.col("event_type"), month_start("event_date")

    def use(kri_id: str, counts: Column, first: Column, last: Column, at_month_end: bool, contribution: Column) -> Column:
        values = {"kri_id": F.lit(kri_id), "first": first, "last": last, "at_month_end": F.lit(at_month_end), "contribution": contribution.cast("int")}
        return F.when(flag(counts & (first <= last)), F.struct(*(c.alias(name) for name, c in values.items())))

    uses = [use(k.kri_id, t == FLOW_COUNTERS[k.numerator], raised, raised, False, F.lit(1)) for k in KRIS if k.numerator in FLOW_COUNTERS]
    substantiated, days = F.col("is_substantiated"), closed_incident_days()
    uses.append(use("KRI_04", (t == "Complaint") & (substantiated != 0), raised, raised, False, substantiated))
    uses.append(use("KRI_13", days.isNotNull(), raised, raised, False, days))
    if lo is not None:
        last = F.least(F.coalesce(F.add_months(month_start("close_date"), -1), F.lit(hi)), F.lit(hi))
        starts = {state: F.when(month.isNotNull(), F.greatest(month, F.lit(lo))) for state, month in run_starts().items()}
        backlogs = [("KRI_02", "over_30", t == "Incident"), ("KRI_06", "over_sla", F.lit(True)), ("KRI_07", "overdue", t == "Overdue Task"), ("KRI_08", "overdue", t == "KYC Review Overdue")]
        uses += [use(kri_id, counts, starts[state], last, True, F.lit(1)) for kri_id, state, counts in backlogs]
    return F.array_compact(F.array(*uses))


def kri_drill_through(clean: DataFrame, volume_daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """The events behind every monthly indicator value, each with what it adds to the numerator (or mean).

    An event is listed in its own month or, for month-end backlogs, in every month at whose end it counts.
    Months and slices without business volume have no rows. Each event is expanded over its own months and meets
    the volume's grains by equality, so the work follows the size of the answer.
    """
    lo, hi = calendar_bounds(calendar)
    uses = clean.where(F.col("region").isNotNull() & F.col("team").isNotNull()).select("event_id", "event_type", *SLICE, F.inline(_uses_of_event(lo, hi)))
    monthly = uses.withColumn("year_month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))))
    grains = volume_daily.select(month_start("date").alias("year_month"), *SLICE).distinct()
    months = F.broadcast(calendar_months(calendar)).withColumn("measured", F.lit(True))
    grains = grains.join(months, "year_month", "left")
    listed = monthly.join(grains, GRAIN).where(~F.col("at_month_end") | F.col("measured"))
    return listed.select(*GRAIN, "kri_id", "event_id", "event_type", "contribution")


def exception_ageing_trend(clean: DataFrame, calendar: DataFrame, amount_limit: int = DEFAULT_AMOUNT_LIMIT) -> DataFrame:
    """Open exceptions at every month-end per slice and attention rule, with their mean age and the month's change.

    Every slice of the clean events has a row for each month-end and rule, also where nothing is open. An event
    breaks a rule over one run of months, so it adds two ledger entries for each rule instead of a row a month.
    """
    lo, hi = calendar_bounds(calendar)
    if lo is None:
        slice_types = ", ".join(f"{c} string" for c in SLICE)
        return clean.sparkSession.createDataFrame([], f"year_month date, {slice_types}, rule string, open_exceptions bigint, avg_age_days double, change bigint")
    broken = {
        "over_sla": ("over_sla", F.lit(True)),
        "high_severity": ("open", is_high_severity()),
        "overdue_task": ("overdue", F.col("event_type") == "Overdue Task"),
        "missing_fields": ("open", F.col("mandatory_fields_missing_count") > 0),
        "high_amount": ("open", F.col("amount_chf") > amount_limit),
    }
    entries = [entry(F.lit(lo), FLAGS[0], 0)]  # so that every slice has a level from the first month on
    for rule, (state, breaks) in broken.items():
        measures = [(F.when(breaks, F.lit(rule)), 1), (F.when(breaks, F.lit(f"{rule}_days")), F.unix_date("event_date"))]
        entries += run_entries({state: measures}, lo, hi)
    names = [*FLAGS, *(f"{rule}_days" for rule in FLAGS)]
    ledger = fold_measures(explode_entries(clean, SLICE, entries), SLICE, names).fillna(0, names)
    levels = running_levels(ledger, SLICE, names, hi).join(month_list(calendar), "year_month", "left_semi")
    before = Window.partitionBy(*SLICE).orderBy("year_month")
    follows = F.lag("year_month").over(before) == F.add_months("year_month", -1)
    changes = {f"{rule}_change": F.when(follows, F.col(rule) - F.lag(rule).over(before)) for rule in FLAGS}
    day = F.unix_date(F.last_day("year_month")).cast("bigint")

    def row(rule: str) -> Column:
        age = F.try_divide((F.col(rule) * day - F.col(f"{rule}_days")).cast("double"), F.col(rule).cast("double"))
        return F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("open_exceptions"), age.alias("avg_age_days"), F.col(f"{rule}_change").alias("change"))

    return levels.withColumns(changes).select(*GRAIN, F.inline(F.array(*map(row, FLAGS))))


def event_surges(clean: DataFrame, days: int = 28, least: int = 5, deviations: int = 3) -> DataFrame:
    """Days on which a location has far more events of a type than on an average day of the ``days`` before.

    A surge has ``least`` events or more, and exceeds the daily mean by more than ``deviations`` times its square
    root, the spread of independent events. Whole numbers decide, so nothing depends on rounding. The first
    ``days`` days of the feed have too little before them and aren't judged.
    """
    series = ["booking_location", "event_type"]
    daily = clean.groupBy(*series, "event_date").agg(F.count(F.lit(1)).alias("events"))
    first = daily.agg(F.min("event_date").alias("first")).scalar()
    before = Window.partitionBy(*series).orderBy(F.unix_date("event_date")).rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("events").over(before), F.lit(0))
    excess = days * F.col("events") - F.col("past")
    surge = (F.col("events") >= least) & (excess > 0) & (excess * excess > deviations * deviations * days * F.col("past"))
    judged = daily.withColumn("past", usual).where(surge & (F.col("event_date") >= F.date_add(first, days)))
    return judged.select("event_date", *series, "events", (F.col("past") / F.lit(float(days))).alias("usual_events"))


def _score(points: str) -> Column:
    graded = F.col(points).isNotNull() & F.col("weight").isNotNull()
    reached = F.sum(F.when(graded, F.col("weight") * exact_points(F.col(points)))).cast("double")
    return F.lit(100.0) * F.try_divide(reached, F.sum(F.when(graded, F.col("weight"))).cast("double"))


def recalibration_impact(long: DataFrame, thresholds: DataFrame, start: str = "2025-01-01", end: str = "2025-12-01") -> DataFrame:
    """Every risk score of the months ``start`` to ``end`` beside the one that recalibrated limits would give.

    The new limits come from the values of the same months. Weights and directions stay. A value that exceeds a
    new limit by no more than rounding counts as equal to it, since limits are often values themselves.
    """
    new = threshold_recalibration(long, thresholds, start, end).select("kri_id", "new_greenmax", "new_ambermax")
    graded = grade(long.where(F.col("year_month").between(as_date(start), as_date(end))), thresholds).join(F.broadcast(new), "kri_id", "left")
    green, amber = (F.col(c) + F.abs(F.col(c)) * ROUNDING for c in ("new_greenmax", "new_ambermax"))
    regraded = graded.withColumn("new_points", points_column(traffic_light_column(F.col("kri_value"), green, amber, F.col("direction"))))
    scores = regraded.groupBy(*GRAIN).agg(
        _score("points").alias("old_score"), _score("new_points").alias("new_score"),
        F.count_if(F.col("new_points") < F.col("points")).alias("better_kris"), F.count_if(F.col("new_points") > F.col("points")).alias("worse_kris"),
    )
    change = F.col("new_score") - F.col("old_score")
    change = F.when(F.abs(change) < ROUNDING, 0.0).otherwise(change)
    return scores.select(*GRAIN, "old_score", "new_score", change.alias("change"), "better_kris", "worse_kris")


def slice_owners_at(owners: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The owner of each slice in the assignment in force: the latest one begun, then the highest id. A vacant post has none."""
    begun = owners.where(F.col("valid_from") <= as_date(as_of))
    latest = F.max_by(F.struct("owner"), F.struct("valid_from", "assignment_id"))
    return begun.groupBy(*SLICE).agg(latest.alias("latest")).select(*SLICE, "latest.owner")


def owner_worklist(exceptions: DataFrame, scorecard: DataFrame, owners: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open exceptions and indicators that turned red in the reporting month, each with the owner of its slice.

    Items of slices without an owner, or with a NULL value, stay in the list without one.
    """
    red = kri_red_transitions(scorecard).where(F.col("year_month") == month_start(as_date(as_of)))
    items = exceptions.select(F.lit("exception").alias("item_type"), F.col("event_id").alias("item_id"), *SLICE, F.col("event_date").alias("since"))
    items = items.unionByName(red.select(F.lit("red_kri").alias("item_type"), F.col("kri_id").alias("item_id"), *SLICE, F.col("year_month").alias("since")))
    return items.join(slice_owners_at(owners, as_of), SLICE, "left").select("item_type", "item_id", *SLICE, "since", "owner")
