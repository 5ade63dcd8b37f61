"""What the feed said when: the change history of events, and indicators as they were first reported.

An event that is sent very often must not fill one task, so its rows are compared in two steps: within a day of
arrival, then between the days, of which an event has only so many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.columns import month_start
from riskscope.operators.backlog import calendar_bounds
from riskscope.operators.events import clean_predicate
from riskscope.operators.indicators import FLOW_MEASURES, KRI_EVENT_COLUMNS, kri_event_ledger, kri_measures_from_ledger, kri_monthly, kri_values
from riskscope.operators.scoring import kri_long, traffic_light_column
from riskscope.schemas import DEFAULT_AS_OF, EVENT_COLUMNS, GRAIN, SLICE

STATE_COLUMNS = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")]
HISTORY_COLUMNS = ["event_id", "version", "valid_from", "valid_to", "is_current", *STATE_COLUMNS]


def event_history(raw: DataFrame) -> DataFrame:
    """One row per event and version, with the period in which that version was current.

    A row of the feed opens a version if any column but ``ingested_at`` differs from the row before it in time;
    NULL equals NULL. Copies and unchanged re-deliveries open none, a return to an earlier state does. An older
    row that is delivered late takes its place in time, so the order of delivery doesn't matter.
    ``valid_to`` is NULL for the current version.
    """
    state = F.unhex(F.sha2(F.to_json(F.struct(*STATE_COLUMNS)), 256))  # NULLs are left out, empty texts aren't
    rows = raw.select("event_id", "ingested_at", *STATE_COLUMNS, state.alias("state"), F.to_date("ingested_at").alias("day"))
    in_day = Window.partitionBy("event_id", "day").orderBy("ingested_at")
    rows = rows.withColumns({"place": F.row_number().over(in_day), "before": F.lag("state").over(in_day)})
    changes = rows.where((F.col("place") == 1) | (F.col("state") != F.col("before")))
    changes = changes.withColumns({"place": F.row_number().over(in_day), "next": F.lead("ingested_at").over(in_day)})

    # Whether the first row of a day changes anything depends on the last state of the day before.
    days = changes.groupBy("event_id", "day").agg(
        F.count("*").alias("rows"), F.min(F.struct("ingested_at", "state")).alias("first"), F.max(F.struct("ingested_at", "state")).alias("last"),
        F.min(F.when(F.col("place") > 1, F.col("ingested_at"))).alias("second_at"),
    )
    between = Window.partitionBy("event_id").orderBy("day")
    days = days.withColumn("unchanged", F.coalesce(F.lag("last.state").over(between) == F.col("first.state"), F.lit(False)))
    days = days.withColumn("skipped", F.col("unchanged").cast("int"))
    opened = F.when(F.col("unchanged"), F.col("second_at")).otherwise(F.col("first.ingested_at"))
    days = days.select(
        "event_id", "day", "skipped", F.coalesce(F.sum(F.col("rows") - F.col("skipped")).over(between.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.min(opened).over(between.rowsBetween(1, Window.unboundedFollowing)).alias("later_at"),
    )
    versions = changes.join(days, ["event_id", "day"]).where(F.col("place") > F.col("skipped"))
    valid_to = F.coalesce("next", "later_at")
    return versions.select(
        "event_id", (F.col("earlier") + F.col("place") - F.col("skipped")).cast("int").alias("version"), F.col("ingested_at").alias("valid_from"),
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), *STATE_COLUMNS,
    )


def known_versions(raw: DataFrame, grace_days: int = 5) -> DataFrame:
    """The versions of events that count at the close of some month, narrowed to the columns of the indicators.

    Months close ``grace_days`` after their last day. ``known_from`` is the first month whose close saw a
    version, ``known_to`` the first that saw a newer one, or NULL. An event has at most one version for each
    month in which the feed ran.
    """
    month = month_start(F.date_sub(F.to_date("ingested_at"), grace_days))
    others = [c for c in KRI_EVENT_COLUMNS if c != "event_id"]
    last = raw.groupBy("event_id", month.alias("known_from")).agg(F.max_by(F.struct(*others), "ingested_at").alias("last"))
    newer = F.lead("known_from").over(Window.partitionBy("event_id").orderBy("known_from"))
    return last.select("event_id", "known_from", newer.alias("known_to"), "last.*")


def reported_kri_monthly(raw: DataFrame, volume_daily: DataFrame, calendar: DataFrame, as_of: str = DEFAULT_AS_OF,
                         grace_days: int = 5) -> DataFrame:
    """The 13 KRIs of every month from only those events, in the state, that were known at its close.

    All months come from one pass. A version's entries in the ledger of indicators count only in the months in
    which it was known: flows outside are dropped; backlogs, which add up over time, start no earlier than the
    first of them and are taken back after the last.
    """
    lo, hi = calendar_bounds(calendar)
    known = known_versions(raw, grace_days).where(clean_predicate(as_of))
    entries = kri_event_ledger(known, lo, hi, ["known_from", "known_to"])
    entries = entries.where(F.col("known_to").isNull() | (F.col("year_month") < F.col("known_to")))
    flow = F.col("measure").isin(FLOW_MEASURES)
    begun = F.struct(F.greatest("year_month", "known_from").alias("year_month"), F.col("value"))
    taken_back = F.when(F.col("known_to").isNotNull(), F.struct(F.col("known_to").alias("year_month"), (-F.col("value")).alias("value")))
    flows = entries.where(flow & (F.col("year_month") >= F.col("known_from"))).select(*SLICE, "year_month", "measure", "value")
    stocks = entries.where(~flow).select(*SLICE, "measure", F.explode(F.array_compact(F.array(begun, taken_back))).alias("e"))
    stocks = stocks.select(*SLICE, "e.year_month", "measure", "e.value")
    return kri_values(kri_measures_from_ledger(flows.unionByName(stocks), volume_daily, calendar, lo, hi), GRAIN)


def kri_restatement(raw: DataFrame, volume_daily: DataFrame, calendar: DataFrame, thresholds: DataFrame,
                    as_of: str = DEFAULT_AS_OF, grace_days: int = 5) -> DataFrame:
    """Every indicator value as first reported at its month's close beside today's, with both colours."""
    values = {"reported": reported_kri_monthly(raw, volume_daily, calendar, as_of, grace_days), "current": kri_monthly(raw, volume_daily, calendar, as_of)}
    both = [kri_long(frame).select(*GRAIN, "kri_id", *(F.when(F.lit(n == name), F.col("kri_value")).alias(f"{n}_value") for n in values)) for name, frame in values.items()]
    rows = both[0].unionByName(both[1]).groupBy(*GRAIN, "kri_id").agg(*(F.max(f"{n}_value").alias(f"{n}_value") for n in values))  # NULL slice values meet
    limits = thresholds.select("kri_id", "greenmax", "ambermax", "direction")
    graded = rows.join(limits, "kri_id", "left").withColumns(
        {f"{n}_light": traffic_light_column(F.col(f"{n}_value"), F.col("greenmax"), F.col("ambermax"), F.col("direction")) for n in values}
    )
    return graded.select(
        *GRAIN, "kri_id", "reported_value", "current_value", (F.col("current_value") - F.col("reported_value")).alias("change"),
        "reported_light", "current_light", (~F.col("reported_light").eqNullSafe(F.col("current_light"))).alias("colour_changed"),
    )
