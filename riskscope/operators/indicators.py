"""The 13 monthly key risk indicators (KRIs) per month and slice.

The grains are the months and slices that have business volume. Events reach a grain when their
month and all four slice values equal the grain's; a NULL slice value matches nothing.

:func:`kri_measures` computes every numerator and denominator in one pass over the clean events:
each event becomes a few ledger rows (its monthly flow counts, plus the start and end of each
month-end backlog state), which are unioned with the daily volume rows and summed per grain with a
map-side partial aggregate. A running sum per slice over those aggregated rows turns backlog deltas
into month-end stocks. The raw feed is shuffled once (to pick current event versions); everything
after that works on rows already combined per grain.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscope.functions.columns import kri_rate, month_start
from riskscope.operators.backlog import calendar_bounds, entry, explode_entries, fold_measures, month_list, run_entries
from riskscope.operators.events import clean_predicate, events_clean
from riskscope.operators.flows import closed_incident_days, monthly_event_counts, monthly_volume
from riskscope.schemas import DEFAULT_AS_OF, GRAIN, SLICE


@dataclass(frozen=True)
class Kri:
    kri_id: str
    column: str
    numerator: str
    denominator: str | None  # None: a mean of days rather than a rate
    scale: int


# The 13 indicators: id, output column, numerator, denominator and scale.
KRIS = [
    Kri("KRI_01", "kri_01_incident_rate_per_1k_txn", "incidents", "transactions_count", 1000),
    Kri("KRI_02", "kri_02_aged_open_inc_over30_per_10k_clients", "open_incidents_over_30", "clients_count", 10000),
    Kri("KRI_03", "kri_03_complaint_rate_per_10k_clients", "complaints", "clients_count", 10000),
    Kri("KRI_04", "kri_04_substantiated_complaints_per_10k_clients", "substantiated_complaints", "clients_count", 10000),
    Kri("KRI_05", "kri_05_processing_error_rate_per_1k_txn", "processing_errors", "transactions_count", 1000),
    Kri("KRI_06", "kri_06_open_items_over_sla_per_10k_clients", "open_items_over_sla", "clients_count", 10000),
    Kri("KRI_07", "kri_07_overdue_tasks_per_10k_clients", "overdue_tasks", "clients_count", 10000),
    Kri("KRI_08", "kri_08_kyc_overdue_per_10k_clients", "kyc_overdue", "clients_count", 10000),
    Kri("KRI_09", "kri_09_high_risk_txn_per_1k_txn", "high_risk_txns", "transactions_count", 1000),
    Kri("KRI_10", "kri_10_recon_breaks_per_1k_txn", "recon_breaks", "transactions_count", 1000),
    Kri("KRI_11", "kri_11_limit_breaches_per_1k_txn", "limit_breaches", "transactions_count", 1000),
    Kri("KRI_12", "kri_12_dq_issues_per_1k_txn", "dq_issues", "transactions_count", 1000),
    Kri("KRI_13", "kri_13_avg_incident_closure_days", "closure_days_sum", None, 1),
]
KRI_COLUMNS = [k.column for k in KRIS]
KRI_BY_ID = {k.kri_id: k for k in KRIS}

# Monthly flow counters: counter name -> event type counted.
FLOW_COUNTERS = {
    "incidents": "Incident",
    "complaints": "Complaint",
    "processing_errors": "Processing Error",
    "high_risk_txns": "High-Risk Transaction",
    "recon_breaks": "Reconciliation Break",
    "limit_breaches": "Limit Breach",
    "dq_issues": "Data Quality Issue",
}
FLOW_MEASURES = [*FLOW_COUNTERS, "substantiated_complaints", "closure_days_sum", "closed_incidents"]
# Month-end stock counters, carried in the ledger as deltas.
STOCK_MEASURES = ["open_incidents_over_30", "open_items_over_sla", "overdue_tasks", "kyc_overdue"]
VOLUME_MEASURES = ["transactions_count", "clients_count", "volume_rows"]
LEDGER_MEASURES = FLOW_MEASURES + STOCK_MEASURES
# Event columns the indicators read.
KRI_EVENT_COLUMNS = [
    "event_id", "event_type", "event_date", "close_date", "status", *SLICE, "sla_days", "due_date", "is_substantiated",
]


# Expression templates are pure functions of their parameters; each is built once per process, since
# every Column built from Python is a round trip to the JVM.
@lru_cache(maxsize=None)
def _flow_entries() -> tuple[F.Column, ...]:
    """Monthly flow entries of an event, in its event month."""
    t = F.col("event_type")
    counter = None
    for name, typ in FLOW_COUNTERS.items():
        counter = F.when(t == typ, F.lit(name)) if counter is None else counter.when(t == typ, F.lit(name))
    month = month_start("event_date")
    days = closed_incident_days()
    return (
        F.when(counter.isNotNull(), entry(month, counter, 1)),
        F.when(t == "Complaint", entry(month, "substantiated_complaints", F.coalesce(F.col("is_substantiated"), F.lit(0)))),
        F.when(days.isNotNull(), entry(month, "closure_days_sum", days)),
        F.when(days.isNotNull(), entry(month, "closed_incidents", 1)),
    )


@lru_cache(maxsize=64)
def _stock_entries(lo, hi) -> tuple[F.Column, ...]:
    """Month-end stock entries: runs of the backlog states the indicators count."""
    t = F.col("event_type")
    overdue = F.when(t == "Overdue Task", F.lit("overdue_tasks")).when(t == "KYC Review Overdue", F.lit("kyc_overdue"))
    measures = {
        "over_30": [(F.when(t == "Incident", F.lit("open_incidents_over_30")), 1)],
        "over_sla": [("open_items_over_sla", 1)],
        "overdue": [(overdue, 1)],
    }
    return tuple(run_entries(measures, lo, hi))


def kri_event_ledger(clean: DataFrame, lo, hi, keep: list[str] | None = None) -> DataFrame:
    """Ledger entries (``SLICE, year_month, measure, value``) of clean events for the indicators.

    Monthly flow counts land in the event month; month-end stock runs add a start and an end entry,
    clipped to the calendar months ``lo`` … ``hi``. Events with a NULL slice value can reach no
    grain and give no entries. Summing entries is additive, so the ledger of a changed event can be
    replaced by adding its new entries and subtracting its old ones. Entries carry the columns ``keep``.
    """
    matchable = clean.where(F.col("region").isNotNull() & F.col("team").isNotNull())
    entries = [*_flow_entries(), *(_stock_entries(lo, hi) if lo is not None else ())]
    return explode_entries(matchable, [*SLICE, *(keep or [])], entries)


def kri_measures_from_ledger(event_rows: DataFrame, volume_daily: DataFrame, calendar: DataFrame, lo, hi) -> DataFrame:
    """Per volume grain: denominators, numerators and closure sums from event ledger entries.

    ``event_rows`` may be raw entries or entries already summed per slice, month and measure.
    Stocks are measured at the grain month's last day for months with a calendar row, else 0.
    """
    month = month_start("date")
    volume_entries = F.array(
        entry(month, "transactions_count", F.col("transactions_count")),
        entry(month, "clients_count", F.col("clients_count")),
        entry(month, "volume_rows", 1),
    )
    volume_rows = volume_daily.select(*SLICE, F.explode(volume_entries).alias("_e")).select(*SLICE, "_e.*")
    summed = fold_measures(event_rows.unionByName(volume_rows), SLICE, LEDGER_MEASURES + VOLUME_MEASURES)
    cum = Window.partitionBy(*SLICE).orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_stocks = summed.select(
        *GRAIN,
        *FLOW_MEASURES,
        "transactions_count",
        "clients_count",
        "volume_rows",
        *[F.sum(m).over(cum).alias(m) for m in STOCK_MEASURES],
    ).where(F.col("volume_rows") > 0)
    if lo is None:
        in_calendar = with_stocks.withColumn("_in_calendar", F.lit(False))
    else:
        months = month_list(calendar).withColumn("_in_calendar", F.lit(True))
        in_calendar = with_stocks.join(months, "year_month", "left")
    stock = F.col("_in_calendar")
    return in_calendar.select(
        *GRAIN,
        "transactions_count",
        "clients_count",
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in FLOW_MEASURES],
        *[F.when(stock, F.coalesce(F.col(m), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(m)
          for m in STOCK_MEASURES],
    )


def clean_for_kris(raw: DataFrame, as_of: str = DEFAULT_AS_OF, current: bool = False) -> DataFrame:
    """The clean events, narrowed to the columns the indicators read.

    With ``current`` the input already holds one current row per event (a curated table), so the
    de-duplication step is skipped.
    """
    if current:
        return raw.where(clean_predicate(as_of)).select(*KRI_EVENT_COLUMNS)
    return events_clean(raw, as_of, KRI_EVENT_COLUMNS)


def kri_measures(raw: DataFrame, volume_daily: DataFrame, calendar: DataFrame, as_of: str = DEFAULT_AS_OF,
                 month: str | None = None, current: bool = False) -> DataFrame:
    """Per volume grain: both denominators, every KRI numerator and the incident closure sums.

    With ``month`` (a month's first day) only that month's grains are computed: volume rows are
    pruned at the scan and ledger entries after that month are dropped before aggregating.
    """
    lo, hi = calendar_bounds(calendar)
    event_rows = kri_event_ledger(clean_for_kris(raw, as_of, current), lo, hi)
    if month is not None:
        first = F.lit(month).cast("date")
        event_rows = event_rows.where(F.col("year_month") <= first)
        volume_daily = volume_daily.where(F.col("date").between(first, F.last_day(first)))
    return kri_measures_from_ledger(event_rows, volume_daily, calendar, lo, hi)


def kri_values(measures: DataFrame, keys: list[str]) -> DataFrame:
    """The 13 KRI columns from numerators and denominators; zero or NULL denominators give 0."""
    return measures.select(*keys, *_kri_value_columns())


@lru_cache(maxsize=None)
def _kri_value_columns() -> tuple[F.Column, ...]:
    cols = []
    for k in KRIS:
        if k.denominator is None:
            n = F.col("closed_incidents")
            value = F.when(n > 0, F.col("closure_days_sum").cast("double") / n.cast("double")).otherwise(F.lit(0.0))
        else:
            value = kri_rate(k.numerator, k.denominator, k.scale)
        cols.append(value.alias(k.column))
    return tuple(cols)


def kri_monthly(raw: DataFrame, volume_daily: DataFrame, calendar: DataFrame, as_of: str = DEFAULT_AS_OF,
                month: str | None = None, current: bool = False) -> DataFrame:
    """The 13 KRIs for every month and slice with business volume (exactly one row per grain)."""
    return kri_values(kri_measures(raw, volume_daily, calendar, as_of, month, current), GRAIN)


def single_kri(kri_id: str, raw: DataFrame, volume_daily: DataFrame, calendar: DataFrame,
               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One KRI column for every grain."""
    return kri_monthly(raw, volume_daily, calendar, as_of).select(*GRAIN, KRI_BY_ID[kri_id].column)


def kri_pooled_by_region(raw: DataFrame, volume_daily: DataFrame, calendar: DataFrame,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 13 KRIs per month and region from pooled numerators and denominators.

    Numerators and denominators are summed over the region's grains before dividing, so large
    slices weigh more than in an average of slice rates. NULL regions form their own group.
    """
    measures = kri_measures(raw, volume_daily, calendar, as_of)
    names = ["transactions_count", "clients_count", *FLOW_MEASURES, *STOCK_MEASURES]
    pooled = measures.groupBy("year_month", "region").agg(*[F.sum(m).alias(m) for m in names])
    return kri_values(pooled, ["year_month", "region"])


def kri_base(clean: DataFrame, volume_daily: DataFrame) -> DataFrame:
    """Monthly volumes beside the monthly event counters of the same grain (0 when none match)."""
    counts = monthly_event_counts(clean)
    t = F.col("event_type")
    counters = counts.groupBy(*GRAIN).agg(
        *[F.sum(F.when(t == typ, F.col("event_count"))).alias(name) for name, typ in FLOW_COUNTERS.items()],
        F.sum(F.when(t == "Complaint", F.col("substantiated_count"))).alias("substantiated_complaints"),
    )
    volume = monthly_volume(volume_daily)
    cond = [volume[c] == counters[c] for c in GRAIN]
    joined = volume.join(counters, cond, "left")
    order = ["incidents", "complaints", "substantiated_complaints", "processing_errors", "high_risk_txns",
             "recon_breaks", "limit_breaches", "dq_issues"]
    return joined.select(
        *[volume[c] for c in GRAIN],
        volume["transactions_count"],
        volume["clients_count"],
        *[F.coalesce(counters[c], F.lit(0)).cast("bigint").alias(c) for c in order],
    )
