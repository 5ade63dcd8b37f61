"""Data-quality checks on the event feed and the volume feed.

The five event rules run on the current version of every event, before cleaning, and are
independent, so one event may break several. A NULL compared value breaks no rule. All counts come
from a single pass with conditional aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.functions.columns import as_date, count_where, flag
from riskscope.operators.events import clean_predicate, current_events
from riskscope.schemas import DEFAULT_AS_OF, EVENT_TYPES, SEVERITIES, SLICE, STATUSES

MISSING_LOCATION = "Missing BookingLocation"
MISSING_PRODUCT = "Missing Product"
FUTURE_DATE = "Future EventDate"
NEGATIVE_AMOUNT = "Negative Amount"
MISSING_FIELDS = "Missing Mandatory Fields"

DQ_COLUMNS = ["event_id", *SLICE, "event_date", "amount_chf", "mandatory_fields_missing_count"]
ISSUE_COLUMNS = ["event_id", "region", "booking_location", "team", "product", "event_date"]


def dq_rules(as_of: str = DEFAULT_AS_OF) -> dict[str, Column]:
    """The five event rules, by label, as NULL-safe predicates."""
    return {
        MISSING_LOCATION: F.col("booking_location").isNull(),
        MISSING_PRODUCT: F.col("product").isNull(),
        FUTURE_DATE: flag(F.col("event_date") > as_date(as_of)),
        NEGATIVE_AMOUNT: flag(F.col("amount_chf") < 0),
        MISSING_FIELDS: flag(F.col("mandatory_fields_missing_count") > 0),
    }


def dq_summary(current: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Events breaking each rule: always five rows, zeros included, largest count first."""
    rules = dq_rules(as_of)
    counts = current.agg(*[count_where(c).alias(f"r{i}") for i, c in enumerate(rules.values())])
    pairs = F.array(*[F.struct(F.lit(label).alias("issue"), F.col(f"r{i}").alias("cnt"))
                      for i, label in enumerate(rules)])
    return counts.select(F.inline(pairs)).orderBy(F.desc("cnt"), F.asc("issue"))


def dq_issues_long(current: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per current event and rule it breaks."""
    rules = dq_rules(as_of)
    broken = F.filter(F.array(*[F.when(c, F.lit(label)) for label, c in rules.items()]), lambda x: x.isNotNull())
    exploded = current.select(*ISSUE_COLUMNS, F.explode(broken).alias("issue"))
    return exploded.select("event_id", "issue", *SLICE, "event_date")


def dq_rule_items(current: DataFrame, rule: str, as_of: str = DEFAULT_AS_OF, extra: list[str] | None = None) -> DataFrame:
    """Current events breaking one rule, with their slice and date (and ``extra`` columns)."""
    return current.where(dq_rules(as_of)[rule]).select(*ISSUE_COLUMNS, *(extra or []))


def dq_raw_vs_clean(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Feed rows, current events, clean events and events removed by cleaning, from one aggregate."""
    current = current_events(raw, ["booking_location", "product", "event_date"], with_row_count=True)
    counts = current.agg(
        F.sum("feed_rows").cast("bigint").alias("feed_rows"),
        F.count(F.lit(1)).alias("raw_count"),
        count_where(clean_predicate(as_of)).alias("clean_count"),
    )
    return counts.select(
        F.coalesce(F.col("feed_rows"), F.lit(0)).cast("bigint").alias("feed_rows"),
        "raw_count", "clean_count",
        (F.col("raw_count") - F.col("clean_count")).alias("removed_count"),
    )


def location_region_lookup(current: DataFrame, locations: DataFrame) -> DataFrame:
    """Each current event with its location's region from the location table and whether they agree."""
    dim = locations.select("booking_location", F.col("region").alias("dim_region"))
    joined = current.select("event_id", "booking_location", "region").join(dim, "booking_location", "left")
    return joined.select(
        "event_id", "booking_location", "region", "dim_region",
        flag(F.col("dim_region") == F.col("region")).alias("region_matches"),
    )


VOLUME_ISSUES = [
    "Null slice value", "Null count", "Zero transactions", "Unknown slice value", "Region mismatch", "Repeated row",
]


def volume_quality_report(volume: DataFrame, locations: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    """Defect counts over the daily volume rows: six rows, zeros included.

    Rows are first combined into distinct rows with their multiplicity (map-side), so repeated rows
    are counted from the same aggregate that feeds every other rule.
    """
    cols = volume.columns
    distinct = volume.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    loc = locations.select("booking_location", F.col("region").alias("_dim_region"), F.lit(True).alias("_known_loc"))
    team = teams.select("team", F.lit(True).alias("_known_team"))
    prod = products.select("product", F.lit(True).alias("_known_product"))
    checked = distinct.join(loc, "booking_location", "left").join(team, "team", "left").join(prod, "product", "left")
    known_loc = flag(F.col("_known_loc"))
    unknown = (
        (F.col("booking_location").isNotNull() & ~known_loc)
        | (F.col("team").isNotNull() & ~flag(F.col("_known_team")))
        | (F.col("product").isNotNull() & ~flag(F.col("_known_product")))
    )
    rules = {
        "Null slice value": F.col("region").isNull() | F.col("booking_location").isNull() | F.col("team").isNull()
        | F.col("product").isNull(),
        "Null count": F.col("transactions_count").isNull() | F.col("clients_count").isNull(),
        "Zero transactions": flag(F.col("transactions_count") == 0),
        "Unknown slice value": unknown,
        "Region mismatch": known_loc & ~flag(F.col("region") == F.col("_dim_region")),
    }
    n = F.col("_n")
    sums = checked.agg(
        *[F.sum(F.when(flag(c), n).otherwise(0)).alias(f"r{i}") for i, c in enumerate(rules.values())],
        (F.sum(n) - F.count(F.lit(1))).alias("r_repeat"),
    )
    names = [*[f"r{i}" for i in range(len(rules))], "r_repeat"]
    pairs = F.array(*[F.struct(F.lit(label).alias("issue"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows"))
                      for label, c in zip(VOLUME_ISSUES, names)])
    return sums.select(F.inline(pairs))


# Category columns of an event checked for conformance, and where their allowed values come from.
CONFORMANCE_COLUMNS = ["booking_location", "team", "product", "event_type", "status", "severity"]


def allowed_values(locations: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    """(column_name, value): all values that the category columns may have."""
    fixed = [("event_type", v) for v in EVENT_TYPES] + [("status", v) for v in STATUSES] + [
        ("severity", v) for v in SEVERITIES
    ]
    allowed = locations.sparkSession.createDataFrame(fixed, "column_name string, value string")
    for table, column in ((locations, "booking_location"), (teams, "team"), (products, "product")):
        allowed = allowed.unionByName(table.select(F.lit(column).alias("column_name"), F.col(column).alias("value")))
    return allowed


def slice_conformance_report(current: DataFrame, locations: DataFrame, teams: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Every non-NULL value of the event category columns that is not an allowed value, with the
    number of current events holding it. Comparison is exact (case, blanks and Unicode form count)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CONFORMANCE_COLUMNS])
    values = current.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("events"))
    allowed = allowed_values(locations, teams, products)
    return counted.join(allowed, ["column_name", "value"], "left_anti")
