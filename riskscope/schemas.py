"""Declared schemas of the operational-risk tables and the fixed vocabulary of the model.

Every table is read under an explicit ``StructType`` so that files are never type-inferred.
Column lists here are the single source of truth for output column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A slice is the organisational unit every indicator is reported for.
SLICE = ["region", "booking_location", "team", "product"]
# A grain is one month of one slice; ``year_month`` is the first day of the month.
GRAIN = ["year_month", *SLICE]

DEFAULT_AS_OF = "2025-12-31"

RISK_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("close_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("booking_location", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("root_cause", T.StringType()),
        T.StructField("amount_chf", T.DecimalType(18, 2)),
        T.StructField("is_repeat", T.IntegerType()),
        T.StructField("mandatory_fields_missing_count", T.IntegerType()),
        T.StructField("sla_days", T.IntegerType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("is_substantiated", T.IntegerType()),
        T.StructField("client_segment", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
EVENT_COLUMNS = RISK_EVENTS.fieldNames()

VOLUME_DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("booking_location", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("transactions_count", T.IntegerType()),
        T.StructField("clients_count", T.IntegerType()),
    ]
)
# Column order of the typed volume table produced by the loader.
VOLUME_COLUMNS = ["date", *SLICE, "transactions_count", "clients_count"]

KRI_THRESHOLDS = T.StructType(
    [
        T.StructField("kri_id", T.StringType()),
        T.StructField("kri_name", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("source_tables", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("greenmax", T.DoubleType()),
        T.StructField("ambermax", T.DoubleType()),
        T.StructField("weight", T.DecimalType(9, 6)),
        T.StructField("unit", T.StringType()),
    ]
)

CALENDAR_DAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("week", T.IntegerType()),
    ]
)

BOOKING_LOCATIONS = T.StructType(
    [T.StructField("booking_location", T.StringType()), T.StructField("region", T.StringType())]
)
TEAMS = T.StructType([T.StructField("team", T.StringType())])
PRODUCTS = T.StructType([T.StructField("product", T.StringType())])
SLICE_OWNERS = T.StructType(
    [
        T.StructField("assignment_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("booking_location", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("valid_from", T.DateType()),
    ]
)

# Table name -> (schema, key column). The key is what load-time key checks look at.
TABLES = {
    "risk_events": (RISK_EVENTS, "event_id"),
    "volume_daily": (VOLUME_DAILY, None),
    "kri_thresholds": (KRI_THRESHOLDS, "kri_id"),
    "calendar_days": (CALENDAR_DAYS, "date"),
    "booking_locations": (BOOKING_LOCATIONS, "booking_location"),
    "teams": (TEAMS, "team"),
    "products": (PRODUCTS, "product"),
    "slice_owners": (SLICE_OWNERS, "assignment_id"),
}
REFERENCE_TABLES = ["kri_thresholds", "calendar_days", "booking_locations", "teams", "products"]

# The nine event types the indicators are defined over, exactly as the feed spells them.
EVENT_TYPES = [
    "Incident",
    "Complaint",
    "Processing Error",
    "High-Risk Transaction",
    "Reconciliation Break",
    "Limit Breach",
    "Data Quality Issue",
    "Overdue Task",
    "KYC Review Overdue",
]
STATUSES = ["Open", "Closed"]
SEVERITIES = ["Low", "Medium", "High", "Critical"]
HIGH_SEVERITIES = ["High", "Critical"]
# The only direction the limit table defines: a larger indicator value is worse.
HIGHER_IS_WORSE = "Higher is worse"
