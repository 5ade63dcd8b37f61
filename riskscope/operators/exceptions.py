"""Open exceptions at the reporting date: clean events still open that need attention.

An event is open at ``as_of`` when it has no close date or one after ``as_of`` (the status column is
not used); its age is ``as_of - event_date``. Each attention rule is a boolean flag in which a NULL
operand counts as false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.functions.columns import as_date, count_where, flag, is_high_severity
from riskscope.schemas import DEFAULT_AS_OF, SLICE

DEFAULT_AMOUNT_LIMIT = 250_000

# Event columns the exception lists read.
EXCEPTION_EVENT_COLUMNS = [
    "event_id", "event_type", "event_date", "close_date", "status", *SLICE, "severity", "amount_chf", "sla_days",
    "due_date", "mandatory_fields_missing_count",
]
EXCEPTION_COLUMNS = [
    "event_id", "event_type", "event_date", "close_date", "status", "region", "booking_location", "team", "product",
    "severity", "amount_chf", "sla_days", "due_date", "mandatory_fields_missing_count", "age_days",
]
FLAGS = ["over_sla", "high_severity", "overdue_task", "missing_fields", "high_amount"]
# The column each single-rule item list shows beside the event.
FLAG_DETAIL = {
    "over_sla": ["age_days", "sla_days"],
    "high_severity": ["age_days", "severity"],
    "overdue_task": ["age_days", "due_date"],
    "missing_fields": ["age_days", "mandatory_fields_missing_count"],
    "high_amount": ["age_days", "amount_chf"],
}
ITEM_COLUMNS = ["event_id", "event_type", "event_date", "region", "booking_location", "team", "product"]


def open_at_cutoff(clean: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean events open at ``as_of``, with ``age_days``."""
    cutoff = as_date(as_of)
    still_open = (F.col("event_date") <= cutoff) & (F.col("close_date").isNull() | (F.col("close_date") > cutoff))
    return clean.where(still_open).withColumn("age_days", F.datediff(cutoff, F.col("event_date")))


def exception_flags(as_of: str = DEFAULT_AS_OF, amount_limit: int = DEFAULT_AMOUNT_LIMIT) -> dict[str, Column]:
    """The five attention rules as NULL-safe boolean columns (need ``age_days``)."""
    return {
        "over_sla": flag(F.col("age_days") > F.col("sla_days")),
        "high_severity": flag(is_high_severity()),
        "overdue_task": flag((F.col("event_type") == "Overdue Task") & (F.col("due_date") < as_date(as_of))),
        "missing_fields": flag(F.col("mandatory_fields_missing_count") > 0),
        "high_amount": flag(F.col("amount_chf") > F.lit(amount_limit)),
    }


def exceptions_as_of(clean: DataFrame, as_of: str = DEFAULT_AS_OF,
                     amount_limit: int = DEFAULT_AMOUNT_LIMIT) -> DataFrame:
    """Clean events open at ``as_of`` that break at least one rule, one row each, with all flags."""
    flags = exception_flags(as_of, amount_limit)
    flagged = open_at_cutoff(clean, as_of).select(*EXCEPTION_COLUMNS, *[c.alias(n) for n, c in flags.items()])
    any_flag = F.col(FLAGS[0])
    for name in FLAGS[1:]:
        any_flag = any_flag | F.col(name)
    return flagged.where(any_flag)


def flagged_items(clean: DataFrame, rule: str, as_of: str = DEFAULT_AS_OF,
                  amount_limit: int = DEFAULT_AMOUNT_LIMIT) -> DataFrame:
    """Clean events open at ``as_of`` that break one rule, with the values that rule looks at."""
    condition = exception_flags(as_of, amount_limit)[rule]
    return open_at_cutoff(clean, as_of).where(condition).select(*ITEM_COLUMNS, *FLAG_DETAIL[rule])


def exception_summary(exceptions: DataFrame) -> DataFrame:
    """Open exceptions per slice, in total and per rule."""
    return exceptions.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("exceptions"), *[count_where(F.col(n)).alias(n) for n in FLAGS]
    )


# Age buckets (label, lowest age, highest age) of the open backlog.
AGE_BUCKETS = [("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365), (">365", 366, None)]


def open_backlog_ageing(clean: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean events open at ``as_of`` bucketed by age per slice, with counts and amounts."""
    age = F.col("age_days")
    bucket = None
    for label, low, high in AGE_BUCKETS:
        cond = age >= low if high is None else age.between(low, high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    aged = open_at_cutoff(clean, as_of).withColumn("age_bucket", bucket)
    return aged.groupBy(*SLICE, "age_bucket").agg(
        F.count(F.lit(1)).alias("items"), F.sum("amount_chf").alias("amount_chf")
    )
