"""Column expressions shared by the operators: month arithmetic, rates, labels and predicates.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskscope.schemas import HIGH_SEVERITIES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(c), "MM")


def quarter_label(c: str | Column) -> Column:
    """Quarter label such as ``2025Q1``."""
    d = col(c)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def as_date(value) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def kri_rate(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """``numerator / denominator * scale`` in doubles when the denominator is positive, else 0.

    The division happens before the scaling, so limits that sit exactly on a rate are graded the
    same way everywhere. A NULL numerator counts as 0 and a NULL denominator gives 0.
    """
    n = F.coalesce(col(numerator).cast("double"), F.lit(0.0))
    d = col(denominator).cast("double")
    return F.when(d > 0, (n / d) * F.lit(float(scale))).otherwise(F.lit(0.0))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def is_high_severity(severity: str | Column = "severity") -> Column:
    return col(severity).isin(*HIGH_SEVERITIES)


def flag(condition: Column) -> Column:
    """A predicate where a NULL operand makes it false."""
    return F.coalesce(condition, F.lit(False))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (0 on empty input)."""
    return F.count_if(flag(condition))


def open_at(day: Column, event_date: str = "event_date", close_date: str = "close_date") -> Column:
    """An event is open at ``day`` when it began on or before it and was not closed by then.

    Being open depends on dates only: the status column is not consulted.
    """
    return (F.col(event_date) <= day) & (F.col(close_date).isNull() | (F.col(close_date) > day))
