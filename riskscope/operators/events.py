"""From the raw event feed to the current state of every event and the clean event set.

The feed re-sends an event when it changes, so ``event_id`` repeats and the row with the latest
``ingested_at`` is the current state. Picking it is a ``groupBy(event_id)`` aggregate rather than a
window: the aggregate combines rows map-side before the shuffle, so an event id that is sent very
often never lands in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.functions.columns import as_date
from riskscope.schemas import DEFAULT_AS_OF, EVENT_COLUMNS


def dealt_by_event(raw: DataFrame) -> DataFrame:
    """``raw`` with the versions of an event brought together in tasks of similar size.

    An aggregate of text columns sorts all rows of a task. For whole rows, tasks that read large input splits
    would sort many times what a shuffled partition holds. Adaptive execution deals an event id that is sent very
    often to several tasks; the aggregate after it brings their results together.
    """
    return raw.withColumn("_hash", F.xxhash64("event_id")).hint("rebalance", "_hash").drop("_hash")


def current_events(raw: DataFrame, columns: list[str] | None = None, with_row_count: bool = False,
                   earliest: bool = False) -> DataFrame:
    """One row per ``event_id``: its row with the latest ``ingested_at``.

    Rows equal in ``event_id`` and ``ingested_at`` are identical, so the choice among ties does
    not matter. ``columns`` limits the carried columns to those a job needs: the latest version is
    picked from a struct of them, and a narrow struct keeps long free-text columns out of the
    shuffle. Whole rows are dealt by event first, which costs a second shuffle. With ``with_row_count``
    the result also carries ``feed_rows``, the number of feed rows of the event, from the same aggregate.
    With ``earliest`` the first version is kept instead.
    """
    if columns is None:
        raw = dealt_by_event(raw)
    else:
        keep = ["event_id", *[c for c in columns if c not in ("event_id", "ingested_at")], "ingested_at"]
        raw = raw.select(*keep)
    others = [c for c in raw.columns if c != "event_id"]
    pick = F.min_by if earliest else F.max_by
    aggs = [pick(F.struct(*others), "ingested_at").alias("_latest")]
    if with_row_count:
        aggs.append(F.count(F.lit(1)).alias("feed_rows"))
    out = raw.groupBy("event_id").agg(*aggs)
    cols = [F.col("event_id")] + [F.col(f"_latest.{c}").alias(c) for c in others]
    if with_row_count:
        cols.append(F.col("feed_rows"))
    return out.select(*cols)


def clean_predicate(as_of: str = DEFAULT_AS_OF):
    """Events usable by the indicators: a location, a product and a date no later than ``as_of``.

    Negative amounts, missing-field counts, NULL team or region and text variants are kept.
    """
    return (
        F.col("booking_location").isNotNull()
        & F.col("product").isNotNull()
        & F.col("event_date").isNotNull()
        & (F.col("event_date") <= as_date(as_of))
    )


CLEANING_COLUMNS = ["booking_location", "product", "event_date"]


def events_clean(raw: DataFrame, as_of: str = DEFAULT_AS_OF, columns: list[str] | None = None) -> DataFrame:
    """The clean event set: current state per event with unusable events removed.

    All columns are kept unless ``columns`` names the ones a job needs.
    """
    wanted = EVENT_COLUMNS if columns is None else [c for c in EVENT_COLUMNS if c in set(columns) | {"event_id"}]
    carried = list(dict.fromkeys([*wanted, *CLEANING_COLUMNS]))
    current = current_events(raw.select(*wanted)) if columns is None else current_events(raw, carried)
    return current.where(clean_predicate(as_of)).select(*wanted)


def event_key_violations(raw: DataFrame) -> DataFrame:
    """Event ids held by more than one feed row, with row and version counts.

    Rows equal in ``event_id`` and ``ingested_at`` are exact copies, so distinct versions are
    distinct ``ingested_at`` values. Both aggregates combine map-side before shuffling.
    """
    versions = raw.groupBy("event_id", "ingested_at").agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("row_count") > 1)
    )
