"""Grading KRI values against limits and combining them into a 0–100 risk score.

Each KRI value is graded Green (0 points) when it is at most ``greenmax``, Amber (0.5) when at most
``ambermax`` and Red (1) above. Both limits are inclusive. The score of a group of graded values is
``100 * sum(weight * points) / sum(weight)`` over the values that have points and a weight. Weights
and points are multiplied and summed as exact decimals, so scores do not depend on summation order,
and the final ratio is formed before scaling so that all-Red groups score exactly 100.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.functions.columns import flag
from riskscope.operators.indicators import KRIS
from riskscope.schemas import GRAIN, HIGHER_IS_WORSE

GREEN, AMBER, RED = "Green", "Amber", "Red"


def kri_long(kri_monthly: DataFrame) -> DataFrame:
    """One row per grain and indicator (``KRI_01`` … ``KRI_13``), NULL values kept."""
    return kri_monthly.select(*GRAIN, _kri_pairs())


# Expression templates below are built once per process (each Python-built Column is a JVM round trip).
@lru_cache(maxsize=None)
def _kri_pairs() -> Column:
    return F.inline(F.array(*[F.struct(F.lit(k.kri_id).alias("kri_id"), F.col(k.column).alias("kri_value"))
                              for k in KRIS]))


def traffic_light_column(value: Column, greenmax: Column, ambermax: Column, direction: Column) -> Column:
    """Colour of a value; NULL when the value, a limit or a usable direction is missing."""
    gradable = flag(
        value.isNotNull() & greenmax.isNotNull() & ambermax.isNotNull() & (direction == F.lit(HIGHER_IS_WORSE))
    )
    return (
        F.when(gradable & (value <= greenmax), F.lit(GREEN))
        .when(gradable & (value <= ambermax), F.lit(AMBER))
        .when(gradable, F.lit(RED))
    )


def points_column(colour: Column) -> Column:
    return F.when(colour == GREEN, 0.0).when(colour == AMBER, 0.5).when(colour == RED, 1.0)


def exact_points(points: Column) -> Column:
    """Points as an exact decimal, for weighted sums."""
    return points.cast("decimal(2,1)")


def grade(long: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Attach limits and weight from the limit table and grade every value.

    The limit table has one row per KRI; joining it keeps every input row (a KRI without a limit
    row gets NULL limits, colour and points).
    """
    limits = thresholds.select("kri_id", "greenmax", "ambermax", "weight", "direction")
    joined = long.join(limits, "kri_id", "left")
    colour, points = _grade_columns()
    return joined.withColumn("traffic_light", colour).withColumn("points", points)


@lru_cache(maxsize=None)
def _grade_columns() -> tuple[Column, Column]:
    colour = traffic_light_column(F.col("kri_value"), F.col("greenmax"), F.col("ambermax"), F.col("direction"))
    return colour, points_column(F.col("traffic_light"))


def kri_traffic_light(long: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Colour and points of every long KRI row."""
    return grade(long, thresholds).select(*GRAIN, "kri_id", "kri_value", "traffic_light", "points")


def kri_scorecard(long: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The graded long table with limits, weight and weighted contribution (weight x points)."""
    graded = grade(long, thresholds)
    contribution = F.col("weight").cast("double") * F.col("points")
    return graded.select(
        *GRAIN, "kri_id", "kri_value", "greenmax", "ambermax", "weight", "traffic_light", "points",
        contribution.alias("weighted_contribution"),
    )


def weighted_contribution(scorecard: DataFrame) -> DataFrame:
    return scorecard.select(*GRAIN, "kri_id", "weight", "points", "weighted_contribution")


def _scored(graded_flag: Column) -> tuple[Column, Column]:
    weight = F.when(graded_flag, F.col("weight"))
    contribution = F.when(graded_flag, F.col("weight") * exact_points(F.col("points")))
    return weight, contribution


@lru_cache(maxsize=None)
def score_aggregates() -> tuple[Column, Column]:
    """``risk_score`` and ``graded_kris`` over the rows of a group."""
    graded = F.col("points").isNotNull() & F.col("weight").isNotNull()
    weight, contribution = _scored(graded)
    total_w = F.sum(weight).cast("double")
    total_c = F.sum(contribution).cast("double")
    score = F.lit(100.0) * F.try_divide(total_c, total_w)
    return score.alias("risk_score"), F.count_if(graded).alias("graded_kris")


def risk_score(scorecard: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Weighted 0–100 score per group (default: per grain); NULL when nothing is graded."""
    by = by or GRAIN
    return scorecard.groupBy(*by).agg(*score_aggregates())


def _percentiles(values: DataFrame, key: str, value: str, quantiles: dict[str, float], approx: int | None) -> DataFrame:
    present = values.where(F.col(value).isNotNull())
    if approx:
        qs = list(quantiles.values())
        arr = F.percentile_approx(value, qs, approx).alias("_q")
        out = present.groupBy(key).agg(arr)
        return out.select(key, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(quantiles)])
    return present.groupBy(key).agg(*[F.percentile(value, q).alias(n) for n, q in quantiles.items()])


def calibrate_thresholds(long: DataFrame, green: float = 0.5, amber: float = 0.85) -> DataFrame:
    """Distribution-based limits per KRI: the ``green`` and ``amber`` quantiles of its values.

    Exact, linearly interpolated quantiles. They run on grain-level values, whose count is bounded
    by months times slices rather than by the size of the event feed.
    """
    return _percentiles(long, "kri_id", "kri_value", {"greenmax": green, "ambermax": amber}, None)


def calibrate_thresholds_approx(long: DataFrame, green: float = 0.5, amber: float = 0.85,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate limits per KRI from a mergeable quantile sketch (rank error about 1/accuracy)."""
    return _percentiles(long, "kri_id", "kri_value", {"greenmax": green, "ambermax": amber}, accuracy)


def threshold_recalibration(long: DataFrame, thresholds: DataFrame, start: str = "2025-01-01",
                            end: str = "2025-12-01", green: float = 0.5, amber: float = 0.85) -> DataFrame:
    """New limits from the values of months ``start`` … ``end`` beside the current ones, with drift."""
    in_range = long.where(F.col("year_month").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    new = calibrate_thresholds(in_range, green, amber).select(
        "kri_id", F.col("greenmax").alias("new_greenmax"), F.col("ambermax").alias("new_ambermax")
    )
    ids = long.sparkSession.createDataFrame([(k.kri_id,) for k in KRIS], "kri_id string")
    old = thresholds.select(
        "kri_id", F.col("greenmax").alias("old_greenmax"), F.col("ambermax").alias("old_ambermax"), "weight"
    )
    joined = ids.join(old, "kri_id", "left").join(new, "kri_id", "left")
    return joined.select(
        "kri_id", "old_greenmax", "old_ambermax", "new_greenmax", "new_ambermax",
        (F.col("new_greenmax") - F.col("old_greenmax")).alias("green_change"),
        (F.col("new_ambermax") - F.col("old_ambermax")).alias("amber_change"),
        "weight",
    )
