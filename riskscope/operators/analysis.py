"""Reading the graded KRIs: trends, drill-downs, drivers, colour counts, rankings and red streaks.

All inputs here are grain-level (one row per month and slice, or 13 per grain), so their size is
bounded by months x slices. Windows partition by slice or grain, which keeps every partition to at
most a few dozen rows even for the busiest slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.operators.scoring import AMBER, GREEN, RED, exact_points, score_aggregates
from riskscope.schemas import GRAIN, SLICE


def _previous_month(value: str, keys: list[str]) -> tuple[Column, Column]:
    """The value of the same keys one calendar month earlier (NULL after a gap or at the start)."""
    w = Window.partitionBy(*keys).orderBy("year_month")
    prev_month = F.lag("year_month").over(w)
    prev = F.when(prev_month == F.add_months("year_month", -1), F.lag(value).over(w))
    return prev, F.col(value) - prev


def risk_trend(scores: DataFrame) -> DataFrame:
    """Each slice's monthly score beside the previous calendar month's score and the change."""
    prev, _ = _previous_month("risk_score", SLICE)
    out = scores.select(*GRAIN, "risk_score", prev.alias("previous_score"))
    return out.withColumn("change", F.col("risk_score") - F.col("previous_score"))


def risk_trend_by_level(drilldown: DataFrame) -> DataFrame:
    """The scores of every drill-down group beside those of the previous calendar month.

    Changes below one billionth come from rounding and count as 0.
    """
    prev, _ = _previous_month("risk_score", ["level", *SLICE])
    out = drilldown.select("year_month", "level", *SLICE, "risk_score", prev.alias("previous_score"))
    change = F.col("risk_score") - F.col("previous_score")
    return out.withColumn("change", F.when(F.abs(change) < 1e-9, F.lit(0.0)).otherwise(change))


def kri_mom_change(long: DataFrame) -> DataFrame:
    """Each KRI value beside the same slice's value a month earlier and the change."""
    prev, _ = _previous_month("kri_value", [*SLICE, "kri_id"])
    out = long.select(*GRAIN, "kri_id", "kri_value", prev.alias("previous_value"))
    return out.withColumn("change", F.col("kri_value") - F.col("previous_value"))


DRILL_LEVELS = ["total", "region", "booking_location", "team", "product"]


def _level() -> Column:
    """The drill-down level of a row of a grouping-sets aggregate over prefixes of the slice columns."""
    level = F.lit(DRILL_LEVELS[-1])
    for i in range(len(SLICE) - 1, -1, -1):
        level = F.when(F.grouping(SLICE[i]) == 1, F.lit(DRILL_LEVELS[i])).otherwise(level)
    return level


def risk_drilldown(scorecard: DataFrame) -> DataFrame:
    """Scores per month at five levels, from all slices down to single slices, with colour counts.

    One grouping-sets aggregate: every level is ``year_month`` plus a prefix of the slice columns.
    Subtotal rows carry NULL in the dimensions outside their level; ``level`` tells them apart
    from a genuinely NULL dimension value.
    """
    sets = [["year_month", *SLICE[:i]] for i in range(len(SLICE) + 1)]
    colour = F.col("traffic_light")
    agg = scorecard.groupingSets(sets, "year_month", *SLICE).agg(
        _level().alias("level"),
        *score_aggregates()[:1],
        F.count_if(colour == GREEN).alias("green_count"),
        F.count_if(colour == AMBER).alias("amber_count"),
        F.count_if(colour == RED).alias("red_count"),
    )
    return agg.select("year_month", "level", *SLICE, "risk_score", "green_count", "amber_count", "red_count")


def top_drivers(scorecard: DataFrame, k: int = 3) -> DataFrame:
    """The KRIs adding most to each grain's score, as points of the 0–100 score.

    ``score_points = 100 * weight * points / (grain's total graded weight)``; zero and NULL
    contributions are left out; ties rank by ``kri_id``.
    """
    graded = F.col("points").isNotNull() & F.col("weight").isNotNull()
    grain = Window.partitionBy(*GRAIN)
    total_w = F.sum(F.when(graded, F.col("weight"))).over(grain).cast("double")
    wp = F.when(graded, F.col("weight") * exact_points(F.col("points"))).cast("double")
    scored = scorecard.select(*GRAIN, "kri_id", (F.lit(100.0) * F.try_divide(wp, total_w)).alias("score_points"))
    kept = scored.where(F.col("score_points").isNotNull() & (F.col("score_points") != 0))
    ranked = kept.withColumn(
        "rank", F.row_number().over(grain.orderBy(F.desc("score_points"), F.asc("kri_id")))
    )
    return ranked.where(F.col("rank") <= k)


def top_drivers_by_level(scorecard: DataFrame, k: int = 3) -> DataFrame:
    """The KRIs adding most to the score of every drill-down group, as points of that score.

    Weights and points are summed as exact decimals, so equal contributions tie and rank by ``kri_id``.
    """
    graded = scorecard.where(F.col("points").isNotNull() & F.col("weight").isNotNull())
    sets = [["year_month", *SLICE[:i], "kri_id"] for i in range(len(SLICE) + 1)]
    sums = graded.groupingSets(sets, "year_month", *SLICE, "kri_id").agg(
        _level().alias("level"),
        F.sum(F.col("weight") * exact_points(F.col("points"))).alias("_points"),
        F.sum("weight").alias("_weight"),
    )
    group = Window.partitionBy("year_month", "level", *SLICE)
    score_points = F.lit(100.0) * F.try_divide(F.col("_points").cast("double"), F.sum("_weight").over(group).cast("double"))
    kept = sums.withColumn("score_points", score_points).where(F.col("score_points") != 0)
    ranked = kept.withColumn("rank", F.row_number().over(group.orderBy(F.desc("_points"), F.asc("kri_id"))))
    return ranked.where(F.col("rank") <= k).select("year_month", "level", *SLICE, "kri_id", "score_points", "rank")


def score_sensitivity(scorecard: DataFrame) -> DataFrame:
    """What one colour better or worse in each KRI would do to its slice's score, and what to fix first.

    A colour is worth half of the KRI's weight. ``target_value`` is the limit to reach for the better
    colour; ``fix_rank`` orders the Red and Amber KRIs of a slice by how far the score would fall.
    """
    colour, weight = F.col("traffic_light"), F.col("weight")
    graded = F.col("points").isNotNull() & weight.isNotNull()
    grain = Window.partitionBy(*GRAIN)
    rows = scorecard.select(
        *GRAIN, "kri_id", "traffic_light", "weight", graded.alias("_graded"),
        F.sum(F.when(graded, weight * exact_points(F.col("points")))).over(grain).alias("_sum"),
        F.sum(F.when(graded, weight)).over(grain).cast("double").alias("_total"),
        F.when(colour == RED, F.col("ambermax")).when(colour == AMBER, F.col("greenmax")).alias("target_value"),
    )

    def score(points: Column) -> Column:
        return F.lit(100.0) * F.try_divide(points.cast("double"), F.col("_total"))

    step = weight * exact_points(F.lit(0.5))
    better = F.when(colour == GREEN, F.col("_sum")).otherwise(F.col("_sum") - step)
    worse = F.when(colour == RED, F.col("_sum")).otherwise(F.col("_sum") + step)
    scored = rows.select(
        "*", score(F.col("_sum")).alias("risk_score"),
        F.when(F.col("_graded"), score(better)).alias("better_score"),
        F.when(F.col("_graded"), score(worse)).alias("worse_score"),
    )
    to_fix = colour.isin(RED, AMBER) & F.col("better_score").isNotNull()
    order = Window.partitionBy(*GRAIN, to_fix).orderBy(F.desc("weight"), F.asc("kri_id"))
    return scored.select(
        *GRAIN, "kri_id", "traffic_light", "risk_score", "better_score", "worse_score", "target_value",
        F.when(to_fix, F.row_number().over(order)).alias("fix_rank"),
    )


def colour_distribution(scorecard: DataFrame) -> DataFrame:
    """Per month and KRI, how many slices are green, amber, red or ungraded."""
    colour = F.col("traffic_light")
    return scorecard.groupBy("year_month", "kri_id").agg(
        F.count_if(colour == GREEN).alias("green_count"),
        F.count_if(colour == AMBER).alias("amber_count"),
        F.count_if(colour == RED).alias("red_count"),
        F.count_if(colour.isNull()).alias("ungraded_count"),
    )


def top_risk_slices(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring slices of every month; ties by slice values, NULLs first."""
    order = [F.desc("risk_score")] + [F.asc_nulls_first(c) for c in SLICE]
    w = Window.partitionBy("year_month").orderBy(*order)
    ranked = scores.where(F.col("risk_score").isNotNull()).select(
        *GRAIN, "risk_score", F.row_number().over(w).alias("rank")
    )
    return ranked.where(F.col("rank") <= k)


def red_kri_streaks(scorecard: DataFrame) -> DataFrame:
    """Per slice and KRI with a Red month: Red months, the longest run of consecutive Red months
    and the last month of that run (the latest run on ties)."""
    keys = [*SLICE, "kri_id"]
    red = scorecard.where(F.col("traffic_light") == RED).select(*keys, "year_month")
    month_no = F.year("year_month") * 12 + F.month("year_month")
    w = Window.partitionBy(*keys).orderBy("year_month")
    islands = red.withColumn("_run", month_no - F.row_number().over(w))
    runs = islands.groupBy(*keys, "_run").agg(
        F.count(F.lit(1)).cast("int").alias("run_len"), F.max("year_month").alias("run_end")
    )
    best = runs.groupBy(*keys).agg(
        F.sum("run_len").cast("bigint").alias("months_red"),
        F.max(F.struct("run_len", "run_end")).alias("_best"),
    )
    return best.select(
        *keys, "months_red",
        F.col("_best.run_len").alias("longest_red_run"),
        F.col("_best.run_end").alias("longest_run_end"),
    )


def kri_red_transitions(scorecard: DataFrame) -> DataFrame:
    """KRIs graded Red in a month after Green or Amber in the same slice's previous calendar month.

    These are the escalations of the month: indicators that crossed their amber limit since the last
    report. Slice values are compared with NULL equal to NULL.
    """
    prev, _ = _previous_month("traffic_light", [*SLICE, "kri_id"])
    graded = scorecard.select(*GRAIN, "kri_id", "kri_value", "traffic_light", prev.alias("previous_colour"))
    return graded.where((F.col("traffic_light") == RED) & F.col("previous_colour").isin(GREEN, AMBER)).select(
        *GRAIN, "kri_id", "kri_value", "previous_colour"
    )
