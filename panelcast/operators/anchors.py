"""Use holidays to infer a timeline's start date and restore its missing weeks.

Offices close on holidays, so the correct dates minimize the number of open weekdays (Monday to
Friday) that fall on one. Each such day is a conflict. An anchor is a candidate start date.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.domain import DAY_KEY, FIRST_CANDIDATE, LAST_CANDIDATE, OFFICE
from panelcast.operators.timeline import (
    days_elapsed,
    day_order_window,
    full_timeline_window,
)
from panelcast.operators.workdays import holidays
from panelcast.sources.folders import materialize

# Timelines and holidays are compared in nine-week blocks, using one bit of a BIGINT per date.
_DAYS_PER_MASK = 63


def score_anchors(
    steps: DataFrame,
    calendar: DataFrame,
    min_anchor: date = FIRST_CANDIDATE,
    max_anchor: date = LAST_CANDIDATE,
) -> DataFrame:
    """Count ``conflicts`` for each ``anchor`` in range that matches the office's first weekday.

    To avoid rebuilding dates per anchor, each block of open days is encoded as a bitmask, as are
    the holidays following each date. Conflicts are the set bits in their bitwise AND. The holiday
    masks are bounded by the calendar size, so they are broadcast to avoid shuffling every block
    once per anchor.
    """
    open_day_masks = (
        _with_candidate_range(steps, min_anchor, max_anchor)
        .withColumn("bit", F.col("elapsed") % _DAYS_PER_MASK)
        .withColumn("stretch_start", F.col("elapsed") - F.col("bit"))
        .groupBy("office_id", "first_anchor", "anchor_span", "stretch_start")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("open_days"))
    )
    holiday_masks = (
        holidays(calendar)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_MASK - 1))))
        .groupBy(F.date_sub("date_t", "bit").alias("stretch_date"))
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("days_off"))
    )
    conflict_count = F.bit_count(
        F.col("open_days").bitwiseAND(F.coalesce("days_off", F.lit(0)))
    )
    return (
        open_day_masks.withColumn(
            "delay", F.explode(F.sequence(F.lit(0), "anchor_span", F.lit(7)))
        )
        .withColumn("anchor", F.date_add("first_anchor", "delay"))
        .withColumn("stretch_date", F.date_add("anchor", "stretch_start"))
        .join(F.broadcast(holiday_masks), "stretch_date", "left")
        .groupBy("office_id", "anchor")
        .agg(F.sum(conflict_count).alias("conflicts"))
    )


def with_best_so_far(scores: DataFrame) -> DataFrame:
    """Add ``best_so_far``, the running minimum of conflicts per office, ordered by anchor."""
    running_window = Window.partitionBy(OFFICE).orderBy("anchor")
    return scores.withColumn("best_so_far", F.min("conflicts").over(running_window))


def best_anchors(scores: DataFrame) -> DataFrame:
    """Return the anchors with the fewest conflicts per office, including ties."""
    min_conflicts = F.min("conflicts").over(Window.partitionBy(OFFICE))
    best = scores.withColumn("fewest", min_conflicts).where(
        F.col("conflicts") == F.col("fewest")
    )
    return best.drop("fewest")


def choose_anchor(scores: DataFrame) -> DataFrame:
    """Return each office's earliest best ``anchor`` and its ``margin`` over the runner-up."""
    rank_window = Window.partitionBy(OFFICE).orderBy("conflicts", "anchor")
    ranked = scores.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "margin": F.lead("conflicts").over(rank_window) - F.col("conflicts"),
        }
    )
    return ranked.where(F.col("place") == 1).drop("place")


def uncovered_offices(
    steps: DataFrame,
    calendar: DataFrame,
    min_anchor: date = FIRST_CANDIDATE,
    max_anchor: date = LAST_CANDIDATE,
) -> DataFrame:
    """Return offices whose candidate dates fall outside the years covered by the calendar.

    Dates missing from the calendar never conflict, so conflicts are undercounted for anchors
    whose timelines extend beyond those years.
    """
    candidate_ranges = (
        _with_candidate_range(steps, min_anchor, max_anchor)
        .withColumn(
            "latest",
            F.date_add("first_anchor", F.col("anchor_span") + F.col("elapsed")),
        )
        .groupBy(OFFICE)
        .agg(
            F.min("first_anchor").alias("first_tried"),
            F.max("latest").alias("last_tried"),
        )
    )
    first_year = calendar.select(F.year(F.min("date_t"))).scalar()
    last_year = calendar.select(F.year(F.max("date_t"))).scalar()
    is_covered = (F.year("first_tried") >= first_year) & (
        F.year("last_tried") <= last_year
    )
    return candidate_ranges.where(~F.coalesce(is_covered, F.lit(False)))


def repair_lost_weeks(
    days: DataFrame, calendar: DataFrame, min_gain: int = 8
) -> DataFrame:
    """Iteratively restore whole weeks missing from a timeline because of long closures.

    A shift delays one day and all later days by a week. Each office greedily applies its best
    shift until none removes at least ``min_gain`` conflicts; ``weeks_added`` counts the shifts
    applied to each day. Offices are processed together in each iteration, and only those that
    shifted continue to the next.
    """
    if min_gain < 1:
        raise ValueError(
            "A move must remove at least one conflict, or the repair never ends"
        )
    active = days.select(*DAY_KEY, "date_t", F.lit(0).alias("weeks_added"))
    columns, converged = active.columns, []
    while True:
        result = materialize(
            _apply_best_week_shift(active, holidays(calendar), min_gain)
        )
        converged.append(result.where(~F.col("moved")).select(columns))
        active = result.where("moved").select(columns)
        if active.isEmpty():
            return reduce(DataFrame.union, converged)


def _with_candidate_range(
    steps: DataFrame, min_anchor: date, max_anchor: date
) -> DataFrame:
    """Add ``elapsed`` days, ``first_anchor`` and ``anchor_span`` (days to the last anchor)."""
    first_weekday = F.first("day_of_week").over(full_timeline_window())
    first_anchor = F.date_add(
        F.lit(min_anchor), F.pmod(first_weekday - min_anchor.isoweekday(), F.lit(7))
    )
    remaining_days = F.datediff(F.lit(max_anchor), "first_anchor")
    return (
        steps.withColumns({"elapsed": days_elapsed(), "first_anchor": first_anchor})
        .where(remaining_days >= 0)
        .withColumn("anchor_span", remaining_days - remaining_days % 7)
    )


def _apply_best_week_shift(
    days: DataFrame, holiday_dates: DataFrame, min_gain: int
) -> DataFrame:
    resolved = holiday_dates.withColumn("relief", F.lit(1))
    introduced = holiday_dates.select(
        F.date_sub("date_t", 7).alias("date_t"), F.lit(-1).alias("relief")
    )
    gain_by_date = (
        resolved.union(introduced)
        .groupBy("date_t")
        .agg(F.sum("relief").alias("relief"))
    )

    preceding_window = day_order_window().rowsBetween(Window.unboundedPreceding, -1)
    # The first day has no preceding rows, so its gain is null and it is never shifted.
    gain = F.sum("relief").over(full_timeline_window()) - F.sum("relief").over(
        preceding_window
    )
    best_shift = F.max(F.when(F.col("gain") >= min_gain, F.struct("gain", "date_no")))
    shift_weeks = F.when(F.col("date_no") >= F.col("best.date_no"), 1).otherwise(0)
    return (
        days.join(gain_by_date, "date_t", "left")
        .fillna({"relief": 0})
        .withColumn("gain", gain)
        .withColumn("best", best_shift.over(full_timeline_window()))
        .select(
            *DAY_KEY,
            F.date_add("date_t", shift_weeks * 7).alias("date_t"),
            (F.col("weeks_added") + shift_weeks).alias("weeks_added"),
            F.col("best").isNotNull().alias("moved"),
        )
    )
