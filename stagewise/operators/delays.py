"""Time between offer stages: statistics, approximate quantiles, weekly trends and backwards times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.calendar import (
    MICROS_PER_HOUR,
    hours_between,
    micros_between,
    monday_week_label,
)
from stagewise.operators.rows import stack_rows
from stagewise.schemas import OFFER_STAGES

# Consecutive stage pairs as (name, earlier stage, later stage).
TRANSITIONS = tuple(
    (f"{a.key}_to_{b.key}", a, b) for a, b in zip(OFFER_STAGES, OFFER_STAGES[1:])
)


def _delay(earlier, later) -> F.Column:
    """Hours from the earlier stage to the later one; NULL unless both times are set."""
    return hours_between(F.col(earlier.column), F.col(later.column))


def _mean_hours(earlier, later) -> F.Column:
    """The mean delay in hours: an exact sum of microseconds, divided by the pair count.

    Summing integers keeps the mean independent of how rows fall into
    partitions, and a 38-digit decimal cannot overflow however many rows
    there are.
    """
    micros = micros_between(F.col(earlier.column), F.col(later.column))
    total = F.sum(micros.cast("decimal(38,0)")).cast("double")
    return total / F.count(micros).cast("double") / F.lit(MICROS_PER_HOUR)


def stage_delay_stats(offers: DataFrame) -> DataFrame:
    """Per transition: pairs with both times, and mean, minimum and maximum hours between them.

    All four transitions come from one pass and one global aggregate; the
    result is then unpivoted to four rows.
    """
    aggs = []
    for name, a, b in TRANSITIONS:
        d = _delay(a, b)
        aggs += [
            F.count(d).alias(f"{name}_n"),
            _mean_hours(a, b).alias(f"{name}_mean"),
            F.min(d).alias(f"{name}_min"),
            F.max(d).alias(f"{name}_max"),
        ]
    wide = offers.agg(*aggs)
    rows = [
        {
            "transition": F.lit(name),
            "pairs": F.col(f"{name}_n"),
            "mean_hours": F.col(f"{name}_mean"),
            "min_hours": F.col(f"{name}_min"),
            "max_hours": F.col(f"{name}_max"),
        }
        for name, _, _ in TRANSITIONS
    ]
    return stack_rows(wide, rows)


def approx_stage_delay_quantiles(offers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per transition: exact pair count and approximate median and 90th percentile hours.

    ``percentile_approx`` keeps a bounded summary per task, so no delay is
    sorted or shuffled; each answer is a delay that occurs, within
    ``1 / accuracy`` of the exact rank.
    """
    aggs = []
    for name, a, b in TRANSITIONS:
        d = _delay(a, b)
        aggs += [
            F.count(d).alias(f"{name}_n"),
            F.percentile_approx(d, [0.5, 0.9], accuracy).alias(f"{name}_q"),
        ]
    wide = offers.agg(*aggs)
    rows = [
        {
            "transition": F.lit(name),
            "pairs": F.col(f"{name}_n"),
            "p50_hours": F.col(f"{name}_q")[0],
            "p90_hours": F.col(f"{name}_q")[1],
        }
        for name, _, _ in TRANSITIONS
    ]
    return stack_rows(wide, rows)


def stage_delay_by_cohort_week(offers: DataFrame) -> DataFrame:
    """Pairs and mean hours per creation-week cohort and transition.

    The offers are aggregated per week first, with all four transitions in
    one pass, and only the weekly rows are unpivoted.
    """
    week = monday_week_label(F.to_date(F.col("created_timestamp")))
    aggs = []
    for name, a, b in TRANSITIONS:
        d = _delay(a, b)
        aggs += [F.count(d).alias(f"{name}_n"), _mean_hours(a, b).alias(f"{name}_mean")]
    weekly = (
        offers.where(F.col("created_timestamp").isNotNull())
        .groupBy(week.alias("cohort_week"))
        .agg(*aggs)
    )
    rows = [
        {
            "cohort_week": F.col("cohort_week"),
            "transition": F.lit(name),
            "pairs": F.col(f"{name}_n"),
            "mean_hours": F.col(f"{name}_mean"),
        }
        for name, _, _ in TRANSITIONS
    ]
    return stack_rows(weekly, rows).where(F.col("pairs") > 0)


def stage_time_order_violations(offers: DataFrame) -> DataFrame:
    """One row per offers row and stage pair whose later stage has a strictly earlier time.

    Every pair of stages is checked, not only neighbours.  The check runs
    row by row with no shuffle.
    """
    pairs = []
    for i, a in enumerate(OFFER_STAGES):
        for b in OFFER_STAGES[i + 1 :]:
            pairs.append(
                F.struct(
                    F.lit(a.key).alias("earlier_stage"),
                    F.lit(b.key).alias("later_stage"),
                    F.col(a.column).alias("earlier_time"),
                    F.col(b.column).alias("later_time"),
                )
            )
    backwards = F.filter(F.array(*pairs), lambda p: p["later_time"] < p["earlier_time"])
    return offers.select("offer_id", F.inline(backwards))
