"""Each candidate's offers in creation order, with the gap since the previous offer.

Re-issued offers show up as a candidate's second, third, ... offer a short
time after the one before.  The order within a candidate is creation time,
NULL times last, then offer id.  The numbering never puts one candidate in
one task (see ``sequence.number_in_order``), so a candidate or placeholder
id holding a large share of the offers does not stall the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.calendar import (
    MICROS_PER_HOUR,
    hours_between,
    micros_between,
    monday_week_label,
)
from stagewise.operators.sequence import number_in_order
from stagewise.session import work_root

TIMELINE_COLUMNS = (
    "candidate_id",
    "offer_id",
    "created_timestamp",
    "offer_seq",
    "previous_offer_id",
    "previous_created_timestamp",
    "hours_since_previous_offer",
)


def candidate_offer_timeline(offers: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every offers row with a candidate: its place in the candidate's offers and the offer before it.

    ``offer_seq`` counts from 1 per candidate.  ``previous_offer_id`` and
    ``previous_created_timestamp`` are NULL on a candidate's first offer, and
    ``hours_since_previous_offer`` is NULL when either time is missing.  Rows
    without a candidate id belong to no candidate and are left out.
    ``partitions`` sets how many slices the sorted rows are cut into (the
    session's shuffle partition count by default).
    """
    numbered = number_in_order(
        offers.select("candidate_id", "offer_id", "created_timestamp"),
        key="candidate_id",
        order=["created_timestamp", "offer_id"],
        carried=["offer_id", "created_timestamp"],
        seq_name="offer_seq",
        slices=partitions,
    )
    previous_created = F.col("previous.created_timestamp")
    return numbered.select(
        "candidate_id",
        "offer_id",
        "created_timestamp",
        "offer_seq",
        F.col("previous.offer_id").alias("previous_offer_id"),
        previous_created.alias("previous_created_timestamp"),
        hours_between(previous_created, F.col("created_timestamp")).alias(
            "hours_since_previous_offer"
        ),
    )


REISSUE_HOURS = 72


def offer_reissue_gaps(offers: DataFrame, within_hours: float = REISSUE_HOURS) -> DataFrame:
    """Offers created at most ``within_hours`` after the same candidate's previous offer.

    A quick second offer usually means the first was withdrawn and issued
    again; ``copied_offers`` only catches copies with the same creation
    time and seal.  A repeated row of the same offer id is a stored
    duplicate, not a re-issue, and is left out, as are offers without a
    creation time or without an earlier offer.
    """
    if within_hours is None or within_hours < 0:
        raise ValueError(f"within_hours must be a non-negative number, got {within_hours!r}")
    gaps = candidate_offer_timeline(offers)
    hours = F.col("hours_since_previous_offer")
    return gaps.where(
        hours.between(F.lit(0.0), F.lit(float(within_hours)))
        & ~F.col("previous_offer_id").eqNullSafe(F.col("offer_id"))
    )


def candidate_time_to_first_offer(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Per candidate: registration time, first offer's creation time and the hours between.

    Offers without a creation time do not count; a candidate with no timed
    offer gets NULL.  Offers fold to one row per candidate on every task
    before the join, so a candidate with many offers adds one row.
    """
    first_offer = (
        offers.where(F.col("candidate_id").isNotNull() & F.col("created_timestamp").isNotNull())
        .groupBy("candidate_id")
        .agg(F.min("created_timestamp").alias("first_offer_at"))
    )
    return (
        candidates.select("candidate_id", F.col("created_at").alias("registered_at"))
        .join(first_offer, "candidate_id", "left")
        .select(
            "candidate_id",
            "registered_at",
            "first_offer_at",
            hours_between(F.col("registered_at"), F.col("first_offer_at")).alias(
                "hours_to_first_offer"
            ),
        )
    )


def weekly_time_to_first_offer(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Per registration week: its candidates, those with an offer, and their hours to the first one.

    ``median_hours`` is exact.  The waits of a week are numbered in order over
    as many slices as the data needs, and the middle one and the one before it
    are picked out, so a week that holds most of the rows fits any task.
    """
    waits = candidate_time_to_first_offer(candidates, offers).select(
        monday_week_label(F.to_date("registered_at")).alias("registration_week"),
        micros_between(F.col("registered_at"), F.col("first_offer_at")).alias("micros"),
    )
    work_root(candidates.sparkSession)
    waits = waits.checkpoint()
    weeks = waits.groupBy("registration_week").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count("micros").alias("candidates_with_offer"),
        F.sum(F.col("micros").cast("decimal(38,0)")).cast("double").alias("total"),
    )
    ranked = number_in_order(
        waits.where(F.col("micros").isNotNull()), "registration_week", ["micros"], ["micros"], "place"
    )
    size = F.col("candidates_with_offer")
    middle = ranked.join(
        weeks.select("registration_week", "candidates_with_offer"), "registration_week"
    ).where(F.col("place") == F.floor(size / 2) + 1)
    upper = F.col("micros").cast("double") / MICROS_PER_HOUR
    lower = F.col("previous.micros").cast("double") / MICROS_PER_HOUR
    medians = middle.select(
        "registration_week",
        F.when(size % 2 == 1, upper).otherwise((lower + upper) / 2).alias("median_hours"),
    )
    return weeks.join(medians, "registration_week", "left").select(
        "registration_week",
        "candidates",
        "candidates_with_offer",
        (F.col("total") / F.nullif(size, F.lit(0)) / MICROS_PER_HOUR).alias("mean_hours"),
        "median_hours",
    )
