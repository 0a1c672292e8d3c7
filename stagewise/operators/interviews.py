"""Interview status reports, the list of accepted offers awaiting an interview, and bookings.

Statuses are compared as stored: 'scheduled' and 'Canceled' are their own
values and count in none of the canonical statuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagewise.functions.calendar import hours_between, monday_week_label, to_ntz
from stagewise.functions.draw import hash_draw
from stagewise.functions.rounding import pct, rate_pct, round_cents
from stagewise.operators.leading import first_with_contacts
from stagewise.schemas import INTERVIEWS_SCHEMA
from stagewise.session import work_root

KPI_COLUMNS = (
    ("interviews_scheduled", "Scheduled"),
    ("interviews_completed", "Completed"),
    ("interviews_cancelled", "Cancelled"),
    ("interviews_no_show", "No-Show"),
)


def interview_status_counts(interviews: DataFrame) -> DataFrame:
    """Rows per status present and each status's share of all interviews."""
    counts = interviews.groupBy("interview_status").agg(F.count(F.lit(1)).alias("count"))
    # The window runs over the aggregated statuses, a handful of rows.
    everything = Window.partitionBy()
    return counts.select(
        "interview_status",
        "count",
        round_cents(pct(F.col("count"), F.sum("count").over(everything))).alias("share_pct"),
    )


def interview_status_counts_plain(interviews: DataFrame) -> DataFrame:
    """Rows per status text present."""
    return interviews.groupBy("interview_status").agg(F.count(F.lit(1)).alias("count"))


def interview_kpis(interviews: DataFrame) -> DataFrame:
    """One row: counts of the four canonical statuses, the total and the completion percentage."""
    status = F.col("interview_status")
    counts = interviews.agg(
        *[F.count_if(status == F.lit(value)).alias(name) for name, value in KPI_COLUMNS],
        F.count(F.lit(1)).alias("interviews_total"),
    )
    return counts.select(
        *[name for name, _ in KPI_COLUMNS],
        "interviews_total",
        rate_pct(F.col("interviews_completed"), F.col("interviews_total")).alias(
            "completion_rate_pct"
        ),
    )


def unscheduled_accepted(offers: DataFrame, interviews: DataFrame) -> DataFrame:
    """Accepted offers rows whose candidate has no interview of any status.

    Pending is per offers row but matched per candidate, so a Cancelled
    interview also takes the candidate off the list.
    """
    accepted = offers.where(
        F.col("accepted_timestamp").isNotNull() & F.col("candidate_id").isNotNull()
    ).select("candidate_id", "offer_id", "accepted_timestamp")
    booked = interviews.select("candidate_id").where(F.col("candidate_id").isNotNull())
    return accepted.join(booked, "candidate_id", "left_anti")


def plan_interview_bookings(pending: DataFrame, seed: int | str = 42) -> DataFrame:
    """One Scheduled interview per pending offers row, in the interviews schema.

    The slot is the acceptance time plus 2 to 5 whole days and less than 8
    hours, in calendar time, so it may lie in the past.  Days, seconds and
    the new id are hash draws over the seed, the pending row and its number
    among identical pending rows: a rerun plans the same rows, and two
    copies of one offer get two different ids.

    Identical rows are counted by an aggregate, which folds them on every
    task, and then expanded again with their copy numbers, so a row stored
    many times never gathers in one task the way a window over it would.
    """
    identical = pending.groupBy("candidate_id", "offer_id", "accepted_timestamp").agg(
        F.count(F.lit(1)).alias("copies")
    )
    numbered = identical.select(
        "candidate_id",
        "offer_id",
        "accepted_timestamp",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy_no"),
    )
    key = F.concat_ws(
        "#",
        F.col("offer_id"),
        F.col("candidate_id"),
        F.col("accepted_timestamp").cast("string"),
        F.col("copy_no").cast("string"),
    )
    days = F.lit(2) + F.pmod(hash_draw(seed, key, "d"), F.lit(4))
    seconds = F.pmod(hash_draw(seed, key, "s"), F.lit(8 * 3600))
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), key, F.lit("id")))
    interview_id = F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
    slot = F.col("accepted_timestamp") + F.make_dt_interval(
        days=days.cast("int"), secs=seconds.cast("decimal(18,6)")
    )
    return numbered.select(
        interview_id.alias("interview_id"),
        F.col("candidate_id"),
        slot.cast("timestamp_ntz").alias("schedule_time"),
        F.lit("Scheduled").alias("interview_status"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in INTERVIEWS_SCHEMA.fields])


def upcoming_interviews(candidates: DataFrame, interviews: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` earliest interviews still marked Scheduled, with name and e-mail.

    There is no time filter: past slots still marked Scheduled are listed.
    NULL slots come first and ties go to the smaller interview id.
    """
    scheduled = interviews.where(F.col("interview_status") == F.lit("Scheduled"))
    earliest_first = [F.col("schedule_time").asc_nulls_first(), F.col("interview_id").asc()]
    return first_with_contacts(candidates, scheduled, earliest_first, limit).select(
        "interview_id", "full_name", "email", "schedule_time", "interview_status"
    )


def overdue_scheduled_interviews(interviews: DataFrame, as_of=None) -> DataFrame:
    """Interviews still marked Scheduled whose slot is before ``as_of``, with hours overdue."""
    clock = to_ntz(as_of)
    return interviews.where(
        (F.col("interview_status") == F.lit("Scheduled"))
        & F.col("schedule_time").isNotNull()
        & (F.col("schedule_time") < clock)
    ).select(
        "interview_id",
        "candidate_id",
        "schedule_time",
        round_cents(hours_between(F.col("schedule_time"), clock)).alias("hours_overdue"),
    )


def orphan_interviews(candidates: DataFrame, interviews: DataFrame) -> DataFrame:
    """Interviews whose candidate id is NULL or names no candidate."""
    return interviews.join(candidates.select("candidate_id"), "candidate_id", "left_anti").select(
        "interview_id", "candidate_id", "schedule_time", "interview_status"
    )


def weekly_interview_status(interviews: DataFrame) -> DataFrame:
    """Interviews per slot week (Monday weeks) and status text."""
    week = monday_week_label(F.to_date(F.col("schedule_time")))
    return interviews.groupBy(week.alias("week"), "interview_status").agg(
        F.count(F.lit(1)).alias("interviews")
    )


def acceptance_to_interview_hours(offers: DataFrame, interviews: DataFrame) -> DataFrame:
    """Per accepted offers row: the candidate's first interview slot and the hours to it.

    Interviews are folded to each candidate's earliest timed slot before
    the join, so the join meets one row per candidate.  The slot may
    precede the acceptance (negative hours); candidates without a timed
    interview get NULL.
    """
    # Written first, so that adaptive execution can split a candidate with very many offers.
    work_root(offers.sparkSession)
    first_slot = (
        interviews.where(F.col("candidate_id").isNotNull() & F.col("schedule_time").isNotNull())
        .groupBy("candidate_id")
        .agg(F.min("schedule_time").alias("first_slot"))
        .checkpoint()
    )
    accepted = offers.where(
        F.col("accepted_timestamp").isNotNull() & F.col("candidate_id").isNotNull()
    ).select("offer_id", "candidate_id", "accepted_timestamp")
    return accepted.join(first_slot, "candidate_id", "left").select(
        "offer_id",
        "candidate_id",
        "accepted_timestamp",
        "first_slot",
        hours_between(F.col("accepted_timestamp"), F.col("first_slot")).alias(
            "hours_to_first_slot"
        ),
    )


def interview_outcome_by_acceptance_week(offers: DataFrame, interviews: DataFrame) -> DataFrame:
    """Interview outcomes per creation-week cohort of each candidate's first accepted offer.

    A candidate belongs to the Monday week in which their earliest-created
    accepted offer was created; all of that candidate's interviews count
    for that week.  Candidates without an accepted offer with a creation
    time, and interviews without a candidate, take no part.  Statuses other
    than the four known ones count only in ``interviews``.

    Offers and interviews each fold to one row per candidate before the join
    (partial aggregation on every task), so a candidate with many rows in
    either table adds one row to it.
    """
    cohorts = (
        offers.where(
            F.col("accepted_timestamp").isNotNull()
            & F.col("created_timestamp").isNotNull()
            & F.col("candidate_id").isNotNull()
        )
        .groupBy("candidate_id")
        .agg(F.min("created_timestamp").alias("first_accepted_created"))
        .select(
            "candidate_id",
            monday_week_label(F.to_date("first_accepted_created")).alias("cohort_week"),
        )
    )
    status = F.col("interview_status")
    totals = ("interviews", *[name for name, _ in KPI_COLUMNS])
    per_candidate = interviews.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("interviews"),
        *[F.count_if(status == F.lit(value)).alias(name) for name, value in KPI_COLUMNS],
    )
    counts = (
        per_candidate.join(cohorts, "candidate_id", "inner")
        .groupBy("cohort_week")
        .agg(*[F.sum(name).alias(name) for name in totals])
    )
    return counts.select(
        "cohort_week",
        "interviews",
        *[name for name, _ in KPI_COLUMNS],
        rate_pct(F.col("interviews_completed"), F.col("interviews")).alias("completion_rate_pct"),
        rate_pct(F.col("interviews_no_show"), F.col("interviews")).alias("no_show_rate_pct"),
    )
