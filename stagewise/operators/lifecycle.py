"""Deterministic lifecycle rules: the status a row's times imply, and the event log they imply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.operators.asof import join_latest
from stagewise.schemas import INTERVIEW_EVENT, OFFER_STAGES


def derived_status(closed: bool = True) -> F.Column:
    """The status from the furthest stage reached, checking the last stage first.

    A closed offer that was signed but not accepted was Declined, and one
    viewed but not signed Expired; an open one is still Signed or Viewed.
    """
    return (
        F.when(F.col("accepted_timestamp").isNotNull(), F.lit("Accepted"))
        .when(F.col("signed_timestamp").isNotNull(), F.lit("Declined" if closed else "Signed"))
        .when(F.col("viewed_timestamp").isNotNull(), F.lit("Expired" if closed else "Viewed"))
        .when(F.col("sent_timestamp").isNotNull(), F.lit("Sent"))
        .otherwise(F.lit("Created"))
    )


def derive_offer_status(offers: DataFrame, closed: bool = True) -> DataFrame:
    """Per offers row: the status its timestamps imply."""
    return offers.select("offer_id", derived_status(closed).alias("offer_status"))


def status_mismatches(offers: DataFrame) -> DataFrame:
    """Offers rows whose stored status is neither the closed nor the open derived status."""
    stored = F.col("offer_status")
    closed = derived_status(True)
    fits = F.coalesce(stored == closed, F.lit(False)) | F.coalesce(
        stored == derived_status(False), F.lit(False)
    )
    return offers.where(~fits).select("offer_id", "offer_status", closed.alias("derived_status"))


def _event_id(*parts: F.Column) -> F.Column:
    """A deterministic id from the offer id, event name and interview id."""
    return F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]))


def offer_event_log(offers: DataFrame, interviews: DataFrame) -> DataFrame:
    """The lifecycle log that the offers' stage times and interview bookings imply.

    One event per offers row and reached stage, plus one 'Interview Scheduled'
    event per timed interview of a candidate with an accepted offer.  An
    interview follows the offer its candidate had accepted last by then, or
    the first accepted one if it was booked before any acceptance.
    """
    stage_events = F.filter(
        F.array(
            *[
                F.struct(F.lit(s.event_name).alias("event_name"), F.col(s.column).alias("timestamp"))
                for s in OFFER_STAGES
            ]
        ),
        lambda e: e["timestamp"].isNotNull(),
    )
    stages = offers.select("candidate_id", "offer_id", F.inline(stage_events)).select(
        _event_id(F.col("offer_id"), F.col("event_name")).alias("event_id"),
        "candidate_id",
        "offer_id",
        "event_name",
        "timestamp",
    )
    accepted = (
        offers.where(F.col("accepted_timestamp").isNotNull() & F.col("candidate_id").isNotNull())
        .groupBy("candidate_id", "accepted_timestamp")
        .agg(F.min("offer_id").alias("offer_id"))
    )
    slots = interviews.select("candidate_id", "interview_id", "schedule_time")
    followed = join_latest(slots, accepted, "candidate_id", "schedule_time", "accepted_timestamp")
    # Written first, so that adaptive execution can split a candidate with very many interviews.
    first = accepted.groupBy("candidate_id").agg(
        F.min_by("offer_id", "accepted_timestamp").alias("first_offer_id")
    ).checkpoint()
    offer_id = F.coalesce("latest.offer_id", "first_offer_id")
    booked = followed.join(first, "candidate_id").select(
        _event_id(offer_id, F.lit(INTERVIEW_EVENT), F.col("interview_id")).alias("event_id"),
        "candidate_id",
        offer_id.alias("offer_id"),
        F.lit(INTERVIEW_EVENT).alias("event_name"),
        F.col("schedule_time").alias("timestamp"),
    )
    return stages.unionByName(booked)
