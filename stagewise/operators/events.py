"""Reports over the raw lifecycle event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.calendar import MICROS_PER_HOUR, hours_between, micros_between, to_ntz
from stagewise.operators.rows import stack_rows
from stagewise.operators.sequence import number_in_order
from stagewise.schemas import LIFECYCLE_EVENTS, OFFER_STAGES
from stagewise.session import work_root


def event_funnel_counts(offer_events: DataFrame) -> DataFrame:
    """Per lifecycle event name (exact spelling): events and distinct offers."""
    return (
        offer_events.where(F.col("event_name").isin(*LIFECYCLE_EVENTS))
        .groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("offer_id").alias("offers"))
    )


def daily_event_volume(offer_events: DataFrame) -> DataFrame:
    """Events, distinct event ids and distinct offers per event day and event name as stored."""
    return offer_events.groupBy(F.to_date("timestamp").alias("day"), "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("event_ids"),
        F.count_distinct("offer_id").alias("offers"),
    )


def top_event_offers(offer_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` offers with the most event rows, ties to the smaller id: runaway senders."""
    if k is None or k < 0:
        raise ValueError(f"k must be a non-negative integer, got {k!r}")
    per_offer = (
        offer_events.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_name") == F.lit("Offer Viewed")).alias("viewed_events"),
            F.min("timestamp").alias("first_event_time"),
            F.max("timestamp").alias("last_event_time"),
        )
    )
    return per_offer.orderBy(F.col("events").desc(), F.col("offer_id").asc()).limit(k)


def event_offer_mismatches(offers: DataFrame, offer_events: DataFrame) -> DataFrame:
    """Offer stages on which the offers table and the event log disagree.

    Both sides are folded to one row of five flags per offer id before they
    meet, so an offer with a flood of events costs one row per task.
    """
    in_offers = (
        offers.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(*[F.bool_or(F.col(s.column).isNotNull()).alias(f"o_{s.key}") for s in OFFER_STAGES])
    )
    names = [s.event_name for s in OFFER_STAGES]
    in_events = (
        offer_events.where(F.col("offer_id").isNotNull() & F.col("event_name").isin(*names))
        .groupBy("offer_id")
        .agg(
            *[
                F.bool_or(F.col("event_name") == F.lit(s.event_name)).alias(f"e_{s.key}")
                for s in OFFER_STAGES
            ]
        )
    )
    both = in_offers.join(in_events, "offer_id", "left")
    rows = [
        {
            "offer_id": F.col("offer_id"),
            "event_name": F.lit(s.event_name),
            "in_offers": F.col(f"o_{s.key}"),
            "in_events": F.coalesce(F.col(f"e_{s.key}"), F.lit(False)),
        }
        for s in OFFER_STAGES
    ]
    return stack_rows(both, rows).where(F.col("in_offers") != F.col("in_events"))


def ingest_lag_quantiles(offer_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event name: how late events arrive, to size the lateness a stream should allow.

    ``events`` counts rows with an event time; the quantiles and maximum are
    hours from event time to arrival, negative for events dated after they
    arrived.  Quantiles are approximate (a delay that occurs, within
    ``1 / accuracy`` of the exact rank); each task keeps a bounded summary.
    """
    lag = hours_between(F.col("timestamp"), F.col("ingested_at"))
    per_name = (
        offer_events.where(F.col("timestamp").isNotNull())
        .groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("q"),
            F.max(lag).alias("max_hours"),
        )
    )
    return per_name.select(
        "event_name",
        "events",
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p90_hours"),
        F.col("q")[2].alias("p99_hours"),
        "max_hours",
    )


def offer_event_gaps(offer_events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each offer's events in time order, with the event before it and the hours between them.

    A repeated delivery of one event (same id, offer, name and time) counts
    once; events without an offer or a time are left out.  Events at the
    same time are ordered by event id, then name.  Long gaps show where an
    offer stalled; an event name out of lifecycle order after its
    predecessor shows a log that skips or reorders stages.  The numbering
    splits an offer with a very large number of events over many tasks.
    """
    events = (
        offer_events.where(F.col("offer_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("offer_id", "event_id", "event_name", "timestamp")
    )
    # Repeated deliveries share the whole sort key, so the numbering drops
    # them inside its slices instead of a separate distinct shuffle.
    numbered = number_in_order(
        events,
        key="offer_id",
        order=["timestamp", "event_id", "event_name"],
        carried=["event_name", "timestamp"],
        seq_name="event_seq",
        slices=partitions,
        distinct_rows=True,
    )
    previous_time = F.col("previous.timestamp")
    return numbered.select(
        "offer_id",
        "event_id",
        "event_name",
        "timestamp",
        "event_seq",
        F.col("previous.event_name").alias("previous_event_name"),
        previous_time.alias("previous_timestamp"),
        hours_between(previous_time, F.col("timestamp")).alias("hours_since_previous_event"),
    )


CLOSED_STATUSES = ("accepted", "declined", "expired")


def stalled_offers(
    offers: DataFrame, offer_events: DataFrame, as_of=None, stale_hours: float = 24
) -> DataFrame:
    """Open offers whose newest event is more than ``stale_hours`` old, with that event's name.

    An offer is closed once it has an acceptance time or an accepted, declined
    or expired status.  Events without a time or dated after ``as_of`` do not
    count; of events at the same time the one that arrived last is the newest,
    then the one of greatest id.  Offers without any such event are left out.
    An offer with very many events is one row per task before the shuffle.
    """
    clock = to_ntz(as_of)
    newest = (
        offer_events.where(F.col("offer_id").isNotNull() & (F.col("timestamp") <= clock))
        .groupBy("offer_id")
        .agg(F.max(F.struct("timestamp", "ingested_at", "event_id", "event_name")).alias("last"))
        .select(
            "offer_id",
            F.col("last.event_name").alias("last_event_name"),
            F.col("last.timestamp").alias("last_event_time"),
            hours_between(F.col("last.timestamp"), clock).alias("idle_hours"),
        )
        .where(F.col("idle_hours") > float(stale_hours))
    )
    status = F.lower(F.regexp_replace("offer_status", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    still_open = F.col("accepted_timestamp").isNull() & ~status.isin(*CLOSED_STATUSES)
    waiting = offers.where(F.coalesce(still_open, F.col("accepted_timestamp").isNull()))
    return (
        waiting.select("offer_id", "candidate_id", "offer_status")
        .dropDuplicates(["offer_id"])
        .join(newest, "offer_id")
    )


def stage_events(offer_events: DataFrame) -> DataFrame:
    """The events that tell when an offer reached a stage, with the stage's place from 1 as ``stage``.

    Event names count in any case.  Events without an offer or a time, and those
    dated after their own arrival by a wrong clock, are left out.
    """
    names = F.array(*[F.lit(s.event_name.lower()) for s in OFFER_STAGES])
    return offer_events.where(
        F.col("offer_id").isNotNull() & (F.col("timestamp") <= F.col("ingested_at"))
    ).withColumn("stage", F.array_position(names, F.lower("event_name")).cast("int")).where("stage > 0")


def common_offer_paths(offer_events: DataFrame, slices: int | None = None) -> DataFrame:
    """The routes that offers take through the stages, how many take each, and for how long.

    A path names the stages of an offer's events in time order, those of the same
    time in lifecycle order; a stage that follows itself is named once.  The mean
    hours run from an offer's first such event to its last.  An offer with very
    many events is split over many tasks until only its changes of stage are left.
    """
    events = stage_events(offer_events).select("offer_id", "timestamp", "stage")
    numbered = number_in_order(
        events, "offer_id", ["timestamp", "stage"], ["stage"], slices=slices, distinct_rows=True
    )
    is_step = ~F.col("stage").eqNullSafe(F.col("previous.stage"))
    per_offer = numbered.groupBy("offer_id").agg(
        F.array_sort(F.collect_list(F.when(is_step, F.struct("seq", "stage")))).alias("steps"),
        micros_between(F.min("timestamp"), F.max("timestamp")).alias("micros"),
    )
    labels = F.array(*[F.lit(s.label) for s in OFFER_STAGES])
    path = F.array_join(F.transform("steps", lambda s: F.element_at(labels, s["stage"])), " > ")
    work_root(offer_events.sparkSession)
    paths = (
        per_offer.groupBy(path.alias("path"))
        .agg(F.count(F.lit(1)).alias("offers"), F.sum(F.col("micros").cast("decimal(38,0)")).alias("micros"))
        .checkpoint()
    )
    total = paths.agg(F.sum("offers")).first()[0] or 0
    offers = F.col("offers").cast("double")
    return paths.select(
        "path",
        "offers",
        (offers / F.lit(float(total))).alias("share"),
        (F.col("micros").cast("double") / offers / F.lit(MICROS_PER_HOUR)).alias("mean_hours"),
    )
