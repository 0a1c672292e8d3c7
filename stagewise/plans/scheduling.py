"""Interview booking against the offer store.

Pending offers are recomputed from the stored tables on every run, and the
bookings are a pure function of them, so a second run books nothing and a
run restarted after a failure never books an offer twice: whatever the
first attempt committed already takes its candidates off the list.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stagewise.operators.interviews import (
    interview_status_counts_plain,
    plan_interview_bookings,
    unscheduled_accepted,
)
from stagewise.sources.store import OfferStore

log = logging.getLogger(__name__)


def auto_schedule_interviews(
    store: OfferStore, seed: int | str = 42, offers: DataFrame | None = None
) -> int:
    """Append one Scheduled interview per pending accepted offer; return how many were booked.

    The count is observed while the rows are written: the booking plan reads
    the table it appends to, so evaluating it again afterwards finds nothing.
    No event is written.  Offers kept elsewhere can be given as ``offers``.
    """
    offers = store.table("offers") if offers is None else offers
    pending = unscheduled_accepted(offers, store.table("interviews"))
    bookings = plan_interview_bookings(pending, seed)
    booked = Observation()
    store.append("interviews", bookings.observe(booked, F.count(F.lit(1)).alias("rows")))
    created = int(booked.get.get("rows", 0))
    log.info("booked %d interviews", created)
    return created


@dataclass
class SchedulerResult:
    interviews_created: int
    status_counts: DataFrame


def scheduler_run(
    store: OfferStore, seed: int | str = 42, offers: DataFrame | None = None
) -> SchedulerResult:
    """Book pending interviews, then report the interviews per status after the booking."""
    created = auto_schedule_interviews(store, seed, offers)
    return SchedulerResult(created, interview_status_counts_plain(store.table("interviews")))
