"""Interview reports, the pending list and repeatable bookings."""

import datetime as dt

from stagewise.operators import interviews
from stagewise.plans import scheduling
from stagewise.session import new_run_dir
from stagewise.sources.store import OfferStore, load_offer_store
from tests.conftest import offer, table

T0 = "2026-01-01T00:00:00"


def _tables(spark):
    return {
        "candidates": table(
            spark, "candidates",
            [("c1", "Ann", "a@x", "Active", T0), ("c2", "Bo", "b@x", "Active", T0)],
        ),
        "offers": table(
            spark,
            "offers",
            [
                offer("o1", "c1", "Accepted", "h", T0, T0, T0, T0, "2026-01-02T00:00:00"),
                offer("o1", "c1", "Accepted", "h", T0, T0, T0, T0, "2026-01-02T00:00:00"),
                offer("o2", "c2", "Accepted", "h", T0, T0, T0, T0, "2026-01-03T00:00:00"),
                offer("o3", "c3", "Accepted", "h", T0, T0, T0, T0, "2026-01-03T00:00:00"),
                offer("o4", None, "Accepted", "h", T0, T0, T0, T0, "2026-01-03T00:00:00"),
                offer("o5", "c4", "Sent", None, T0, T0),
            ],
        ),
        "interviews": table(
            spark, "interviews", [("i1", "c2", "2025-12-01T00:00:00", "Cancelled")]
        ),
        "offer_events": table(spark, "offer_events", []),
    }


def test_pending_is_per_offer_matched_per_candidate(spark):
    t = _tables(spark)
    got = sorted(r.offer_id for r in interviews.unscheduled_accepted(t["offers"], t["interviews"]).collect())
    assert got == ["o1", "o1", "o3"]


def test_bookings_are_repeatable_and_distinct(spark):
    t = _tables(spark)
    pending = interviews.unscheduled_accepted(t["offers"], t["interviews"])
    first = interviews.plan_interview_bookings(pending, 42).collect()
    again = interviews.plan_interview_bookings(pending, 42).collect()
    assert sorted(first) == sorted(again)
    assert len({r.interview_id for r in first}) == 3
    accepted = {"c1": dt.datetime(2026, 1, 2), "c3": dt.datetime(2026, 1, 3)}
    for r in first:
        delay = r.schedule_time - accepted[r.candidate_id]
        assert dt.timedelta(days=2) <= delay < dt.timedelta(days=5, hours=8)
        assert delay - dt.timedelta(days=delay.days) < dt.timedelta(hours=8)
        assert r.interview_status == "Scheduled"


def test_auto_schedule_then_rerun_adds_nothing(spark):
    store = OfferStore(spark, "booking_test", location=new_run_dir(spark, "booking_test"))
    load_offer_store(store, _tables(spark))
    assert scheduling.auto_schedule_interviews(store) == 3
    assert scheduling.auto_schedule_interviews(store) == 0
    result = scheduling.scheduler_run(store)
    assert result.interviews_created == 0
    counts = {r.interview_status: r["count"] for r in result.status_counts.collect()}
    assert counts == {"Scheduled": 3, "Cancelled": 1}


def test_kpis_count_exact_spellings(spark):
    rows = [
        ("i1", "c1", T0, "Scheduled"),
        ("i2", "c1", T0, "scheduled"),
        ("i3", "c1", T0, "Completed"),
        ("i4", "c1", T0, "Completed "),
        ("i5", "c1", None, "Canceled"),
        ("i6", "c1", None, "No-Show"),
    ]
    df = table(spark, "interviews", rows)
    assert tuple(interviews.interview_kpis(df).first()) == (1, 1, 0, 1, 6, 16.67)
    shares = {r.interview_status: (r["count"], r.share_pct)
              for r in interviews.interview_status_counts(df).collect()}
    assert shares["scheduled"] == (1, 16.67) and len(shares) == 6
    empty = table(spark, "interviews", [])
    assert tuple(interviews.interview_kpis(empty).first()) == (0, 0, 0, 0, 0, 0.0)
    assert interviews.interview_status_counts(empty).collect() == []


def test_upcoming_keeps_past_slots_and_orders_nulls_first(spark):
    candidates = table(spark, "candidates", [("c1", "Ann", "a@x", "Active", T0)])
    rows = [
        ("i2", "c1", "2020-01-01T00:00:00", "Scheduled"),
        ("i1", "c1", "2020-01-01T00:00:00", "Scheduled"),
        ("i0", "c1", None, "Scheduled"),
        ("i3", "c1", "2019-01-01T00:00:00", "Completed"),
        ("i4", "c9", "2019-01-01T00:00:00", "Scheduled"),
    ]
    got = interviews.upcoming_interviews(candidates, table(spark, "interviews", rows), 2).collect()
    assert [r.interview_id for r in got] == ["i0", "i1"]


def test_overdue_hours(spark):
    rows = [("i1", "c1", "2026-01-01T00:00:00", "Scheduled"), ("i2", "c1", "2026-01-03T00:00:00", "Scheduled")]
    got = interviews.overdue_scheduled_interviews(table(spark, "interviews", rows), "2026-01-02 06:00:00").collect()
    assert [(r.interview_id, r.hours_overdue) for r in got] == [("i1", 30.0)]


def test_outcomes_follow_the_first_accepted_offer_week(spark):
    offers = table(
        spark,
        "offers",
        [
            # 2026-03-02 is a Monday (week 09); 2026-03-11 falls in week 10.
            offer("o1", "c1", "Accepted", "h", "2026-03-11T09:00:00", accepted="2026-03-12T09:00:00"),
            offer("o2", "c1", "Accepted", "h", "2026-03-02T09:00:00", accepted="2026-03-20T09:00:00"),
            offer("o3", "c2", "Accepted", "h", "2026-03-11T09:00:00", accepted="2026-03-11T10:00:00"),
            offer("o4", "c3", "Sent", None, "2026-03-02T09:00:00"),
            offer("o5", "c4", "Accepted", "h", None, accepted="2026-03-02T09:00:00"),
        ],
    )
    booked = table(
        spark,
        "interviews",
        [
            ("i1", "c1", "2026-03-25T10:00:00", "Completed"),
            ("i2", "c1", "2026-03-26T10:00:00", "No-Show"),
            ("i3", "c2", "2026-03-25T10:00:00", "Rescheduled"),
            ("i4", "c2", None, "Scheduled"),
            ("i5", "c3", "2026-03-25T10:00:00", "Completed"),
            ("i6", "c4", "2026-03-25T10:00:00", "Completed"),
            ("i7", None, "2026-03-25T10:00:00", "Completed"),
        ],
    )
    got = {
        r.cohort_week: tuple(r)[1:]
        for r in interviews.interview_outcome_by_acceptance_week(offers, booked).collect()
    }
    assert got == {
        "2026-W09": (2, 0, 1, 0, 1, 50.0, 50.0),
        "2026-W10": (2, 1, 0, 0, 0, 0.0, 0.0),
    }
