"""Data-quality checks on small tables with planted defects."""

import pytest

from stagewise.operators import lifecycle, quality, reports
from tests.conftest import bag, offer, table

T0 = "2026-01-01T00:00:00"
CLOCK = "2026-01-02 00:00:00"


def events(spark, rows):
    return table(spark, "offer_events", rows)


def event(event_id, candidate_id, offer_id, name, when, arrived="2026-01-01T00:00:01"):
    return (event_id, candidate_id, offer_id, name, when, arrived)


@pytest.mark.parametrize(
    "last, status, age",
    [
        ("2026-01-01T00:00:00", "PASS", 24.0),
        ("2025-12-31T23:59:59", "STALE", 24.0),
        ("2026-01-05T00:00:00", "PASS", -72.0),
    ],
)
def test_freshness_edges(spark, last, status, age):
    log = events(spark, [event("e1", "c1", "o1", "Offer Created", last)])
    row = quality.freshness(log, CLOCK, 24).first()
    assert (row.status, row.age_hours, row.sla_hours, row.total_events, row.reason) == (
        status, age, 24, 1, None
    )


def test_freshness_without_event_times(spark):
    log = events(spark, [event("e1", "c1", "o1", "Offer Created", None)])
    row = quality.freshness(log, CLOCK, 0).first()
    assert (row.status, row.last_event_time, row.age_hours, row.total_events) == (
        "FAIL", None, None, 1
    )
    assert row.sla_hours == 24
    assert row.reason == "No events found in pipeline."
    empty = quality.freshness(events(spark, []), CLOCK).first()
    assert (empty.status, empty.total_events) == ("FAIL", 0)


def test_orphans_check_candidates_only(spark):
    candidates = table(spark, "candidates", [("c1", "Ann", "a@x", "Active", T0)])
    log = events(
        spark,
        [
            event("e1", None, "o1", "Offer Created", T0),
            event("e2", "c1", "unknown-offer", "Offer Created", T0),
            event("e3", "c9", "o1", "Offer Created", T0),
            event("e3", "c9", "o1", "Offer Created", T0),
        ],
    )
    orphans = quality.orphan_events(candidates, log).collect()
    assert sorted(r.event_id for r in orphans) == ["e1", "e3", "e3"]


def test_event_integrity_and_summary(spark):
    candidates = table(spark, "candidates", [("c1", "Ann", "a@x", "Active", T0)])
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Accepted", None, T0, T0, T0, None, T0),
            offer("o2", "c1", "Signed", "h", T0, T0, T0, T0),
        ],
    )
    log = events(spark, [event("e1", "c2", "o1", "Offer Created", "2026-01-01T23:00:00")])
    integrity = quality.event_integrity(candidates, offers, log).first()
    assert tuple(integrity) == (1, 1, "FAIL")
    summary = reports.validation_summary(candidates, offers, log, CLOCK, 24).first()
    assert summary.duplicate_candidates_flagged == 1
    assert summary.null_hash_signed_offers_flagged == 1
    assert summary.freshness.status == "PASS"
    assert summary.event_integrity.status == "FAIL"
    assert summary.overall_status == "ATTENTION_NEEDED"


def test_missing_hash_goes_by_exact_status(spark):
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Accepted", None, T0),
            offer("o2", "c1", "accepted", None, T0),
            offer("o3", "c1", "Declined", None, T0, T0, T0, T0),
            offer("o4", "c1", "Signed", "h", T0),
        ],
    )
    assert [r.offer_id for r in quality.missing_hash_offers(offers).collect()] == ["o1"]


def test_duplicate_offers_groups_null_ids(spark):
    offers = table(
        spark,
        "offers",
        [offer("o1", None, "Created"), offer("o2", None, "Created"), offer("o3", "c1", "Created")],
    )
    assert [tuple(r) for r in quality.duplicate_offers(offers).collect()] == [(None, 2)]


def test_constraint_audit_counts(spark):
    tables = {
        "candidates": table(
            spark, "candidates",
            [("c1", "Ann", None, "Active", T0), ("c1", "Ann", "a@x", "Active", T0)],
        ),
        "offers": table(
            spark, "offers",
            [offer("o1", "c1", "Created"), offer("o1", "c1", "Created"), offer("o2", "c9", None)],
        ),
        "interviews": table(spark, "interviews", [("i1", None, None, "Scheduled")]),
        "offer_events": table(
            spark, "offer_events", [event("e1", "c1", "o9", "Offer Created", None)]
        ),
    }
    got = {(r.table_name, r.rule, r.column_name): r.violations
           for r in quality.constraint_audit(tables).collect()}
    assert len(got) == 18
    assert got[("candidates", "primary_key", "candidate_id")] == 1
    assert got[("offers", "primary_key", "offer_id")] == 1
    assert got[("candidates", "not_null", "email")] == 1
    assert got[("offers", "not_null", "offer_status")] == 1
    assert got[("interviews", "not_null", "candidate_id")] == 1
    assert got[("offer_events", "not_null", "timestamp")] == 1
    assert got[("offers", "foreign_key", "candidate_id")] == 1
    assert got[("interviews", "foreign_key", "candidate_id")] == 0
    assert got[("offer_events", "foreign_key", "offer_id")] == 1
    assert sum(got.values()) == 8


def test_quarantine_splits_every_row(spark):
    candidates = table(spark, "candidates", [("c1", "Ann", "a@x", "Active", T0)])
    rows = [
        offer("o1", "c1", "Created"),
        offer("o1", "c1", "Created"),
        offer("o2", None, None),
        offer("o3", "c9", "Sent"),
        offer("o4", "c1", "Sent"),
    ]
    annotated = quality.annotate_offer_violations(candidates, table(spark, "offers", rows))
    clean = quality.clean_offers(annotated).collect()
    bad = quality.quarantined_offers(annotated).collect()
    assert [r.offer_id for r in clean] == ["o4"]
    assert bag(bad) == bag(
        [
            ("o1", "c1", "duplicate_key"),
            ("o1", "c1", "duplicate_key"),
            ("o2", None, "null_candidate_id"),
            ("o2", None, "null_offer_status"),
            ("o3", "c9", "unknown_candidate"),
        ]
    )
    failing_rows = {(r.offer_id, r.candidate_id) for r in bad}
    assert len(clean) + 4 == len(rows) and len(failing_rows) == 3


def test_duplicate_emails_ignore_case_and_outer_space(spark):
    # made-up addresses for the test
    candidates = table(
        spark,
        "candidates",
        [
            ("c2", "A", " Ann@X.org\t", "Active", T0),
            ("c1", "A", "ann@x.org", "Active", T0),
            ("c3", "B", "   ", "Active", T0),
            ("c4", "B", "   ", "Active", T0),
            ("c5", "C", None, "Active", T0),
            ("c6", "C", None, "Active", T0),
        ],
    )
    got = [tuple(r) for r in quality.duplicate_candidate_emails(candidates).collect()]
    assert got == [("ann@x.org", 2, ["c1", "c2"])]


def test_copied_offers(spark):
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Signed", "h", T0),
            offer("o1", "c1", "Signed", "h", T0),
            offer("d1", "c1", "Signed", "h", T0),
            offer("o2", "c2", "Created", None, T0),
            offer("d2", "c2", "Created", None, T0),
            offer("o3", "c3", "Created", None, T0),
            offer("o4", "c3", "Created", None, "2026-01-02T00:00:00"),
        ],
    )
    got = {r.candidate_id: (r.offer_hash, r.offer_ids, r.copies)
           for r in quality.copied_offers(offers).collect()}
    assert got == {"c1": ("h", ["d1", "o1"], 2), "c2": (None, ["d2", "o2"], 2)}


def test_late_and_future_events(spark):
    log = events(
        spark,
        [
            event("e1", "c1", "o1", "Offer Sent", T0, "2026-01-02T00:00:00"),
            event("e2", "c1", "o1", "Offer Sent", T0, "2026-01-02T00:00:01"),
            event("e3", "c1", "o1", "Offer Sent", "2036-01-01T00:00:00", "2026-01-01T00:00:00"),
            event("e4", "c1", "o1", "Offer Sent", None, "2026-01-09T00:00:00"),
        ],
    )
    late = quality.late_arriving_events(log, 24).collect()
    assert [(r.event_id, r.delay_hours) for r in late] == [("e2", 24 + 1 / 3600)]
    assert [r.event_id for r in quality.future_dated_events(log, CLOCK).collect()] == ["e3"]


def test_status_mismatches(spark):
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Declined", "h", T0, T0, T0, T0),
            offer("o2", "c1", "Signed", "h", T0, T0, T0, T0),
            offer("o3", "c1", "accepted", "h", T0, T0, T0, T0, T0),
            offer("o4", "c1", "Sent ", None, T0, T0),
            offer("o5", "c1", None, None, T0),
        ],
    )
    got = [tuple(r) for r in lifecycle.status_mismatches(offers).orderBy("offer_id").collect()]
    assert got == [
        ("o3", "accepted", "Accepted"),
        ("o4", "Sent ", "Sent"),
        ("o5", None, "Created"),
    ]
