"""Candidate offer timeline: numbering and previous offer, checked against a plain Python walk."""

import datetime as dt

import pytest

from stagewise.operators import timeline
from tests.conftest import bag, offer, table


def _walk(rows):
    """The expected timeline, by sorting each candidate's rows in memory."""
    by_candidate = {}
    for r in rows:
        if r[1] is not None:
            by_candidate.setdefault(r[1], []).append(r)
    far = dt.datetime.max
    out = []
    for candidate, items in by_candidate.items():
        items.sort(
            key=lambda r: (
                r[4] is None,
                r[4] or far,
                r[0] is None,
                r[0] or "",
            )
        )
        previous = None
        for seq, r in enumerate(items, start=1):
            created = r[4]
            prev_id = previous[0] if previous else None
            prev_created = previous[4] if previous else None
            hours = None
            if created is not None and prev_created is not None:
                hours = (created - prev_created) / dt.timedelta(hours=1)
            out.append((candidate, r[0], created, seq, prev_id, prev_created, hours))
            previous = r
    return out


def _rows():
    base = dt.datetime(2026, 3, 1, 9, 0, 0)
    rows = []
    # One candidate holds most rows, so it spans many slices.
    for i in range(60):
        rows.append(offer(f"h{i:03d}", "hot", "Sent", None, base + dt.timedelta(hours=7 * i)))
    rows += [
        offer("a1", "c1", "Sent", None, base),
        offer("a2", "c1", "Sent", None, base + dt.timedelta(minutes=90)),
        # Same time: the smaller offer id comes first.
        offer("b2", "c2", "Sent", None, base),
        offer("b1", "c2", "Sent", None, base),
        # No creation time: after the timed offers, and no gap.
        offer("d0", "c3", "Created", None, None),
        offer("d1", "c3", "Sent", None, base),
        # A repeated row and a missing offer id.
        offer("e1", "c4", "Sent", None, base),
        offer("e1", "c4", "Sent", None, base),
        offer(None, "c4", "Sent", None, base + dt.timedelta(days=1)),
        # No candidate: left out.
        offer("z1", None, "Sent", None, base),
        offer("s1", "single", "Sent", None, base + dt.timedelta(seconds=1)),
    ]
    return rows


@pytest.mark.parametrize("slices", [1, 3, 7, 32])
def test_timeline_matches_plain_walk(spark, slices):
    rows = _rows()
    offers = table(spark, "offers", rows).repartition(5)
    got = timeline.candidate_offer_timeline(offers, slices)
    assert tuple(got.columns) == timeline.TIMELINE_COLUMNS
    assert bag(got.collect()) == bag(_walk(rows))


def test_timeline_first_offers_and_gaps(spark):
    got = {
        (r.candidate_id, r.offer_seq): r
        for r in timeline.candidate_offer_timeline(table(spark, "offers", _rows()), 7).collect()
    }
    assert got[("c1", 2)].previous_offer_id == "a1"
    assert got[("c1", 2)].hours_since_previous_offer == 1.5
    assert got[("c2", 1)].offer_id == "b1" and got[("c2", 2)].previous_offer_id == "b1"
    assert got[("c3", 2)].offer_id == "d0" and got[("c3", 2)].hours_since_previous_offer is None
    assert got[("hot", 60)].offer_id == "h059" and got[("hot", 60)].previous_offer_id == "h058"
    assert got[("hot", 60)].hours_since_previous_offer == 7.0
    assert got[("single", 1)].previous_offer_id is None
    assert all(key[0] is not None for key in got)


def test_timeline_on_an_empty_table(spark):
    got = timeline.candidate_offer_timeline(table(spark, "offers", []), 4)
    assert got.collect() == []


def test_reissue_gaps_keep_quick_second_offers_only(spark):
    rows = [
        offer("a1", "c1", "Expired", None, "2026-03-01T09:00:00"),
        offer("a2", "c1", "Sent", None, "2026-03-03T09:00:00"),  # 48 hours later
        offer("a3", "c1", "Sent", None, "2026-03-10T09:00:00"),  # a week later
        offer("b1", "c2", "Sent", None, "2026-03-01T09:00:00"),
        offer("b1", "c2", "Sent", None, "2026-03-01T09:00:00"),  # stored twice
        offer("b2", "c2", "Sent", None, "2026-03-04T09:00:00"),  # exactly 72 hours
        offer("d1", "c3", "Sent", None, None),
        offer("d2", "c3", "Sent", None, None),
    ]
    got = timeline.offer_reissue_gaps(table(spark, "offers", rows)).collect()
    assert sorted((r.offer_id, r.previous_offer_id, r.hours_since_previous_offer) for r in got) == [
        ("a2", "a1", 48.0),
        ("b2", "b1", 72.0),
    ]
    assert [r.offer_id for r in timeline.offer_reissue_gaps(table(spark, "offers", rows), 24).collect()] == []
    with pytest.raises(ValueError):
        timeline.offer_reissue_gaps(table(spark, "offers", rows), -1)


def test_timeline_same_with_and_without_adaptive_execution(spark):
    rows = _rows()
    offers = table(spark, "offers", rows).repartition(4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plain = bag(timeline.candidate_offer_timeline(offers, 5).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plain == bag(timeline.candidate_offer_timeline(offers, 5).collect()) == bag(_walk(rows))


def test_time_to_first_offer_uses_the_earliest_timed_offer(spark):
    candidates = table(
        spark,
        "candidates",
        [
            ("c1", "Name 1", "c1@x", "Active", "2026-03-01T00:00:00"),
            ("c2", "Name 2", "c2@x", "Active", "2026-03-01T00:00:00"),
        ],
    )
    offers = table(
        spark,
        "offers",
        [
            offer("a2", "c1", "Sent", None, "2026-03-03T12:00:00"),
            offer("a1", "c1", "Sent", None, "2026-03-02T06:00:00"),
            offer("a0", "c1", "Created", None, None),
            offer("b0", "c2", "Created", None, None),
            offer("z0", None, "Sent", None, "2026-02-01T00:00:00"),
        ],
    )
    got = {
        r.candidate_id: (r.first_offer_at, r.hours_to_first_offer)
        for r in timeline.candidate_time_to_first_offer(candidates, offers).collect()
    }
    assert got == {"c1": (dt.datetime(2026, 3, 2, 6, 0, 0), 30.0), "c2": (None, None)}
