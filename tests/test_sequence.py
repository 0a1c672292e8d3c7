"""Ordered numbering within a key, and the event gaps built on it, against plain Python walks."""

import datetime as dt

import pytest

from stagewise.operators import events
from stagewise.operators.sequence import number_in_order
from tests.conftest import bag, table


def _walk(rows):
    """Expected (key, t, v, seq, previous t, previous v), sorting each key's rows in memory."""
    by_key = {}
    for key, t, v in rows:
        if key is not None:
            by_key.setdefault(key, []).append((t, v))
    out = []
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or ""))
        previous = None
        for seq, (t, v) in enumerate(items, start=1):
            out.append((key, t, v, seq, previous))
            previous = (t, v)
    return out


def _rows():
    rows = [("hot", i % 17, f"v{i:03d}") for i in range(90)]  # one key holds most rows
    rows += [
        ("a", 3, "x"), ("a", 1, "y"), ("a", None, "z"), ("a", 1, None),
        ("b", 5, "only"),
        (None, 1, "no key"),
    ]
    return rows


@pytest.mark.parametrize("slices", [1, 4, 16, 64])
def test_numbering_matches_plain_walk(spark, slices):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(3)
    got = number_in_order(df, "k", ["t", "v"], ["t", "v"], slices=slices)
    assert got.columns == ["k", "t", "v", "seq", "previous"]
    assert bag(got.collect()) == bag(_walk(rows))


def test_event_gaps_collapse_redeliveries_and_skip_timeless_rows(spark):
    t = dt.datetime(2026, 4, 1, 8, 0, 0)
    rows = [
        ("e1", "c1", "o1", "Offer Created", t, t),
        ("e1", "c1", "o1", "Offer Created", t, t + dt.timedelta(hours=5)),  # redelivered
        ("e2", "c1", "o1", "Offer Sent", t + dt.timedelta(hours=2), t + dt.timedelta(hours=2)),
        ("e4", "c1", "o1", "Offer Signed", t + dt.timedelta(hours=30), t + dt.timedelta(hours=30)),
        ("e3", "c1", "o1", "Offer Viewed", None, t + dt.timedelta(hours=3)),
        ("e5", "c1", None, "Offer Sent", t, t),
        ("e6", "c2", "o2", "Offer Created", t, t),
    ]
    got = events.offer_event_gaps(table(spark, "offer_events", rows), 3).collect()
    assert sorted(
        (r.offer_id, r.event_seq, r.event_id, r.previous_event_name, r.hours_since_previous_event)
        for r in got
    ) == [
        ("o1", 1, "e1", None, None),
        ("o1", 2, "e2", "Offer Created", 2.0),
        ("o1", 3, "e4", "Offer Sent", 28.0),
        ("o2", 1, "e6", None, None),
    ]


@pytest.mark.parametrize("slices", [1, 4, 16])
def test_distinct_numbering_counts_equal_rows_once(spark, slices):
    rows = _rows()
    doubled = rows + [r for r in rows if r[1] is not None and r[1] % 3 == 0] + [("a", None, "z")]
    df = spark.createDataFrame(doubled, "k string, t int, v string").repartition(3)
    got = number_in_order(df, "k", ["t", "v"], ["t", "v"], slices=slices, distinct_rows=True)
    assert bag(got.collect()) == bag(_walk(sorted(set(doubled), key=str)))
