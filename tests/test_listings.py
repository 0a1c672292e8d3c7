"""Offer listings: tie-breaking, NULL times and the large-limit report path."""

import pytest

from stagewise.operators import offers_view
from stagewise.sources.tables import OfferTables
from tests.conftest import bag, offer, table

T0 = "2026-01-01T00:00:00"


def _candidates(spark, ids):
    return table(spark, "candidates", [(c, f"Name {c}", f"{c}@x", "Active", T0) for c in ids])


def test_ties_at_the_limit_keep_the_smaller_offer_id(spark):
    candidates = _candidates(spark, ["c1", "c2"])
    offers = table(
        spark,
        "offers",
        [
            offer("o2", "c1", "Sent", None, "2026-01-02T00:00:00"),
            offer("o1", "c2", "Sent", None, "2026-01-02T00:00:00"),
            offer("o0", "c2", "Sent", None, "2026-01-01T00:00:00"),
        ],
    )
    got = offers_view.recent_candidate_funnel(candidates, offers, 1).collect()
    assert [r.candidate_id for r in got] == ["c2"]
    with pytest.raises(ValueError):
        offers_view.recent_candidate_funnel(candidates, offers, -1)


def test_null_creation_times_come_last(spark):
    candidates = _candidates(spark, ["c1"])
    offers = table(
        spark,
        "offers",
        [offer("o1", "c1", "Sent", None, None), offer("o2", "c1", "Sent", None, T0)],
    )
    got = offers_view.recent_candidate_funnel(candidates, offers, 2).collect()
    assert [r.created_timestamp is None for r in got] == [False, True]


@pytest.mark.parametrize("limit", [0, 1, 37, 500, 1500, 1620, 5000])
def test_large_limit_path_equals_plain_top_k(spark, data_root, limit):
    tables = OfferTables(spark, f"{data_root}/odd")
    fast = offers_view.newest_offers_with_contacts(tables.candidates, tables.offers, limit)
    plain = offers_view.recent_candidate_funnel(tables.candidates, tables.offers, limit)
    assert bag(fast.collect()) == bag(plain.collect())


def test_large_limit_path_with_ties_and_null_times(spark):
    ids = [f"c{i}" for i in range(6)]
    candidates = _candidates(spark, ids)
    rows = [offer(f"o{i}", ids[i % 6], "Sent", None, "2026-01-01T05:30:00") for i in range(10)]
    rows += [offer("n1", "c1", "Sent", None, None), offer("n2", "c2", "Sent", None, None)]
    rows += [offer("late", "c3", "Sent", None, "2026-01-01T06:00:01")]
    offers = table(spark, "offers", rows)
    for limit in (1, 4, 11, 12, 13):
        fast = offers_view.newest_offers_with_contacts(candidates, offers, limit).collect()
        plain = offers_view.recent_candidate_funnel(candidates, offers, limit).collect()
        assert bag(fast) == bag(plain)
