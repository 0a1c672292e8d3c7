"""Funnel counts, rates, stages, drop-off and cohorts on small hand-made offers."""

import pytest

from stagewise.operators import cohorts, funnel
from tests.conftest import offer, table

T = "2026-01-01T0{}:00:00"


@pytest.fixture()
def four_offers(spark):
    return table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Created", None, T.format(0)),
            offer("o2", "c2", "Sent", None, T.format(0), T.format(1)),
            offer("o3", "c3", "Signed", "hash3", T.format(0), T.format(1), T.format(2), T.format(3)),
            offer(
                "o4", "c4", "Accepted", "hash4",
                T.format(0), T.format(1), T.format(2), T.format(3), T.format(4),
            ),
        ],
    )


def test_stage_counts(four_offers):
    row = funnel.funnel_counts(four_offers).first()
    assert tuple(row) == (4, 3, 2, 2, 1)


def test_offer_count(spark, four_offers):
    assert tuple(funnel.offer_count(four_offers).first()) == (4, True)
    assert tuple(funnel.offer_count(table(spark, "offers", [])).first()) == (0, False)
    assert funnel.has_offers(four_offers) and not funnel.has_offers(table(spark, "offers", []))


def test_rates(four_offers):
    row = funnel.funnel_rates(funnel.funnel_counts(four_offers)).first()
    assert tuple(row) == (75.0, 66.67, 100.0, 50.0, 25.0)


def test_dropoff(four_offers):
    rows = funnel.funnel_dropoff(funnel.funnel_counts(four_offers)).orderBy("stage_order").collect()
    assert [r.stage for r in rows] == ["Created", "Sent", "Viewed", "Signed", "Accepted"]
    assert [r["count"] for r in rows] == [4, 3, 2, 2, 1]
    assert [r.dropoff_from_prev for r in rows] == [None, 1, 1, 0, 1]
    assert [r.dropoff_pct for r in rows] == [None, 25.0, 33.33, 0.0, 50.0]


def test_stages_for_chart(four_offers):
    rows = funnel.funnel_stages(funnel.funnel_counts(four_offers)).orderBy("stage_order").collect()
    assert [r.stage for r in rows][0] == "Offer Created"
    assert [r.pct_of_initial for r in rows] == [100.0, 75.0, 50.0, 50.0, 25.0]


def test_empty_offers_give_zeros_and_nulls(spark):
    empty = table(spark, "offers", [])
    counts = funnel.funnel_counts(empty)
    assert tuple(counts.first()) == (0, 0, 0, 0, 0)
    assert tuple(funnel.funnel_rates(counts).first()) == (0.0,) * 5
    assert funnel.acceptance_ratio(empty).first()[0] is None
    stages = funnel.funnel_stages(counts).collect()
    assert len(stages) == 5 and all(r.pct_of_initial is None for r in stages)
    assert all(r.dropoff_pct is None for r in funnel.funnel_dropoff(counts).collect())


def test_stages_counted_on_their_own(spark):
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Accepted", "h", T.format(0), T.format(1), T.format(2), T.format(3), T.format(4)),
            offer("o2", "c2", "Accepted", "h", T.format(0), T.format(1), T.format(2), None, T.format(4)),
        ],
    )
    counts = funnel.funnel_counts(offers)
    assert funnel.funnel_rates(counts).first().acceptance_rate_pct == 200.0
    assert funnel.acceptance_ratio(offers).first()[0] == 2.0
    rows = funnel.funnel_dropoff(counts).orderBy("stage_order").collect()
    assert rows[4].dropoff_from_prev == -1


def test_shipped_summary_vector(spark):
    counts = spark.createDataFrame(
        [(10008, 9697, 8222, 5150, 4777)],
        "total_offers long, sent long, viewed long, signed long, accepted long",
    )
    assert tuple(funnel.funnel_rates(counts).first()) == (96.89, 84.79, 62.64, 92.76, 47.73)


def test_daily_and_weekly_cohorts(spark, four_offers):
    daily = cohorts.daily_conversion(four_offers).collect()
    assert [tuple(r)[1:] for r in daily] == [(4, 1, 25.0)]
    weekly = cohorts.weekly_cohort_acceptance(four_offers).collect()
    assert [tuple(r) for r in weekly] == [("2026-W00", 4, 1, 25.0)]


def test_null_creation_time_forms_first_group(spark):
    offers = table(
        spark,
        "offers",
        [offer("o1", "c1", "Created", None, None), offer("o2", "c2", "Created", None, T.format(0))],
    )
    assert cohorts.daily_conversion(offers).collect()[0].day is None
    assert cohorts.weekly_cohort_acceptance(offers).collect()[0].cohort_week is None


def test_cohort_rounding_is_the_scaled_rule(spark):
    rows = [offer(f"o{i}", f"c{i}", "Created", None, T.format(0)) for i in range(4000)]
    rows[0] = offer("o0", "c0", "Accepted", "h", T.format(0), None, None, None, T.format(5))
    offers = table(spark, "offers", rows)
    assert cohorts.daily_conversion(offers).first().acceptance_rate_pct == 0.02


def test_people_funnel_counts_distinct_candidates(spark):
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Sent", None, T.format(0), T.format(1)),
            offer("o1", "c1", "Sent", None, T.format(0), T.format(1)),
            offer("o2", "c1", "Created", None, T.format(2)),
            offer("o3", None, "Sent", None, T.format(0), T.format(1)),
            offer("o4", "c4", "Created", None, T.format(0)),
        ],
    )
    assert tuple(funnel.candidate_funnel_counts(offers).first()) == (2, 1, 0, 0, 0)
    approx = funnel.approx_candidate_funnel_counts(offers).first()
    assert tuple(approx) == (2, 1, 0, 0, 0)


def test_furthest_stage_per_candidate(spark):
    candidates = table(
        spark,
        "candidates",
        [("c1", "Ann", "a@x", "Active", T.format(0)), ("c2", "Bo", "b@x", "Active", T.format(0))],
    )
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Sent", None, T.format(0), T.format(1)),
            offer("o2", "c1", "Accepted", None, T.format(0), None, None, None, T.format(4)),
        ],
    )
    got = {r.candidate_id: (r.offers, r.furthest_stage) for r in
           funnel.candidate_furthest_stage(candidates, offers).collect()}
    assert got == {"c1": (2, "Accepted"), "c2": (0, None)}
