"""Interview bookings, seals, repairs, cleaning, scores and waits, by values worked out by hand."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from stagewise.functions.seal import seal_hash
from stagewise.operators import acceptance, asof, cohorts, events, lifecycle, repair, seals, timeline
from stagewise.plans import cleaning, nightly
from stagewise.session import new_run_dir
from stagewise.sources.store import OfferStore
from stagewise.sources.tables import OfferTables, table_path
from tests.conftest import bag, offer, table, ts

DAY = "2026-06-{:02d} 10:00:00"


def event(event_id, offer_id, name, time, candidate="c1", arrived="2026-07-01 00:00:00"):
    return (event_id, candidate, offer_id, name, time, arrived)


# Interviews and the offers they follow --------------------------------------------------


def test_each_interview_follows_one_offer(spark):
    offers = table(spark, "offers", [
        offer("o1", "c1", "Accepted", accepted=DAY.format(5)),
        offer("o2", "c1", "Accepted", accepted=DAY.format(9)),
        offer("o2", "c1", "Accepted", accepted=DAY.format(9)),
        offer("o0", "c1", "Accepted", accepted=DAY.format(9)),
        offer("o3", "c2", "Sent", sent=DAY.format(1)),
    ])
    interviews = table(spark, "interviews", [
        ("i1", "c1", DAY.format(4), "Scheduled"),
        ("i2", "c1", DAY.format(5), "Scheduled"),
        ("i3", "c1", DAY.format(8), "Cancelled"),
        ("i4", "c1", DAY.format(20), "Scheduled"),
        ("i5", "c1", None, "Scheduled"),
        ("i6", "c2", DAY.format(8), "Scheduled"),
        ("i7", None, DAY.format(8), "Scheduled"),
    ])
    log = lifecycle.offer_event_log(offers, interviews)
    booked = log.where("event_name = 'Interview Scheduled'").collect()
    assert bag((r.offer_id, r.timestamp) for r in booked) == bag([
        ("o1", ts(DAY.format(4))),  # before any acceptance: the first accepted offer
        ("o1", ts(DAY.format(5))),  # at the very time of the acceptance
        ("o1", ts(DAY.format(8))),
        ("o0", ts(DAY.format(20))),  # two accepted at once: the smaller id
    ])
    assert len({r.event_id for r in booked}) == 4
    stages = log.where("event_name = 'Offer Accepted'").count()
    assert stages == 4


@pytest.mark.parametrize("slices", [1, 5, 40])
def test_latest_row_is_found_across_slices(spark, slices):
    start = dt.datetime(2026, 1, 1)
    asked = [("hot", i, start + dt.timedelta(hours=i)) for i in range(100)] + [("one", 7, start)]
    known = [("hot", f"v{i}", start + dt.timedelta(hours=i)) for i in range(30, 90, 20)]
    rows = spark.createDataFrame(asked, "k string, n int, at timestamp_ntz").repartition(3)
    lookup = spark.createDataFrame(known, "k string, v string, since timestamp_ntz")
    got = asof.join_latest(rows, lookup, "k", "at", "since", slices).collect()

    def expected(key, at):
        before = [v for k, v, since in known if k == key and since <= at]
        return before[-1] if before else None

    assert len(got) == len(asked)
    assert all((r.latest.v if r.latest else None) == expected(r.k, r["at"]) for r in got)


# Seals ----------------------------------------------------------------------------------


def test_every_cause_of_a_failed_seal(spark):
    def sealed(rows):
        """Seal the rows as they are now; the test then edits them."""
        made = table(spark, "offers", rows)
        return made.withColumn("offer_hash", seal_hash(F.col("candidate_id"), F.col("offer_id"), F.col("created_timestamp")))

    day = DAY.format(1)
    made = sealed([offer(o, "c1", "Signed", created=day) for o in ("typed", "moved", "aged", "both", "source", "gone", "fine")])
    edited = made.withColumn(
        "candidate_id", F.when(F.col("offer_id").isin("moved", "both", "gone"), F.lit("c9")).otherwise(F.col("candidate_id"))
    ).withColumn(
        "created_timestamp",
        F.when(F.col("offer_id").isin("aged", "both"), F.lit(ts(DAY.format(3)))).otherwise(F.col("created_timestamp")),
    ).withColumn("offer_hash", F.when(F.col("offer_id") == "typed", F.upper("offer_hash")).otherwise(F.col("offer_hash")))
    copies = made.where("offer_id = 'source'").crossJoin(spark.range(500)).withColumn("offer_id", F.concat(F.lit("copy"), "id")).drop("id")
    offers = edited.union(copies).union(edited.where("offer_id = 'moved'"))
    log = table(spark, "offer_events", [
        event("e1", "moved", "Offer Sent", DAY.format(2)),
        event("e1", "moved", "Offer Sent", DAY.format(2)),
        event("e2", "aged", "OFFER CREATED", day, candidate="other"),
        event("e3", "both", "Offer Created", day),
        event("e4", "gone", "Offer Created", DAY.format(2), candidate="c7"),
    ])
    got = seals.explain_tampered_offers(offers, log).collect()
    causes = bag((r.offer_id, r.cause, r.sealed_candidate_id, r.sealed_created_timestamp) for r in got if not r.offer_id.startswith("copy"))
    assert causes == bag([
        ("typed", "retyped", "c1", ts(day)),
        ("moved", "edited", "c1", ts(day)),
        ("moved", "edited", "c1", ts(day)),
        ("aged", "edited", "c1", ts(day)),
        ("both", "edited", "c1", ts(day)),
        ("gone", "unknown", None, None),
    ])
    assert bag((r.cause,) for r in got if r.offer_id.startswith("copy")) == {("copied",): 500}


# Repairs and cleaning -------------------------------------------------------------------


def test_repair_fills_only_gaps_and_settles(spark):
    offers = table(spark, "offers", [
        offer("o1", None, "Signed", created=DAY.format(1), viewed=DAY.format(9)),
        offer("o1", None, "Signed", created=DAY.format(1), viewed=DAY.format(9)),
        offer("o2", None, "Sent"),
        offer("o3", "c3", "Created"),
    ])
    log = table(spark, "offer_events", [
        event("e1", "o1", "offer sent", DAY.format(3)),
        event("e2", "o1", "Offer Sent", DAY.format(2)),
        event("e3", "o1", "Offer Viewed", DAY.format(3)),
        event("e4", "o1", "Offer Signed", "2036-06-01 00:00:00"),  # a clock ten years ahead
        event("e5", "o1", "Offer Accepted", None, candidate=None),
        event("e6", "o2", "Offer Sent", DAY.format(2), candidate="c1"),
        event("e7", "o2", "Offer Sent", DAY.format(2), candidate="c2"),
        event("e8", "new", "Offer Sent", DAY.format(2)),
    ])
    once = repair.repaired_offers(offers, log)
    assert bag(once.collect()) == bag([
        offer("o1", "c1", "Signed", None, ts(DAY.format(1)), ts(DAY.format(2)), ts(DAY.format(9))),
        offer("o1", "c1", "Signed", None, ts(DAY.format(1)), ts(DAY.format(2)), ts(DAY.format(9))),
        offer("o2", None, "Sent", sent=ts(DAY.format(2))),
        offer("o3", "c3", "Created"),
    ])
    assert bag(repair.repaired_offers(once, log).collect()) == bag(once.collect())


def test_cleaned_tables_are_clean(spark, data_root):
    folder = new_run_dir(spark, "clean_test")
    first = cleaning.clean_offer_store(OfferTables(spark, f"{data_root}/odd"), folder).collect()
    assert any(r.values_corrected for r in first)
    again = cleaning.clean_offer_store(OfferTables(spark, folder), new_run_dir(spark, "clean_test"))
    for row, before in zip(again.collect(), first, strict=True):
        assert (row.rows_read, row.rows_written) == (before.rows_written, before.rows_written)
        assert (row.values_corrected, row.values_unknown) == (0, before.values_unknown)


def test_spellings_and_repeats(spark):
    interviews = table(spark, "interviews", [
        (str(i), "c", None, text)
        for i, text in enumerate(["scheduled", " No Show\t", "no show", "canceled", "Completed", "Moved"])
    ])
    values = interviews.select(repair.standard_value("interviews")).collect()
    assert [r[0] for r in values] == ["Scheduled", "No-Show", "No-Show", "Cancelled", "Completed", None]
    log = table(spark, "offer_events", [
        event("e1", "o1", "Offer Sent", DAY.format(2), arrived=DAY.format(9)),
        event("e1", "o1", "Offer Viewed", DAY.format(3), arrived=DAY.format(4)),
    ])
    assert [r.event_name for r in repair.without_repeats("offer_events", log).collect()] == ["Offer Viewed"]


# Waiting offers -------------------------------------------------------------------------


def test_stalled_offers_ignore_the_future_and_settle_ties(spark):
    offers = table(spark, "offers", [
        offer("o1", "c1", "Sent"),
        offer("o1", "c1", "Sent"),
        offer("o2", None, "Viewed"),
        offer("o3", "c3", " declined "),
        offer("o4", "c4", "Signed", accepted=DAY.format(2)),
        offer("o5", "c5", "Sent"),
        offer("o6", "c6", "Sent"),
    ])
    log = table(spark, "offer_events", [
        event("e1", "o1", "Offer Sent", DAY.format(2), arrived=DAY.format(3)),
        event("e0", "o1", "Offer Viewed", DAY.format(2), arrived=DAY.format(4)),
        event("e9", "o1", "Offer Signed", "2036-01-01 00:00:00"),
        event("ea", "o2", "Offer Sent", DAY.format(1)),
        event("eb", "o2", "Offer Viewed", DAY.format(1)),
        event("ec", "o3", "Offer Sent", DAY.format(1)),
        event("ed", "o4", "Offer Sent", DAY.format(1)),
        event("ee", "o5", "Offer Sent", DAY.format(9)),  # exactly a day before the clock
        event("ef", "o6", "Offer Sent", None),
    ])
    got = events.stalled_offers(offers, log, DAY.format(10), 24).collect()
    assert bag(got) == bag([
        ("o1", "c1", "Sent", "Offer Viewed", ts(DAY.format(2)), 192.0),
        ("o2", None, "Viewed", "Offer Viewed", ts(DAY.format(1)), 216.0),
    ])


def test_weekly_median_equals_a_plain_one(spark):
    start = dt.datetime(2026, 6, 1)
    waits = {f"h{i:03d}": (i * 37) % 101 - 5 for i in range(120)}  # one week holds most candidates
    people = [(c, "A B", None, "Active", start) for c in waits]
    people += [("late", "A B", None, "Active", start + dt.timedelta(days=7)), ("none", "A B", None, "Active", start + dt.timedelta(days=14))]
    rows = [offer(f"o{c}", c, "Sent", created=start + dt.timedelta(hours=w)) for c, w in waits.items()]
    rows += [offer("again", "h001", "Sent", created=start + dt.timedelta(hours=5000)), offer("l", "late", "Sent", created=start + dt.timedelta(days=8))]
    got = {r.registration_week: r for r in timeline.weekly_time_to_first_offer(table(spark, "candidates", people), table(spark, "offers", rows)).collect()}
    hot = got["2026-W22"]
    assert (hot.candidates, hot.candidates_with_offer) == (120, 120)
    assert hot.median_hours == statistics.median(waits.values())
    assert hot.mean_hours == pytest.approx(statistics.mean(waits.values()))
    assert tuple(got["2026-W23"])[1:] == (1, 1, 24.0, 24.0)
    assert tuple(got["2026-W24"])[1:] == (1, 0, None, None)


def test_cumulative_flow_counts_each_stage_alone(spark):
    offers = table(spark, "offers", [
        offer("o1", "c", "Accepted", created=DAY.format(1), sent=DAY.format(1), accepted=DAY.format(4)),
        offer("o1", "c", "Accepted", created=DAY.format(1), sent=DAY.format(1), accepted=DAY.format(4)),
        offer("o2", "c", "Sent", sent=DAY.format(2)),
        offer("o3", "c", "Created"),
    ])
    got = cohorts.offer_cumulative_flow(offers).collect()
    assert bag(got) == bag([
        (dt.date(2026, 6, 1), 2, 2, 0, 0, 0),
        (dt.date(2026, 6, 2), 2, 3, 0, 0, 0),
        (dt.date(2026, 6, 4), 2, 3, 0, 0, 2),
    ])


# Scores ---------------------------------------------------------------------------------

SCORED_AT = "2026-06-12 00:00:00"


def test_scores_beat_the_overall_share(spark, data_root):
    offers = OfferTables(spark, f"{data_root}/sf0.1").offers
    later = offers.groupBy("offer_id").agg(F.max(F.col("accepted_timestamp").isNotNull().cast("double")).alias("y"))
    scored = acceptance.offer_acceptance_scores(offers, SCORED_AT).join(later, "offer_id")
    n, share, error, low, high = scored.agg(
        F.count("*"), F.avg("y"), F.avg(F.pow(F.col("acceptance_probability") - F.col("y"), 2)),
        F.min("acceptance_probability"), F.max("acceptance_probability"),
    ).first()
    assert n >= 500 and 0 <= low <= high <= 1
    assert error <= 0.6 * share * (1 - share)


def test_scores_know_nothing_of_the_future(spark, data_root):
    offers = OfferTables(spark, f"{data_root}/sf0.001").offers
    clock = F.lit(SCORED_AT).cast("timestamp_ntz")
    blinded = offers.withColumns({
        name: F.when(F.col(name) < clock, F.col(name)) for name in offers.columns if name.endswith("_timestamp")
    }).withColumns({"offer_status": F.lit("?"), "offer_hash": F.lit(None).cast("string")})
    assert bag(acceptance.offer_acceptance_scores(offers, SCORED_AT).collect()) == bag(
        acceptance.offer_acceptance_scores(blinded, SCORED_AT).collect()
    )


def test_scores_follow_earlier_offers(spark):
    """Of four old offers, two were accepted after a day; nobody who waited longer was."""
    old = [offer(f"a{i}", "c", "x", created=DAY.format(1), accepted=DAY.format(2)) for i in range(2)]
    old += [offer(f"b{i}", "c", "x", created=DAY.format(1)) for i in range(2)]
    new = [offer("fresh", "c", "x", created="2026-06-25 09:30:00"), offer("stale", "c", "x", created="2026-06-20 10:00:00")]
    got = {r.offer_id: r for r in acceptance.offer_acceptance_scores(table(spark, "offers", old + new), "2026-06-25 10:00:00").collect()}
    assert set(got) == {"b0", "b1", "fresh", "stale"}
    assert got["fresh"].furthest_stage == "Created"
    assert got["fresh"].acceptance_probability > 0.4 > 0.3 > got["stale"].acceptance_probability
    nothing = acceptance.offer_acceptance_scores(table(spark, "offers", new), "2026-06-25 10:00:00").collect()
    assert [r.acceptance_probability for r in nothing] == [0.5, 0.5]


# The nightly run ------------------------------------------------------------------------


def test_nightly_run_can_be_repeated(spark, caplog):
    folder = new_run_dir(spark, "nightly_test")
    rows = {
        "candidates": [("c1", "A B", "a@b.org", "Active", DAY.format(1)), ("c2", "C D", None, "Active", DAY.format(1))],
        "offers": [
            offer("o1", "c1", "Accepted", "x", DAY.format(1), signed=DAY.format(2), accepted=DAY.format(2)),
            offer("o2", "c2", "Accepted", "x", DAY.format(1), signed=DAY.format(2), accepted=DAY.format(2)),
            offer("o3", "nobody", "Sent", None, DAY.format(1)),
        ],
        "interviews": [("i1", "c2", DAY.format(4), "Scheduled")],
        "offer_events": [event("e1", "o1", "Offer Created", DAY.format(1))],
    }
    for name, values in rows.items():
        table(spark, name, values).write.parquet(table_path(folder, name))
    store = OfferStore(spark, "nightly_test", location=f"{folder}/store")
    with caplog.at_level("INFO"):
        first, second = (
            nightly.nightly_offer_run(store, OfferTables(spark, folder), f"{folder}/reports", DAY.format(20), 24).collect()
            for _ in range(2)
        )
    assert tuple(first[0]) == (3, "ATTENTION_NEEDED", 1, 2, 2)
    assert first == second
    assert caplog.text.count("validation summary") == 2
    assert caplog.text.count("booked 1 interviews") == 2
