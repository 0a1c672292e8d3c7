"""Offer paths, live offers, merged batches and people, and pseudonyms, by values worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from stagewise.functions.seal import seal_hash
from stagewise.operators import events, leading, quality, seals
from stagewise.plans import identities, merging
from stagewise.session import new_run_dir
from stagewise.sources.tables import OfferTables, table_path
from tests.conftest import bag, offer, table, ts

DAY = "2026-06-{:02d} 10:00:00"
LATE = "2026-07-01 00:00:00"


def _event(n, offer_id, name, day, arrived=LATE):
    return (f"e{n}", "c1", offer_id, name, day and DAY.format(day), arrived)


@pytest.mark.parametrize("slices", [1, 7])
def test_paths_name_each_change_of_stage(spark, slices):
    log = table(spark, "offer_events", [
        _event(1, "a", "Offer Created", 1),
        _event(2, "a", "offer viewed", 2),
        _event(3, "a", "Offer Viewed", 3),
        _event(3, "a", "Offer Viewed", 3),
        _event(4, "a", "Offer Sent", 3),  # at the same time: sent comes before viewed
        _event(5, "b", "Offer Sent", 5),
        _event(6, "b", "Offer Created", 5),
        _event(7, "c", "Offer Created", 1),
        _event(8, "c", "Offer Sent", 3),
        _event(9, "c", "Interview Scheduled", 4),
        _event(10, "c", "Offer Viewed", None),
        _event(11, "c", "Offer Viewed", 9, arrived=DAY.format(8)),  # its clock was ahead
        _event(12, None, "Offer Created", 1),
    ])
    got = events.common_offer_paths(log, slices).collect()
    assert bag(got) == bag([
        ("Created > Viewed > Sent > Viewed", 1, 1 / 3, 48.0),
        ("Created > Sent", 2, 2 / 3, 24.0),
    ])
    assert events.common_offer_paths(log.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [0, 1, 3, 50])
def test_unknown_candidates_at_the_top_do_not_shorten_a_list(spark, monkeypatch, limit):
    monkeypatch.setattr(leading, "SHORT_LIST", 100)
    candidates = table(spark, "candidates", [("c", "Name", "n@x", "Active", DAY.format(1))])
    rows = [offer(f"u{i:03}", None, "Sent", created=DAY.format(20)) for i in range(300)]
    rows += [offer(f"k{i}", "c", "Sent", created=DAY.format(i + 1)) for i in range(9)]
    offers = table(spark, "offers", rows)
    order = [offers["created_timestamp"].desc_nulls_last(), offers["offer_id"].asc()]
    wanted = [f"k{i}" for i in range(8, -1, -1)][:limit]
    assert [r.offer_id for r in leading.first_with_contacts(candidates, offers, order, limit).collect()] == wanted
    newest = leading.newest_known(candidates, offers, "created_timestamp", limit)
    assert newest.where("candidate_id = 'c'").count() >= len(wanted)


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_a_batch_rewrites_only_the_days_it_changes(spark):
    path = new_run_dir(spark, "merge_by_hand")
    first = [
        offer("old", "c1", "Sent", created=DAY.format(1), sent=DAY.format(1)),
        offer("open", "c1", "Created", created=DAY.format(2)),
        offer("same", "c1", "Created", created=DAY.format(2)),
        offer("bare", "c2", "Created"),
    ]
    merging.store_offers(table(spark, "offers", first), path)
    before = _files(path)
    changed = [
        offer("open", "c1", "Sent", created=DAY.format(2), sent=DAY.format(3)),
        offer("bare", "c2", "Created", created=DAY.format(1)),  # moves to no other folder
        offer("new", "c3", "Created", created=DAY.format(9)),
    ]
    batch = table(spark, "offers", [*changed, changed[2], first[2], offer(None, "c3", "Sent")])
    got = merging.merge_offer_batch(spark, path, batch)
    assert bag(got.collect()) == bag([
        ("open", "updated", "Created", "Sent"),
        ("bare", "updated", None, "Created"),
        ("new", "inserted", None, "Created"),
    ])
    stored = merging.read_offers(spark, path)
    assert bag(stored.collect()) == bag(table(spark, "offers", [first[0], first[2], *changed]).collect())
    assert [f for f in before & _files(path) if "shelf=2026-06-01" in f]
    assert merging.merge_offer_batch(spark, path, batch).count() == 0
    assert merging.merge_offer_batch(spark, path, batch.limit(0)).count() == 0


def _store(spark, candidates, offers, interviews=(), log=()):
    folder = new_run_dir(spark, "people")
    for name, rows in zip(("candidates", "interviews", "offer_events"), (candidates, interviews, log)):
        table(spark, name, list(rows)).write.parquet(table_path(folder, name))
    offers.write.parquet(table_path(folder, "offers"))
    return OfferTables(spark, folder)


def _sealed(df, *offer_ids):
    """Seal these offers as they are."""
    right = seal_hash(df["candidate_id"], df["offer_id"], df["created_timestamp"])
    return df.withColumn("offer_hash", F.when(df["offer_id"].isin(*offer_ids), right).otherwise(df["offer_hash"]))


# Made-up people for the tests below.
PEOPLE = [
    ("c1", "Ann", "ann@x", "Active", DAY.format(2)),
    ("c2", "Ann B", " ANN@x ", "Active", DAY.format(1)),
    ("c3", "Ann C", "ann@x", "Active", None),
    ("c4", "Bo", " ", "Active", DAY.format(1)),
    ("c5", "Cy", "", "Active", DAY.format(1)),
    ("c6", "Di", None, "Active", DAY.format(1)),
]


def test_people_who_registered_twice_become_one(spark):
    rows = [offer(i, c, "Signed", "wrong", DAY.format(3)) for i, c in (("o1", "c1"), ("o2", "c1"), ("o3", "c4"), ("o4", None))]
    offers = _sealed(table(spark, "offers", rows), "o1", "o3")
    tables = _store(spark, PEOPLE, offers, [("i1", "c3", None, "Scheduled")], [_event(1, "o1", "Offer Created", 3)])
    out = new_run_dir(spark, "one_person")
    got = identities.merge_duplicate_candidates(tables, out)
    assert bag(got.collect()) == bag([("c1", "c2", 2, 0, 1), ("c3", "c2", 0, 1, 0)])
    merged = OfferTables(spark, out)
    assert {r[0] for r in merged.candidates.select("candidate_id").collect()} == {"c2", "c4", "c5", "c6"}
    assert {r.offer_id: r.candidate_id for r in merged.offers.collect()} == {"o1": "c2", "o2": "c2", "o3": "c4", "o4": None}
    verdicts = {r.offer_id: r.status for r in seals.verify_offers(merged.offers).collect()}
    assert verdicts == {"o1": "VERIFIED", "o2": "TAMPERED", "o3": "VERIFIED", "o4": "TAMPERED"}
    assert identities.merge_duplicate_candidates(merged, new_run_dir(spark, "again")).count() == 0


def test_pseudonyms_hide_people_and_keep_reports(spark):
    rows = [offer(i, "c1", "Signed", None, DAY.format(3)) for i in ("o1", "o2", "o3")]
    offers = _sealed(table(spark, "offers", rows), "o1")
    seal = offers.where("offer_id = 'o1'").first().offer_hash
    # A retry copied o1 with its seal.
    offers = offers.withColumn("offer_hash", F.when(F.col("offer_id") != "o3", F.lit(seal)))
    tables = _store(spark, PEOPLE, offers, [("i1", "c1", ts(LATE), "Scheduled")], [_event(1, "o1", "Offer Created", 3)])

    def run(secret):
        return OfferTables(spark, identities.pseudonymise_offer_store(tables, new_run_dir(spark, "hidden"), secret))

    hidden = run("made-up secret")
    text = " ".join(str(r) for name in ("candidates", "offers", "interviews", "offer_events") for r in hidden.table(name).collect())
    assert not [old for old in ("'c1'", "'o1'", "'i1'", "'e1'", "Ann", "ann@x", seal) if old in text]
    assert bag(seals.verification_counts(hidden.offers).collect()) == bag(seals.verification_counts(offers).collect())
    assert len({r.offer_hash for r in hidden.offers.where("offer_hash is not null").collect()}) == 1
    assert hidden.offers.join(hidden.candidates, "candidate_id").count() == 3
    assert quality.duplicate_candidate_emails(hidden.candidates).first().candidates == 3
    assert hidden.candidates.where("email is null").count() == 1
    assert bag(run("made-up secret").offers.collect()) == bag(hidden.offers.collect()) != bag(run("other").offers.collect())
    with pytest.raises(ValueError):
        run("")
