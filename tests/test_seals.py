"""Seal verification verdicts, sealing, and the lookup by id."""

from stagewise.operators import seals
from tests.conftest import offer, table

T0 = "2026-01-01T00:00:00"
GOOD = "3f257c5721c09bcc79bcef9b218dc36c8aefe92a9d94967393e8d700f2c00a59"


def test_all_verdicts(spark):
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Signed", GOOD, T0, T0, T0, T0),
            offer("o1", "c1", "Signed", GOOD.upper(), T0, T0, T0, T0),
            offer("d1", "c1", "Signed", GOOD, T0, T0, T0, T0),
            offer("o2", "c2", "Accepted", None, T0, T0, T0, T0, T0),
        ],
    )
    got = [(r.offer_id, r.status, r.reason) for r in seals.verify_offers(offers).collect()]
    assert got == [
        ("o1", "VERIFIED", None),
        ("o1", "TAMPERED", None),
        ("d1", "TAMPERED", None),
        ("o2", "UNSIGNED", "Offer was never signed."),
    ]
    counts = {r.status: r.offers for r in seals.verification_counts(offers).collect()}
    assert counts == {"VERIFIED": 1, "TAMPERED": 2, "UNSIGNED": 1}


def test_lookup_by_id_reports_not_found(spark):
    offers = table(
        spark,
        "offers",
        [offer("o1", "c1", "Signed", GOOD, T0, T0, T0, T0), offer("o2", "c2", "Sent", None, T0)],
    )
    got = sorted(
        (r.offer_id, r.status) for r in seals.verify_offer_ids(offers, ["o1", "o2", "zz"]).collect()
    )
    assert got == [("o1", "VERIFIED"), ("o2", "UNSIGNED"), ("zz", "NOT_FOUND")]
    assert [r.status for r in seals.verify_offer_ids(offers, "o1").collect()] == ["VERIFIED"]
    requested = spark.createDataFrame([("o1",), ("o1",), ("nope",)], "offer_id string")
    rows = seals.verify_offer_ids(offers, requested).collect()
    assert sorted(r.status for r in rows) == ["NOT_FOUND", "VERIFIED", "VERIFIED"]


def test_sealed_rows_verify(spark):
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Signed", None, T0, T0, T0, T0),
            offer("o2", "c2", "Accepted", "KEEP", T0, T0, T0, T0, T0),
            offer("o3", "c3", "Accepted", None, T0, T0, T0, None, T0),
            offer("o4", None, "Signed", None, None, None, None, T0),
        ],
    )
    sealed = seals.seal_offers(offers)
    assert sealed.columns == offers.columns
    hashes = {r.offer_id: r.offer_hash for r in sealed.collect()}
    assert hashes["o1"] == GOOD
    assert hashes["o2"] == "KEEP" and hashes["o3"] is None
    verdicts = {r.offer_id: r.status for r in seals.verify_offers(sealed).collect()}
    assert verdicts["o1"] == "VERIFIED" and verdicts["o4"] == "VERIFIED"


def test_sample_sealed_offer(spark):
    offers = table(
        spark,
        "offers",
        [offer("b", "c", "Signed", "x"), offer("a", "c", "Sent", None), offer("c", "c", "Signed", "y")],
    )
    assert [r.offer_id for r in seals.sample_sealed_offer(offers).collect()] == ["b"]
    unsealed = table(spark, "offers", [offer("a", "c", "Sent", None)])
    assert seals.sample_sealed_offer(unsealed).collect() == []


def test_tampered_contacts(spark):
    candidates = table(spark, "candidates", [("c1", "Ann", "a@x", "Active", T0)])
    offers = table(
        spark,
        "offers",
        [
            offer("o1", "c1", "Signed", "bad", T0, T0, T0, T0),
            offer("o2", "c9", "Signed", "bad", T0, T0, T0, T0),
            offer("o3", "c1", "Signed", GOOD, T0, T0, T0, T0),
        ],
    )
    got = sorted((r.offer_id, r.full_name) for r in
                 seals.tampered_offer_contacts(candidates, offers).collect())
    assert got == [("o1", "Ann"), ("o2", None), ("o3", "Ann")]
