"""Write copies of the offer tables in which people are merged or can't be recognised."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.functions.seal import seal_hash
from stagewise.operators.quality import normalised_email
from stagewise.session import work_root
from stagewise.sources.tables import OfferTables, table_path

_REFERRING = {"offers": "offers_moved", "interviews": "interviews_moved", "offer_events": "events_moved"}


def _seal(candidate_id: Column | str = "candidate_id", offer_id: Column | str = "offer_id") -> Column:
    candidate_id, offer_id = (F.col(c) if isinstance(c, str) else c for c in (candidate_id, offer_id))
    return seal_hash(candidate_id, offer_id, F.col("created_timestamp"))


def _write_all(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write the tables together, in the layout that ``OfferTables`` reads."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(df.write.parquet, table_path(out_dir, name)) for name, df in tables.items()]:
            done.result()


# One record per person ----------------------------------------------------------------


def repeated_candidates(candidates: DataFrame) -> DataFrame:
    """``candidate_id, kept_candidate_id`` of each record whose person has an earlier one.

    Records are one person's if their e-mails are equal, ignoring case and outer
    spaces; blank and missing ones match nobody.  The earliest record is kept, of
    several the smallest id, and one without a time only if all lack it.
    """
    keyed = candidates.select(normalised_email().alias("email"), "candidate_id", "created_at").where("email <> ''")
    first = F.min(F.struct(F.col("created_at").isNull(), "created_at", "candidate_id"))
    work_root(candidates.sparkSession)
    # Written before the join, so that an address that very many share can be split over tasks.
    kept = (
        keyed.groupBy("email")
        .agg(first["candidate_id"].alias("kept_candidate_id"), F.count(F.lit(1)).alias("records"))
        .where("records > 1")
        .drop("records")
        .checkpoint()
    )
    return keyed.join(kept, "email").where("candidate_id <> kept_candidate_id").select("candidate_id", "kept_candidate_id")


def merge_duplicate_candidates(tables: OfferTables, out_dir: str) -> DataFrame:
    """Write all tables with one record per person, and list the removed records.

    Offers, interviews and events of a removed record name the kept one.  A moved
    offer whose seal was right is sealed anew.  Returns for each removed record the
    kept one and how many rows of each table moved.
    """
    merged = repeated_candidates(tables.candidates).checkpoint()

    def moved(name: str) -> DataFrame:
        rows = tables.table(name)
        joined = rows.join(merged, "candidate_id", "left")
        owner = F.coalesce("kept_candidate_id", "candidate_id")
        if name == "offers":
            renewed = F.col("kept_candidate_id").isNotNull() & (F.col("offer_hash") == _seal())
            joined = joined.withColumn("offer_hash", F.when(renewed, _seal(owner)).otherwise(F.col("offer_hash")))
        return joined.withColumn("candidate_id", owner).select(*rows.columns)

    kept = tables.candidates.join(merged, "candidate_id", "left_anti").select(*tables.candidates.columns)
    _write_all({"candidates": kept, **{name: moved(name) for name in _REFERRING}}, out_dir)
    result = merged
    for name, column in _REFERRING.items():
        counts = tables.table(name).groupBy("candidate_id").agg(F.count(F.lit(1)).alias(column))
        result = result.join(counts, "candidate_id", "left")
    return result.fillna(0, list(_REFERRING.values()))


# Pseudonyms ---------------------------------------------------------------------------


def _keyed(secret: str, kind: str, value: Column) -> Column:
    """A digest of the value that nobody can work out or check without the secret; NULL stays NULL."""
    inner = F.sha2(F.concat(F.lit(f"{secret}|{kind}|"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}|"), inner), 256)


def pseudonymise_offer_store(tables: OfferTables, out_dir: str, secret: str) -> str:
    """Write all tables without names, addresses, original ids and seals; return the folder.

    Equal ids stay equal in all tables, and so do e-mails that differ only in case and
    outer spaces.  A right seal becomes the right one for the new ids, and a wrong one
    stays wrong; equal seals stay equal, also where a copied offer carries the seal of
    another.  Everything else stays, so reports give the same figures.
    """
    if not secret:
        raise ValueError("the secret must not be empty")

    def renamed(df: DataFrame) -> DataFrame:
        ids = [c for c in df.columns if c.endswith("_id")]
        return df.withColumns({c: _keyed(secret, "id", F.col(c)) for c in ids})

    candidates = renamed(tables.candidates).withColumns(
        {
            "full_name": F.when(F.col("full_name").isNotNull(), F.col("candidate_id")),
            "email": _keyed(secret, "email", normalised_email()),
        }
    )
    offers = tables.offers
    right = F.col("offer_hash") == _seal()
    new_seal = _seal(_keyed(secret, "id", F.col("candidate_id")), _keyed(secret, "id", F.col("offer_id")))
    work_root(offers.sparkSession)
    seals = offers.where(right).select("offer_hash", new_seal.alias("new_hash")).distinct().checkpoint()
    sealed = offers.join(seals, "offer_hash", "left").withColumn(
        "offer_hash", F.coalesce("new_hash", _keyed(secret, "seal", F.col("offer_hash")))
    )
    _write_all(
        {
            "candidates": candidates,
            "offers": renamed(sealed.select(*offers.columns)),
            "interviews": renamed(tables.interviews),
            "offer_events": renamed(tables.offer_events),
        },
        out_dir,
    )
    return out_dir
