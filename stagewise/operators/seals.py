"""Offer seals: set them at signing, verify them, and follow up on failures.

Verification is one projection over the offers table, with no shuffle: each
row's seal is recomputed from its candidate id, offer id and creation time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.functions.seal import DEFAULT_SEAL_TAG, seal_hash
from stagewise.schemas import TABLE_SCHEMAS
from stagewise.session import work_root

UNSIGNED_REASON = "Offer was never signed."
VERDICT_COLUMNS = ("offer_id", "status", "stored_hash", "recomputed_hash", "reason")


def _recomputed(tag: str) -> F.Column:
    return seal_hash(F.col("candidate_id"), F.col("offer_id"), F.col("created_timestamp"), tag)


def seal_offers(offers: DataFrame, tag: str = DEFAULT_SEAL_TAG) -> DataFrame:
    """Seal signed offers that have no seal; every existing seal is kept as it is.

    Use this when rows are ingested: it vouches for the row as it stands.
    """
    sealed = F.when(
        F.col("offer_hash").isNull() & F.col("signed_timestamp").isNotNull(), _recomputed(tag)
    ).otherwise(F.col("offer_hash"))
    return offers.withColumn("offer_hash", sealed).select(*TABLE_SCHEMAS["offers"].fieldNames())


def verify_offers(offers: DataFrame, tag: str = DEFAULT_SEAL_TAG) -> DataFrame:
    """Per offers row: VERIFIED, TAMPERED, or UNSIGNED when it has no seal.

    The comparison is exact, so an upper-case seal is TAMPERED, and so is a
    retry copy that carries another offer's seal.
    """
    stored = F.col("offer_hash")
    recomputed = F.when(stored.isNotNull(), _recomputed(tag))
    return offers.select(
        "offer_id",
        F.when(stored.isNull(), F.lit("UNSIGNED"))
        .when(stored == recomputed, F.lit("VERIFIED"))
        .otherwise(F.lit("TAMPERED"))
        .alias("status"),
        stored.alias("stored_hash"),
        recomputed.alias("recomputed_hash"),
        F.when(stored.isNull(), F.lit(UNSIGNED_REASON)).cast("string").alias("reason"),
    )


def verify_offer_ids(
    offers: DataFrame,
    requested: DataFrame | list[str] | str,
    tag: str = DEFAULT_SEAL_TAG,
    spark: SparkSession | None = None,
) -> DataFrame:
    """The verdict for each requested offer id, NOT_FOUND when no offers row has it.

    ``requested`` is a DataFrame with an ``offer_id`` column, a list of ids
    or a single id.
    Each request gives one row per matching offers row.  A short list of ids
    is also pushed into the offers scan as a filter.
    """
    if isinstance(requested, str):
        requested = [requested]
    if isinstance(requested, DataFrame):
        requests = requested.select(F.col("offer_id").cast("string").alias("offer_id"))
    else:
        ids = [str(i) if i is not None else None for i in requested]
        session = spark or offers.sparkSession
        schema = T.StructType([T.StructField("offer_id", T.StringType())])
        requests = session.createDataFrame([(i,) for i in ids], schema)
        offers = offers.where(F.col("offer_id").isin(*[i for i in ids if i is not None]))
    verdicts = verify_offers(offers, tag).withColumnRenamed("offer_id", "found_id")
    joined = requests.join(verdicts, requests["offer_id"] == verdicts["found_id"], "left")
    return joined.select(
        requests["offer_id"],
        F.coalesce(F.col("status"), F.lit("NOT_FOUND")).alias("status"),
        "stored_hash",
        "recomputed_hash",
        "reason",
    )


def sample_sealed_offer(offers: DataFrame) -> DataFrame:
    """The smallest offer id among sealed offers; no row when none is sealed."""
    return (
        offers.where(F.col("offer_hash").isNotNull())
        .agg(F.min("offer_id").alias("offer_id"))
        .where(F.col("offer_id").isNotNull())
    )


def verification_counts(offers: DataFrame, tag: str = DEFAULT_SEAL_TAG) -> DataFrame:
    """Offers rows per seal verdict."""
    return verify_offers(offers, tag).groupBy("status").agg(F.count(F.lit(1)).alias("offers"))


def tampered_offer_contacts(
    candidates: DataFrame, offers: DataFrame, tag: str = DEFAULT_SEAL_TAG
) -> DataFrame:
    """Offers whose seal fails, with the candidate's name and e-mail where the candidate exists."""
    stored = F.col("offer_hash")
    tampered = offers.where(stored.isNotNull() & (stored != _recomputed(tag))).select(
        "offer_id", "candidate_id", "offer_hash", "created_timestamp"
    )
    contacts = candidates.select("candidate_id", "full_name", "email")
    return tampered.join(contacts, "candidate_id", "left").select(
        "offer_id",
        "candidate_id",
        "full_name",
        "email",
        F.col("offer_hash").alias("stored_hash"),
        _recomputed(tag).alias("recomputed_hash"),
    )


def _whole_seconds(ts: F.Column) -> F.Column:
    return F.substring(ts.cast("string"), 1, 19).cast("timestamp_ntz")


def _event_values(events: DataFrame, offer_ids: DataFrame, value: F.Column, name: str) -> DataFrame:
    """Per offer: the distinct values its events name, and one row that keeps the stored value."""
    named = (
        events.select("offer_id", value.alias(name))
        .where(F.col(name).isNotNull())
        .join(offer_ids, "offer_id", "left_semi")
        .distinct()
        .withColumn("replaced", F.lit(True))
    )
    kept = offer_ids.withColumn("replaced", F.lit(False))
    return kept.unionByName(named, allowMissingColumns=True).withColumnRenamed(
        "replaced", f"{name}_replaced"
    )


def explain_tampered_offers(
    offers: DataFrame, offer_events: DataFrame, tag: str = DEFAULT_SEAL_TAG
) -> DataFrame:
    """Per offers row whose seal fails: what was changed, and the values it was sealed with.

    Seals are compared ignoring case.  ``retyped``: only the seal's case
    changed.  ``edited``: the seal fits once the candidate, the creation time
    or both are those that the offer's events name.  ``copied``: another offer
    carries the same seal.  Otherwise ``unknown``.  The sealed values are
    known for the first two causes.

    Repeated rows are searched once.  A row is only ever tried with values of
    its own offer's events, and copies are found by counting each seal's
    offers, so a seal that a million offers carry is not paired with itself.
    """
    work_root(offers.sparkSession)
    fields = ["offer_id", "candidate_id", "created_timestamp", "offer_hash"]
    tampered = offers.where(
        F.col("offer_hash").isNotNull() & (F.col("offer_hash") != _recomputed(tag))
    )
    tampered = (
        tampered.groupBy(*fields)
        .agg(F.count(F.lit(1)).alias("repeats"))
        .select(F.monotonically_increasing_id().alias("row"), "*", F.lower("offer_hash").alias("seal"))
        .checkpoint()
    )
    ids = tampered.select("offer_id").distinct()
    created = F.when(F.lower("event_name") == "offer created", _whole_seconds(F.col("timestamp")))
    candidate = F.when(F.col("named_candidate_replaced"), F.col("named_candidate")).otherwise(
        F.col("candidate_id")
    )
    time = F.when(F.col("named_time_replaced"), F.col("named_time")).otherwise(
        _whole_seconds(F.col("created_timestamp"))
    )
    fits = (
        tampered.join(_event_values(offer_events, ids, F.col("candidate_id"), "named_candidate"), "offer_id")
        .join(_event_values(offer_events, ids, created, "named_time"), "offer_id")
        .where(F.col("seal") == seal_hash(candidate, F.col("offer_id"), time, tag))
        .groupBy("row")
        .agg(
            F.min(
                F.struct(
                    (F.col("named_candidate_replaced") | F.col("named_time_replaced")).alias("edited"),
                    candidate.alias("candidate_id"),
                    time.alias("created_timestamp"),
                )
            ).alias("sealed")
        )
    )
    shared = (
        offers.where(F.col("offer_hash").isNotNull())
        .groupBy(F.lower("offer_hash").alias("seal"))
        .agg(F.min("offer_id").alias("first"), F.max("offer_id").alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("seal", F.lit(True).alias("shared"))
        .checkpoint()
    )
    cause = (
        F.when(~F.col("sealed.edited"), F.lit("retyped"))
        .when(F.col("sealed.edited"), F.lit("edited"))
        .when(F.col("shared"), F.lit("copied"))
        .otherwise(F.lit("unknown"))
    )
    return (
        tampered.join(fits, "row", "left")
        .join(shared, "seal", "left")
        .select(
            "offer_id",
            cause.alias("cause"),
            F.col("sealed.candidate_id").alias("sealed_candidate_id"),
            F.col("sealed.created_timestamp").alias("sealed_created_timestamp"),
            F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"),
        )
        .drop("copy")
    )
