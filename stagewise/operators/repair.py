"""Fill gaps of the offers table from the event log, and bring all tables to standard spellings."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.schemas import INTERVIEW_STATUSES, LIFECYCLE_EVENTS, OFFER_STAGES, TABLE_SCHEMAS


def repaired_offers(offers: DataFrame, offer_events: DataFrame) -> DataFrame:
    """``offers`` with missing stage times and candidate ids taken from each offer's events.

    A missing time becomes the earliest time of that stage's events, ignoring
    the case of their names; events without a time or dated after their own
    arrival supply none.  A missing candidate becomes the one that the offer's
    events name, if they all name the same.  Values that are there never
    change, so repairing a repaired table changes nothing.

    Events fold to one row per offer on every task before the join.  Only the
    offers that lack a candidate have their events searched for one.
    """
    timed = offer_events.where(
        F.col("offer_id").isNotNull() & (F.col("timestamp") <= F.col("ingested_at"))
    )
    name = F.lower("event_name")
    times = timed.groupBy("offer_id").agg(
        *[
            F.min(F.when(name == s.event_name.lower(), F.col("timestamp"))).alias(f"logged_{s.column}")
            for s in OFFER_STAGES
        ]
    )
    nameless = offers.where(F.col("candidate_id").isNull()).select("offer_id").distinct()
    candidates = (
        offer_events.where(F.col("candidate_id").isNotNull())
        .join(nameless, "offer_id", "left_semi")
        .groupBy("offer_id")
        .agg(F.min("candidate_id").alias("logged_candidate"), F.max("candidate_id").alias("other"))
        .where(F.col("logged_candidate") == F.col("other"))
        .drop("other")
    )
    filled = {s.column: F.coalesce(s.column, f"logged_{s.column}") for s in OFFER_STAGES}
    filled["candidate_id"] = F.coalesce("candidate_id", "logged_candidate")
    return (
        offers.join(times, "offer_id", "left")
        .join(candidates, "offer_id", "left")
        .withColumns(filled)
        .select(*TABLE_SCHEMAS["offers"].fieldNames())
    )


def _plain(text: Column) -> Column:
    """Text without white space and hyphens, in lower case."""
    return F.lower(F.regexp_replace(text, r"[\s\p{Z}-]+", ""))


# The column of each table that holds one of a few values, and those values.
STANDARD_VALUES: dict[str, tuple[str, tuple[str, ...]]] = {
    "candidates": ("status", ("Active", "Inactive")),
    "offers": (
        "offer_status",
        ("Created", "Sent", "Viewed", "Signed", "Accepted", "Declined", "Expired"),
    ),
    "interviews": ("interview_status", INTERVIEW_STATUSES),
    "offer_events": ("event_name", LIFECYCLE_EVENTS),
}
# Another accepted spelling.
_ALSO_SPELT = {"canceled": "Cancelled"}


def standard_value(table: str) -> Column:
    """The listed value that a table's status or event name stands for, NULL if it fits none."""
    column, values = STANDARD_VALUES[table]
    spellings = {"".join(c for c in v if c.isalpha()).lower(): v for v in values}
    spellings |= {k: v for k, v in _ALSO_SPELT.items() if v in values}
    known = F.create_map(*[F.lit(x) for x in chain.from_iterable(spellings.items())])
    return F.try_element_at(known, _plain(F.col(column)))


def without_repeats(table: str, rows: DataFrame) -> DataFrame:
    """One row per offer, and the first arrival of each event; the other tables keep all rows."""
    if table == "offers":
        return rows.dropDuplicates(["offer_id"])
    if table == "offer_events":
        first = F.min_by(F.struct(*rows.columns), F.col("ingested_at"))
        return rows.groupBy("event_id").agg(first.alias("row")).select("row.*")
    return rows
