"""Fixed schemas of the four offer tables, their declared constraints and the offer stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()

CANDIDATES_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", _S),
        T.StructField("full_name", _S),
        T.StructField("email", _S),
        T.StructField("status", _S),
        T.StructField("created_at", _TS),
    ]
)

OFFERS_SCHEMA = T.StructType(
    [
        T.StructField("offer_id", _S),
        T.StructField("candidate_id", _S),
        T.StructField("offer_status", _S),
        T.StructField("offer_hash", _S),
        T.StructField("created_timestamp", _TS),
        T.StructField("sent_timestamp", _TS),
        T.StructField("viewed_timestamp", _TS),
        T.StructField("signed_timestamp", _TS),
        T.StructField("accepted_timestamp", _TS),
    ]
)

INTERVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("interview_id", _S),
        T.StructField("candidate_id", _S),
        T.StructField("schedule_time", _TS),
        T.StructField("interview_status", _S),
    ]
)

OFFER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", _S),
        T.StructField("candidate_id", _S),
        T.StructField("offer_id", _S),
        T.StructField("event_name", _S),
        T.StructField("timestamp", _TS),
        T.StructField("ingested_at", _TS),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "candidates": CANDIDATES_SCHEMA,
    "offers": OFFERS_SCHEMA,
    "interviews": INTERVIEWS_SCHEMA,
    "offer_events": OFFER_EVENTS_SCHEMA,
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


@dataclass(frozen=True)
class Stage:
    """One step of a staged process: reached when its timestamp column is not NULL."""

    key: str
    column: str
    label: str

    @property
    def event_name(self) -> str:
        return f"Offer {self.label}"


# The offer lifecycle in order; the first stage is reached by every row.
OFFER_STAGES: tuple[Stage, ...] = (
    Stage("created", "created_timestamp", "Created"),
    Stage("sent", "sent_timestamp", "Sent"),
    Stage("viewed", "viewed_timestamp", "Viewed"),
    Stage("signed", "signed_timestamp", "Signed"),
    Stage("accepted", "accepted_timestamp", "Accepted"),
)

# Event names the lifecycle log may carry, exactly as spelt.
INTERVIEW_EVENT = "Interview Scheduled"
LIFECYCLE_EVENTS: tuple[str, ...] = tuple(s.event_name for s in OFFER_STAGES) + (INTERVIEW_EVENT,)

# Canonical interview statuses, exactly as spelt.
INTERVIEW_STATUSES: tuple[str, ...] = ("Scheduled", "Completed", "Cancelled", "No-Show")


@dataclass(frozen=True)
class Constraint:
    """A declared table constraint.  ``references`` is (table, column) for a foreign key."""

    table: str
    rule: str
    column: str
    references: tuple[str, str] | None = None


# The constraints the offer tables declare.  Spark does not enforce them, so
# the quality jobs audit them.
DECLARED_CONSTRAINTS: tuple[Constraint, ...] = (
    Constraint("candidates", "primary_key", "candidate_id"),
    Constraint("offers", "primary_key", "offer_id"),
    Constraint("interviews", "primary_key", "interview_id"),
    Constraint("offer_events", "primary_key", "event_id"),
    Constraint("candidates", "not_null", "full_name"),
    Constraint("candidates", "not_null", "email"),
    Constraint("candidates", "not_null", "status"),
    Constraint("candidates", "not_null", "created_at"),
    Constraint("offers", "not_null", "candidate_id"),
    Constraint("offers", "not_null", "offer_status"),
    Constraint("interviews", "not_null", "candidate_id"),
    Constraint("interviews", "not_null", "interview_status"),
    Constraint("offer_events", "not_null", "event_name"),
    Constraint("offer_events", "not_null", "timestamp"),
    Constraint("offers", "foreign_key", "candidate_id", ("candidates", "candidate_id")),
    Constraint("interviews", "foreign_key", "candidate_id", ("candidates", "candidate_id")),
    Constraint("offer_events", "foreign_key", "candidate_id", ("candidates", "candidate_id")),
    Constraint("offer_events", "foreign_key", "offer_id", ("offers", "offer_id")),
)
