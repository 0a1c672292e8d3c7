"""Offers joined to their candidate, for listings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.operators.leading import first_with_contacts, newest_known
from stagewise.schemas import OFFER_STAGES

REPORT_COLUMNS = ("candidate_id", "full_name", "email", "offer_status") + tuple(
    s.column for s in OFFER_STAGES
)


def candidate_offers(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Every candidate-offer pair with the candidate's name, the status and the closing times."""
    return offers.join(candidates, "candidate_id", "inner").select(
        "candidate_id", "full_name", "offer_status", "signed_timestamp", "accepted_timestamp"
    )


def offers_with_contacts(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Every offers row whose candidate exists, with name and e-mail, plus ``offer_id`` for ordering."""
    return offers.join(
        candidates.select("candidate_id", "full_name", "email"), "candidate_id", "inner"
    ).select(*REPORT_COLUMNS, "offer_id")


def newest_first() -> list:
    """Newest creation time first, NULL times last, ties to the smaller offer id."""
    return [F.col("created_timestamp").desc_nulls_last(), F.col("offer_id").asc_nulls_last()]


def recent_candidate_funnel(candidates: DataFrame, offers: DataFrame, limit: int = 200) -> DataFrame:
    """The ``limit`` newest offers with their candidate's contact details and all stage times."""
    return first_with_contacts(candidates, offers, newest_first(), limit).select(*REPORT_COLUMNS)


def newest_offers_with_contacts(
    candidates: DataFrame, offers: DataFrame, limit: int
) -> DataFrame:
    """The ``limit`` newest joined offers, for limits too large for a short list.

    Only the offers of the newest hours that fill the limit are joined and sorted.
    """
    if limit is None or limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    newest = newest_known(candidates, offers, "created_timestamp", limit)
    joined = offers_with_contacts(candidates, newest)
    return joined.orderBy(*newest_first()).limit(limit).select(*REPORT_COLUMNS)
