"""The offer seal: a SHA-256 over the fields fixed when an offer is signed.

The payload is ``candidate_id|offer_id|created|tag`` in UTF-8, with the
creation time written ``YYYY-MM-DDTHH:MM:SS`` and a NULL field written
``None``.  The seal has no secret key and leaves out the status and the later
stage times: it shows that those three fields were edited, it does not sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag text appended to every seal payload.
DEFAULT_SEAL_TAG = "TAG_V1"

# How a missing field is written into the payload.
_NULL_FIELD = "None"


def _seconds_text(ts: Column) -> Column:
    # cast to string never shifts a timestamp_ntz, whatever the session zone
    return F.regexp_replace(F.substring(ts.cast("string"), 1, 19), " ", "T")


def seal_payload(
    candidate_id: Column, offer_id: Column, created: Column, tag: str = DEFAULT_SEAL_TAG
) -> Column:
    parts = [
        F.coalesce(candidate_id, F.lit(_NULL_FIELD)),
        F.coalesce(offer_id, F.lit(_NULL_FIELD)),
        F.coalesce(_seconds_text(created), F.lit(_NULL_FIELD)),
        F.lit(tag),
    ]
    return F.concat_ws("|", *parts)


def seal_hash(
    candidate_id: Column, offer_id: Column, created: Column, tag: str = DEFAULT_SEAL_TAG
) -> Column:
    """Lower-case hex SHA-256 of the seal payload."""
    return F.sha2(seal_payload(candidate_id, offer_id, created, tag), 256)
