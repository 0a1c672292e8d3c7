"""DuckDB statements of what the lifecycle rules return."""


def _derived(closed: bool) -> str:
    return f"""CASE WHEN accepted_timestamp IS NOT NULL THEN 'Accepted'
            WHEN signed_timestamp IS NOT NULL THEN '{"Declined" if closed else "Signed"}'
            WHEN viewed_timestamp IS NOT NULL THEN '{"Expired" if closed else "Viewed"}'
            WHEN sent_timestamp IS NOT NULL THEN 'Sent'
            ELSE 'Created' END"""


DERIVE_OFFER_STATUS_SQL = f"""
SELECT offer_id, {_derived(True)} AS offer_status FROM offers
"""

STATUS_MISMATCHES_SQL = f"""
SELECT offer_id, offer_status, closed_status AS derived_status
FROM (SELECT offer_id, offer_status, {_derived(True)} AS closed_status,
             {_derived(False)} AS open_status FROM offers)
WHERE NOT (coalesce(offer_status = closed_status, false)
           OR coalesce(offer_status = open_status, false))
"""

_STAGES = (
    ("Offer Created", "created_timestamp"),
    ("Offer Sent", "sent_timestamp"),
    ("Offer Viewed", "viewed_timestamp"),
    ("Offer Signed", "signed_timestamp"),
    ("Offer Accepted", "accepted_timestamp"),
)

OFFER_EVENT_LOG_SQL = (
    " UNION ALL ".join(
        f"""
SELECT md5(coalesce(offer_id, '') || '|{name}') AS event_id, candidate_id, offer_id,
       '{name}' AS event_name, {column} AS timestamp
FROM offers WHERE {column} IS NOT NULL"""
        for name, column in _STAGES
    )
    + """
UNION ALL
SELECT md5(coalesce(offer_id, '') || '|Interview Scheduled|' || interview_id) AS event_id,
       candidate_id, offer_id, 'Interview Scheduled' AS event_name, schedule_time AS timestamp
FROM (
  SELECT i.candidate_id, i.interview_id, i.schedule_time, o.offer_id,
         row_number() OVER (
           PARTITION BY i.interview_id
           ORDER BY o.accepted_timestamp <= i.schedule_time DESC,
                    CASE WHEN o.accepted_timestamp <= i.schedule_time
                         THEN o.accepted_timestamp END DESC,
                    o.accepted_timestamp, o.offer_id) AS choice
  FROM offers o JOIN interviews i ON o.candidate_id = i.candidate_id
  WHERE o.accepted_timestamp IS NOT NULL AND i.schedule_time IS NOT NULL
) WHERE choice = 1
"""
)
