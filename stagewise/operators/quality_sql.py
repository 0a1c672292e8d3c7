"""DuckDB statements of what the data-quality jobs return."""

from stagewise.functions.sql_text import cents, hours, micros, ts

REPORT_AS_OF = "2026-07-10 00:00:00"

DUPLICATE_OFFERS_SQL = """
SELECT candidate_id, count(*)::BIGINT AS offer_count FROM offers
GROUP BY candidate_id HAVING count(*) > 1 ORDER BY offer_count DESC
"""

MISSING_HASH_OFFERS_SQL = """
SELECT offer_id, candidate_id, offer_status, offer_hash, signed_timestamp FROM offers
WHERE offer_status IN ('Signed', 'Accepted') AND offer_hash IS NULL
"""

FRESHNESS_SQL = f"""
WITH t AS (
  SELECT max(timestamp) AS last_event_time, count(*)::BIGINT AS total_events FROM offer_events
)
SELECT CASE WHEN last_event_time IS NULL THEN 'FAIL'
            WHEN {micros('last_event_time', ts(REPORT_AS_OF))} <= 24 * 3600000000 THEN 'PASS'
            ELSE 'STALE' END AS status,
       last_event_time,
       {cents(hours('last_event_time', ts(REPORT_AS_OF)))} AS age_hours,
       24 AS sla_hours,
       total_events,
       CASE WHEN last_event_time IS NULL THEN 'No events found in pipeline.' END AS reason
FROM t
"""

LAST_EVENT_PER_OFFER_SQL = """
SELECT offer_id, max(timestamp) AS last_event_time FROM offer_events GROUP BY offer_id
"""

ORPHAN_EVENTS_SQL = """
SELECT e.* FROM offer_events e
WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = e.candidate_id)
"""

STAGE_ORDER_VIOLATIONS_SQL = """
SELECT * FROM offers WHERE accepted_timestamp IS NOT NULL AND signed_timestamp IS NULL
"""

_INTEGRITY_COUNTS = f"""
SELECT (SELECT count(*) FROM ({ORPHAN_EVENTS_SQL}))::BIGINT AS orphan_events,
       (SELECT count(*) FROM ({STAGE_ORDER_VIOLATIONS_SQL}))::BIGINT AS stage_order_violations
"""

EVENT_INTEGRITY_SQL = f"""
WITH n AS ({_INTEGRITY_COUNTS})
SELECT orphan_events, stage_order_violations,
       CASE WHEN orphan_events = 0 AND stage_order_violations = 0 THEN 'PASS' ELSE 'FAIL' END
         AS status
FROM n
"""


def _pk(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{column}' AS column_name, "
        f"(count({column}) - count(DISTINCT {column}))::BIGINT AS violations FROM {table}"
    )


def _nn(table: str, column: str) -> str:
    return (
        f"SELECT '{table}', 'not_null', '{column}', "
        f"count_if({column} IS NULL)::BIGINT FROM {table}"
    )


def _fk(table: str, column: str, parent: str, parent_column: str) -> str:
    return (
        f"SELECT '{table}', 'foreign_key', '{column}', count(*)::BIGINT FROM {table} t "
        f"WHERE t.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = t.{column})"
    )


CONSTRAINT_AUDIT_SQL = "\nUNION ALL ".join(
    [
        _pk("candidates", "candidate_id"),
        _pk("offers", "offer_id"),
        _pk("interviews", "interview_id"),
        _pk("offer_events", "event_id"),
        _nn("candidates", "full_name"),
        _nn("candidates", "email"),
        _nn("candidates", "status"),
        _nn("candidates", "created_at"),
        _nn("offers", "candidate_id"),
        _nn("offers", "offer_status"),
        _nn("interviews", "candidate_id"),
        _nn("interviews", "interview_status"),
        _nn("offer_events", "event_name"),
        _nn("offer_events", "timestamp"),
        _fk("offers", "candidate_id", "candidates", "candidate_id"),
        _fk("interviews", "candidate_id", "candidates", "candidate_id"),
        _fk("offer_events", "candidate_id", "candidates", "candidate_id"),
        _fk("offer_events", "offer_id", "offers", "offer_id"),
    ]
)

VALIDATION_SUMMARY_SQL = f"""
WITH f AS ({FRESHNESS_SQL}),
     i AS ({EVENT_INTEGRITY_SQL}),
     d AS (SELECT count(*)::BIGINT AS n FROM ({DUPLICATE_OFFERS_SQL})),
     m AS (SELECT count(*)::BIGINT AS n FROM ({MISSING_HASH_OFFERS_SQL}))
SELECT d.n AS duplicate_candidates_flagged,
       m.n AS null_hash_signed_offers_flagged,
       struct_pack(status := f.status, last_event_time := f.last_event_time,
                   age_hours := f.age_hours, sla_hours := f.sla_hours,
                   total_events := f.total_events, reason := f.reason) AS freshness,
       struct_pack(orphan_events := i.orphan_events,
                   stage_order_violations := i.stage_order_violations,
                   status := i.status) AS event_integrity,
       CASE WHEN d.n = 0 AND m.n = 0 AND f.status = 'PASS' AND i.status = 'PASS'
            THEN 'PASS' ELSE 'ATTENTION_NEEDED' END AS overall_status
FROM d, m, f, i
"""

QUARANTINE_OFFERS_SQL = """
SELECT offer_id, candidate_id, 'duplicate_key' AS reason FROM offers
WHERE offer_id IN (SELECT offer_id FROM offers GROUP BY offer_id HAVING count(*) > 1)
UNION ALL
SELECT offer_id, candidate_id, 'null_candidate_id' FROM offers WHERE candidate_id IS NULL
UNION ALL
SELECT offer_id, candidate_id, 'null_offer_status' FROM offers WHERE offer_status IS NULL
UNION ALL
SELECT o.offer_id, o.candidate_id, 'unknown_candidate' FROM offers o
WHERE o.candidate_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = o.candidate_id)
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*)::BIGINT AS copies, count(DISTINCT ingested_at)::BIGINT AS arrivals,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM offer_events GROUP BY event_id HAVING count(*) > 1
"""

LATE_ARRIVING_EVENTS_SQL = f"""
SELECT event_id, offer_id, event_name, timestamp, ingested_at,
       {hours('timestamp', 'ingested_at')} AS delay_hours
FROM offer_events
WHERE timestamp IS NOT NULL AND {micros('timestamp', 'ingested_at')} > 24 * 3600000000
"""

FUTURE_DATED_EVENTS_SQL = f"""
SELECT * FROM offer_events WHERE timestamp > {ts(REPORT_AS_OF)}
"""

DUPLICATE_CANDIDATE_EMAILS_SQL = r"""
SELECT email, count(*)::BIGINT AS candidates,
       list(candidate_id ORDER BY candidate_id) AS candidate_ids
FROM (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, candidate_id
      FROM candidates WHERE email IS NOT NULL)
WHERE email <> ''
GROUP BY email HAVING count(*) > 1
"""

COPIED_OFFERS_SQL = """
SELECT candidate_id, created_timestamp, offer_hash,
       list(offer_id ORDER BY offer_id) AS offer_ids, count(*)::BIGINT AS copies
FROM (SELECT DISTINCT candidate_id, created_timestamp, offer_hash, offer_id FROM offers
      WHERE candidate_id IS NOT NULL AND created_timestamp IS NOT NULL)
GROUP BY candidate_id, created_timestamp, offer_hash HAVING count(*) > 1
"""
