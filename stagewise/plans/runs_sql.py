"""DuckDB statements of what the writing jobs return: stores, exports, bookings and streams."""

from stagewise.functions.sql_text import micros
from stagewise.operators.interviews_sql import PENDING_OFFERS
from stagewise.operators.quality_sql import VALIDATION_SUMMARY_SQL

LOAD_OFFER_STORE_SQL = """
SELECT 'candidates' AS table_name, count(*)::BIGINT AS row_count FROM candidates
UNION ALL SELECT 'offers', count(*)::BIGINT FROM offers
UNION ALL SELECT 'interviews', count(*)::BIGINT FROM interviews
UNION ALL SELECT 'offer_events', count(*)::BIGINT FROM offer_events
"""

SCAN_OFFERS_SQL = "SELECT * FROM offers"

EXPORT_TABLES_CSV_SQL = """
SELECT 'candidates' AS table_name, count(*)::BIGINT AS rows_written FROM candidates
UNION ALL SELECT 'offers', count(*)::BIGINT FROM offers
UNION ALL SELECT 'offer_events', count(*)::BIGINT FROM offer_events
"""

CSV_ROUND_TRIP_SQL = SCAN_OFFERS_SQL

AUTO_SCHEDULE_INTERVIEWS_SQL = f"""
SELECT count(*)::BIGINT AS interviews_created FROM ({PENDING_OFFERS})
"""

SCHEDULER_RUN_SQL = f"""
SELECT interview_status, count(*)::BIGINT AS count FROM (
  SELECT interview_status FROM interviews
  UNION ALL SELECT 'Scheduled' FROM ({PENDING_OFFERS})
) GROUP BY interview_status
"""

STREAM_EVENT_INGEST_SQL = """
SELECT event_id, candidate_id, offer_id, event_name, timestamp, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS arrival
  FROM offer_events
) WHERE arrival = 1 AND timestamp IS NOT NULL
"""

STREAM_DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST(timestamp AS DATE) AS day, event_name, count(DISTINCT event_id)::BIGINT AS events
FROM offer_events
WHERE timestamp IS NOT NULL AND {micros('timestamp', 'ingested_at')} <= 48 * 3600000000
GROUP BY 1, 2
"""

STREAM_EVENT_FUNNEL_COUNTS_SQL = """
SELECT event_name, count(DISTINCT offer_id)::BIGINT AS offers FROM offer_events
WHERE offer_id IS NOT NULL AND event_name IN
  ('Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted',
   'Interview Scheduled')
GROUP BY event_name
"""

STREAM_LAST_EVENT_PER_OFFER_SQL = """
SELECT offer_id, max(timestamp) AS last_event_time FROM offer_events
WHERE offer_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY offer_id
"""

NIGHTLY_OFFER_RUN_SQL = f"""
SELECT (SELECT count(*) FROM offers)::BIGINT AS offers_loaded,
       (SELECT overall_status FROM ({VALIDATION_SUMMARY_SQL})) AS overall_status,
       (SELECT count(*) FROM ({PENDING_OFFERS}))::BIGINT AS interviews_created,
       (SELECT count(*) FROM offers JOIN candidates USING (candidate_id))::BIGINT AS report_rows,
       ((SELECT count(*) FROM interviews WHERE interview_status = 'Scheduled')
        + (SELECT count(*) FROM ({PENDING_OFFERS})))::BIGINT AS interviews_scheduled
"""
