"""DuckDB statements of what the event-log reports return."""

from stagewise.functions.sql_text import MICROS_PER_HOUR, hours

LIFECYCLE_NAMES = (
    "'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted', "
    "'Interview Scheduled'"
)

EVENT_FUNNEL_COUNTS_SQL = f"""
SELECT event_name, count(*)::BIGINT AS events, count(DISTINCT offer_id)::BIGINT AS offers
FROM offer_events WHERE event_name IN ({LIFECYCLE_NAMES}) GROUP BY event_name
"""

DAILY_EVENT_VOLUME_SQL = """
SELECT CAST(timestamp AS DATE) AS day, event_name, count(*)::BIGINT AS events,
       count(DISTINCT event_id)::BIGINT AS event_ids, count(DISTINCT offer_id)::BIGINT AS offers
FROM offer_events GROUP BY 1, 2
"""

TOP_EVENT_OFFERS_SQL = """
SELECT offer_id, count(*)::BIGINT AS events,
       count_if(event_name = 'Offer Viewed')::BIGINT AS viewed_events,
       min(timestamp) AS first_event_time, max(timestamp) AS last_event_time
FROM offer_events WHERE offer_id IS NOT NULL GROUP BY offer_id
ORDER BY events DESC, offer_id ASC LIMIT 10
"""

_STAGES = (
    ("created", "created_timestamp", "Offer Created"),
    ("sent", "sent_timestamp", "Offer Sent"),
    ("viewed", "viewed_timestamp", "Offer Viewed"),
    ("signed", "signed_timestamp", "Offer Signed"),
    ("accepted", "accepted_timestamp", "Offer Accepted"),
)

EVENT_OFFER_MISMATCHES_SQL = f"""
WITH o AS (
  SELECT offer_id, {", ".join(f"bool_or({c} IS NOT NULL) AS {k}" for k, c, _ in _STAGES)}
  FROM offers WHERE offer_id IS NOT NULL GROUP BY offer_id
),
e AS (
  SELECT offer_id, {", ".join(f"bool_or(event_name = '{n}') AS {k}" for k, _, n in _STAGES)}
  FROM offer_events
  WHERE offer_id IS NOT NULL AND event_name IN ({", ".join(f"'{n}'" for _, _, n in _STAGES)})
  GROUP BY offer_id
),
pairs AS (
  {" UNION ALL ".join(
      f"SELECT o.offer_id, '{n}' AS event_name, o.{k} AS in_offers, "
      f"coalesce(e.{k}, false) AS in_events FROM o LEFT JOIN e ON o.offer_id = e.offer_id"
      for k, _, n in _STAGES
  )}
)
SELECT * FROM pairs WHERE in_offers <> in_events
"""

OFFER_EVENT_GAPS_SQL = f"""
WITH e AS (
  SELECT DISTINCT offer_id, event_id, event_name, timestamp FROM offer_events
  WHERE offer_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT offer_id, event_id, event_name, timestamp,
       row_number() OVER w AS event_seq,
       lag(event_name) OVER w AS previous_event_name,
       lag(timestamp) OVER w AS previous_timestamp,
       {hours("lag(timestamp) OVER w", "timestamp")} AS hours_since_previous_event
FROM e
WINDOW w AS (PARTITION BY offer_id
             ORDER BY timestamp ASC NULLS LAST, event_id ASC NULLS LAST, event_name ASC NULLS LAST)
"""

STALLED_OFFERS_SQL = f"""
WITH last AS (
  SELECT offer_id, event_name, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY offer_id
             ORDER BY timestamp DESC, ingested_at DESC, event_id DESC) AS place
    FROM offer_events WHERE timestamp <= TIMESTAMP '2026-07-10 00:00:00'
  ) WHERE place = 1
)
SELECT o.offer_id, o.candidate_id, o.offer_status, last.event_name AS last_event_name,
       last.timestamp AS last_event_time,
       {hours("last.timestamp", "TIMESTAMP '2026-07-10 00:00:00'")} AS idle_hours
FROM (SELECT DISTINCT offer_id, candidate_id, offer_status FROM offers
      WHERE accepted_timestamp IS NULL
        AND lower(trim(offer_status)) NOT IN ('accepted', 'declined', 'expired')) o
JOIN last ON o.offer_id = last.offer_id
WHERE {hours("last.timestamp", "TIMESTAMP '2026-07-10 00:00:00'")} > 24
"""

_STAGE_EVENTS = """
  SELECT *, list_position(['offer created', 'offer sent', 'offer viewed', 'offer signed', 'offer accepted'],
                          lower(event_name)) AS stage
  FROM offer_events WHERE offer_id IS NOT NULL AND timestamp <= ingested_at
    AND lower(event_name) IN ('offer created', 'offer sent', 'offer viewed', 'offer signed', 'offer accepted')
"""

COMMON_OFFER_PATHS_SQL = f"""
WITH e AS ({_STAGE_EVENTS}),
steps AS (
  SELECT offer_id, timestamp, stage,
         lag(stage) OVER (PARTITION BY offer_id ORDER BY timestamp, stage) AS before
  FROM e
),
taken AS (
  SELECT offer_id, date_diff('microsecond', min(timestamp), max(timestamp)) AS us,
         string_agg(['Created', 'Sent', 'Viewed', 'Signed', 'Accepted'][stage], ' > ' ORDER BY timestamp, stage)
           FILTER (before IS DISTINCT FROM stage) AS path
  FROM steps GROUP BY offer_id
)
SELECT path, count(*)::BIGINT AS offers,
       count(*)::DOUBLE / (SELECT count(*) FROM taken)::DOUBLE AS share,
       sum(us)::DOUBLE / count(*)::DOUBLE / {MICROS_PER_HOUR} AS mean_hours
FROM taken GROUP BY path
"""

STREAM_OFFER_TABLE_SQL = f"""
WITH e AS ({_STAGE_EVENTS})
SELECT offer_id,
       first(candidate_id ORDER BY ingested_at, candidate_id) FILTER (candidate_id IS NOT NULL) AS candidate_id,
       ['Created', 'Sent', 'Viewed', 'Signed', 'Accepted'][max(stage)] AS offer_status,
       min(timestamp) FILTER (stage = 1) AS created_timestamp,
       min(timestamp) FILTER (stage = 2) AS sent_timestamp,
       min(timestamp) FILTER (stage = 3) AS viewed_timestamp,
       min(timestamp) FILTER (stage = 4) AS signed_timestamp,
       min(timestamp) FILTER (stage = 5) AS accepted_timestamp
FROM e GROUP BY offer_id
"""
