"""DuckDB statement of what the candidate offer timeline returns."""

from stagewise.functions.sql_text import MICROS_PER_HOUR, hours, micros, week

CANDIDATE_OFFER_TIMELINE_SQL = f"""
SELECT candidate_id, offer_id, created_timestamp,
       row_number() OVER w AS offer_seq,
       lag(offer_id) OVER w AS previous_offer_id,
       lag(created_timestamp) OVER w AS previous_created_timestamp,
       {hours("lag(created_timestamp) OVER w", "created_timestamp")} AS hours_since_previous_offer
FROM offers
WHERE candidate_id IS NOT NULL
WINDOW w AS (PARTITION BY candidate_id
             ORDER BY created_timestamp ASC NULLS LAST, offer_id ASC NULLS LAST)
"""

OFFER_REISSUE_GAPS_SQL = f"""
SELECT * FROM ({CANDIDATE_OFFER_TIMELINE_SQL}) t
WHERE hours_since_previous_offer BETWEEN 0.0 AND 72.0
  AND previous_offer_id IS DISTINCT FROM offer_id
"""

CANDIDATE_TIME_TO_FIRST_OFFER_SQL = f"""
WITH f AS (
  SELECT candidate_id, min(created_timestamp) AS first_offer_at FROM offers
  WHERE candidate_id IS NOT NULL AND created_timestamp IS NOT NULL
  GROUP BY candidate_id
)
SELECT c.candidate_id, c.created_at AS registered_at, f.first_offer_at,
       {hours("c.created_at", "f.first_offer_at")} AS hours_to_first_offer
FROM candidates c LEFT JOIN f ON c.candidate_id = f.candidate_id
"""

WEEKLY_TIME_TO_FIRST_OFFER_SQL = f"""
WITH w AS (
  SELECT {week("registered_at")} AS registration_week, hours_to_first_offer AS h,
         {micros("registered_at", "first_offer_at")} AS us
  FROM ({CANDIDATE_TIME_TO_FIRST_OFFER_SQL})
)
SELECT registration_week, count(*)::BIGINT AS candidates, count(h)::BIGINT AS candidates_with_offer,
       sum(us)::DOUBLE / count(h)::DOUBLE / {MICROS_PER_HOUR} AS mean_hours,
       (list_sort(list(h) FILTER (h IS NOT NULL))[(count(h) + 1) // 2]
        + list_sort(list(h) FILTER (h IS NOT NULL))[count(h) // 2 + 1]) / 2 AS median_hours
FROM w GROUP BY registration_week
"""
